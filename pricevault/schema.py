"""Column names and declared types of the quote tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven measures of a quote, in their canonical column order.
MEASURES = [
    "close_price",
    "adjusted_price",
    "change_value",
    "change_ratio",
    "matched_volume",
    "matched_value",
    "negotiated_volume",
    "negotiated_value",
    "open_price",
    "high_price",
    "low_price",
]

QUOTE_COLUMNS = ["symbol", "trade_date", *MEASURES]
BRONZE_COLUMNS = ["file_id", *QUOTE_COLUMNS]
SILVER_COLUMNS = [*BRONZE_COLUMNS, "key", "version"]
GOLD_COLUMNS = ["symbol", "trade_date", "version", *MEASURES, "key"]

AMOUNT = T.DecimalType(24, 4)

MEASURE_TYPES = {
    "close_price": T.LongType(),
    "adjusted_price": T.LongType(),
    "change_value": T.LongType(),
    "change_ratio": T.DoubleType(),
    "matched_volume": T.LongType(),
    "matched_value": AMOUNT,
    "negotiated_volume": T.LongType(),
    "negotiated_value": AMOUNT,
    "open_price": T.LongType(),
    "high_price": T.LongType(),
    "low_price": T.LongType(),
}

QUOTE_TYPES = {"symbol": T.StringType(), "trade_date": T.DateType(), **MEASURE_TYPES}

# Header of a bronze CSV file: the source system's Vietnamese column names,
# in file order, each paired with the name used inside the warehouse.
CSV_HEADER = [
    ("ma", "symbol"),
    ("ngay", "trade_date"),
    ("gia_dong_cua", "close_price"),
    ("gia_dieu_chinh", "adjusted_price"),
    ("gia_tri_thay_doi", "change_value"),
    ("phan_tram_thay_doi", "change_ratio"),
    ("gd_khop_lenh_khoi_luong", "matched_volume"),
    ("gd_khop_lenh_gia_tri", "matched_value"),
    ("gd_thoa_thuan_khoi_luong", "negotiated_volume"),
    ("gd_thoa_thuan_gia_tri", "negotiated_value"),
    ("gia_mo_cua", "open_price"),
    ("gia_cao_nhat", "high_price"),
    ("gia_thap_nhat", "low_price"),
]

# Declared schema of a bronze CSV file, under its header names.
BRONZE_CSV_SCHEMA = T.StructType(
    [T.StructField(csv_name, QUOTE_TYPES[name], True) for csv_name, name in CSV_HEADER]
)

QUOTE_SCHEMA = T.StructType([T.StructField(name, QUOTE_TYPES[name], True) for name in QUOTE_COLUMNS])

SILVER_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType(), True)]
    + [T.StructField(name, QUOTE_TYPES[name], True) for name in QUOTE_COLUMNS]
    + [
        T.StructField("key", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("trade_date", T.DateType(), True),
        T.StructField("version", T.IntegerType(), True),
    ]
    + [T.StructField(name, MEASURE_TYPES[name], True) for name in MEASURES]
    + [T.StructField("key", T.StringType(), True)]
)

# Declared columns of the warehouse's input tables.
TABLE_SCHEMAS = {
    "tickers": T.StructType(
        [
            T.StructField("symbol", T.StringType(), False),
            T.StructField("company_name", T.StringType(), True),
            T.StructField("exchange", T.StringType(), False),
            T.StructField("listed_on", T.DateType(), False),
            T.StructField("delisted_on", T.DateType(), True),
        ]
    ),
    "watchlist": T.StructType(
        [
            T.StructField("symbol", T.StringType(), False),
            T.StructField("company_name", T.StringType(), True),
        ]
    ),
    "extract_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType(), False),
            T.StructField("requested_at", T.TimestampType(), False),
            T.StructField("period_type", T.StringType(), False),
            T.StructField("anchor", T.DateType(), True),
            T.StructField("from_date", T.DateType(), True),
            T.StructField("to_date", T.DateType(), True),
        ]
    ),
    "price_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType(), False),
            T.StructField("request_id", T.LongType(), True),
            T.StructField("symbol", T.StringType(), False),
            T.StructField("page_no", T.IntegerType(), False),
            T.StructField("range_label", T.StringType(), False),
            T.StructField("fetched_at", T.TimestampType(), False),
            T.StructField("html", T.StringType(), False),
        ]
    ),
    "bronze_files": T.StructType(
        [
            T.StructField("file_id", T.LongType(), False),
            T.StructField("path", T.StringType(), False),
            T.StructField("modified_at", T.TimestampType(), False),
            T.StructField("size_bytes", T.LongType(), False),
            T.StructField("request_id", T.LongType(), True),
        ]
    ),
    "bronze_quotes": T.StructType(
        [T.StructField("file_id", T.LongType(), False)]
        + [T.StructField(name, QUOTE_TYPES[name], True) for name in QUOTE_COLUMNS]
    ),
}
