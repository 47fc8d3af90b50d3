"""Calendar arithmetic: reporting periods, market days, epoch seconds and the
bronze folder labels.

Instants are handled through their epoch microseconds, which do not depend on
the session time zone; the market runs at a fixed UTC+7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_UTC_OFFSET_HOURS = 7
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# The period types an extract request may name.
PERIOD_TYPES = ["TODAY", "YESTERDAY", "MTD", "QTD", "YTD", "PERIOD"]

BRONZE_PREFIX = "bronze/stock_price_data/"


def normalized_period(period_type: Column) -> Column:
    return F.upper(F.trim(period_type))


def period_bounds(period: Column, anchor: Column, from_date: Column, to_date: Column) -> tuple[Column, Column]:
    """Inclusive (from, to) of a normalized period type.

    TODAY is [a, a]; YESTERDAY is [a-1, a-1]; MTD, QTD and YTD run from the
    start of a's calendar month, quarter or year to a; PERIOD keeps the given
    bounds as they are.  Other types, or a null anchor, give null bounds.
    """
    start = (
        F.when(period == "TODAY", anchor)
        .when(period == "YESTERDAY", F.date_sub(anchor, 1))
        .when(period == "MTD", F.trunc(anchor, "month"))
        .when(period == "QTD", F.trunc(anchor, "quarter"))
        .when(period == "YTD", F.trunc(anchor, "year"))
        .when(period == "PERIOD", from_date)
    )
    end = (
        F.when(period == "YESTERDAY", F.date_sub(anchor, 1))
        .when(period.isin("TODAY", "MTD", "QTD", "YTD"), anchor)
        .when(period == "PERIOD", to_date)
    )
    return start, end


def epoch_micros(instant: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 UTC of a TIMESTAMP column."""
    return F.unix_micros(instant)


def epoch_seconds(instant: Column) -> Column:
    """Fractional seconds since the Unix epoch; microseconds are the fraction."""
    return epoch_micros(instant) / F.lit(1_000_000.0)


def market_date(instant: Column) -> Column:
    """Calendar date of an instant in market time (UTC+7)."""
    local_micros = epoch_micros(instant) + F.lit(MARKET_UTC_OFFSET_HOURS * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(local_micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def market_midnight_micros(day: Column) -> Column:
    """Epoch microseconds of 00:00 market time on a date."""
    return F.unix_date(day).cast("bigint") * F.lit(_MICROS_PER_DAY) - F.lit(
        MARKET_UTC_OFFSET_HOURS * _MICROS_PER_HOUR
    )


def path_day(path: Column) -> Column:
    """The day a bronze object is filed under, from either path layout.

    Flat layout: .../YYYY/YYYY_MM/YYYY_MM_DD<suffix>.csv, the day being the
    YYYY_MM_DD that starts the file name.  Partitioned layout:
    .../year=YYYY/month=MM/day=DD/part-....csv.
    """
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    flat = F.regexp_extract(file_name, r"^([0-9]{4})_([0-9]{2})_([0-9]{2})", 0)
    flat_day = F.try_to_date(F.nullif(flat, F.lit("")), "yyyy_MM_dd")
    folders = r"(?:^|/)year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/"
    folder_text = F.concat_ws(
        "-",
        F.regexp_extract(path, folders, 1),
        F.lpad(F.regexp_extract(path, folders, 2), 2, "0"),
        F.lpad(F.regexp_extract(path, folders, 3), 2, "0"),
    )
    folder_day = F.when(path.rlike(folders), F.try_to_date(folder_text, "yyyy-MM-dd"))
    return F.coalesce(flat_day, folder_day)


def year_label(day: Column) -> Column:
    return F.date_format(day, "yyyy")


def month_label(day: Column) -> Column:
    return F.date_format(day, "yyyy_MM")


def day_label(day: Column) -> Column:
    return F.date_format(day, "yyyy_MM_dd")


def flat_bronze_path(day: Column) -> Column:
    """Path of a day's bronze file in the flat layout, relative to the bucket."""
    return F.concat(
        F.lit(BRONZE_PREFIX), year_label(day), F.lit("/"), month_label(day), F.lit("/"), day_label(day), F.lit(".csv")
    )


def trade_month(day: Column) -> Column:
    """'YYYY-MM' of a date: the partition value of silver and gold."""
    return F.date_format(day, "yyyy-MM")
