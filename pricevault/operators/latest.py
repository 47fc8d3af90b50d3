"""Current quotes: the latest delivered values of every key.

The gold row of a (symbol, trade_date) carries the values of the latest
delivery holding the key; when that delivery holds several rows for the key,
the first in ascending order of the eleven measures (nulls first) wins, so the
result is deterministic.  version counts the deliveries holding the key.

The row is picked with row_number() = 1 over the key: Spark plans it as a
WindowGroupLimit on each side of the shuffle, so every map task keeps one row
per key before anything moves, and a hot key or a delivery holding a third of
all rows is reduced map-side.  The delivery count is a two-step hash
aggregate with partial aggregation, joined on the key to the picked rows; both
sides come out hash-partitioned on the key, so the join adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.operators.versioning import KEY_COLUMNS, business_key_expr, delivery_order, key_deliveries, repeated_groups, rows_in_groups, rows_of_key, with_business_key
from pricevault.schema import MEASURES, SILVER_COLUMNS


def _value_row():
    return F.min(F.struct(*MEASURES)).alias("value")


def delivery_values(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date, delivery): the delivery's value row for the key.

    Few keys repeat within a delivery.  Only their rows are merged; the others are taken as they are."""
    grain = [*KEY_COLUMNS, "file_id"]
    repeated = repeated_groups(quotes, grain)
    single = rows_in_groups(quotes, repeated, grain, "left_anti").select(*grain, F.struct(*MEASURES).alias("value"))
    merged = rows_in_groups(quotes, repeated, grain).groupBy(*grain).agg(_value_row())
    ordered = single.unionByName(merged).join(delivery_order(deliveries).distinct(), "file_id")
    return ordered.select(*KEY_COLUMNS, "modified_at", "file_id", "value")


def _first_per_key(rows: DataFrame, order: list) -> DataFrame:
    """The first row of each key in the given order (one row per key)."""
    rank = F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def _measure_order() -> list:
    return [F.col(m).asc_nulls_first() for m in MEASURES]


def delivery_counts(quotes: DataFrame) -> DataFrame:
    """(symbol, trade_date, version): the number of distinct deliveries holding each key."""
    held = quotes.select(*KEY_COLUMNS, "file_id").distinct()
    return held.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("version"))


def latest_quotes(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Gold: the current quote of every (symbol, trade_date) in the quotes."""
    ordered = quotes.join(delivery_order(deliveries), "file_id")
    picked = _first_per_key(ordered, [F.col("modified_at").desc(), F.col("file_id").desc(), *_measure_order()])
    counted = delivery_counts(quotes.join(deliveries.select("file_id"), "file_id", "left_semi"))
    joined = picked.join(counted, KEY_COLUMNS)
    key = business_key_expr(F.col("symbol"), F.col("trade_date")).alias("key")
    return joined.select("symbol", "trade_date", "version", *MEASURES, key)


def latest_quotes_as_of(quotes: DataFrame, deliveries: DataFrame, instant) -> DataFrame:
    """Gold as it stood at an instant: only deliveries modified at or before it count."""
    counted = deliveries.where(F.col("modified_at") <= F.lit(instant))
    return latest_quotes(quotes, counted)


def latest_from_silver(silver: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Gold computed from versioned silver rows: the first row at each key's
    highest version, which is also the key's delivery count.

    After a full load all rows have version 1; then the latest delivery's
    values win, by modification time if the delivery log is given, else by file_id."""
    order = [F.col("version").desc(), F.col("file_id").desc(), *_measure_order()]
    if deliveries is not None:
        silver = silver.join(delivery_order(deliveries), "file_id", "left")
        order.insert(1, F.col("modified_at").desc_nulls_last())
    picked = _first_per_key(silver, order)
    key = business_key_expr(F.col("symbol"), F.col("trade_date")).alias("key")
    return picked.select("symbol", "trade_date", "version", *MEASURES, key)


def on_last_day(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The quotes of each symbol's last delivered trading day."""
    delivered = quotes.join(deliveries.select("file_id"), "file_id", "left_semi")
    last = delivered.groupBy("symbol").agg(F.max("trade_date").alias("trade_date"))
    return quotes.join(last, KEY_COLUMNS, "left_semi")


def last_delivery_rows(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Silver rows at each key's highest version: every row of its latest delivery.

    That delivery is found first, so the rows of the others are never versioned."""
    last = key_deliveries(quotes, deliveries).groupBy(*KEY_COLUMNS).agg(
        F.max(F.struct("modified_at", "file_id")).alias("last"), F.count(F.lit(1)).cast("int").alias("version")
    )
    rows = quotes.join(last.select(*KEY_COLUMNS, "last.file_id", "version"), [*KEY_COLUMNS, "file_id"])
    return with_business_key(rows).select(*SILVER_COLUMNS)


def latest_versions(quotes: DataFrame) -> DataFrame:
    """Highest version of each (trade_date, symbol): the number of distinct deliveries holding it."""
    return delivery_counts(quotes).select("trade_date", "symbol", "version")



def top_version_row(silver: DataFrame, key: str) -> DataFrame:
    """The newest revision of one key: its highest version, then the first row
    in ascending order of the measures (nulls first)."""
    rows = rows_of_key(silver, key)
    order = [F.col("version").desc(), *[F.col(m).asc_nulls_first() for m in MEASURES], F.col("file_id").asc()]
    return rows.orderBy(*order).limit(1)


def latest_per_symbol(gold: DataFrame) -> DataFrame:
    """Each symbol's gold row on its greatest trade_date: a row_number top-1 per
    symbol, limited to one row per symbol in each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("trade_date").desc()))
    return gold.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
