"""The bronze delivery log: current objects, summaries and arrival reports.

Every bronze object write is a delivery.  A path rewritten in place keeps
only its latest delivery (greatest modified_at, then greatest file_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.calendar import epoch_seconds, path_day


def current_objects(deliveries: DataFrame) -> DataFrame:
    """One row per path: its latest delivery's file_id, modified_at, size_bytes,
    and writes, the number of deliveries to the path."""
    latest = F.max(F.struct("modified_at", "file_id", "size_bytes")).alias("latest")
    per_path = deliveries.groupBy("path").agg(latest, F.count(F.lit(1)).alias("writes"))
    return per_path.select(
        "path",
        F.col("latest.file_id").alias("file_id"),
        F.col("latest.modified_at").alias("modified_at"),
        F.col("latest.size_bytes").alias("size_bytes"),
        "writes",
    )


def current_objects_since(deliveries: DataFrame, cutoff) -> DataFrame:
    """Current objects modified at or after a cutoff, inclusive."""
    current = current_objects(deliveries)
    return current.where(F.col("modified_at") >= F.lit(cutoff)).select("path", "file_id", "modified_at")


def rows_of(quotes: DataFrame, chosen: DataFrame) -> DataFrame:
    """Quote rows of the chosen deliveries (a DataFrame holding file_id)."""
    return quotes.join(chosen.select("file_id"), "file_id", "left_semi")


def with_path_day(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("path_day", path_day(F.col("path")))


def delivery_summary(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct keys and the span of trading days.

    Two pre-aggregated steps, per (file_id, key) then per file_id, so a hot
    delivery is combined map-side.  Header-only deliveries show zeros."""
    per_key = quotes.groupBy("file_id", "symbol", "trade_date").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_key.groupBy("file_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
    )
    joined = deliveries.select("file_id", "path", "modified_at").join(per_file, "file_id", "left")
    return joined.select(
        "file_id",
        "path",
        "modified_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys"),
        "first_day",
        "last_day",
    )


def arrivals(deliveries: DataFrame, first_day, last_day) -> DataFrame:
    """For each calendar day in [first_day, last_day]: was any delivery filed under it?

    The calendar is generated by Spark from the two bounds (none when
    first_day is after last_day) and matched to the filed days by an equi-join."""
    spark = deliveries.sparkSession
    bounds = spark.range(1).select(F.lit(first_day).cast("date").alias("lo"), F.lit(last_day).cast("date").alias("hi"))
    calendar = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("trade_date")
    )
    filed = with_path_day(deliveries).select(F.col("path_day").alias("trade_date")).distinct()
    filed = filed.withColumn("arrived", F.lit(True))
    return calendar.join(filed, "trade_date", "left").select(
        "trade_date", F.coalesce(F.col("arrived"), F.lit(False)).alias("arrived")
    )


def delivery_epoch_seconds(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("file_id", epoch_seconds(F.col("modified_at")).alias("epoch_seconds"))
