"""Quotes over time: validity periods, moves within a day, and adjusted closes.

A (symbol, trade_date) has at most a few hundred deliveries and a symbol a few
hundred trading days a year, so windows over them stay small; repeated rows of
a delivery are merged before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricevault.functions.calendar import market_date
from pricevault.operators.latest import delivery_values
from pricevault.operators.versioning import DELIVERY_ORDER, KEY_COLUMNS
from pricevault.schema import MEASURES


def _by_key() -> WindowSpec:
    """The deliveries of a key in order."""
    return Window.partitionBy(*KEY_COLUMNS).orderBy(*DELIVERY_ORDER)


def validity_periods(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row for each time that a quote's values held: from the first delivery
    with them (version, valid_from) up to the next with others (valid_to)."""
    versions = delivery_values(quotes, deliveries).withColumn("version", F.row_number().over(_by_key()).cast("int"))
    same = F.col("value").eqNullSafe(F.lag("value").over(_by_key()))
    changes = versions.withColumn("same", same).where(~F.col("same"))
    return changes.select(
        *KEY_COLUMNS, "version", F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(_by_key()).alias("valid_to"), "value.*"
    ).select(*KEY_COLUMNS, "version", "valid_from", "valid_to", *MEASURES)


def intraday_moves(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries of a quote on its own trading day, with the price move and the
    volume traded since the one before.  Volumes are running totals of the day."""
    same_day = deliveries.withColumn("day", market_date(F.col("modified_at")))
    live = quotes.join(same_day.select("file_id", "day"), "file_id").where("day = trade_date").drop("day")
    snapshots = delivery_values(live, deliveries).select("file_id", *KEY_COLUMNS, "modified_at", "value.close_price", "value.matched_volume")
    first = F.row_number().over(_by_key()) == 1
    since = F.col("matched_volume") - F.when(first, F.lit(0)).otherwise(F.lag("matched_volume").over(_by_key()))
    move = F.col("close_price") - F.lag("close_price").over(_by_key())
    return snapshots.select("file_id", *KEY_COLUMNS, "modified_at", "close_price", move.alias("price_move"), since.alias("volume_since"))


def adjusted_closes(gold: DataFrame) -> DataFrame:
    """Closes adjusted backwards from each symbol's last one, so that neighbouring
    ones differ by the day's delivered change_ratio.  Where that is no finite number
    above -1, the closes themselves give the change.  Days without a positive close are left out."""
    days = Window.partitionBy("symbol").orderBy("trade_date")
    ratio, close = F.col("change_ratio"), F.col("close_price")
    growth = F.when((ratio > -1) & (ratio < float("inf")), 1 + ratio).otherwise(close / F.lag(close).over(days))
    newest = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    later = F.product("growth").over(newest.rowsBetween(Window.unboundedPreceding, -1))
    adjusted = F.first(close).over(newest) / F.coalesce(later, F.lit(1.0))
    return gold.where(close > 0).withColumn("growth", growth).select("symbol", "trade_date", "close_price", adjusted.alias("adjusted_close"))
