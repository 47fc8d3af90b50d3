"""Plans over the history of quotes: past states, moves within a day, long price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricevault.operators import timeline
from pricevault.plans.gold import gold_latest
from pricevault.plans.sql import MEASURE_LIST
from pricevault.sources import tables


def quote_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a quote has had and when it held, to look up or join past states."""
    return timeline.validity_periods(tables.quotes(spark, tables_dir), tables.deliveries(spark, tables_dir))


_MEASURE_ORDER = ", ".join(f"{m} NULLS FIRST" for m in MEASURE_LIST.split(", "))
_VALUES_CTE = f"""
delivered AS (SELECT * FROM (
  SELECT q.*, f.modified_at, row_number() OVER (PARTITION BY symbol, trade_date, file_id ORDER BY {_MEASURE_ORDER}) AS rn
  FROM bronze_quotes q JOIN bronze_files f USING (file_id)) WHERE rn = 1)
"""
QUOTE_TIMELINE_SQL = f"""
WITH {_VALUES_CTE},
versions AS (SELECT *, row_number() OVER k AS version, ROW({MEASURE_LIST}) AS v, lag(ROW({MEASURE_LIST})) OVER k AS before
  FROM delivered WINDOW k AS (PARTITION BY symbol, trade_date ORDER BY modified_at, file_id))
SELECT symbol, trade_date, CAST(version AS INTEGER) AS version, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY symbol, trade_date ORDER BY version) AS valid_to, {MEASURE_LIST}
FROM versions WHERE version = 1 OR v IS DISTINCT FROM before
"""


def intraday_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prices moved and how much was traded between a trading day's deliveries."""
    return timeline.intraday_moves(tables.quotes(spark, tables_dir), tables.deliveries(spark, tables_dir))


INTRADAY_MOVES_SQL = f"""
WITH {_VALUES_CTE}
SELECT file_id, symbol, trade_date, modified_at, close_price, close_price - lag(close_price) OVER k AS price_move,
       matched_volume - CASE WHEN row_number() OVER k = 1 THEN 0 ELSE lag(matched_volume) OVER k END AS volume_since
FROM delivered WHERE CAST(to_timestamp(epoch(modified_at) + 25200) AT TIME ZONE 'UTC' AS DATE) = trade_date
WINDOW k AS (PARTITION BY symbol, trade_date ORDER BY modified_at, file_id)
"""


def adjusted_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-adjusted closing prices, for returns and charts over long spans."""
    return timeline.adjusted_closes(gold_latest(spark, tables_dir))
