"""Plans over extract requests and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricevault.operators import requests as req
from pricevault.plans.defaults import RESOLVED_PERIODS_CTE
from pricevault.sources import tables


def watchlist_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned watchlist symbols, their entry counts and whether each is listed."""
    return req.watchlist_check(tables.watchlist(spark, tables_dir), tables.tickers(spark, tables_dir))


WATCHLIST_CHECK_SQL = """
SELECT upper(trim(symbol)) AS symbol, count(*) AS entries,
       upper(trim(symbol)) IN (SELECT symbol FROM tickers) AS listed
FROM watchlist GROUP BY 1
"""


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose period cannot select any day, with the reason."""
    return req.request_rejects(tables.extract_requests(spark, tables_dir))


REQUEST_REJECTS_SQL = """
SELECT request_id, reason FROM (
  SELECT request_id, CASE
    WHEN p NOT IN ('TODAY', 'YESTERDAY', 'MTD', 'QTD', 'YTD', 'PERIOD') THEN 'unknown_type'
    WHEN p = 'PERIOD' AND (from_date IS NULL OR to_date IS NULL) THEN 'missing_bound'
    WHEN p = 'PERIOD' AND from_date > to_date THEN 'reversed_bounds'
    WHEN p <> 'PERIOD' AND anchor IS NULL THEN 'missing_anchor' END AS reason
  FROM (SELECT *, upper(trim(period_type)) AS p FROM extract_requests)) WHERE reason IS NOT NULL
"""


def resolve_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its normalized period type and inclusive bounds."""
    return req.resolve_periods(tables.extract_requests(spark, tables_dir))


RESOLVE_PERIODS_SQL = f"WITH {RESOLVED_PERIODS_CTE} SELECT request_id, period, from_date, to_date FROM resolved_periods"


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watchlist symbol with every resolvable request: page address and range label."""
    return req.request_plan(tables.watchlist(spark, tables_dir), tables.extract_requests(spark, tables_dir))


REQUEST_PLAN_SQL = f"""
WITH {RESOLVED_PERIODS_CTE}
SELECT w.symbol, r.request_id, r.from_date, r.to_date,
       'https://prices.example/history-' || w.symbol || '-1.html' AS url,
       strftime(r.from_date, '%d/%m/%Y') || ' - ' || strftime(r.to_date, '%d/%m/%Y') AS range_label
FROM (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM watchlist) w, resolved_periods r
WHERE r.from_date IS NOT NULL AND r.to_date IS NOT NULL AND r.from_date <= r.to_date
"""
