"""Default parameters of the query plans, derived from the data.

A report run without explicit parameters looks at the data's own "today":
the market day (UTC+7) of the latest delivery.  Cutoffs default to the start
of the market day LOOKBACK_DAYS before it, keys to the most re-delivered key,
requests to the latest one that resolves.  Each default is one small
aggregate; its SQL twin gives the same value in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.calendar import MARKET_UTC_OFFSET_HOURS
from pricevault.operators.quality import most_redelivered
from pricevault.operators.requests import resolvable, resolve_periods

LOOKBACK_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000
_OFFSET_MICROS = MARKET_UTC_OFFSET_HOURS * 3_600_000_000
_EPOCH_DAY = dt.date(1970, 1, 1)

# Market day of the latest delivery, as days since 1970-01-01.
LATEST_DELIVERY_DAY_SQL = (
    "(SELECT CAST(floor((epoch_us(max(modified_at)) + 25200000000) / 86400000000) AS BIGINT) FROM bronze_files)"
)
# Start of the market day LOOKBACK_DAYS before it, in epoch microseconds.
CUTOFF_MICROS_SQL = f"(({LATEST_DELIVERY_DAY_SQL} - {LOOKBACK_DAYS}) * 86400000000 - 25200000000)"
# The same day as a DATE.
LATEST_DELIVERY_DATE_SQL = f"(DATE '1970-01-01' + CAST({LATEST_DELIVERY_DAY_SQL} AS INTEGER))"
# Latest trade_date present in the quotes.
LAST_TRADING_DAY_SQL = "(SELECT max(trade_date) FROM bronze_quotes)"
# The key held by the most deliveries, ties by key.
BUSIEST_KEY_SQL = """(SELECT k FROM (
    SELECT symbol || '@' || strftime(trade_date, '%Y-%m-%d') AS k, count(DISTINCT file_id) AS n
    FROM bronze_quotes GROUP BY symbol, trade_date) ORDER BY n DESC, k LIMIT 1)"""


def latest_delivery_day(deliveries: DataFrame) -> dt.date:
    micros = deliveries.agg(F.max(F.unix_micros("modified_at"))).first()[0]
    return _EPOCH_DAY + dt.timedelta(days=(micros + _OFFSET_MICROS) // _MICROS_PER_DAY)


def market_day_start(day: dt.date) -> dt.datetime:
    """00:00 market time of a day, as an aware UTC instant."""
    local = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone(dt.timedelta(hours=MARKET_UTC_OFFSET_HOURS)))
    return local.astimezone(dt.timezone.utc)


def lookback_cutoff(deliveries: DataFrame, days: int = LOOKBACK_DAYS) -> dt.datetime:
    return market_day_start(latest_delivery_day(deliveries) - dt.timedelta(days=days))


def last_trading_day(quotes: DataFrame) -> dt.date:
    return quotes.agg(F.max("trade_date")).first()[0]


def busiest_key(quotes: DataFrame) -> str | None:
    row = most_redelivered(quotes, 1).first()
    return None if row is None else row["key"]


def latest_resolvable_request(requests: DataFrame, quotes: DataFrame):
    """(request_id, from_date, to_date) of the most recent request that resolves
    to a period starting on or before the last trading day in the quotes."""
    requested = requests.select("request_id", "requested_at")
    last_day = quotes.select(F.max("trade_date")).scalar()
    candidates = resolvable(resolve_periods(requests)).where(F.col("from_date") <= last_day).join(requested, "request_id")
    return candidates.orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).first()


# Inclusive bounds of every request, as a WITH-clause entry named resolved_periods.
RESOLVED_PERIODS_CTE = """resolved_periods AS (
  SELECT request_id, p AS period,
    CASE p WHEN 'TODAY' THEN anchor WHEN 'YESTERDAY' THEN CAST(anchor - INTERVAL 1 DAY AS DATE)
           WHEN 'MTD' THEN CAST(date_trunc('month', anchor) AS DATE)
           WHEN 'QTD' THEN CAST(date_trunc('quarter', anchor) AS DATE)
           WHEN 'YTD' THEN CAST(date_trunc('year', anchor) AS DATE)
           WHEN 'PERIOD' THEN from_date END AS from_date,
    CASE p WHEN 'YESTERDAY' THEN CAST(anchor - INTERVAL 1 DAY AS DATE)
           WHEN 'TODAY' THEN anchor WHEN 'MTD' THEN anchor WHEN 'QTD' THEN anchor WHEN 'YTD' THEN anchor
           WHEN 'PERIOD' THEN to_date END AS to_date
  FROM (SELECT *, upper(trim(period_type)) AS p FROM extract_requests))"""

# The most recent request that resolves; needs resolved_periods in scope.
LATEST_REQUEST_SQL = """(SELECT request_id FROM (
    SELECT r.request_id, r.requested_at, b.from_date, b.to_date FROM extract_requests r
    JOIN resolved_periods b USING (request_id)
    WHERE b.from_date IS NOT NULL AND b.to_date IS NOT NULL AND b.from_date <= b.to_date
      AND b.from_date <= (SELECT max(trade_date) FROM bronze_quotes))
  ORDER BY requested_at DESC, request_id DESC LIMIT 1)"""


def latest_paged_request(requests: DataFrame, pages: DataFrame):
    """(request_id, from_date, to_date) of the most recent resolvable request
    that has stored pages."""
    requested = requests.select("request_id", "requested_at")
    paged = pages.select("request_id").distinct()
    candidates = resolvable(resolve_periods(requests)).join(paged, "request_id", "left_semi").join(requested, "request_id")
    return candidates.orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).first()


LATEST_PAGED_REQUEST_SQL = """(SELECT request_id FROM (
    SELECT r.request_id, r.requested_at FROM extract_requests r
    JOIN resolved_periods b USING (request_id)
    WHERE b.from_date IS NOT NULL AND b.to_date IS NOT NULL AND b.from_date <= b.to_date
      AND r.request_id IN (SELECT request_id FROM price_pages WHERE request_id IS NOT NULL))
  ORDER BY requested_at DESC, request_id DESC LIMIT 1)"""
