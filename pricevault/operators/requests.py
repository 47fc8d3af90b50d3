"""Extract requests and the hand-kept watchlist.

A request names a period type (TODAY, YESTERDAY, MTD, QTD, YTD or PERIOD) and
an anchor day or explicit bounds; it resolves to inclusive [from, to] bounds.
The watchlist is typed by hand, so symbols are trimmed and upper-cased before
use.  It is a small dimension: it is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.calendar import PERIOD_TYPES, normalized_period, period_bounds

# Largest watchlist that is broadcast to every task; a longer one is joined by shuffle.
WATCHLIST_BROADCAST_ROWS = 100_000


def resolve_periods(requests: DataFrame) -> DataFrame:
    """(request_id, period, from_date, to_date) of every request."""
    period = normalized_period(F.col("period_type"))
    start, end = period_bounds(period, F.col("anchor"), F.col("from_date"), F.col("to_date"))
    return requests.select("request_id", period.alias("period"), start.alias("from_date"), end.alias("to_date"))


def resolvable(resolved: DataFrame) -> DataFrame:
    """Requests whose bounds can select a day: both present and in order."""
    return resolved.where(
        F.col("from_date").isNotNull() & F.col("to_date").isNotNull() & (F.col("from_date") <= F.col("to_date"))
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests that cannot select any day, with the first reason that applies."""
    period = normalized_period(F.col("period_type"))
    reason = (
        F.when(~period.isin(*PERIOD_TYPES), F.lit("unknown_type"))
        .when((period == "PERIOD") & (F.col("from_date").isNull() | F.col("to_date").isNull()), F.lit("missing_bound"))
        .when((period == "PERIOD") & (F.col("from_date") > F.col("to_date")), F.lit("reversed_bounds"))
        .when((period != "PERIOD") & F.col("anchor").isNull(), F.lit("missing_anchor"))
    )
    return requests.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_symbol(symbol):
    return F.upper(F.trim(symbol))


def watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """Cleaned watchlist symbols with how many entries give each."""
    return watchlist.groupBy(clean_symbol(F.col("symbol")).alias("symbol")).agg(F.count(F.lit(1)).alias("entries"))


def watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    return watchlist.select(clean_symbol(F.col("symbol")).alias("symbol")).distinct()


def broadcast_if_small(df: DataFrame, max_rows: int = WATCHLIST_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension for broadcast once its row count is proven within max_rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def watchlist_check(watchlist: DataFrame, tickers: DataFrame) -> DataFrame:
    """Cleaned watchlist symbols, their entry counts and whether each is a listed ticker."""
    listed = tickers.select("symbol").distinct().withColumn("listed", F.lit(True))
    checked = watchlist_entries(watchlist).join(listed, "symbol", "left")
    return checked.select("symbol", "entries", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


def on_watchlist(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose symbol, exactly as stored, equals a cleaned watchlist symbol."""
    return rows.join(broadcast_if_small(watchlist_symbols(watchlist)), "symbol", "left_semi")


def in_period(rows: DataFrame, first_day, last_day) -> DataFrame:
    """Rows with first_day <= trade_date <= last_day; a null bound selects nothing."""
    if first_day is None or last_day is None:
        return rows.where(F.lit(False))
    return rows.where(F.col("trade_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def page_url(symbol):
    """Address of a symbol's first price-history page."""
    return F.concat(F.lit("https://prices.example/history-"), symbol, F.lit("-1.html"))


def range_label(first_day, last_day):
    """The range typed into the page's date box: 'dd/MM/yyyy - dd/MM/yyyy'."""
    return F.concat(F.date_format(first_day, "dd/MM/yyyy"), F.lit(" - "), F.date_format(last_day, "dd/MM/yyyy"))


def request_plan(watchlist: DataFrame, requests: DataFrame) -> DataFrame:
    """Every cleaned watchlist symbol paired with every resolvable request.

    The pairing is the product of the bounded watchlist with the requests:
    the checked-size watchlist is broadcast so each request row fans out in
    place, with no shuffle of the requests."""
    periods = resolvable(resolve_periods(requests))
    symbols = broadcast_if_small(watchlist_symbols(watchlist))
    pairs = periods.crossJoin(symbols)
    return pairs.select(
        "symbol",
        "request_id",
        "from_date",
        "to_date",
        page_url(F.col("symbol")).alias("url"),
        range_label(F.col("from_date"), F.col("to_date")).alias("range_label"),
    )
