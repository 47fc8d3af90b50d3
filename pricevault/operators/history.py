"""Views over versioned silver: orderings, previews, searches and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.versioning import rows_of_key
from pricevault.schema import BRONZE_COLUMNS, MEASURES


def version_ledger(silver: DataFrame) -> DataFrame:
    return silver.select("key", "version")


def keys_containing(silver: DataFrame, text: str) -> DataFrame:
    """Rows whose key contains `text`, case-sensitive; meant for search, not matching."""
    return silver.where(F.col("key").contains(F.lit(text)))


def keys_equal(silver: DataFrame, key: str) -> DataFrame:
    """Every stored revision of exactly one key."""
    return rows_of_key(silver, key)


def _tie_breakers(silver: DataFrame, used: list[str]):
    """The remaining columns, so equal sort keys still have an order to split on."""
    return [F.col(c).asc_nulls_first() for c in silver.columns if c not in used]


def newest_day_then_symbol(silver: DataFrame) -> DataFrame:
    """Newest trade_date first, then symbol ascending in code point order.

    The other columns follow as tie-breakers: the range partitioner of the
    global sort can then spread one hot (trade_date, symbol) over several
    tasks instead of sorting it in one."""
    order = [F.col("trade_date").desc(), F.col("symbol").asc()]
    return silver.orderBy(*order, *_tie_breakers(silver, ["trade_date", "symbol"]))


def newest_day_then_version(silver: DataFrame) -> DataFrame:
    """Newest trade_date first, then newest version first, ties split as above."""
    order = [F.col("trade_date").desc(), F.col("version").desc()]
    return silver.orderBy(*order, *_tie_breakers(silver, ["trade_date", "version"]))


def preview(silver: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows in newest-first order; a top-k, so no global sort runs."""
    order = [
        F.col("trade_date").desc(),
        F.col("version").desc(),
        F.col("symbol").asc(),
        F.col("file_id").asc(),
        *[F.col(m).asc_nulls_first() for m in MEASURES],
    ]
    return silver.orderBy(*order).limit(rows)


def deliveries_union(quotes: DataFrame, file_ids: list[int]) -> DataFrame:
    """All rows of the given deliveries, repeats kept."""
    return quotes.where(F.col("file_id").isin(list(file_ids))).select(*BRONZE_COLUMNS)
