"""Plans over versioned silver and over incoming deliveries.

Silver here is the history a replay of every delivery in order leaves:
every quote row with its business key and version (see operators.versioning).
Cutoff plans split the deliveries into stored (modified before the cutoff)
and incoming (modified at or after it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.operators import history, latest, versioning
from pricevault.operators.deliveries import rows_of
from pricevault.plans import defaults
from pricevault.plans.sql import KEY_SQL, MEASURE_LIST, MEASURES_ASC, SILVER_SQL, silver_sql
from pricevault.schema import BRONZE_COLUMNS
from pricevault.sources import tables

_CUTOFF = defaults.CUTOFF_MICROS_SQL


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versioning.silver_history(tables.quotes(spark, tables_dir), tables.deliveries(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str, cutoff):
    """(stored deliveries, incoming deliveries, cutoff) around a cutoff instant."""
    deliveries = tables.deliveries(spark, tables_dir)
    if cutoff is None:
        cutoff = defaults.lookback_cutoff(deliveries)
    stored = deliveries.where(F.col("modified_at") < F.lit(cutoff))
    incoming = deliveries.where(F.col("modified_at") >= F.lit(cutoff))
    return stored, incoming, cutoff


def business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze quote row with its business key symbol@yyyy-MM-dd."""
    return versioning.with_business_key(tables.quotes(spark, tables_dir))


BUSINESS_KEY_SQL = f"SELECT file_id, symbol, trade_date, {MEASURE_LIST}, {KEY_SQL} AS key FROM bronze_quotes"


def initial_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze quote row stamped as a first delivery: key and version 1."""
    return versioning.stamp_initial_version(tables.quotes(spark, tables_dir))


INITIAL_VERSION_SQL = (
    f"SELECT file_id, symbol, trade_date, {MEASURE_LIST}, {KEY_SQL} AS key, 1 AS version FROM bronze_quotes"
)


def silver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote row with key and version, as replaying all deliveries leaves silver."""
    return _silver(spark, tables_dir)


SILVER_HISTORY_SQL = SILVER_SQL


def key_version_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver narrowed to its ledger of keys and versions."""
    return history.version_ledger(_silver(spark, tables_dir))


KEY_VERSION_INDEX_SQL = f"SELECT key, version FROM ({SILVER_SQL})"


def filter_key_contains(spark: SparkSession, tables_dir: str, text: str | None = None) -> DataFrame:
    """Silver rows whose key contains a text; defaults to the busiest key's symbol and '@'."""
    quotes = tables.quotes(spark, tables_dir)
    if text is None:
        key = defaults.busiest_key(quotes)
        text = "" if key is None else key.split("@")[0] + "@"
    return history.keys_containing(_silver(spark, tables_dir), text)


FILTER_KEY_CONTAINS_SQL = f"""
SELECT * FROM ({SILVER_SQL})
WHERE contains(key, split_part({defaults.BUSIEST_KEY_SQL}, '@', 1) || '@')
"""


def filter_key_equals(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every stored revision of one key; defaults to the most re-delivered key."""
    if key is None:
        key = defaults.busiest_key(tables.quotes(spark, tables_dir))
    return history.keys_equal(_silver(spark, tables_dir), key)


FILTER_KEY_EQUALS_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE key = {defaults.BUSIEST_KEY_SQL}"


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest version of each trading day and symbol."""
    return latest.latest_versions(tables.quotes(spark, tables_dir))


LATEST_VERSION_SQL = f"SELECT trade_date, symbol, max(version) AS version FROM ({SILVER_SQL}) GROUP BY 1, 2"


def latest_rows_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole silver rows at each key's highest version; every row of the latest delivery survives."""
    return latest.last_delivery_rows(tables.quotes(spark, tables_dir), tables.deliveries(spark, tables_dir))


LATEST_ROWS_JOIN_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT s.* FROM silver s
WHERE s.version = (SELECT max(version) FROM silver t WHERE t.symbol = s.symbol AND t.trade_date = s.trade_date)
"""


def sort_date_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, newest trading day first, then symbol ascending."""
    return history.newest_day_then_symbol(_silver(spark, tables_dir))


SORT_DATE_SYMBOL_SQL = f"SELECT * FROM ({SILVER_SQL}) ORDER BY trade_date DESC, symbol ASC"


def sort_date_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, newest trading day first, then newest version first."""
    return history.newest_day_then_version(_silver(spark, tables_dir))


SORT_DATE_VERSION_SQL = f"SELECT * FROM ({SILVER_SQL}) ORDER BY trade_date DESC, version DESC"


def top_version_for_key(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The newest revision of one key; defaults to the most re-delivered key."""
    if key is None:
        key = defaults.busiest_key(tables.quotes(spark, tables_dir))
    return latest.top_version_row(_silver(spark, tables_dir), key)


TOP_VERSION_FOR_KEY_SQL = f"""
SELECT * FROM ({SILVER_SQL}) WHERE key = {defaults.BUSIEST_KEY_SQL}
ORDER BY version DESC, {MEASURES_ASC}, file_id LIMIT 1
"""


def preview_recent(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The twenty most recent silver rows."""
    return history.preview(_silver(spark, tables_dir), rows)


PREVIEW_RECENT_SQL = f"""
SELECT * FROM ({SILVER_SQL})
ORDER BY trade_date DESC, version DESC, symbol ASC, file_id ASC, {MEASURES_ASC} LIMIT 20
"""


def union_batches(spark: SparkSession, tables_dir: str, file_ids: list[int] | None = None) -> DataFrame:
    """Rows of several deliveries, repeats kept.

    Without ids, the deliveries are those modified at or after the lookback cutoff."""
    quotes = tables.quotes(spark, tables_dir)
    if file_ids is not None:
        return history.deliveries_union(quotes, file_ids)
    _, incoming, _ = _split(spark, tables_dir, None)
    return rows_of(quotes, incoming).select(*BRONZE_COLUMNS)


UNION_BATCHES_SQL = f"""
SELECT * FROM bronze_quotes
WHERE file_id IN (SELECT file_id FROM bronze_files WHERE epoch_us(modified_at) >= {_CUTOFF})
"""


def distinct_keys(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Distinct business keys delivered at or after a cutoff."""
    _, incoming, _ = _split(spark, tables_dir, cutoff)
    rows = rows_of(tables.quotes(spark, tables_dir), incoming)
    keyed = rows.select(versioning.business_key_expr(F.col("symbol"), F.col("trade_date")).alias("key"))
    return keyed.distinct()


DISTINCT_KEYS_SQL = f"""
SELECT DISTINCT {KEY_SQL} AS key FROM bronze_quotes
WHERE file_id IN (SELECT file_id FROM bronze_files WHERE epoch_us(modified_at) >= {_CUTOFF})
"""


def daily_batches(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Rows per trade_date among deliveries modified at or after a cutoff: a write summary."""
    _, incoming, _ = _split(spark, tables_dir, cutoff)
    rows = rows_of(tables.quotes(spark, tables_dir), incoming)
    return rows.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows"))


DAILY_BATCHES_SQL = f"""
SELECT trade_date, count(*) AS rows FROM bronze_quotes
WHERE file_id IN (SELECT file_id FROM bronze_files WHERE epoch_us(modified_at) >= {_CUTOFF})
GROUP BY trade_date
"""


def next_version(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """The version each incoming key will get on top of stored silver.

    A key's highest stored version is the number of stored deliveries holding
    it, so it is counted directly, for the incoming keys only."""
    stored, incoming, _ = _split(spark, tables_dir, cutoff)
    quotes = tables.quotes(spark, tables_dir)
    arriving = rows_of(quotes, incoming)
    keys = arriving.select("symbol", "trade_date").distinct()
    held = rows_of(quotes, stored).join(keys, ["symbol", "trade_date"], "left_semi")
    return versioning.next_versions(arriving, latest.delivery_counts(held))


NEXT_VERSION_SQL = f"""
WITH stored AS ({silver_sql(f"epoch_us(f.modified_at) < {_CUTOFF}")}),
incoming AS (SELECT DISTINCT {KEY_SQL} AS key FROM bronze_quotes
  WHERE file_id IN (SELECT file_id FROM bronze_files WHERE epoch_us(modified_at) >= {_CUTOFF}))
SELECT i.key, CAST(coalesce(max(s.version), 0) AS INTEGER) AS stored_max,
       CAST(coalesce(max(s.version), 0) + 1 AS INTEGER) AS next_version
FROM incoming i LEFT JOIN stored s ON s.key = i.key GROUP BY i.key
"""


def classify_new_or_seen(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Per incoming delivery and key: does a stored delivery already hold the key?"""
    stored, incoming, _ = _split(spark, tables_dir, cutoff)
    quotes = tables.quotes(spark, tables_dir)
    return versioning.classify_seen(rows_of(quotes, incoming), rows_of(quotes, stored))


CLASSIFY_NEW_OR_SEEN_SQL = f"""
WITH stored AS (SELECT DISTINCT {KEY_SQL} AS key FROM bronze_quotes
  WHERE file_id IN (SELECT file_id FROM bronze_files WHERE epoch_us(modified_at) < {_CUTOFF})),
incoming AS (SELECT DISTINCT file_id, {KEY_SQL} AS key FROM bronze_quotes
  WHERE file_id IN (SELECT file_id FROM bronze_files WHERE epoch_us(modified_at) >= {_CUTOFF}))
SELECT i.file_id, i.key, i.key IN (SELECT key FROM stored) AS seen FROM incoming i
"""
