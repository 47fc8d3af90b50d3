"""Business keys and delivery versions.

A delivery is one write of a bronze object.  Deliveries are ordered by their
modification time, then by file_id.  The version of a quote row is the number
of distinct deliveries that hold the row's key (symbol, trade_date) and come
at or before the row's own delivery, so every re-delivery raises it, whether
or not the values changed, and all rows of a key in one delivery share it.

Versions are ranked over the distinct (key, delivery) pairs, not over rows:
the pairs are built with a map-side pre-aggregated distinct, so a key that
arrives as millions of copied rows never lands in one task, and the ranking
window only ever sees one entry per delivery of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.operators.requests import broadcast_if_small
from pricevault.schema import SILVER_COLUMNS
from pricevault.session import checkpoint_root

KEY_COLUMNS = ["symbol", "trade_date"]
DELIVERY_ORDER = ["modified_at", "file_id"]

# What a version counts deliveries over: each business key on its own, or a
# whole trading day (every row of a day in one delivery shares one version).
SCOPES = {"key": KEY_COLUMNS, "day": ["trade_date"]}


def scope_columns(scope: str) -> list[str]:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {sorted(SCOPES)}, not {scope!r}")
    return SCOPES[scope]


def business_key_expr(symbol: Column, trade_date: Column) -> Column:
    """symbol@yyyy-MM-dd, symbol exactly as stored; null if either part is."""
    return F.concat(symbol, F.lit("@"), F.date_format(trade_date, "yyyy-MM-dd"))


def key_parts(key: str):
    """(symbol, trade_date) of a business key, or None when it is not one."""
    import datetime as dt

    symbol, sep, day = key.rpartition("@")
    if not sep:
        return None
    try:
        return symbol, dt.date.fromisoformat(day)
    except ValueError:
        return None


def rows_of_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key equals `key` exactly.

    The key is also split into its symbol and date so that those filters,
    on plain columns, reach the scan and skip row groups."""
    parts = key_parts(key)
    matching = rows.where(F.col("key") == F.lit(key))
    if parts is None:
        return matching
    symbol, day = parts
    return matching.where((F.col("symbol") == F.lit(symbol)) & (F.col("trade_date") == F.lit(day)))


def with_business_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", business_key_expr(F.col("symbol"), F.col("trade_date")))


def stamp_initial_version(rows: DataFrame) -> DataFrame:
    """Rows of a first delivery: their key, and version 1."""
    return with_business_key(rows).withColumn("version", F.lit(1).cast("int"))


def delivery_order(deliveries: DataFrame) -> DataFrame:
    """(file_id, modified_at) of every delivery, the columns that order them."""
    return deliveries.select("file_id", "modified_at")


def key_deliveries(quotes: DataFrame, deliveries: DataFrame, scope: str = "key") -> DataFrame:
    """One row per (scope, file_id) holding rows, with modified_at."""
    pairs = quotes.select(*scope_columns(scope), "file_id").distinct()
    return pairs.join(delivery_order(deliveries), "file_id")


def rank_deliveries(pairs: DataFrame, scope: str = "key") -> DataFrame:
    """Number each scope's deliveries from 1 in delivery order."""
    rank = F.row_number().over(Window.partitionBy(*scope_columns(scope)).orderBy(*DELIVERY_ORDER))
    return pairs.withColumn("version", rank.cast("int"))


#: Most repeated groups that are sent to every task; more are joined by shuffle.
REPEATED_BROADCAST_ROWS = 1_000_000


def repeated_groups(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The values of these columns that two or more rows share, stored.

    Only these columns are grouped, so tasks hold no whole rows."""
    checkpoint_root(rows.sparkSession)
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where("rows >= 2").select(*columns).checkpoint()


def rows_in_groups(rows: DataFrame, groups: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    """Rows that fall into the groups, or with "left_anti" the others; nulls are equal."""
    named = broadcast_if_small(groups.select(*[F.col(c).alias(f"_{c}") for c in columns]), REPEATED_BROADCAST_ROWS)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return rows.join(named, same, how)


def silver_history(quotes: DataFrame, deliveries: DataFrame, scope: str = "key") -> DataFrame:
    """Every quote row with its key and version: silver as a replay of all
    deliveries in order would leave it."""
    versions = rank_deliveries(key_deliveries(quotes, deliveries, scope), scope=scope).drop("modified_at")
    rows = quotes.join(versions, [*scope_columns(scope), "file_id"])
    return with_business_key(rows).select(*SILVER_COLUMNS)


def stored_key_versions(silver: DataFrame, scope: str = "key") -> DataFrame:
    """Highest stored version per scope: how many stored deliveries hold it."""
    return silver.groupBy(*scope_columns(scope)).agg(F.max("version").alias("stored_max"))


def fresh_rows(incoming: DataFrame, silver: DataFrame, ids: list[str]) -> tuple[DataFrame, bool]:
    """The incoming rows that silver does not hold yet, copy for copy, and whether it
    holds parts of their deliveries.

    ids names the columns that tell deliveries apart.  Their rows are counted on both
    sides, and only deliveries that silver holds in part are compared row by row."""
    counts = incoming.groupBy(*ids).agg(F.count(F.lit(1)).alias("rows"))
    held = silver.join(counts.select(*ids), ids, "left_semi").groupBy(*ids).agg(F.count(F.lit(1)).alias("held"))
    begun = counts.join(held, ids).withColumn("partly", F.col("held") < F.col("rows")).select(*ids, "partly").checkpoint()
    if begun.isEmpty():
        # Mostly so; leaving the rows as they are spares a shuffle of them all.
        return incoming, False
    fresh, partly = incoming.join(begun, ids, "left_anti"), begun.where("partly")
    if partly.isEmpty():
        return fresh, False
    rest = incoming.join(partly, ids, "left_semi").exceptAll(silver.select(*incoming.columns).join(partly, ids, "left_semi"))
    # Both parts come out dealt by the ids, in numbers of partitions that adaptive execution may
    # change one by one; stored rows keep a later join from relying on that.
    return fresh.unionByName(rest).checkpoint(), True


def version_rows(
    fresh: DataFrame,
    deliveries: DataFrame,
    silver: DataFrame,
    scope: str = "key",
    also: tuple[str, ...] = (),
    continued: bool = True,
    order: tuple[str, ...] = tuple(DELIVERY_ORDER),
) -> DataFrame:
    """Version new quote rows on top of stored silver.

    Each delivery of a scope gets the scope's stored maximum (0 when unseen) plus
    its rank among the incoming ones, by the columns `order` of deliveries.  With `continued`, silver can
    hold other rows of the same deliveries, whose version theirs then share.  `also` names
    columns that are kept besides.  Stored silver is narrowed to the scopes that the batch holds."""
    columns = scope_columns(scope)
    pairs = fresh.select(*columns, "file_id").distinct().join(deliveries.select("file_id", *(c for c in order if c != "file_id")), "file_id")
    held = silver.join(fresh.select(*columns).distinct(), columns, "left_semi")
    known = None
    if continued:
        known = held.join(fresh.select("file_id").distinct(), "file_id", "left_semi").groupBy(*columns, "file_id").agg(F.max("version").alias("version"))
        pairs = pairs.join(known, [*columns, "file_id"], "left_anti")
    ranked = pairs.join(stored_key_versions(held, scope), columns, "left")
    rank = F.row_number().over(Window.partitionBy(*columns).orderBy(*order)) + F.coalesce("stored_max", F.lit(0))
    versions = ranked.withColumn("version", rank.cast("int")).select(*columns, "file_id", "version")
    if known is not None:
        versions = versions.unionByName(known)
    rows = fresh.join(versions, [*columns, "file_id"])
    return with_business_key(rows).select(*SILVER_COLUMNS, *also)


def next_versions(incoming: DataFrame, silver: DataFrame) -> DataFrame:
    """Per distinct incoming key: its stored maximum (0 if unseen) and that plus one."""
    keys = with_business_key(incoming).select(*KEY_COLUMNS, "key").distinct()
    stored = stored_key_versions(silver)
    joined = keys.join(stored, KEY_COLUMNS, "left")
    stored_max = F.coalesce(F.col("stored_max"), F.lit(0)).cast("int")
    return joined.select("key", stored_max.alias("stored_max"), (stored_max + 1).cast("int").alias("next_version"))


def classify_seen(incoming: DataFrame, stored_quotes: DataFrame) -> DataFrame:
    """Per distinct (file_id, key) of incoming rows: does a stored delivery hold the key?

    Keys are compared by equality of (symbol, trade_date).  Stored rows are
    narrowed to the incoming keys first, so the work follows the batch."""
    pairs = incoming.select("file_id", *KEY_COLUMNS).distinct()
    keys = pairs.select(*KEY_COLUMNS).distinct()
    held = stored_quotes.join(keys, KEY_COLUMNS, "left_semi").select(*KEY_COLUMNS).distinct()
    held = held.withColumn("seen", F.lit(True))
    joined = pairs.join(held, KEY_COLUMNS, "left")
    return joined.select(
        "file_id",
        business_key_expr(F.col("symbol"), F.col("trade_date")).alias("key"),
        F.coalesce(F.col("seen"), F.lit(False)).alias("seen"),
    )
