"""Versions, silver loads and gold: a worked scenario and properties on real tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pricevault.operators import latest, versioning
from pricevault.operators.deliveries import rows_of
from pricevault.plans import jobs
from pricevault.schema import MEASURES, SILVER_COLUMNS
from pricevault.sources import store, tables

JUL1, JUL2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
# Invented deliveries: (file_id, day filed, [(symbol, close)]), in delivery order.
STEPS = [
    (1, JUL1, [("AAA", 100), ("BBB", 200)]),
    (2, JUL2, [("AAA", 110), ("BBB", 210)]),
    (3, JUL2, [("AAA", 111), ("BBB", 210), ("CCC", 300)]),
    (4, JUL2, [("AAA", 112)]),
    (5, JUL2, [("AA", 50)]),
    (6, JUL1, [("BBB", 201)]),
]
EXPECTED_VERSIONS = {
    1: {"AAA": 1, "BBB": 1},
    2: {"AAA": 1, "BBB": 1},
    3: {"AAA": 2, "BBB": 2, "CCC": 1},
    4: {"AAA": 3},
    5: {"AA": 1},
    6: {"BBB": 2},
}


def _scenario(spark):
    base = dt.datetime(2024, 7, 2, 2, 0, 0)
    deliveries = spark.createDataFrame(
        [
            (fid, f"s3a://stock/bronze/stock_price_data/2024/2024_07/{day:%Y_%m_%d}.csv", base + dt.timedelta(hours=fid), 1, None)
            for fid, day, _ in STEPS
        ],
        "file_id long, path string, modified_at timestamp, size_bytes long, request_id long",
    )
    measures = ", ".join(f"{m} {'double' if m == 'change_ratio' else 'decimal(24,4)' if m.endswith('_value') and m != 'change_value' else 'long'}" for m in MEASURES)
    quotes = spark.createDataFrame(
        [(fid, sym, day, close) + (None,) * (len(MEASURES) - 1) for fid, day, rows in STEPS for sym, close in rows],
        f"file_id long, symbol string, trade_date date, {measures}",
    )
    return quotes, deliveries


def _versions(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["file_id"], {})[r["symbol"]] = r["version"]
    return out


# The same scenario numbered per trading day instead of per key.
EXPECTED_DAY_VERSIONS = {
    1: {"AAA": 1, "BBB": 1},
    2: {"AAA": 1, "BBB": 1},
    3: {"AAA": 2, "BBB": 2, "CCC": 2},
    4: {"AAA": 3},
    5: {"AA": 4},
    6: {"BBB": 2},
}


def test_scenario_day_scope(spark, scratch_dir):
    quotes, deliveries = _scenario(spark)
    assert _versions(versioning.silver_history(quotes, deliveries, "day")) == EXPECTED_DAY_VERSIONS
    path = os.path.join(scratch_dir, "silver")
    for fid, _, _ in STEPS:
        one = deliveries.where(F.col("file_id") == fid)
        jobs.load_deliveries(spark, path, rows_of(quotes, one), deliveries, scope="day")
    assert _versions(store.read_silver(spark, path)) == EXPECTED_DAY_VERSIONS


def test_scenario_batch(spark):
    quotes, deliveries = _scenario(spark)
    silver = versioning.silver_history(quotes, deliveries)
    assert silver.count() == 10
    assert _versions(silver) == EXPECTED_VERSIONS
    gold = {(r["symbol"], r["trade_date"]): (r["close_price"], r["version"]) for r in latest.latest_quotes(quotes, deliveries).collect()}
    assert gold == {
        ("AAA", JUL1): (100, 1), ("BBB", JUL1): (201, 2),
        ("AA", JUL2): (50, 1), ("AAA", JUL2): (112, 3), ("BBB", JUL2): (210, 2), ("CCC", JUL2): (300, 1),
    }
    from_silver = latest.latest_from_silver(silver)
    assert sorted(map(tuple, from_silver.collect())) == sorted(map(tuple, latest.latest_quotes(quotes, deliveries).collect()))


def test_scenario_step_by_step_and_replay(spark, scratch_dir):
    quotes, deliveries = _scenario(spark)
    path = os.path.join(scratch_dir, "silver")
    for fid, _, _ in STEPS:
        one = deliveries.where(F.col("file_id") == fid)
        appended = jobs.load_deliveries(spark, path, rows_of(quotes, one), deliveries)
        assert _versions(appended) == {fid: EXPECTED_VERSIONS[fid]}
    for fid, _, _ in STEPS[1:]:
        again = jobs.load_deliveries(spark, path, rows_of(quotes, deliveries.where(F.col("file_id") == fid)), deliveries)
        assert again.count() == 0
    stored = store.read_silver(spark, path)
    assert stored.count() == 10
    assert _versions(stored) == EXPECTED_VERSIONS


def test_scenario_all_at_once_equals_steps(spark, scratch_dir):
    quotes, deliveries = _scenario(spark)
    path = os.path.join(scratch_dir, "silver")
    jobs.load_deliveries(spark, path, quotes, deliveries)
    assert _versions(store.read_silver(spark, path)) == EXPECTED_VERSIONS


def test_next_version_and_seen(spark):
    quotes, deliveries = _scenario(spark)
    stored_ids = deliveries.where(F.col("file_id") <= 3)
    incoming_ids = deliveries.where(F.col("file_id") > 3)
    stored = versioning.silver_history(rows_of(quotes, stored_ids), stored_ids)
    nxt = {r["key"]: (r["stored_max"], r["next_version"]) for r in versioning.next_versions(rows_of(quotes, incoming_ids), stored).collect()}
    assert nxt == {"AAA@2024-07-02": (2, 3), "AA@2024-07-02": (0, 1), "BBB@2024-07-01": (1, 2)}
    seen = {(r["file_id"], r["key"]): r["seen"] for r in versioning.classify_seen(rows_of(quotes, incoming_ids), rows_of(quotes, stored_ids)).collect()}
    assert seen == {(4, "AAA@2024-07-02"): True, (5, "AA@2024-07-02"): False, (6, "BBB@2024-07-01"): True}


def test_key_keeps_case_and_spaces_and_nulls(spark):
    df = spark.createDataFrame(
        [(" fpt", JUL1), ("FPT", JUL1), (None, JUL1), ("FPT", None)], "symbol string, trade_date date"
    )
    keys = [r["key"] for r in versioning.with_business_key(df).collect()]
    assert keys == [" fpt@2024-07-01", "FPT@2024-07-01", None, None]


def test_chunked_loads_equal_one_run(spark, scratch_dir):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    quotes, deliveries = tables.quotes(spark, tables_dir), tables.deliveries(spark, tables_dir)
    cuts = [dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)]
    path = os.path.join(scratch_dir, "silver")
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        chunk = deliveries
        if lo is not None:
            chunk = chunk.where(F.col("modified_at") >= F.lit(lo))
        if hi is not None:
            chunk = chunk.where(F.col("modified_at") < F.lit(hi))
        jobs.load_deliveries(spark, path, rows_of(quotes, chunk), deliveries)
    chunked = store.read_silver(spark, path).select(*SILVER_COLUMNS)
    batch = versioning.silver_history(quotes, deliveries)
    assert chunked.exceptAll(batch).count() == 0 and batch.exceptAll(chunked).count() == 0


def test_gold_one_row_per_key(spark, odd_dir):
    gold = latest.latest_quotes(tables.quotes(spark, odd_dir), tables.deliveries(spark, odd_dir))
    assert gold.count() == gold.select("symbol", "trade_date").distinct().count()


def test_hot_key_spread_over_deliveries(spark):
    """A made-up key holding most rows, copied across three deliveries, with differing values."""
    from pricevault.schema import QUOTE_SCHEMA

    base = dt.datetime(2024, 7, 2, 2, 0, 0)
    deliveries = spark.createDataFrame(
        [(fid, f"s3a://stock/bronze/stock_price_data/2024/2024_07/2024_07_02_{fid}.csv", base + dt.timedelta(hours=fid), 1, None) for fid in (1, 2, 3)],
        "file_id long, path string, modified_at timestamp, size_bytes long, request_id long",
    )
    hot = spark.range(30000).select(
        (F.col("id") % 3 + 1).alias("file_id"),
        F.lit("HOT").alias("symbol"),
        F.lit(JUL2).alias("trade_date"),
        (F.col("id") % 1000 + 5).alias("close_price"),
    )
    cold = spark.createDataFrame([(1, "COLD", JUL2, 7), (3, "COLD", JUL1, 8)], "file_id long, symbol string, trade_date date, close_price long")
    columns = [F.col(c) if c in ("symbol", "trade_date", "close_price") else F.lit(None).cast(QUOTE_SCHEMA[c].dataType).alias(c) for c in QUOTE_SCHEMA.names]
    quotes = hot.unionByName(cold).select("file_id", *columns).repartition(8)
    gold = {(r["symbol"], r["trade_date"]): (r["version"], r["close_price"]) for r in latest.latest_quotes(quotes, deliveries).collect()}
    assert gold == {("HOT", JUL2): (3, 5), ("COLD", JUL2): (1, 7), ("COLD", JUL1): (1, 8)}
    silver = versioning.silver_history(quotes, deliveries)
    counts = {(r["file_id"], r["version"]): r["count"] for r in silver.where(F.col("symbol") == "HOT").groupBy("file_id", "version").count().collect()}
    assert counts == {(1, 1): 10000, (2, 2): 10000, (3, 3): 10000}


def test_key_parts():
    assert versioning.key_parts(" fpt@2024-07-01") == (" fpt", JUL1)
    assert versioning.key_parts("A@B@2024-07-02") == ("A@B", JUL2)
    assert versioning.key_parts("no-key") is None
    assert versioning.key_parts("AAA@2024-02-30") is None
