"""Physical plans stay in the JVM and push work down to the scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from pricevault.plans import silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_incremental_publish_prunes_silver_months(spark, scratch_dir, small_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from pricevault.operators import latest
    from pricevault.plans import jobs
    from pricevault.sources import store, tables

    silver = os.path.join(scratch_dir, "silver")
    jobs.load_deliveries(spark, silver, tables.quotes(spark, small_dir), tables.deliveries(spark, small_dir))
    changed = store.read_silver(spark, silver).where(F.col("trade_date") >= dt.date(2024, 12, 1))
    touched = store.read_silver(spark, silver, months=store.months_of(changed))
    text = _plan(latest.latest_from_silver(touched.drop("month")))
    partitions = text[text.index("PartitionFilters"):].splitlines()[0]
    assert "month" in partitions and "2024-12" in partitions and "2024-11" not in partitions


def test_a_load_reads_its_rows_back_from_its_months(spark, scratch_dir, small_dir):
    from pyspark.sql import functions as F

    from pricevault.plans import jobs
    from pricevault.sources import tables

    rows = tables.quotes(spark, small_dir).where(F.month("trade_date") == 12)
    text = _plan(jobs.load_deliveries(spark, os.path.join(scratch_dir, "silver"), rows, tables.deliveries(spark, small_dir)))
    partitions = text[text.index("PartitionFilters"):].splitlines()[0]
    assert "2024-12" in partitions and "2024-11" not in partitions


def test_new_deliveries_are_not_joined_to_stored_ones(spark, small_dir):
    from pyspark.sql import functions as F

    from pricevault.operators import versioning
    from pricevault.session import checkpoint_root
    from pricevault.sources import tables

    checkpoint_root(spark)
    quotes, new = tables.quotes(spark, small_dir), F.col("file_id") % 2 == 0
    fresh, partly = versioning.fresh_rows(quotes.where(new), quotes.where(~new), ["file_id"])
    assert not partly and "Join" not in _plan(fresh)


def test_key_lookup_reaches_the_scan(spark, small_dir):
    text = _plan(silver.filter_key_equals(spark, small_dir, "ZVK@2024-07-02"))
    scan = text[text.index("bronze_quotes.parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "EqualTo(symbol,ZVK)" in pushed and "EqualTo(trade_date,2024-07-02)" in pushed


def test_preview_is_a_top_k(spark, small_dir):
    text = _plan(silver.preview_recent(spark, small_dir))
    assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text


def test_global_sort_has_tie_breakers(spark, small_dir):
    text = _plan(silver.sort_date_symbol(spark, small_dir))
    line = next(l for l in text.splitlines() if "rangepartitioning(" in l)
    assert "trade_date" in line and "symbol" in line and "file_id" in line and "version" in line


def test_broadcast_only_within_checked_size(spark):
    from pricevault.operators import requests as req

    small = spark.range(5).withColumnRenamed("id", "k")
    left = spark.range(100).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(left.join(req.broadcast_if_small(small, 10), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(left.join(req.broadcast_if_small(small, 3), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
