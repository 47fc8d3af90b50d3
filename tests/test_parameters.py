"""Plans with explicit parameters: bounds, keys, requests and cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pricevault.plans import  silver
from pricevault.sources import tables


def test_key_lookups(spark, small_dir):
    key = silver.silver_history(spark, small_dir).select("key").first()["key"]
    rows = silver.filter_key_equals(spark, small_dir, key)
    assert rows.count() > 0 and rows.where(F.col("key") != key).count() == 0
    top = silver.top_version_for_key(spark, small_dir, key).collect()
    assert len(top) == 1 and top[0]["version"] == rows.agg(F.max("version")).first()[0]
    assert silver.top_version_for_key(spark, small_dir, "NOPE@2024-07-02").count() == 0
    assert silver.filter_key_contains(spark, small_dir, "").count() == silver.silver_history(spark, small_dir).count()


def test_cutoff_after_everything_is_empty(spark, small_dir):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert silver.distinct_keys(spark, small_dir, late).count() == 0
    assert silver.daily_batches(spark, small_dir, late).count() == 0
    assert silver.next_version(spark, small_dir, late).count() == 0
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    nxt = silver.next_version(spark, small_dir, early)
    assert nxt.where(F.col("stored_max") != 0).count() == 0
