"""Jobs on stored silver and gold: each does its work once, also when it runs again.

All quotes, deliveries and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pricevault.plans import jobs
from pricevault.schema import BRONZE_COLUMNS, QUOTE_TYPES, TABLE_SCHEMAS
from pricevault.sources import store, tables

UTC = dt.timezone.utc
DAYS = [dt.date(2024, 5, 30), dt.date(2024, 5, 31), dt.date(2024, 6, 3), dt.date(2024, 6, 4)]


def quotes(spark, rows):
    """(file_id, symbol, trade_date, close_price, change_value, change_ratio)"""
    schema = "file_id bigint, symbol string, trade_date date, close_price bigint, change_value bigint, change_ratio double"
    made = spark.createDataFrame(rows, schema)
    return made.select(*[F.col(c) if c in made.columns else F.lit(None).cast(QUOTE_TYPES[c]).alias(c) for c in BRONZE_COLUMNS])


def log(spark, *times):
    """Deliveries 1, 2, ... at these times."""
    rows = [(i + 1, f"x/{i}.csv", at, 1, None) for i, at in enumerate(times)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["bronze_files"])


def at(day, hour=0):
    return dt.datetime(2024, 6, day, hour, tzinfo=UTC)


def versions(spark, silver):
    return sorted((r.key, r.version, r.close_price) for r in store.read_silver(spark, silver).collect())


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names}


@pytest.fixture()
def places(scratch_dir):
    return tuple(os.path.join(scratch_dir, name) for name in ("silver", "gold", "store"))


def test_a_load_that_stopped_half_way_is_completed(spark, places):
    silver, _, _ = places
    rows = quotes(spark, [(1, "AAA", DAYS[0], 1, None, None), (1, "AAA", DAYS[0], 1, None, None), (1, "BBB", DAYS[2], 2, None, None), (2, "AAA", DAYS[0], 3, None, None)])
    deliveries = log(spark, at(1), at(2))
    jobs.load_deliveries(spark, silver, rows.where("file_id = 1").limit(1), deliveries)
    assert jobs.load_deliveries(spark, silver, rows, deliveries).count() == 3
    assert jobs.load_deliveries(spark, silver, rows, deliveries).count() == 0
    assert versions(spark, silver) == [("AAA@2024-05-30", 1, 1), ("AAA@2024-05-30", 1, 1), ("AAA@2024-05-30", 2, 3), ("BBB@2024-06-03", 1, 2)]


def test_all_requests_together_equal_one_by_one(spark, small_dir, scratch_dir):
    pages, watchlist, requests = tables.price_pages(spark, small_dir), tables.watchlist(spark, small_dir), tables.extract_requests(spark, small_dir)
    some = requests.join(pages.where("request_id is not null").select("request_id").distinct(), "request_id", "left_semi").orderBy("requested_at", "request_id").limit(4).select(*requests.columns).cache()
    together, apart = ([os.path.join(scratch_dir, kind, name) for name in ("store", "silver", "gold")] for kind in ("a", "b"))
    first = sorted(map(tuple, jobs.requests_to_gold(spark, pages, watchlist, some, *together).collect()))
    before = files(os.path.dirname(together[0]))
    assert first and sorted(map(tuple, jobs.requests_to_gold(spark, pages, watchlist, some, *together).collect())) == first
    assert files(os.path.dirname(together[0])) == before
    for row in some.collect():
        one = jobs.requests_to_gold(spark, pages, watchlist, some.where(F.col("request_id") == row.request_id), *apart)
    assert sorted(map(tuple, one.collect())) == first


def test_first_rows_set_aside_are_not_compared(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "silver")
    there = store.read_silver(spark, path)
    values = {"file_id": 1, "symbol": "AAA", "trade_date": dt.date(2024, 3, 4), "key": "AAA@2024-03-04", "version": 1, store.PARTITION: "2024-03"}
    rows = spark.createDataFrame([tuple(values.get(c) for c in there.columns)] * 2, ", ".join(f"{c} {kind}" for c, kind in there.dtypes))
    with monkeypatch.context() as patched:
        patched.setattr(type(rows), "exceptAll", lambda *_: pytest.fail("nothing is there to compare with"))
        store.set_aside(rows, path, ["2024-03"], "archived")
    assert store.read_aside(spark, path).count() == 2
    store.set_aside(rows.union(rows.limit(1)), path, ["2024-03"], "archived")
    assert store.read_aside(spark, path).count() == 3
