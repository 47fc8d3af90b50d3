"""Periods, market days, epoch seconds and bronze path labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricevault.functions import calendar
from pricevault.operators import requests as req


@pytest.mark.parametrize(
    "period, anchor, first, last",
    [
        ("TODAY", dt.date(2024, 7, 2), dt.date(2024, 7, 2), dt.date(2024, 7, 2)),
        ("YESTERDAY", dt.date(2024, 3, 1), dt.date(2024, 2, 29), dt.date(2024, 2, 29)),
        ("MTD", dt.date(2024, 2, 29), dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        ("QTD", dt.date(2024, 8, 15), dt.date(2024, 7, 1), dt.date(2024, 8, 15)),
        ("QTD", dt.date(2024, 6, 30), dt.date(2024, 4, 1), dt.date(2024, 6, 30)),
        ("QTD", dt.date(2024, 12, 31), dt.date(2024, 10, 1), dt.date(2024, 12, 31)),
        ("QTD", dt.date(2024, 3, 31), dt.date(2024, 1, 1), dt.date(2024, 3, 31)),
        ("YTD", dt.date(2024, 8, 15), dt.date(2024, 1, 1), dt.date(2024, 8, 15)),
        (" ytd ", dt.date(2024, 8, 15), dt.date(2024, 1, 1), dt.date(2024, 8, 15)),
        ("WTD", dt.date(2024, 8, 15), None, None),
        ("TODAY", None, None, None),
    ],
)
def test_resolve_periods(spark, period, anchor, first, last):
    requests = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), period, anchor, None, None)],
        "request_id long, requested_at timestamp, period_type string, anchor date, from_date date, to_date date",
    )
    row = req.resolve_periods(requests).first()
    assert (row["from_date"], row["to_date"]) == (first, last)


def test_every_month_quarter_start(spark):
    anchors = [dt.date(2024, m, d) for m in range(1, 13) for d in (1, 15, 28)]
    requests = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), "QTD", a, None, None) for i, a in enumerate(anchors)],
        "request_id long, requested_at timestamp, period_type string, anchor date, from_date date, to_date date",
    )
    got = {r["request_id"]: r["from_date"] for r in req.resolve_periods(requests).collect()}
    for i, a in enumerate(anchors):
        assert got[i] == dt.date(a.year, 3 * ((a.month - 1) // 3) + 1, 1)


def test_request_rejects_reasons(spark):
    rows = [
        (1, "WTD", dt.date(2024, 1, 2), None, None),
        (2, "period", None, None, dt.date(2024, 1, 2)),
        (3, "PERIOD", None, dt.date(2024, 2, 2), dt.date(2024, 1, 2)),
        (4, "MTD", None, None, None),
        (5, "PERIOD", None, dt.date(2024, 1, 2), dt.date(2024, 1, 2)),
        (6, " today", dt.date(2024, 1, 2), None, None),
    ]
    requests = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), p, a, f, t) for i, p, a, f, t in rows],
        "request_id long, requested_at timestamp, period_type string, anchor date, from_date date, to_date date",
    )
    got = {r["request_id"]: r["reason"] for r in req.request_rejects(requests).collect()}
    assert got == {1: "unknown_type", 2: "missing_bound", 3: "reversed_bounds", 4: "missing_anchor"}


def test_epoch_seconds_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame([(dt.datetime(2024, 7, 2, 9, 0, 0, 500000),)], "t timestamp")
        df = df.select(F.col("t").alias("t")).cache()
        values = []
        for zone in ("UTC", "Asia/Ho_Chi_Minh", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(calendar.epoch_seconds(F.col("t")).alias("e"), calendar.market_date(F.col("t")).alias("d")).first()
            values.append((row["e"], row["d"]))
        assert values == [(1719910800.5, dt.date(2024, 7, 2))] * 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_market_date_rolls_at_local_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 7, 1, 16, 59, 59),), (dt.datetime(2024, 7, 1, 17, 0, 0),)], "t timestamp"
    )
    days = [r["d"] for r in df.select(calendar.market_date(F.col("t")).alias("d")).collect()]
    assert days == [dt.date(2024, 7, 1), dt.date(2024, 7, 2)]


@pytest.mark.parametrize(
    "path, day",
    [
        ("s3a://stock/bronze/stock_price_data/2024/2024_07/2024_07_02.csv", dt.date(2024, 7, 2)),
        ("s3a://stock/bronze/stock_price_data/2024/2024_07/2024_07_02_1092_00.csv", dt.date(2024, 7, 2)),
        ("s3a://stock/bronze/stock_price_data/year=2024/month=07/day=02/part-00000-x.csv", dt.date(2024, 7, 2)),
        ("s3a://stock/bronze/stock_price_data/year=2024/month=7/day=2/part-00000-x.csv", dt.date(2024, 7, 2)),
        ("s3a://stock/bronze/stock_price_data/2024/2024_02/2024_02_30.csv", None),
        ("s3a://stock/other/file.csv", None),
    ],
)
def test_path_day(spark, path, day):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(calendar.path_day(F.col("p")).alias("d")).first()["d"] == day


def test_partition_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 2),)], "d date")
    row = df.select(
        calendar.year_label(F.col("d")).alias("y"),
        calendar.month_label(F.col("d")).alias("m"),
        calendar.day_label(F.col("d")).alias("dd"),
        calendar.flat_bronze_path(F.col("d")).alias("p"),
    ).first()
    assert tuple(row) == ("2024", "2024_07", "2024_07_02", "bronze/stock_price_data/2024/2024_07/2024_07_02.csv")


def test_path_day_of_relative_paths(spark):
    df = spark.createDataFrame([("year=2024/month=07/day=02/part-0.csv",), ("2024/2024_07/2024_07_02.csv",)], "p string")
    assert [r["d"] for r in df.select(calendar.path_day(F.col("p")).alias("d")).collect()] == [dt.date(2024, 7, 2)] * 2
