"""Periods, intraday moves and adjusted closes on small quotes with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from pricevault.operators import latest, timeline
from pricevault.plans import timeline as plans
from pricevault.schema import MEASURES, TABLE_SCHEMAS
from tests.compare import assert_same_rows

DAY = dt.date(2024, 3, 4)


def delivered(spark, *rows):
    """Quotes of AAA on one day, made up for the tests, from (file_id, hour UTC, close, volume)."""
    names = TABLE_SCHEMAS["bronze_quotes"].names
    quotes = [tuple({"file_id": i, "symbol": "AAA", "trade_date": DAY, "close_price": close, "matched_volume": volume}.get(n) for n in names) for i, _, close, volume in rows]
    log = {(i, f"{i}.csv", dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour), 1, None) for i, hour, _, _ in rows}
    return spark.createDataFrame(quotes, TABLE_SCHEMAS["bronze_quotes"]), spark.createDataFrame(sorted(log), TABLE_SCHEMAS["bronze_files"])


def test_equal_values_form_one_period(spark):
    rows = timeline.validity_periods(*delivered(spark, (1, 2, 100, None), (2, 3, 100, None), (3, 4, 110, 5), (3, 4, 120, 5), (4, 5, 100, None))).orderBy("version").collect()
    assert [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.close_price) for r in rows] == [(1, 2, 4, 100), (3, 4, 5, 110), (4, 5, None, 100)]
    assert rows[0].asDict().keys() == {"symbol", "trade_date", "version", "valid_from", "valid_to", *MEASURES}


def test_moves_between_deliveries_of_the_day(spark):
    # 17:00 UTC is midnight of the next market day.
    rows = timeline.intraday_moves(*delivered(spark, (1, 2, 100, 50), (2, 4, 90, None), (3, 6, 95, 80), (4, 17, 99, 90))).orderBy("file_id").collect()
    assert [(r.file_id, r.close_price, r.price_move, r.volume_since) for r in rows] == [(1, 100, None, 50), (2, 90, -10, None), (3, 95, 5, None)]


def test_closes_are_adjusted_backwards(spark):
    days = [(100, 0.5), (60, 0.25), (0, 9.0), (30, None), (33, float("nan")), (66, 1.0)]
    gold = spark.createDataFrame([("AAA", DAY + dt.timedelta(days=i), c, r) for i, (c, r) in enumerate(days)], "symbol string, trade_date date, close_price bigint, change_ratio double")
    rows = timeline.adjusted_closes(gold).orderBy("trade_date").collect()
    assert [r.adjusted_close for r in rows] == pytest.approx([66 / 2 / 1.1 / 0.5 / 1.25, 66 / 2 / 1.1 / 0.5, 66 / 2 / 1.1, 66 / 2, 66])


def test_last_day_of_a_symbol(spark, small_dir):
    """A later day that only an unlogged delivery has doesn't count."""
    quotes, log = delivered(spark, (1, 2, 100, 1), (2, 3, 110, 2))
    other = quotes.replace({"AAA": "BBB"}, subset=["symbol"])
    later = quotes.limit(1).selectExpr("99L as file_id", "symbol", "date_add(trade_date, 1) as trade_date", *MEASURES)
    kept = latest.on_last_day(quotes.unionByName(other).unionByName(later), log)
    assert sorted((r.symbol, r.file_id) for r in kept.collect()) == [("AAA", 1), ("AAA", 2), ("BBB", 1), ("BBB", 2)]


def test_only_rows_of_the_latest_delivery_stay(spark):
    quotes, log = delivered(spark, (1, 5, 100, 1), (2, 3, 110, 2), (1, 5, 100, 1), (3, 4, 7, 7))
    rows = latest.last_delivery_rows(quotes, log).collect()
    assert [(r.file_id, r.version, r.close_price, r.key) for r in rows] == [(1, 3, 100, "AAA@2024-03-04")] * 2


@pytest.mark.parametrize("name", ["quote_timeline", "intraday_moves"])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_plans_match_their_sql(spark, name, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same_rows(getattr(plans, name)(spark, folder), getattr(plans, f"{name.upper()}_SQL"), folder)
