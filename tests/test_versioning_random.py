"""Random delivery histories: loading in any chunks equals one run, and gold agrees.

The deliveries are made up for the test: a few symbols and days, repeated
rows inside a delivery, equal modification times, and late corrections.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from pricevault.operators import latest, versioning
from pricevault.operators.deliveries import rows_of
from pricevault.plans import jobs
from pricevault.schema import MEASURES, QUOTE_SCHEMA, SILVER_COLUMNS
from pricevault.sources import store

QUOTE_DDL = "file_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in QUOTE_SCHEMA.fields)
LOG_DDL = "file_id long, path string, modified_at timestamp, size_bytes long, request_id long"


def _history(spark, seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2024, 7, 1, 2, 0, tzinfo=dt.timezone.utc)
    log, rows = [], []
    for fid in range(1, rng.randint(6, 12)):
        when = base + dt.timedelta(hours=rng.choice([0, 1, 1, 2, 3, 5, 8]))
        day = dt.date(2024, 7, rng.randint(1, 3))
        log.append((fid * 7919, f"s3a://stock/bronze/stock_price_data/2024/2024_07/{day:%Y_%m_%d}.csv", when, 1, None))
        for _ in range(rng.randint(0, 5)):
            symbol = rng.choice(["AAA", "BBB", " bbb", "CCC"])
            trade_date = dt.date(2024, 7, rng.randint(1, 3))
            close = rng.choice([None, 100, 101, 102])
            row = (fid * 7919, symbol, trade_date, close) + tuple(rng.choice([None, 1, 2]) if m.endswith("price") else None for m in MEASURES[1:])
            rows.extend([row] * rng.choice([1, 1, 2]))
    return spark.createDataFrame(rows, QUOTE_DDL), spark.createDataFrame(log, LOG_DDL)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunked_loads_equal_one_run(spark, scratch_dir, seed):
    quotes, deliveries = _history(spark, seed)
    batch = versioning.silver_history(quotes, deliveries)
    ordered = [r["file_id"] for r in deliveries.orderBy("modified_at", "file_id").collect()]
    rng = random.Random(seed * 31)
    cuts = sorted(rng.sample(range(1, len(ordered)), k=min(3, len(ordered) - 1)))
    path = os.path.join(scratch_dir, f"silver-{seed}")
    for lo, hi in zip([0, *cuts], [*cuts, len(ordered)]):
        chunk = deliveries.where(F.col("file_id").isin(ordered[lo:hi]))
        jobs.load_deliveries(spark, path, rows_of(quotes, chunk), deliveries)
    again = deliveries.where(F.col("file_id").isin(ordered[: cuts[0]]))
    assert jobs.load_deliveries(spark, path, rows_of(quotes, again), deliveries).count() == 0
    loaded = store.read_silver(spark, path).select(*SILVER_COLUMNS)
    assert loaded.exceptAll(batch).count() == 0 and batch.exceptAll(loaded).count() == 0
    from_silver = latest.latest_from_silver(loaded)
    direct = latest.latest_quotes(quotes, deliveries)
    assert from_silver.exceptAll(direct).count() == 0 and direct.exceptAll(from_silver).count() == 0
