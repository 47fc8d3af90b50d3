"""The command line runs a report and a load end to end."""

from __future__ import annotations

import os

from pricevault.__main__ import main


def test_report_shows_rows(capsys, small_dir):
    assert main(["report", "watchlist_check", "--tables", small_dir, "--show", "3"]) == 0
    assert "symbol" in capsys.readouterr().out


def test_files_and_pending_publish(spark, scratch_dir, small_dir):
    root, silver, gold = (os.path.join(scratch_dir, name) for name in ("store", "silver", "gold"))
    where = ["--silver", silver, "--gold", gold]
    assert main(["requests", "--tables", small_dir, "--bronze", root, *where]) == 0
    rows = spark.read.parquet(silver).count()
    assert rows > 0 and spark.read.parquet(gold).count() > 0
    other = os.path.join(scratch_dir, "other")
    assert main(["load-files", "--bronze", root, "--silver", other, "--cutoff", "2000-01-01T00:00:00"]) == 0
    assert spark.read.parquet(other).count() == rows
    assert main(["publish", "--pending", "--silver", other, "--gold", os.path.join(scratch_dir, "pending")]) == 0
    assert main(["archive", "--silver", other, "--before", "2030-01-01"]) == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "pending")).count() == spark.read.parquet(other).dropDuplicates(["key"]).count()
