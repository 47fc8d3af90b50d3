"""The mix's targets against resharing by hand, and the words taken against its promises."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pricevault.llm import mixing
from pricevault.llm.queries import source_mix


def shared_by_hand(sizes, weights, share, most):
    """Give out what is left by weight, hold back what exceeds a limit, and repeat."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(full.values())
        got = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if got[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return full | got
        full |= over


def documents(spark):
    sizes = {"a": [5] * 40, "b": [1, 2, 3] * 30, "Z": [100], "é": [7] * 9, None: [4] * 20, "c": [0, 0]}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    rows += [(3, "w w w w w", "a"), (None, None, "a")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string"), rows


def test_targets_and_taken(spark):
    docs, rows = documents(spark)
    out = mixing.mix(mixing.measure(docs)).collect()
    assert len(out) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = shared_by_hand(sizes, (5, 2, 1), 1.5, 2)
    taken = {}
    for r in out:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 2 * r.size
        if r.target >= r.source_size:
            assert r.taken >= r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 0.5
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(mixing.measure(docs.repartition(7))).collect()))


def test_better_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"), (F.col("id") % 2 * 3 + 1).alias("good"))
    out = mixing.mix(mixing.measure(docs), share=0.3, quality=F.col("good")).groupBy("good").agg(F.sum("taken").alias("t")).collect()
    share = {r.good: r.t for r in out}
    assert share[4] > 2.5 * share[1]


def test_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string, target_ int")
    assert mixing.mix(mixing.measure(docs)).columns == [*docs.columns, "size", "chance", "source_size", "target", "taken"]
    assert mixing.mix(mixing.measure(docs)).count() == 0


def test_the_sample_goes_in_order_of_weighted_keys(spark):
    """Documents taken against a walk through all of them, most likely first."""
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "ab"[i % 3 == 0], 1.0 + i % 4) for i in range(600)]
    docs = mixing.measure(spark.createDataFrame(rows, "doc_id bigint, text string, source string, good double"))
    out = mixing.mix(docs, quality=F.col("good")).collect()
    for source in "ab":
        own = sorted((r for r in out if r.source == source), key=lambda r: -math.log(r.chance) / r.good)
        epochs, left = divmod(round(own[0].target), own[0].source_size)
        for r in own:
            assert r.taken == epochs * r.size + min(r.size, left)
            left -= min(r.size, left)


def test_query_keeps_its_promises(spark, small_dir):
    out = source_mix(spark, small_dir)
    by_source = out.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert out.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count() and out.where("taken > 2 * size").count() == 0
    assert all(abs(r.taken - r.target) <= 1 for r in by_source)
