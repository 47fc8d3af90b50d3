"""Toxicity scores on made-up documents, with accuracy on those held out."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pricevault.llm import toxicity

# Invented words; the marked ones stand for abuse.
MARKED = ["zorgle", "blatch"]


def documents(spark, n=900):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(3, 60)), i % 5 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(MARKED).title() + "!")
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_accuracy(spark):
    docs = documents(spark)
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.learn(docs, docs.select("doc_id", "toxic").where(~held), rates=toxicity.Rates(l1=1.0))
    rows = docs.where(held).select("toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert len(rows) > 100 and np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.97
    assert len(model[0]) < 3000


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "zorgle"), (4, "a"), (5, "x y " * 50_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (99, 1)], "doc_id bigint, toxic int")
    scores = [r.s for r in docs.select(toxicity.score(F.col("text"), toxicity.learn(docs, labels)).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    model = toxicity.learn(docs, labels.limit(0))
    assert {r.s for r in docs.select(toxicity.score(F.col("text"), model).alias("s")).collect()} == {0.5}


def test_features():
    assert toxicity.features(None).tolist() == [toxicity.BIAS]
    assert len(toxicity.features("a B, c")) == 1 + 3 + 2 + 1
    assert set(toxicity.features("A b")) == set(toxicity.features("a  B!"))


def test_updates_follow_the_published_rule():
    """FTRL-proximal as McMahan et al. (2013) state it, one weight at a time."""
    rates = toxicity.Rates(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    rng = random.Random(1)
    examples = [(" ".join(rng.choices(["zorgle", "a", "b", "c d", "e"], k=4)), i % 2) for i in range(40)]
    z, n = {}, {}

    def weight(i: int) -> float:
        l1 = 0 if i == toxicity.BIAS else rates.l1
        if abs(z.get(i, 0)) <= l1:
            return 0.0
        return -(z[i] - np.sign(z[i]) * l1) / ((rates.beta + n[i] ** 0.5) / rates.alpha + rates.l2)

    for text, label in examples:
        w = {int(i): weight(int(i)) for i in toxicity.features(text)}
        slope = 1 / (1 + np.exp(-sum(w.values()))) - label
        for i, old in w.items():
            sigma = ((n.get(i, 0) + slope**2) ** 0.5 - n.get(i, 0) ** 0.5) / rates.alpha
            z[i] = z.get(i, 0) + slope - sigma * old
            n[i] = n.get(i, 0) + slope**2
    expected = {i: w for i in z if (w := weight(i))}
    found = dict(zip(*(x.tolist() for x in toxicity.train(iter(examples), rates))))
    assert found.keys() == expected.keys() and all(abs(found[i] - expected[i]) < 1e-4 for i in expected)
