"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal: every weight has a learning rate of
its own, which falls as its feature is seen, and an L1 penalty leaves weights of
exactly zero on features that don't matter.  The few others go to all tasks.

Learning takes a few passes over a sample of labelled documents of a bounded
size.  The sample may be dealt into shards, whose weights are averaged; one
shard learns best.  Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII letters in lower case, other ASCII but digits as spaces, all else as it is.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
BITS = 24
BIAS = 0
WEIGHTS = "feature bigint, weight double"


@dataclass(frozen=True)
class Rates:
    """FTRL-proximal settings: learning rate alpha / (beta + root of summed squares), penalties l1 and l2."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1


def features(text: str | None) -> np.ndarray:
    """Numbers of the distinct words, neighbouring pairs, and pairs with one word
    between them, below 2**BITS; a constant feature comes first."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
    ids = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = [ids * np.uint64(0x9E3779B97F4A7C15)]
    pairs += [(ids[:-gap] * np.uint64(factor)) ^ (ids[gap:] * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(factor | 1) for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F))]
    found = np.unique(np.concatenate(pairs) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.r_[BIAS, found[found != BIAS]]


def train(texts: Iterator[tuple[str | None, int]], rates: Rates) -> tuple[np.ndarray, np.ndarray]:
    """(features, weights) that are not zero after (text, label) examples in turn."""
    z, n = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        l1 = np.full(z[at].shape, rates.l1, np.float32)
        l1[:1] = 0  # the constant comes first
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((rates.beta + np.sqrt(n[at])) / rates.alpha + rates.l2)

    for text, label in texts:
        at = features(text)
        w = weights(at)
        slope = np.float32(1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label)
        z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rates.alpha * w
        n[at] += slope**2
    seen = np.flatnonzero(n)
    w = weights(seen)
    return seen[w != 0], w[w != 0].astype(np.float64)


def learn(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, shards: int = 1, passes: int = 2, rates: Rates = Rates()) -> tuple[np.ndarray, np.ndarray]:
    """Weights from labels(doc_id, toxic), of which at most most_examples, chosen
    by a hash of doc_id, are used.  Labels without doc_id or value, or whose
    document is missing, teach nothing."""
    chosen = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("label")).orderBy(F.xxhash64(F.lit(3), "labelled"), "label").limit(most_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(passes))))

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, weights = train(((t, y) for b in batches for t, y in zip(b["text"], b["label"])), rates)
        yield pd.DataFrame({"feature": found, "weight": weights})

    dealt = examples.repartition(shards, F.pmod(F.xxhash64("doc_id"), F.lit(shards))).sortWithinPartitions("turn", F.xxhash64("turn", "doc_id"), "label", "text")
    mean = dealt.select("text", "label").mapInPandas(shard, WEIGHTS).groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).orderBy("feature").toArrow()
    return mean["feature"].to_numpy(), mean["weight"].to_numpy()


def score(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Probability that a text is toxic; null and empty texts have that of the constant alone."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        weights = np.zeros(1 << BITS, np.float32)
        weights[model[0]] = model[1]
        return pd.Series([1 / (1 + np.exp(-np.clip(weights[features(t)].sum(dtype=np.float64), -35, 35))) for t in texts], dtype="float64")

    return of(text)


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is in the part that models don't learn from; a missing doc_id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part
