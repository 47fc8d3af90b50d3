"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

The mix's size is shared among the sources by weight, and no source is taken
more than `most_epochs` times.  A source first gives all its documents as often
as its target allows in whole, then a sample for the rest: every document has an
exponential key, scaled by its quality weight, and documents are taken in order
of key until their words reach the budget.

Everything is built from DataFrame expressions.  The running sum of words is
taken in two steps, over ranges of keys and then within a range, so a source
that holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of keys that a source's documents are dealt into.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: int) -> DataFrame:
    """Words to take from each source of sizes(source, source_size).

    Sources in code point order, null last, have the weights in turn.  The mix
    has `share` times the words of all sources.  A target stops at most_epochs
    times its source's size and the excess is shared again by weight: so the
    target is level * weight up to that limit, and the level is the highest
    that any prefix of sources, in order of limit per weight, leaves over.
    The windows hold one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"))
    whole = Window.partitionBy()
    shared = (
        sizes.withColumn("source_weight", turn)
        .withColumn("limit", F.lit(float(most_epochs)) * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("source_weight"))
        .withColumn("limits_before", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights_left", F.sum("source_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("mix_size", F.lit(float(share)) * F.sum("source_size").over(whole))
        .withColumn("level", F.max((F.col("mix_size") - F.col("limits_before")) / F.col("weights_left")).over(whole))
    )
    return shared.select("source", "source_size", F.least("limit", F.col("level") * F.col("source_weight")).alias("target"))


def measure(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The documents with columns size, in words, and chance, a random number between
    0 and 1 made from doc_id and text.  mix() needs no text besides, so select what
    else is needed before joining weights."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.withColumn("size", word_count(F.col("text"))).withColumn("chance", chance)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2, quality: Column | None = None) -> DataFrame:
    """The measured documents with columns source_size, target and taken.

    taken is how many of the document's words the mix takes, repeats counted:
    whole multiples of size, but for the one document per source at which the
    budget ends, of which the first words are taken.  quality is a positive
    weight per document (null: 1); twice the weight makes a document twice as
    likely to come early in the sample.  Reruns agree; rows that repeat both
    doc_id and text are interchangeable.  Null and empty
    texts have size 0 and nothing is taken of them.  docs must not have columns
    of the added names or ending in an underscore.
    """
    weight = F.greatest(F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(1.0)), F.lit(1e-9))
    keyed = docs.withColumn("key_", -F.log("chance") / weight)
    keyed = keyed.withColumn("range_", F.floor((1 - F.exp(-F.col("key_"))) * (RANGES - 1)).cast("int"))

    ranges = keyed.groupBy("source", "range_").agg(F.sum("size").alias("range_size"))
    plan = targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most_epochs)
    before = Window.partitionBy("source").orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumnRenamed("source", "source_")
    offsets = (
        ranges.withColumn("ahead_", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .withColumnRenamed("range_", "in_range_")
        .join(plan, F.col("source").eqNullSafe(F.col("source_")))
        .select("source_", "in_range_", "ahead_", "source_size", "target")
    )
    within = Window.partitionBy("source", "range_").orderBy("key_", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target") - epochs * F.col("source_size")).cast("bigint")
    sampled = F.greatest(F.lit(0), F.least("size", budget - F.col("ahead_") - F.coalesce(F.sum("size").over(within), F.lit(0))))
    placed = keyed.join(offsets, F.col("source").eqNullSafe(F.col("source_")) & (F.col("range_") == F.col("in_range_")))
    return placed.withColumn("taken", (epochs * F.col("size") + sampled).cast("bigint")).select(*docs.columns, "source_size", "target", "taken")


def quality_weights(labels: DataFrame) -> DataFrame:
    """(doc_id, quality_weight) from labels(doc_id, quality): 2 for good, 0.5 for
    poor documents.  The best label counts; documents without one are left out."""
    return labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.when(F.max("quality") > 0, 2.0).otherwise(0.5).alias("quality_weight"))
