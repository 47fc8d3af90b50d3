"""Connected components of a distributed graph by alternating star contractions.

Every round replaces edges so that nodes point at the smallest node they know.
Rounds grow with the logarithm of the longest chain, and only edges that
differ move on.  Degrees are reduced by partial aggregates before a shuffle,
and joins on a hot centre are split by adaptive execution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.tables import settled


def connected(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node on an edge; root is the smallest node reachable.

    edges: two columns of one orderable type, in any direction; repeats and
    loops are harmless, edges with a null end are ignored.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    links, before = settled(links), None
    while (state := _state(links)) != before:
        before = state
        links = settled(_towards_smaller(_towards_smallest(links)))
    tops = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(tops)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest node next to it."""
    ends = links.select(F.col("high").alias("at"), F.col("low").alias("near")).unionByName(links.select(F.col("low").alias("at"), F.col("high").alias("near")))
    least = ends.groupBy("at").agg(F.min("near").alias("least")).select("at", F.least("at", "least").alias("least"))
    moved = ends.where("near > at").join(least, "at")
    return moved.select(F.col("near").alias("high"), F.col("least").alias("low")).where("high != low").distinct()


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Local counterpart for one task's rows: labels after joining rows a[i] and b[i].

    labels[i] is the smallest row of i's group so far, an index into labels.
    """
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            break
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(labels, high, low)
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped
    return labels
