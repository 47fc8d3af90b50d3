"""Near-duplicate embeddings by int8 products with error bounds.

Vectors of one label and length are compared in tiles.  A tile multiplies
int8 copies of its vectors; each copy's rounding error is known exactly, so
the product comes with a bound on its distance from the true cosine.  Pairs
that the bound puts above or below the threshold are settled; only the others
are recomputed in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.components import connected, merge_labels
from pricevault.llm.tables import settled

#: Vectors on each side of a tile, and rows of it multiplied at once.
TILE = 1 << 13
ROWS_AT_ONCE = 512
#: Longest stretch of int8 products that float32 adds up without rounding.
EXACT = (1 << 24) // 127**2

TILE_RESULT = "rep_id bigint, print bigint, links bigint, joined_to bigint"


def group_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of vectors(vec_id, embedding, label).

    Rows link when their labels and lengths are equal and their cosine is at
    least the threshold.  Null labels, and vectors that are null, zero or hold
    null or non-finite components, link with nothing.  n_links counts other
    rows, equal vectors included.  Rows of one vec_id are one node of a component, and rows
    without vec_id have links but no component.
    """
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = settled(rows.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("rep_id"), F.count("*").alias("copies")).withColumn("print", F.xxhash64("label", "embedding")))
    found = settled(_tiles(distinct).groupBy("label", "length", "low", "high").applyInPandas(lambda tile: _compare(tile, threshold), TILE_RESULT))
    roots = connected(found.select("rep_id", "joined_to"))
    links = found.groupBy("print", F.col("rep_id").alias("of")).agg(F.sum("links").alias("links"))
    known = distinct.join(links, (distinct["print"] == links["print"]) & F.col("rep_id").eqNullSafe(F.col("of"))).join(roots.withColumnRenamed("node", "rep_id"), "rep_id", "left")
    known = known.select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "rep_id").alias("component_id"))
    out = rows.join(known, ["label", "embedding"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _tiles(distinct: DataFrame) -> DataFrame:
    """Every vector once for each tile that it takes part in.  A label's vectors
    are dealt into parts of a bounded size, and each two parts form a tile."""
    sized = distinct.withColumn("length", F.size("embedding"))
    parts = sized.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE).cast("bigint").alias("parts"))
    return (
        sized.join(parts, ["label", "length"])
        .withColumn("part", F.pmod("print", "parts"))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select("label", "length", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "rep_id", "print", "copies", "embedding")
    )


def _compare(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of a tile's rows: across its two parts, or within its only one."""
    tile = tile.sort_values("part", kind="stable")
    unit = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps squares of tiny and huge components finite
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    n, copies = len(unit), tile["copies"].to_numpy()
    split = int(np.searchsorted(tile["part"].to_numpy(), tile["high"].iloc[0])) if tile["low"].iloc[0] != tile["high"].iloc[0] else 0
    links, labels = np.zeros(n, np.int64), np.arange(n)
    quantised = quantise(unit)
    for at in range(0, split or n, ROWS_AT_ONCE):
        rows, others = slice(at, min(at + ROWS_AT_ONCE, split or n)), slice(split, n)
        near = linked(unit, quantised, rows, others, threshold)
        if not split:
            near[np.arange(near.shape[0]), np.arange(rows.start, rows.stop)] = False
        links[rows] += near @ copies[others]
        if split:
            links[others] += copies[rows] @ near
        a, b = np.nonzero(near & (labels[rows, None] != labels[None, others]))
        labels = merge_labels(labels, a + rows.start, b + others.start)
    ids = tile["rep_id"].astype("Int64")
    return pd.DataFrame({"rep_id": ids, "print": tile["print"], "links": links, "joined_to": ids.array[labels]})


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 copies of unit vectors, their scales, the copies' norms, and the norms of their errors."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    copy = codes * scale[:, None]
    return codes, scale, np.linalg.norm(copy, axis=1), np.linalg.norm(unit - copy, axis=1)


def linked(unit: np.ndarray, quantised: tuple, rows: slice, others: slice, threshold: float) -> np.ndarray:
    """Which pairs of rows and others have a cosine of at least the threshold.

    With x = x' + e and y = y' + f the product xy differs from x'y' by ey' + xf,
    at most |e||y'| + |f| for unit vectors.
    """
    codes, scale, norm, error = quantised
    product = np.zeros((rows.stop - rows.start, others.stop - others.start))
    for k in range(0, codes.shape[1], EXACT):
        product += codes[rows, k : k + EXACT].astype(np.float32) @ codes[others, k : k + EXACT].astype(np.float32).T
    product *= scale[rows, None] * scale[None, others]
    bound = error[rows, None] * norm[None, others] + error[None, others] + 1e-12
    near = product - bound >= threshold
    unsure = (product + bound >= threshold) & ~near
    if unsure.any():
        some, with_these = np.flatnonzero(unsure.any(axis=1)), np.flatnonzero(unsure.any(axis=0))
        exact = unit[rows][some] @ unit[others][with_these].T >= threshold
        near[np.ix_(some, with_these)] |= exact & unsure[np.ix_(some, with_these)]
    return near
