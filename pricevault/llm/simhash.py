"""Near-duplicate documents by SimHash fingerprints of word shingles.

A fingerprint has a bit for each bit position that more than half of the
document's shingle hashes set.  Documents whose fingerprints differ in at most
`radius` bits are linked, and linked documents form components.

Fingerprints within the radius agree on some of `blocks` bit blocks, so only
fingerprints that share such a key are compared; no link can be missed.  A
key's fingerprints are compared bit-sliced: a plane holds one bit of 64
fingerprints in one machine word, carry-save counters add up 64 distances at
once, and words whose 64 distances all exceed the radius are abandoned.  Keys
with many fingerprints are split into tiles that different tasks compare.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.components import connected, merge_labels
from pricevault.llm.tables import settled

LANES = 64
SEED = 42
#: Shingles whose bits are unpacked at once, and fingerprints compared at once.
HASHES_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1 << 14
#: Fingerprints of one key that meet in one task at most, per side of a tile.
TILE = 1 << 13


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The unsigned 64-bit fingerprint of one text.

    A-Z are lower-cased, words are runs of bytes other than ASCII white space.
    A text of fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts, stops = [0, *ends], ends[min(shingle, len(words)) - 1 :]
    counts, total = np.zeros(LANES, np.int64), len(stops)
    for at in range(0, total, HASHES_AT_ONCE):
        part = stops[at : at + HASHES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s : e - 1], SEED) for s, e in zip(starts[at:], part)), np.uint64, len(part))
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    """fingerprint() of a text column, as a signed bigint of the same bits."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def hex_digits(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def group_documents(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row (doc_id, fp, component_id) per document; component_id is the
    smallest doc_id reachable over links, the document's own included.

    Null and empty texts have fingerprint 0 and link like any other.  Rows
    without a doc_id join components but never name one; if none of a
    component's rows has a doc_id, component_id is null.
    """
    marked = settled(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")))
    grouped = _with_roots(settled(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))), radius)
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.select("fp", "root").join(names, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents, one for each component: that with its smallest doc_id, or any
    without one if none has a doc_id.  Of several such rows the first by text hash
    stays.  Components are told apart by their fingerprints, so texts that are not
    alike all stay, also if they share a doc_id or have none.

    docs must not have columns that end in an underscore.
    """
    # Row numbers hold only once they are written, as a second run could deal rows differently.
    marked = settled(docs.withColumn("fp_", fingerprint_column(F.col("text"), shingle)).withColumn("hash_", F.xxhash64("text")).withColumn("row_", F.monotonically_increasing_id()))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash_", "row_")
    grouped = _with_roots(settled(marked.groupBy(F.col("fp_").alias("fp")).agg(F.min(place).alias("first"))), radius)
    kept = grouped.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row_").alias("row_"))
    return marked.join(kept, "row_", "left_semi").select(*docs.columns)


def _with_roots(distinct: DataFrame, radius: int) -> DataFrame:
    """Rows with a fingerprint fp each, and root, the smallest fingerprint of its component."""
    roots = connected(near_links(distinct.select("fp"), radius))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_links(fingerprints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within the radius.

    Not every pair is listed: what a task has found connected is reported as
    edges to one member.  blocks sets how many bit blocks the keys are drawn
    from; by default as few as keep the mean key below a few thousand
    fingerprints.  The links are the same for any number.
    """
    if not 0 <= radius < 8:
        raise ValueError("radius must be from 0 to 7")
    column = fingerprints.columns[0]
    blocks = blocks or _blocks_for(fingerprints.count(), radius)
    masks = [sum(_mask(i, blocks) for i in chosen) for chosen in itertools.combinations(range(blocks), blocks - radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col(column).bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)])
    rows = fingerprints.select(F.col(column).alias("fp"), F.explode(keys).alias("key"))
    large = rows.groupBy("key").count().where(F.col("count") > TILE).select("key", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    tiled = (
        rows.join(large, "key", "left")
        .withColumn("part", F.pmod(F.xxhash64("fp"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts.cast("bigint") - 1)))
        .select("fp", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    )
    edges = tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(lambda batches: _compare(batches, radius), "a bigint, b bigint")
    return edges.distinct()


def _blocks_for(n: int, radius: int) -> int:
    return next(b for b in range(radius + 1, 17) if (1 << (LANES // b * (b - radius))) * 4096 >= n or b == 16)


def _mask(block: int, blocks: int) -> int:
    low, high = block * LANES // blocks, (block + 1) * LANES // blocks
    return (1 << high) - (1 << low)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare rows (fp, tile) that arrive in order of tile, whole tiles at a time."""
    fps, tiles = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            fps, tiles = (np.concatenate([x, batch.column(i).to_numpy(zero_copy_only=False)]) for i, x in enumerate((fps, tiles)))
            if len(fps) < ROWS_AT_ONCE or tiles[0] == tiles[-1]:
                continue
        ready = len(tiles) if batch is None else int(np.searchsorted(tiles, tiles[-1]))
        if ready:
            labels = bit_sliced_groups(fps[:ready].view(np.uint64), tiles[:ready], radius)
            joined = np.flatnonzero(labels != np.arange(ready))
            yield pa.RecordBatch.from_arrays([pa.array(fps[joined]), pa.array(fps[labels[joined]])], names=["a", "b"])
        fps, tiles = fps[ready:], tiles[ready:]


def bit_sliced_groups(fps: np.ndarray, tiles: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that it is connected to, within its tile, over
    distances of at most radius.  tiles is sorted."""
    labels = np.arange(len(fps))
    first = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]]) if len(fps) else labels
    sizes = np.diff(np.r_[first, len(fps)])
    rows = np.flatnonzero(np.repeat(sizes > 1, sizes))
    if not len(rows):
        return labels
    first, sizes = first[sizes > 1], sizes[sizes > 1]
    words = -(-sizes // LANES)
    word_of_tile = np.cumsum(words) - words
    tile = np.repeat(np.arange(len(sizes)), sizes)
    lane = word_of_tile[tile] * LANES + rows - first[tile]
    row_at = np.full(int(words.sum()) * LANES, -1)
    row_at[lane] = rows
    planes, used = _planes(fps, row_at)
    word = lane // LANES
    reach = (word_of_tile + words)[tile] - word  # a row meets its own word and the later ones of its tile
    ends = np.cumsum(reach)
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + (1 << 17))))
        n = reach[start:stop]
        asking = np.repeat(np.arange(start, stop), n)
        asked = word[asking] + np.arange(len(asking)) - np.repeat(np.cumsum(n) - n, n)
        asking, asked, near = _within(planes, used, fps[rows[asking]], rows[asking], asked, radius)
        for at in range(0, len(asking), 1 << 14):
            labels = _join(labels, row_at, asking[at : at + (1 << 14)], asked[at : at + (1 << 14)], near[at : at + (1 << 14)])
        start = stop
    return labels


def _planes(fps: np.ndarray, row_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """planes[k][w]: bit k of the 64 fingerprints of word w; used[w]: its lanes that hold one."""
    padded = np.where(row_at >= 0, fps[row_at], np.uint64(0)).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, LANES, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=2, bitorder="little")).view("<u8").reshape(LANES, -1)
    used = np.packbits((row_at >= 0).reshape(-1, LANES), axis=1, bitorder="little").reshape(-1).view("<u8")
    return planes, used


def _within(planes, used, fp, asking, asked, radius):
    """The (row, word) pairs with lanes within the radius, and those lanes."""
    counters = [np.zeros(len(asked), np.uint64) for _ in range(4)]  # ones, twos, fours, and eight or more
    for bit in range(LANES):
        carry = planes[bit][asked] ^ (np.uint64(0) - (fp >> np.uint64(bit) & np.uint64(1)))
        for k in range(3):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        counters[3] |= carry
        if bit % 8 == 7:
            over, level = counters[3].copy(), ~counters[3]
            for k in (2, 1, 0):
                if radius >> k & 1:
                    level &= counters[k]
                else:
                    over |= level & counters[k]
                    level &= ~counters[k]
            near = ~over & used[asked]
            alive = near != 0
            if not alive.all():
                asking, asked, fp, near = asking[alive], asked[alive], fp[alive], near[alive]
                counters = [c[alive] for c in counters]
    return asking, asked, near


def _join(labels, row_at, asking, asked, near):
    """Join each asking row to the near lanes of its word.  One lane is enough
    where all lanes of the word are connected already."""
    lanes = row_at.reshape(-1, LANES)
    words, place = np.unique(asked, return_inverse=True)
    known = np.where(lanes[words] >= 0, labels[lanes[words]], labels[lanes[words, :1]])
    one = (known == known[:, :1]).all(axis=1)[place]
    near = np.where(one, near & (np.uint64(0) - near), near)
    pair, lane = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return merge_labels(labels, asking[pair], lanes[asked[pair], lane])
