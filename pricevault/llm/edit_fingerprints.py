"""Document fingerprints that keep edit distance: a randomised embedding, sampled.

A walk reads a text from its start.  At every step it notes the character it
stands on, and a random bit that depends on the step and the character, the
same for all texts, says whether it moves on.  Walks over texts with few edits
between them soon fall into step again, so the notes of close texts differ in
few places.  A fingerprint samples the notes over the whole walk, at two
densities, so that texts on either side of a length class can be compared.

Candidates share a band of sampled notes; likeness() then verifies them.  near_texts()
finds all of a table that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.components import connected, merge_labels
from pricevault.llm.tables import settled

SLOTS = 128
BAND = 8
ALPHABET = 255
PAST_END = "-"
#: Steps after which the random bits repeat.
PERIOD = 1 << 14
_random = np.random.default_rng(20_240_613)
MOVES = np.unpackbits(np.frombuffer(_random.bytes(PERIOD * 32), np.uint8)).reshape(PERIOD, 256)
MOVES[:, ALPHABET] = 0
PLACES = (np.arange(SLOTS) + _random.random(SLOTS)) / SLOTS
NOTES = np.array(list("0123456789abcdef"))
#: A walk takes two steps a character on average; samples reach a little further.
STEPS_PER_CHAR = 2.2
#: Characters that are walked at once.
CHARS_AT_ONCE = 1 << 23


def fingerprints(texts: list[str]) -> list[str]:
    """A length class and two samples of SLOTS notes each, as text; equal for equal texts."""
    out: list[str] = []
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > CHARS_AT_ONCE or i == len(texts) - 1:
            out += _walk(texts[start : i + 1])
            start, size = i + 1, 0
    return out


def _walk(texts: list[str]) -> list[str]:
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    points = [np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), "<u4") for i in order]
    chars = np.concatenate([x for p in points for x in ((p * np.uint32(2_654_435_761) >> np.uint32(8)) % np.uint32(ALPHABET), [ALPHABET])]).astype(np.uint8)
    at = np.cumsum(lengths + 1) - lengths - 1
    ends = at + lengths
    level = np.array([int(n).bit_length() for n in lengths])
    notes = np.full((len(texts), 2, SLOTS), ALPHABET, np.uint8)
    events: dict[int, list[tuple[int, int, int, int]]] = {}
    for known in set(level.tolist()):
        first, last = np.searchsorted(-level, -known), np.searchsorted(-level, -known, side="right")
        for density in (0, 1):
            for slot, step in enumerate((PLACES * STEPS_PER_CHAR * (1 << known + density)).astype(int)):
                events.setdefault(int(step), []).append((first, last, density, slot))
    walking = int(np.count_nonzero(lengths))
    for step in range(max(events, default=-1) + 1):
        here = chars[at[:walking]]
        for first, last, density, slot in events.get(step, ()):
            notes[first : min(last, walking), density, slot] = here[first : min(last, walking)]
        at[:walking] += MOVES[step % PERIOD][here]
        if step % 64 == 63:  # the texts are in order of length, so the short ones end first
            going = np.flatnonzero(at[:walking] < ends[:walking])
            walking = int(going[-1]) + 1 if len(going) else 0
            if not walking:
                break
    text = np.where(notes == ALPHABET, PAST_END, NOTES[notes & 15])
    out = [""] * len(texts)
    for row, i in enumerate(order):
        out[i] = f"{level[row]:02d}" + "".join(text[row].ravel())
    return out


def _shared(a: str, b: str) -> tuple[str, str] | None:
    """The samples of two fingerprints that were taken at the same density."""
    gap = int(b[:2]) - int(a[:2])
    if abs(gap) > 1:
        return None
    return a[2 + SLOTS * (gap == 1) :][:SLOTS], b[2 + SLOTS * (gap == -1) :][:SLOTS]


def likeness(a: str, b: str) -> float:
    """Share of equal notes, where either text has one; 1 for equal texts, about
    0.1 for unrelated ones, 0 if one is more than about twice as long."""
    if a == b:
        return 1.0
    if not (both := _shared(a, b)):
        return 0.0
    pairs = [(x, y) for x, y in zip(*both) if x != PAST_END or y != PAST_END]
    return sum(x == y for x, y in pairs) / len(pairs) if pairs else 1.0


def share_band(a: str, b: str) -> bool:
    """Whether two fingerprints agree on a whole band of sampled notes, and so are candidates."""
    both = _shared(a, b)
    return bool(both) and any(both[0][i : i + BAND] == both[1][i : i + BAND] != PAST_END * BAND for i in range(0, SLOTS, BAND)) or a == b


#: Fingerprints of one band on each side of a comparison.
TILE = 1 << 12


def near_texts(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, fingerprint, group_id) for every row: group_id is the smallest doc_id that links lead to.

    Texts link if their fingerprints share a band and their likeness is at least `least`.  Null
    texts count as empty.  Equal fingerprints are compared once; rows without doc_id belong to the
    group of their fingerprint, which is null if no other row there has one.  A band that many share is dealt into tiles."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.fillna("").tolist()), dtype="object")

    rows = settled(docs.select("doc_id", of("text").alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("rep_id")).where("rep_id IS NOT NULL")
    bands = F.explode(F.array(*[F.struct(F.lit(i // SLOTS).alias("more"), F.lit(i % SLOTS).alias("place"), F.substring("fingerprint", 3 + i, BAND).alias("notes")) for i in range(0, 2 * SLOTS, BAND)])).alias("b")
    density = F.substring("fingerprint", 1, 2).cast("int") + F.col("b.more")
    marks = prints.select("rep_id", "fingerprint", bands).where(F.col("b.notes") != PAST_END * BAND).select("rep_id", F.xxhash64(density, "b.place", "b.notes").alias("band"))
    shared = marks.groupBy("band").agg(F.ceil(F.count("*") / TILE).alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("rep_id"), F.col("parts"))
    met = marks.join(shared, "band").select("rep_id", "band", own.alias("part"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    tiles = met.join(prints, "rep_id").select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "rep_id", "fingerprint")
    key = ["band", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the rows of each tile, which follow each other."""
        tile, now = [], None
        for batch in batches:
            found = []
            for *place, part, rep_id, fingerprint in zip(*(c.to_pylist() for c in batch.columns)):
                if place != now:
                    found += _links(tile, least)
                    tile, now = [], place
                tile.append((part, rep_id, fingerprint))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 2, names=["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*_links(tile, least))] or [pa.array([], pa.int64())] * 2, names=["a", "b"])

    roots = connected(tiles.repartition(*key).sortWithinPartitions(*key, "part").mapInArrow(links, "a bigint, b bigint"))
    groups = prints.join(roots, F.col("rep_id") == F.col("node"), "left").select(F.col("fingerprint").alias("of_"), F.coalesce("root", "rep_id").alias("group_id"))
    return rows.join(groups, F.col("fingerprint") == F.col("of_"), "left").select("doc_id", "fingerprint", "group_id")


def _links(tile: list[tuple[int, int, str]], least: float) -> list[tuple[int, int]]:
    """Each rep_id of (part, rep_id, fingerprint) rows with the first one that links lead to.  All
    rows belong to one band, so their length classes are equal or neighbours."""
    if len(tile) < 2:
        return []
    notes = np.array([fingerprint[2:] for _, _, fingerprint in tile]).view("<u4").reshape(len(tile), 2, SLOTS).astype(np.uint8)
    level = np.array([int(fingerprint[:2]) for _, _, fingerprint in tile])
    labels, end = np.arange(len(tile)), ord(PAST_END)
    for i in range(len(tile) - 1):
        later = np.arange(i + 1, len(tile))
        gap = level[later] - level[i]
        mine, theirs = notes[i, (gap == 1).astype(int)], notes[later, (gap == -1).astype(int)]
        counted = ((mine != end) | (theirs != end)).sum(axis=1)
        near = later[((mine == theirs) & (mine != end)).sum(axis=1) >= least * np.maximum(counted, 1)]
        labels = merge_labels(labels, np.full(len(near), i), near)
    return [(tile[i][1], tile[j][1]) for i, j in enumerate(labels) if i != j]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, that of its text with the last quarter
    replaced by the start of the next document, and how near both the edited text
    and the next document are.

    The next document has the next larger doc_id, after the last comes the first;
    documents of one doc_id follow each other by text, and those without one come
    first.  Null texts count as empty.  Texts are shuffled once: ranges of doc_id
    go to tasks, and each range also gets the first document of the one after it.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key_"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = keyed.agg(F.min("key_"), F.percentile_approx("key_", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()
    firsts = np.array(sorted({found[0], *(found[1] or [])} - {None}), np.int64)

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(firsts, keys.to_numpy(), side="right") - 1
        opens = firsts[own] == keys.to_numpy()
        return pd.Series([[r, -1 - (r - 1) % len(firsts)] if o else [r] for r, o in zip(own.tolist(), opens)])

    placed = keyed.withColumn("to_", F.explode(ranges_of("key_"))).select("doc_id", "text", "key_", F.when(F.col("to_") < 0, -1 - F.col("to_")).otherwise(F.col("to_")).alias("range_"), (F.col("to_") < 0).alias("ahead_"))
    ordered = placed.repartition(ranges, "range_").sortWithinPartitions("range_", "ahead_", "key_", "text")
    return ordered.select("doc_id", "text", "ahead_").mapInArrow(_compare_in_order, "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, edited_is_candidate boolean")


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, ahead) in order; rows that are ahead only serve as the next ones."""
    rows: list[tuple] = []
    for batch in batches:
        rows += zip(*(c.to_pylist() for c in batch.columns))
        own = [(i, rows[i][1], rows[i + 1][1]) for i in range(len(rows) - 1) if not rows[i][2]]
        edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for _, text, after in own]
        prints = fingerprints([r[1] for r in rows] + edited)
        plain, changed = prints[: len(rows)], prints[len(rows) :]
        out = [
            (rows[i][0], len(text), new, plain[i], other, likeness(plain[i], other), likeness(plain[i], plain[i + 1]), share_band(plain[i], other))
            for (i, text, _), new, other in zip(own, edited, changed)
        ]
        rows = rows[-1:]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.bool_()]
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edited_is_candidate"]
        columns = list(zip(*out)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
