"""How far the sources of a language differ in the terms that they use.

Terms are runs of letters.  A task packs them by their length: up to 8 bytes into one
64-bit word, up to 16 into two.  Those are radix-sorted and counted as runs.  Longer
terms are sorted as bytes, those of like length together.  So no text is handled
before equal terms have met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.tables import settled

#: Text that a task takes apart at once; it needs some thirty times as much memory.
BYTES_AT_ONCE = 1 << 22
#: Sources that are compared with as many others at once, and shares in one such task.
BLOCK = 64
SHARES_AT_ONCE = 1 << 20
TERMS_AT_ONCE = 4096
WHOLE = 1_000_000_000

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def radix_order(words: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """`order` sorted by 64-bit words, the first one counting most; equal ones stay as they are."""
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16 bits
    return order


def count_runs(keys: np.ndarray, group: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted keys, each with a group and a text: where runs begin, how long they are, and how many texts they have."""
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
    heads = np.flatnonzero(first)
    first[1:] |= text[1:] != text[:-1]
    return heads, np.diff(np.r_[heads, len(keys)]), np.add.reduceat(first.astype(np.int64), heads)


def count_terms(column: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(group, term, times, texts) of the terms of texts without nulls, for one class of lengths after another."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return
    data = np.zeros(size + 8, np.uint8)
    data[:size] = LOWER[np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside, border = LETTER[data], np.zeros(size + 9, bool)
    border[ends] = True
    starts = np.flatnonzero(inside & (border[:-1] | np.r_[True, ~inside[:-1]]))
    lengths = np.flatnonzero(inside & (border[1:] | np.r_[~inside[1:], True])) + 1 - starts
    text = np.searchsorted(ends, starts, side="right") - 1
    order = radix_order([group.astype(np.uint64)[text]], np.arange(len(starts)))
    width = (lengths[order] + 7) // 8
    for words in np.unique(width):
        chosen = order[width == words]
        # The bytes of every term and zeros after it, which no term has.
        view = np.lib.stride_tricks.sliding_window_view(data, 8 * words)
        filled = np.arange(8 * words) < lengths[chosen, None]
        packed = view[starts[chosen]] * filled
        if words <= 2:
            numbers = packed.view(">u8").astype(np.uint64)
            by_term = radix_order(list(numbers.T), np.arange(len(chosen)))
            keys = numbers[by_term, 0] if words == 1 else np.ascontiguousarray(numbers[by_term]).view("u8,u8").ravel()
        else:
            keys = packed.view(f"S{8 * words}").ravel()
            by_term = np.argsort(keys, kind="stable")
            keys = keys[by_term]
        heads, times, texts = count_runs(keys, group[text[chosen[by_term]]], text[chosen[by_term]])
        heads = by_term[heads]
        offsets = np.r_[0, np.cumsum(lengths[chosen[heads]])]
        terms = pa.LargeStringArray.from_buffers(len(heads), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(packed[heads][filled[heads]]))
        yield group[text[chosen[heads]]], terms.cast(pa.string()), times, texts


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about BYTES_AT_ONCE of text, or one text that is longer."""
    sizes = np.cumsum([len(t.as_buffer()) for t in batch.column("text").cast(pa.binary())])
    at = 0
    while at < batch.num_rows:
        until = max(at + 1, int(np.searchsorted(sizes, BYTES_AT_ONCE + (sizes[at - 1] if at else 0), side="right")))
        yield batch.slice(at, until - at)
        at = until


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often every source uses a term, and in how many documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                pairs = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                known, group = np.unique(pairs, return_inverse=True)
                for groups, terms, times, texts in count_terms(part.column("text"), group):
                    langs, sources = np.divmod(known[groups], len(source.dictionary))
                    yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(langs)), source.dictionary.take(pa.array(sources)), terms, pa.array(times), pa.array(texts)], names=["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(run, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in a text of `total` terms, in parts of WHOLE and exact: five uses of
    each of the `terms` kept are added, and 1 to the result."""
    above = (n + 5).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    below = (total + 5 * terms).cast("decimal(20,0)")
    return F.call_function("div", above, F.nullif(below, F.lit(0))) + 1


def audit(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How every source of a language differs from each other one and from the language.

    Rows (lang, source, part, item, value, rank).  Of part `pair`, item is another source
    and value the sum of the differences between their shares of all kept terms; of part
    `term`, item is a term that the source uses more than its language does, and value by
    how much, for the most_terms highest.  Terms are kept that least_docs documents of the
    language have.  Shares are in parts of WHOLE.  Ranks begin with 1 for the highest
    value, ties in the order of the items' bytes.  Null texts, languages and sources count as
    empty ones; other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = settled(term_counts(docs).withColumn("everywhere", everywhere).where(F.col("everywhere") >= least_docs).select("lang", "source", "term", "n"))
    terms = kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = settled(
        docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "total"])
        .withColumn("unused", F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)))
        .withColumn("number", number)
    )
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))

    above = shares.join(terms, ["lang", "term"]).withColumn("value", F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
    highest = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    distinctive = above.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    distinctive = distinctive.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= most_terms)
    pairs = differences(shares, sources, kept.count()).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(highest)).unionByName(distinctive)


def differences(shares: DataFrame, sources: DataFrame, rows: int) -> DataFrame:
    """(lang, source, item, value) for all pairs of sources of a language.

    Sources meet in blocks of BLOCK, and the terms that two blocks use are dealt out to
    tasks of about SHARES_AT_ONCE.  A term that neither source of a pair uses adds the
    same as every other such term, so it takes no row.
    """
    parts = 8 + rows // SHARES_AT_ONCE
    own = F.floor(F.col("number") / BLOCK)
    blocks = sources.groupBy("lang").agg(F.floor(F.max("number") / BLOCK).alias("last"))
    key = ["lang", "low", "high", "part"]

    def dealt(rows: DataFrame, part: Column, *columns: str):
        facing = rows.join(blocks, "lang").withColumn("facing", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"))))
        # Both sides come from `sources`; new names tell their columns apart.
        met = facing.select(F.col("lang").alias("lang"), F.least(own, "facing").alias("low"), F.greatest(own, "facing").alias("high"), part.alias("part"), own.alias("own"), *(F.col(c).alias(c) for c in ("number", *columns)))
        return met.groupBy(*key)

    used = dealt(shares, F.pmod(F.xxhash64("term"), F.lit(parts)), "term", "share")
    members = dealt(sources, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))), "source", "unused", "terms")
    sums = members.cogroup(used).applyInPandas(_compare_blocks, "lang string, source string, item string, value bigint, neither bigint")
    return sums.groupBy("lang", "source", "item").agg((F.sum("value") + F.max("neither")).alias("value"))


def _compare_blocks(members: pd.DataFrame, used: pd.DataFrame) -> pd.DataFrame:
    """For the sources of two blocks, what the terms in `used` add to each pair's difference
    beyond `neither`, which is the difference if neither used any term."""
    members = members.sort_values("number", ignore_index=True)
    same, low = members.low[0] == members.high[0], (members.own == members.low).to_numpy()
    a, b = np.flatnonzero(low), np.flatnonzero(low if same else ~low)
    unused = members.unused.to_numpy()
    base = np.abs(unused[a][:, None] - unused[b])
    value = np.zeros_like(base)
    term, _ = pd.factorize(used.term)
    order = np.argsort(term, kind="stable")
    source = np.searchsorted(members.number.to_numpy(), used.number.to_numpy())[order]
    term, amount = term[order], used.share.to_numpy()[order]
    for begin in range(0, int(term[-1]) + 1 if len(term) else 0, TERMS_AT_ONCE):
        some = slice(*np.searchsorted(term, [begin, begin + TERMS_AT_ONCE]))
        table = np.repeat(unused[:, None], term[some][-1] + 1 - begin, axis=1)
        table[source[some], term[some] - begin] = amount[some]
        for i, one in enumerate(a):
            value[i] += np.abs(table[b] - table[one]).sum(axis=1) - table.shape[1] * base[i]
    names = members.source.to_numpy()
    pairs = pd.DataFrame({"lang": members.lang[0], "source": np.repeat(names[a], len(b)), "item": np.tile(names[b], len(a)), "value": value.ravel(), "neither": base.ravel() * members.terms[0]})
    if not same:
        pairs = pd.concat([pairs, pairs.rename(columns={"source": "item", "item": "source"})])
    return pairs[pairs.source != pairs.item]
