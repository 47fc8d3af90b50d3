"""Removing passages of several lines that documents repeat.

A text is cut into lines, and these into their clauses.  A rolling hash
over neighbouring lines decides where chunks end: where it is lower than at the
two lines on either side.  So the cuts depend on nearby text only, and a passage that
moves to another place keeps its chunks.  Chunks that occur again, byte for byte,
are removed after their first occurrence.  Short ones count together with their
neighbours, so a passage of many short chunks goes like one of a few long ones.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.tables import settled

#: A line with its break, a clause with the mark that ends it, or five words of a longer one, each with
#: the spaces after; then nothing.
LINES = re.compile(r"(?:[^ \n.!?,;]* ){0,4}[^ \n.!?,;]*[.!?,;\n]*[ \t]*").findall
WHOLE = (1 << 64) - 1
TURN = 0x9E3779B97F4A7C15
ROWS_AT_ONCE = 512
#: Bits that tell which hashes may be repeated, sent to all tasks: 16 MB.
BITS = 1 << 27
#: Keys of rows without doc_id begin here.
UNNAMED = 1 << 62


def cut(text: str) -> list[str]:
    """The chunks of a text; joined they are the text.  Each has three lines or more, if the text has."""
    lines = LINES(text)[:-1]
    hashes = [xxhash.xxh64_intdigest(line.rstrip()) for line in lines]
    rolling = [(a * TURN + b) * TURN & WHOLE for a, b in zip([0, *hashes], hashes)]
    around = zip(rolling, rolling[1:], rolling[2:], rolling[3:], rolling[4:])
    ends = [i for i, (a, b, here, c, d) in enumerate(around, 3) if here < a and here < b and here <= c and here <= d]
    return ["".join(lines[a:b]) for a, b in zip([0, *ends], [*ends, len(lines)]) if b > a]


def spans(chunks: list[str], least_words: int) -> list[tuple[int, int]]:
    """Ranges of chunks, in order: from each chunk on and up to each chunk, the fewest
    that have least_words words together.

    Of any run of chunks with that many words, these ranges cover every chunk with
    words without reaching beyond the run.
    """
    total = [0, *accumulate(len(chunk.split()) for chunk in chunks)]
    found = set()
    for i in range(len(chunks)):
        if total[i] < total[i + 1]:
            found.add((i, max(i + 1, bisect_left(total, total[i] + least_words))))
            found.add((min(i, bisect_right(total, total[i + 1] - least_words) - 1), i + 1))
    return sorted((a, b) for a, b in found if a >= 0 and b <= len(chunks))


def chunk_hash(chunk: str) -> int:
    value = xxhash.xxh64_intdigest(chunk.strip(), 1)
    return value - (1 << 64) if value >> 63 else value


def remove_repeated(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """The documents without chunks that an earlier document has, or the same one further up.

    Adds removed_chunks, their number, and repeats_of, the smallest doc_id that
    has one of them; columns of these names are replaced.  Runs of repeated chunks with fewer
    than least_words words stay.  Earlier is the smaller doc_id; rows without one come last, told
    apart by their texts.  Rows of one doc_id, or of one text without doc_id, count as one
    document, and each keeps what it had first.  Null texts stay null.  docs must not have
    columns that end in an underscore.
    """
    unnamed = F.xxhash64("text").bitwiseAND(UNNAMED - 1) + UNNAMED
    keyed = docs.withColumn("key_", F.coalesce("doc_id", unnamed))
    listed = settled(_list_chunks(keyed, least_words))
    repeated = settled(listed.groupBy("hash_").agg(F.min("key_").alias("first_"), F.sum("times_").alias("times_")).where("times_ > 1").select("hash_", "first_"))
    # Equal chunks meet under their bytes; a hash that stands for two texts removes nothing.
    texts = _list_chunks(keyed, least_words, _bits(repeated)).groupBy("hash_", "chunk").agg(F.count("*").alias("times_"))
    unlike = texts.groupBy("hash_").agg(F.count("*").alias("texts_")).where("texts_ > 1")
    gone = F.col("key_") != F.col("first_")
    lists = listed.join(repeated.join(unlike, "hash_", "left_anti"), "hash_").groupBy("key_").agg(
        F.collect_list(F.when(gone, F.col("hash_"))).alias("gone_"), F.collect_list(F.when(~gone, F.col("hash_"))).alias("once_"), F.min(F.when(gone, F.col("first_"))).alias("from_")
    )

    @F.pandas_udf("text string, removed int")
    def without(texts: pd.Series, gone: pd.Series, once: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(*row) for row in zip(texts, gone, once, repeat(least_words))], columns=["text", "removed"])

    kept = keyed.join(lists, "key_", "left").withColumn("kept_", without("text", "gone_", "once_"))
    columns = [F.col("kept_.text") if c == "text" else F.col(c) for c in docs.columns if c not in ("removed_chunks", "repeats_of")]
    return kept.select(*columns, F.col("kept_.removed").alias("removed_chunks"), F.when(F.col("from_") < UNNAMED, F.col("from_")).alias("repeats_of"))


def _bits(repeated: DataFrame) -> np.ndarray:
    """BITS bits as 64-bit words, of which that of every repeated hash, modulo BITS, is set."""
    bit = F.pmod("hash_", F.lit(BITS))
    words = repeated.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(hash_, {BITS}) & 63 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _list_chunks(keyed: DataFrame, least_words: int, bits: np.ndarray | None = None) -> DataFrame:
    """(key_, hash_, times_): the spans of chunks of every document.  With bits, (hash_, chunk):
    the texts of those that may be repeated."""
    shared = None if bits is None else keyed.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                keys, found, sizes = batch.column(0).slice(at, ROWS_AT_ONCE), [], []
                for text in batch.column(1).slice(at, ROWS_AT_ONCE).to_pylist():
                    chunks = cut(text or "")
                    found += ["".join(chunks[a:b]).strip() for a, b in spans(chunks, least_words)]
                    sizes.append(len(found))
                hashes = np.fromiter(map(chunk_hash, found), np.int64, len(found))
                if shared is None:
                    of = np.repeat(keys.to_numpy(), np.diff([0, *sizes]))
                    yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(hashes), pa.array(np.ones(len(found), np.int64))], names=["key_", "hash_", "times_"])
                else:
                    bit = hashes & BITS - 1
                    some = np.flatnonzero(shared.value[bit >> 6] >> (bit & 63) & 1)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[some]), pa.array([found[i] for i in some], pa.string())], names=["hash_", "chunk"])

    return keyed.select("key_", "text").mapInArrow(run, "key_ bigint, hash_ bigint, times_ bigint" if bits is None else "hash_ bigint, chunk string")


def _without(text: str | None, gone, once, least_words: int) -> tuple[str | None, int]:
    """The text without the spans of chunks that are gone and without repeats of those kept once."""
    if text is None or gone is None:
        return text, 0
    gone, once, ends, removed = set(gone), set(once), {}, set()
    chunks = cut(text)
    for a, b in spans(chunks, least_words):
        number = chunk_hash("".join(chunks[a:b]))
        if number in gone:
            removed.update(range(a, b))
        elif number in once:
            # A repeat that overlaps the first occurrence leaves that whole.
            removed.update(range(max(a, ends.setdefault(number, b)), b))
    return "".join(chunk for i, chunk in enumerate(chunks) if i not in removed), len(removed)
