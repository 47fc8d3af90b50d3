"""Packing tokenised documents into sequences of a fixed length, as few as possible.

Documents longer than a sequence are cut; all other ones stay whole.  Pieces of
equal length are alike to the packing, so it plans with the number of pieces of
every length, a table no longer than a sequence, and then deals the places out to
all pieces at once:

* Pieces above a third of a sequence are matched: at most two of them fit in one,
  and the longest takes the longest partner that still fits.
* Shorter ones, longest first, go where the smallest gap is left that takes them.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.tables import settled
from pricevault.llm.token_counts import counter

#: Stretches and words whose ids a task remembers.
REMEMBERED = 600_000
END_ID = 0
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, task int, nth bigint"


class WordIds:
    """Token ids of texts, put together from those of their words.  Ids are bytes:
    little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.rules = counter(path)
        self.library = tokenizers.Tokenizer.from_file(path)
        self.model = self.library.model
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """As the library encodes the text, without added tokens."""
        if len(self.stretches) > REMEMBERED:
            self.stretches.clear()
        stretches = text.split(" ")
        ids = [self.stretches.get(s) for s in stretches]
        if None in ids:
            ids = [self.stretch(s) if i is None else i for s, i in zip(stretches, ids)]
        return b"".join(ids)

    def stretch(self, stretch: str) -> bytes:
        """Ids of a part of a text without spaces; no word reaches over one."""
        if "<" in stretch and self.rules.special.search(stretch):
            ids = self.library.encode(stretch, add_special_tokens=False).ids
            self.stretches[stretch] = out = np.array(ids, "<u4").tobytes()
        else:
            found = self.rules.words.findall(self.rules.normal(stretch))
            self.stretches[stretch] = out = b"".join([self.words.get(w) or self.word(w) for w in found])
        return out

    def word(self, word: str) -> bytes:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        letters = "".join([self.rules.letters[b] for b in word.encode()])
        self.words[word] = out = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        return out


def cut_documents(docs: DataFrame, vocabulary_path: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most `capacity` tokens: doc_id, piece (from 0), start (the
    document's tokens before it), length, ids_crc32, and ids if asked for (else null).

    A document is its token ids and an end, so an empty or null text is one token.
    task and nth tell pieces of equal length apart: nth counts them in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = WordIds(vocabulary_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = words.encode(text or "") + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), part if keep_ids else None, task, seen[length]))
                    seen[length] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split(" ")[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class Plan:
    """Places for so many pieces of every length.

    Sequences that hold the same lengths in the same order are kept together, as a
    range of sequence numbers.  Every length splits few of these ranges, so the plan
    stays small however many pieces there are.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = {length: n for length, n in counts.items() if n}
        self.placed: Counter[int] = Counter()
        #: (length, nth piece of that length from which it holds, first sequence, pieces per sequence, offset)
        self.rows: list[tuple[int, int, int, int, int]] = []
        #: Ranges of sequences (first, number) by the gap that they have left.
        self.gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        self.match_long()
        for length in sorted(self.left, reverse=True):
            self.fit(length)

    def match_long(self) -> None:
        long = sorted((length for length in self.left if 3 * length > self.capacity), reverse=True)
        for length in long:
            while n := self.left.get(length, 0):
                partner = next((p for p in long if p <= self.capacity - length and self.left.get(p, 0) > (p == length)), None)
                if partner is None:
                    self.open(length, n, 1)
                elif partner == length:
                    self.open(length, n // 2, 2)
                else:
                    first = self.open(length, pairs := min(n, self.left[partner]), 1)
                    self.gaps[self.capacity - length].remove((first, pairs))
                    self.put(partner, first, pairs, 1, self.capacity - length)

    def open(self, length: int, number: int, each: int) -> int:
        """Begin `number` sequences with `each` pieces of one length."""
        first, self.sequences = self.sequences, self.sequences + number
        self.put(length, first, number, each, self.capacity)
        return first

    def put(self, length: int, first: int, number: int, each: int, gap: int) -> None:
        """Add `each` pieces of one length to a range of sequences that have this gap."""
        self.rows.append((length, self.placed[length], first, each, self.capacity - gap))
        self.placed[length] += number * each
        self.left[length] -= number * each
        if gap > each * length:
            self.gaps[gap - each * length].append((first, number))

    def fit(self, length: int) -> None:
        """Put all pieces of one length where the smallest gap is that takes them."""
        for gap in sorted(g for g, ranges in self.gaps.items() if g >= length and ranges):
            each, ranges = gap // length, self.gaps.pop(gap)
            while ranges and self.left[length]:
                first, number = ranges.pop()
                full = min(number, self.left[length] // each)
                if full:
                    self.put(length, first, full, each, gap)
                if full < number and (rest := self.left[length]):
                    self.put(length, first + full, 1, rest, gap)
                    full += 1
                if full < number:
                    ranges.append((first + full, number - full))
            self.gaps[gap] += ranges
        each = self.capacity // length
        if full := self.left[length] // each:
            self.open(length, full, each)
        if rest := self.left[length]:
            self.open(length, 1, rest)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with sequence_id and offset, their place.

    pieces: columns length (1 to capacity), and task and nth, which together with length
    tell the rows apart; nth counts from 0 without gaps.  Places in a sequence have no
    gaps.  Reads `pieces` several times.  No column may end in an underscore.
    """
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n_"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n_").alias("n")).collect()}  # one row per length at most
    plan = np.array(sorted(Plan(counts, capacity).rows), np.int64).reshape(-1, 5)
    # Numbers of all pieces, lengths in order, from which every row of the plan holds.
    before = np.zeros(capacity + 2, np.int64)
    for length, n in counts.items():
        before[length + 1] = n
    before = np.cumsum(before)
    holds = before[plan[:, 0]] + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("nth_")
            length, nth = batch.column("length").to_numpy(), batch.column(at).to_numpy()
            row = np.searchsorted(holds, before[length] + nth, side="right") - 1
            _, since, first, each, offset = plan[row].T
            place = [pa.array(first + (nth - since) // each), pa.array(offset + (nth - since) % each * length)]
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at), *place], names=[*(n for n in batch.schema.names if n != "nth_"), "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select(F.col("length").alias("length_"), F.col("task").alias("task_"), F.coalesce(F.sum("n_").over(earlier), F.lit(0)).alias("start_"))
    numbered = pieces.join(starts, (F.col("length") == F.col("length_")) & (F.col("task") == F.col("task_")))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    schema = ", ".join([f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in kept] + ["sequence_id bigint", "offset bigint"])
    return numbered.select(*kept, (F.col("nth") + F.col("start_")).alias("nth_")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence: doc_id, piece, start,
    length, ids_crc32, ids, sequence_id, offset.

    vocabulary_path is a file of the tokenizers library that every executor has.
    Rows that share a doc_id are documents of their own; other columns are left out.
    """
    return pack(settled(cut_documents(docs, vocabulary_path, capacity, keep_ids)), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of pieces packed with their ids: the sequences to train on."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
