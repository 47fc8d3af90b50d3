"""Grouping the spelling variants of words: words one edit apart, and the common form of rare ones.

All words form a trie whose edges are a table (node, letter, child).  A state is a word
that has reached a node with no edit or one.  Level by level, states without an edit meet
the edges of their node and leave the word's own path: by another letter than its next
one, or by one more letter.  From there the rest of the word is the only way on, so the
node where it ends is known at once; if a word ends there too, the two are neighbours.

Words one edit apart share their first or their last half.  So the search begins in the
middle of each word, in a trie of the words and in one of the words reversed, where few
edges leave a node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.tables import settled
from pricevault.session import work_folder

#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 19
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Levels from here on have few words left and are taken together, twice as many each time.
DEEP = 16


def count_words(docs: DataFrame, least_letters: int = 7, least_times: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z in lower case, that are long and
    frequent enough.  Null texts have none; other columns are ignored."""
    runs = re.compile(f"[A-Za-z\\u00C0-\\u00FF]{{{least_letters},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(runs(text.as_buffer().to_pybytes().translate(LOWER).decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def letter_hash(letter: np.ndarray, position: np.ndarray) -> np.ndarray:
    """A 64-bit number for a letter at a position.  A node's number is those of its letters, XORed."""
    x = (letter.astype(np.uint64) << np.uint64(32) | position.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


class Paths:
    """Words laid out letter after letter, each followed by a 0, forwards or reversed."""

    def __init__(self, words: list[str], backwards: bool):
        self.backwards, self.length = backwards, np.array([len(w) for w in words], np.int64)
        text = "".join([(w[::-1] if backwards else w) + "\0" for w in words])
        self.letter = np.frombuffer((text + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
        self.start = np.cumsum(self.length + 1) - self.length - 1
        self.word = np.repeat(np.arange(len(words)), self.length + 1)
        self.position = np.arange(len(self.word)) - self.start[self.word]
        salt = backwards << 31
        inside = self.letter[:-1] > 0
        own, later = (np.where(inside, letter_hash(self.letter[:-1], self.position + k + salt), np.uint64(0)) for k in (0, 1))
        sums, moved = (np.r_[np.uint64(0), np.bitwise_xor.accumulate(x)] for x in (own, later))
        first, last = self.start[self.word], (self.start + self.length)[self.word]
        #: By position: the node reached before its letter, the one after it, the rest's letters as
        #: they stand after it, and those from it on if each stood one further.
        self.node, self.child = sums[:-1] ^ sums[first], sums[1:] ^ sums[first]
        self.rest, self.pushed = sums[last] ^ sums[1:], moved[last] ^ moved[:-1]
        self.end = self.node[self.start + self.length]


def _paths(words: DataFrame, rows: Callable[[Paths, np.ndarray], tuple], schema: str) -> DataFrame:
    """What `rows` makes of the paths and ids of each batch of words, both ways."""
    names = [column.split(" ")[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for backwards in (False, True):
                columns = rows(Paths(texts, backwards), ids)
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)

    return words.select("word", "id").mapInArrow(run, schema)


def _edges(words: DataFrame, low: int, high: int) -> DataFrame:
    """(at, letter, child, follow): the edges from nodes of these levels that a search can
    meet.  follow has a bit for every letter that goes on from the child, modulo 64."""

    def rows(paths: Paths, _: np.ndarray) -> tuple:
        begins = (paths.length - (not paths.backwards)) // 2
        i = np.flatnonzero((paths.letter[:-1] > 0) & (paths.position >= np.maximum(low, begins[paths.word])) & (paths.position < high))
        return paths.node[i], paths.letter[i].astype(np.int32), paths.child[i], np.uint64(1) << (paths.letter[i + 1] & 63).astype(np.uint64)

    edges = _paths(words, rows, "at bigint, letter int, child bigint, follow bigint")
    return edges.groupBy("at", "letter", "child").agg(F.bit_or("follow").alias("follow"))


def _states(words: DataFrame, low: int, high: int) -> DataFrame:
    """(word_id, node, own, next, rest, pushed): words without an edit at nodes of these levels,
    from the middle of the word on.  own is their next letter (0 at the end), next the one after."""

    def rows(paths: Paths, ids: np.ndarray) -> tuple:
        begins = (paths.length + paths.backwards) // 2
        i = np.flatnonzero((paths.position >= np.maximum(low, begins[paths.word])) & (paths.position < high))
        return ids[paths.word[i]], paths.node[i], paths.letter[i].astype(np.int32), paths.letter[i + 1].astype(np.int32), paths.rest[i], paths.pushed[i]

    return _paths(words, rows, "word_id bigint, node bigint, own int, next int, rest bigint, pushed bigint")


def _ends(words: DataFrame, low: int, high: int) -> DataFrame:
    """(node, near_id): where the words end that a search on these levels can find."""

    def rows(paths: Paths, ids: np.ndarray) -> tuple:
        i = np.flatnonzero((paths.length >= low) & (paths.length <= 2 * high))
        return paths.end[i], ids[i]

    return _paths(words, rows, "node bigint, near_id bigint")


def _goes_on(letter: str) -> Column:
    return F.getbit("follow", F.col(letter).bitwiseAND(63)) == 1


def levels(longest: int) -> Iterator[tuple[int, int]]:
    """Ranges of levels that are searched at once."""
    low = 0
    while low <= longest:
        high = low + (1 if low < DEEP else low)
        yield low, high
        low = high


def _with_ids(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Paths(batch.column(0).to_pylist(), False).end.view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids)], names=["word", "n", "id"])

    return words.select("word", "n").mapInArrow(run, "word string, n bigint, id bigint")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words that differ by exactly one letter that is
    inserted, deleted or replaced, in both orders.

    words: distinct words of one letter or more, and n.  Letters are code points.
    """
    words = settled(_with_ids(words))
    shortest, longest = words.agg(F.min(F.char_length("word")), F.max(F.char_length("word"))).first()
    found = work_folder(words.sparkSession, "near-words")
    words.sparkSession.createDataFrame([], "word_id bigint, near_id bigint").write.parquet(found)
    for low, high in levels(longest) if longest else ():
        if high <= shortest // 2:
            continue
        met = _states(words, low, high).join(_edges(words, low, high), F.col("node") == F.col("at"))
        # Of two words with unlike letters in one place, that with the lesser letter finds the other.
        replaced = F.when((F.col("own") > 0) & (F.col("letter") > F.col("own")) & _goes_on("next"), F.col("child").bitwiseXOR(F.col("rest")))
        # One more letter that equals the next could as well come after that.
        added = F.when((F.col("letter") != F.col("own")) & _goes_on("own"), F.col("child").bitwiseXOR(F.col("pushed")))
        edited = met.select("word_id", F.explode(F.array(replaced, added)).alias("node")).where("node IS NOT NULL")
        edited.join(_ends(words, low, high), "node").select("word_id", "near_id").write.mode("append").parquet(found)
    pairs = words.sparkSession.read.parquet(found).distinct()
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("id").alias("near_id"))
    # Numbers of nodes can coincide, so the words have the last say.
    pairs = pairs.join(words, F.col("word_id") == F.col("id")).join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1)
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of words (word, n; distinct words).

    form is the most frequent near word (of equal ones the first in code-point order) if it
    is `ratio` times as frequent as the word, else null; form_n is its n.  root is where
    forms of forms end, the word itself if it has none.  n_near counts the near words.
    """
    words = settled(words.select("word", "n"))
    best = F.min(F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))))
    chosen = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = settled(chosen.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))
    # Every round doubles the steps taken; the frequency grows with each, so there are few.
    roots = settled(chosen.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    grouped = words.join(chosen, "word", "left").join(roots, "word", "left")
    return grouped.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
