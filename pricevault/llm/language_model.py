"""A byte-level language model by context-tree weighting.

Every byte is eight binary decisions.  Each decision has a tree of contexts: none,
the byte before, the two bytes before, and so on.  A node keeps how often each
bit followed and estimates the next one as Krichevsky and Trofimov do; the tree
weights every node's own estimate against those of its longer contexts by how
well each explained the training texts.

The tree is built from byte sequences counted over all training texts, level by
level as DataFrame aggregates.  The most frequent nodes go to all tasks, as many as
a bound allows.  They settle most byte sequences; the others are looked up in the
whole tree, which is dealt out by the last bytes of the contexts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.tables import settled

DEPTH = 5
#: Nodes and words that are sent to all tasks at most: 24 and 16 bytes each.
MOST_NODES = 1 << 21
MOST_WORDS = 1 << 19
#: Bytes that are laid out and looked up at once (a longer text counts alone).
BYTES_AT_ONCE = 1 << 21
#: The same while texts are scored, which takes more arrays beside the tree.
SCORED_AT_ONCE = 1 << 20
#: Rows of a record batch of counts.
ROWS_AT_ONCE = 1 << 16
REMEMBERED = 1 << 22
#: Distinct byte sequences or words, counted again in every BYTES_AT_ONCE, that a task adds up before it hands them on.
COUNTED_AT_ONCE = 1 << 22
#: Parts that the contexts with the same last two bytes are dealt into, by the byte before.
PARTS = 8

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(7)
LETTERS = np.frombuffer(_random.bytes(8 * 256), np.uint64)
ODD = int(_random.integers(1 << 62)) * 2 + 1
END_WORD = np.int64(-1)
COUNTS = "kind string, item bigint, n bigint"
SCORED = "doc_id bigint, n_tokens bigint, known bigint, logs double, score double, rare array<bigint>, far array<bigint>"


class Layout:
    """Lower-cased texts in one array, each followed by DEPTH zeros, of which the
    first is the end that the model predicts too."""

    def __init__(self, texts: list[bytes]):
        gap = bytes(DEPTH)
        self.bytes = np.frombuffer(gap + b"".join([t.translate(LOWER) + gap for t in texts]), np.uint8)
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths + DEPTH) - self.lengths

    def sequences(self) -> np.ndarray:
        """Of every text's bytes and end: the DEPTH bytes before and the byte itself, as one number."""
        n = len(self.bytes) - DEPTH
        out = np.zeros(n, np.uint64)
        for k in range(DEPTH + 1):
            out = out << np.uint64(8) | self.bytes[k : k + n]
        inside = np.zeros(len(self.bytes) + 1, np.int8)
        np.add.at(inside, self.starts, 1)
        np.add.at(inside, self.starts + self.lengths + 1, -1)
        self.inside = np.cumsum(inside)[DEPTH:-1] > 0
        return out[self.inside]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of the words in order, and each one's text."""
        space = (self.bytes == 32) | (self.bytes - np.uint8(9) < 5)
        gaps = (self.starts + self.lengths)[:, None] + np.arange(DEPTH)
        space[gaps[gaps < len(space)]] = True
        space[:DEPTH] = True
        edges = np.flatnonzero(np.diff(space)) + 1
        first, last = edges[::2], edges[1::2]
        powers = np.full(len(space) + 1, ODD, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        sums = np.r_[np.uint64(0), np.cumsum(LETTERS[self.bytes] * powers[:-1], dtype=np.uint64)]
        back = np.full(len(space) + 1, pow(ODD, -1, 1 << 64), np.uint64)
        back[0] = 1
        back = np.multiply.accumulate(back)
        return ((sums[last] - sums[first]) * back[first]).view(np.int64), np.searchsorted(self.starts, first, side="right") - 1


def lists(items: np.ndarray, text: np.ndarray, n: int) -> pa.ListArray:
    """The items of each of n texts; text says whose each one is."""
    ends = np.cumsum(np.bincount(text, minlength=n))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(items[np.argsort(text, kind="stable")]))


def layouts(column: pa.Array, at_once: int = BYTES_AT_ONCE) -> Iterator[Layout]:
    texts, size = [], 0
    for text in column.cast(pa.binary()).to_pylist():
        texts.append(text or b"")
        size += len(texts[-1])
        if size > at_once:
            yield Layout(texts)
            texts, size = [], 0
    if texts:
        yield Layout(texts)


class Counts:
    """How often numbers occur, added up in sorted arrays."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, items: np.ndarray) -> None:
        self.parts.append(np.unique(items, return_counts=True))
        self.size += len(self.parts[-1][0])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        items, n = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(items, kind="stable")  # merges the sorted parts
        items, n = items[order], n[order]
        first = np.flatnonzero(np.r_[True, items[1:] != items[:-1]])
        self.__init__()
        return items[first], np.add.reduceat(n, first)


def count(texts: DataFrame) -> DataFrame:
    """(kind, item, n): how often each byte sequence and each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {"bytes": Counts(), "word": Counts()}

        def rows(kind: str) -> Iterator[pa.RecordBatch]:
            items, n = counts[kind].merged()
            for at in range(0, len(items), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(items[part])), pa.array(items[part]), pa.array(n[part].astype(np.int64))], names=["kind", "item", "n"])

        for batch in batches:
            for laid in layouts(batch.column(0)):
                counts["bytes"].add(laid.sequences().view(np.int64))
                counts["word"].add(np.r_[laid.words()[0], np.full(len(laid.lengths), END_WORD)])
                for kind in counts:
                    if counts[kind].size > COUNTED_AT_ONCE:
                        yield from rows(kind)
        for kind in counts:
            if counts[kind].parts:
                yield from rows(kind)

    return texts.select("text").mapInArrow(run, COUNTS).groupBy("kind", "item").agg(F.sum("n").alias("n"))


def log_gamma(x: Column) -> Column:
    """ln of the gamma function for a double x of 0.5 and more, by Stirling's series eight steps on."""
    y, product = x + 8, x
    for k in range(1, 8):
        product = product * (x + k)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - F.log(product)


def estimate(zeros: Column, ones: Column) -> Column:
    """ln of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def build_tree(sequences: DataFrame) -> DataFrame:
    """Nodes (node, seen, one, own) from counted sequences (item, n).

    node holds the depth, the context's bytes, and the bits of the next byte so
    far after a leading 1; one is the estimate that the next bit is 1; own is the
    weight of that estimate against the longer contexts'.
    """
    byte = F.col("item").bitwiseAND(255)
    bits = F.explode(F.array(*[F.struct((F.shiftright(byte, 8 - k) + (1 << k)).alias("so_far"), F.shiftright(byte, 7 - k).bitwiseAND(1).alias("bit")) for k in range(8)]))
    rows = sequences.select(F.shiftright("item", 8).alias("context"), "n", bits.alias("b"))
    level = rows.groupBy("context", F.col("b.so_far").alias("so_far")).agg(F.sum(F.when(F.col("b.bit") == 0, F.col("n")).otherwise(0)).alias("zeros"), F.sum(F.when(F.col("b.bit") == 1, F.col("n")).otherwise(0)).alias("ones"))
    level = settled(level.withColumn("all_own", estimate(F.col("zeros"), F.col("ones"))).withColumn("mixed", F.col("all_own")).withColumn("own", F.lit(1.0)))
    nodes = None
    for depth in range(DEPTH, -1, -1):
        seen = F.col("zeros") + F.col("ones")
        part = level.select((F.lit(depth << 56) + F.shiftleft("context", 8) + F.col("so_far")).alias("node"), seen.alias("seen"), ((F.col("ones") + 0.5) / (seen + 1)).alias("one"), "own")
        nodes = part if nodes is None else nodes.unionByName(part)
        if depth:
            shorter = level.groupBy(F.col("context").bitwiseAND((1 << 8 * (depth - 1)) - 1).alias("context"), "so_far").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("longer"))
            shorter = shorter.withColumn("all_own", estimate(F.col("zeros"), F.col("ones"))).withColumn("ahead", F.col("all_own") - F.col("longer"))
            both = F.greatest("all_own", "longer") + F.log1p(F.exp(-F.abs("ahead"))) - math.log(2)
            level = settled(shorter.withColumn("mixed", both).withColumn("own", 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.col("ahead"))))).drop("longer", "ahead"))
    return nodes


def most_frequent(counted: DataFrame, n: str, most: int) -> DataFrame:
    """Rows with the largest n, as many as fit `most` when cut between quarters of a power of two."""
    classes = counted.groupBy(F.floor(4 * F.log2(n)).cast("int").alias("class")).count().orderBy(F.desc("class")).collect()
    room, least = most, None
    for row in classes:
        room -= row["count"]
        if room < 0:
            break
        least = row["class"]
    return counted.where(F.lit(False) if least is None else F.floor(4 * F.log2(n)) >= least)


class Tree:
    """The nodes in a task: looked up by bisection, and mixed for whole byte sequences.

    If they are not all that the sequences can need (whole is false), they have to
    be the most frequent ones.
    """

    def __init__(self, node: np.ndarray, one: np.ndarray, own: np.ndarray, whole: bool = True):
        self.whole = whole
        if (node[1:] < node[:-1]).any():  # sorted nodes are used as they are, without a copy
            order = np.argsort(node)
            node, one, own = node[order], one[order], own[order]
        self.node, self.one, self.own = node, one, own
        self.known, self.logs = np.empty(0, np.uint64), np.empty(0)

    def log10(self, sequences: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence's last byte after the others; NaN where that takes nodes that are not here."""
        asked, place = np.unique(sequences, return_inverse=True)
        at = np.searchsorted(self.known, asked)
        new = asked[(at == len(self.known)) | (self.known[np.minimum(at, len(self.known) - 1)] != asked)] if len(self.known) else asked
        if len(new):
            if len(self.known) > REMEMBERED:
                self.known, self.logs, new = np.empty(0, np.uint64), np.empty(0), asked
            at = np.searchsorted(self.known, new)
            self.logs = np.insert(self.logs, at, self._mix(new))
            self.known = np.insert(self.known, at, new)
        return self.logs[np.searchsorted(self.known, asked)][place]

    def _mix(self, sequences: np.ndarray) -> np.ndarray:
        if not self.whole:
            # The rarest node of a sequence has its whole context and all bits but the last.
            # Where it is here, so are the others, which are at least as frequent.
            last = (DEPTH << 56) + ((sequences >> np.uint64(8)).astype(np.int64) << 8) + ((sequences & np.uint64(255)).astype(np.int64) >> 1) + 128
            at = np.minimum(np.searchsorted(self.node, last), len(self.node) - 1)
            here = self.node[at] == last if len(self.node) else np.zeros(len(last), bool)
            out = np.full(len(sequences), np.nan)
            out[here] = self._mix_all(sequences[here])
            return out
        return self._mix_all(sequences)

    def _mix_all(self, sequences: np.ndarray) -> np.ndarray:
        out = np.zeros(len(sequences))
        byte, context = (sequences & np.uint64(255)).astype(np.int64), (sequences >> np.uint64(8)).astype(np.int64)
        for k in range(8):
            so_far, bit = (byte >> 8 - k) + (1 << k), byte >> 7 - k & 1
            chance, longer = np.full(len(out), 0.5), np.zeros(len(out), bool)
            for depth in range(DEPTH, -1, -1):
                node = (depth << 56) + ((context & (1 << 8 * depth) - 1) << 8) + so_far
                at = np.minimum(np.searchsorted(self.node, node), len(self.node) - 1)
                found = self.node[at] == node if len(self.node) else longer
                if found.any():
                    own = np.where(longer, self.own[at], 1.0)
                    chance = np.where(found, own * self.one[at] + (1 - own) * chance, chance)
                    longer |= found
            out += np.log10(np.where(bit == 1, chance, 1 - chance))
        return out


def look_up(sequences: DataFrame, nodes: DataFrame) -> DataFrame:
    """(item, log) for distinct byte sequences (item): their log10 probabilities under the whole tree.

    A sequence meets the nodes whose contexts end in the same bytes.  Contexts of
    one byte or none, 65,535 nodes at most, go to all tasks.
    """
    short = nodes.where(F.col("node") < 2 << 56).select("node", "one", "own").toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in short.columns))
    ending = F.shiftright("item", 8).bitwiseAND((PARTS << 16) - 1)
    longer = nodes.where(F.col("node") >= 2 << 56).select(F.col("node").alias("item"), "one", "own")
    pairs = longer.where(F.col("item") < 3 << 56).withColumn("part", F.explode(F.array(*[F.lit(i << 16) for i in range(PARTS)])))
    placed = (
        longer.where(F.col("item") >= 3 << 56)
        .withColumn("ending", ending)
        .unionByName(pairs.withColumn("ending", F.shiftright("item", 8).bitwiseAND(0xFFFF) + F.col("part")).drop("part"))
        .unionByName(sequences.select("item", F.lit(None).cast("double").alias("one"), F.lit(None).cast("double").alias("own"), ending.alias("ending")))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tree = [shared.value], None
        for batch in batches:
            n = batch.num_rows - batch.column(1).null_count
            if n:
                parts.append(tuple(c.slice(0, n).to_numpy() for c in batch.columns))
            if n < batch.num_rows:
                tree = tree or Tree(*(np.concatenate(c) for c in zip(*parts)))
                items = batch.column(0).slice(n)
                yield pa.RecordBatch.from_arrays([items, pa.array(tree._mix(items.to_numpy().view(np.uint64)))], names=["item", "log"])

    # The nodes come first in each task.
    return placed.repartition("ending").sortWithinPartitions(F.col("one").isNull()).select("item", "one", "own").mapInArrow(run, "item bigint, log double")


def score_documents(docs: DataFrame, learns: Column) -> DataFrame:
    """One row (doc_id, n_tokens, n_known, train_tokens, base_score, score) per document.

    The models learn from all documents for which `learns` is true.  score is the
    log10 probability of the whole text, A-Z in lower case, and its end.  Tokens
    are words and one end; base_score is theirs under single-word counts with
    half a count added, and n_known is how many occur in training.  Null texts
    count as empty.  Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    counted = settled(count(docs.where(learns)))
    nodes = build_tree(counted.where("kind = 'bytes'"))
    tree = most_frequent(nodes, "seen", MOST_NODES).select("node", "one", "own").toArrow().sort_by("node")
    whole_tree = tree.num_rows == nodes.count()
    words = counted.where("kind = 'word'").select("item", F.col("n").alias("times"))
    tokens, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(words, "times", MOST_WORDS).orderBy("item").toArrow()
    whole = tokens + 0.5 * (distinct + 1)
    shared = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in (*tree.columns, *frequent.columns)))
    del tree, frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, one, own, item, times = shared.value
        mixed = Tree(node, one, own, whole_tree)
        for batch in batches:
            done = 0
            for laid in layouts(batch.column(1), SCORED_AT_ONCE):
                n = len(laid.lengths)
                sequences = laid.sequences()
                logs = mixed.log10(sequences)
                open_ = np.isnan(logs)
                scores = np.add.reduceat(np.where(open_, 0, logs), np.cumsum(laid.lengths + 1) - laid.lengths - 1)
                far = lists(sequences[open_].view(np.int64), np.repeat(np.arange(n), laid.lengths + 1)[open_], n)
                hashes, text = laid.words()
                hashes, text = np.r_[hashes, np.full(n, END_WORD)], np.r_[text, np.arange(n)]
                at = np.minimum(np.searchsorted(item, hashes), max(0, len(item) - 1))
                found = item[at] == hashes if len(item) else np.zeros(len(hashes), bool)
                base = np.bincount(text[found], np.log10((times[at[found]] + 0.5) / whole), n) if found.any() else np.zeros(n)
                rare = lists(hashes[~found], text[~found], n)
                columns = [batch.column(0).slice(done, n), pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text[found], minlength=n)), pa.array(base), pa.array(scores), rare, far]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "known", "logs", "score", "rare", "far"])
                done += n

    scored = settled(docs.select("doc_id", "text").mapInArrow(run, SCORED).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("item")).join(words, "item", "left")
    rest = rare.groupBy("row").agg(F.count("times").alias("more_known"), F.sum(F.log10((F.coalesce("times", F.lit(0)) + 0.5) / whole)).alias("more_logs"))
    if not whole_tree:
        far = scored.select("row", F.explode("far").alias("item"))
        more = far.join(look_up(far.select("item").distinct(), nodes), "item").groupBy("row").agg(F.sum("log").alias("more_score"))
        scored = scored.join(more, "row", "left").withColumn("score", F.col("score") + F.coalesce("more_score", F.lit(0.0)))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))).alias("base_score"),
        "score",
    )
