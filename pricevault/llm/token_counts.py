"""Exact token counts at every prefix of a text, for byte-level BPE with word ends.

The tokens of a word's prefix follow from those of a shorter one: its last
token is the only one that stays as it is beside the last token of what comes
before it.  One pass over the prefixes, shortest first, therefore gives the
count at each of them.  Words don't affect each other, so the running sum of
their counts continues the table over the text, and questions about truncation
and budgets are look-ups.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

END = "</w>"
#: Words, stretches and borders that a task remembers of each.
REMEMBERED = 800_000
#: Prefixes of fewer bytes are remembered.
SHORT = 32
COUNTED = "doc_id bigint, n_bytes bigint, n_tokens bigint, fits_chars bigint"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where it prints, else the next from U+0100."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    spare = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts of a vocabulary file of the tokenizers library, which lower-cases
    texts and splits them into words by the file's own pattern."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks: dict[str, dict[str, int]] = {}
        self.made: dict[str, tuple[int, str, str]] = {}
        for rank, (a, b) in enumerate(pairs):
            self.ranks.setdefault(a, {})[b] = rank
            self.made.setdefault(a + b, (rank, a, b))
        self.vocabulary = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.letters = byte_letters()
        self.edges: dict[tuple[str, bool], list[tuple[str, float]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.begun: dict[str, tuple[str, int]] = {}
        self.totals: dict[str, int] = {}
        self.stretches: dict[str, int] = {}

    def edge(self, token: str, right: bool) -> list[tuple[str, float]]:
        """The symbols that stand at one end of a token while it is put together,
        each with the rank of the merge that uses it up."""
        known = self.edges.get((token, right))
        if known is None:
            known, at, used = [], token, float("inf")
            while True:
                known.append((at, used))
                if at not in self.made:
                    break
                used, *halves = self.made[at]
                at = halves[right]
            self.edges[token, right] = known
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves these neighbours as two tokens: no two symbols at
        their border merge before both are used up.  Of equal pairs the leftmost
        merges first."""
        known = self.apart.get((left, right))
        if known is None:
            known, facing = True, self.edge(right, False)
            for x, until in self.edge(left, True):
                if after := self.ranks.get(x):
                    for y, to in facing:
                        if y in after and after[y] < until and after[y] <= to:
                            known = False
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def last_token(self, text: str, end: int, before: list[tuple[str, int]], close: str = "") -> tuple[str, int]:
        """The last token of a word's first `end` letters, and their number of tokens.
        before has both for every shorter prefix; close is END if the word ends here."""
        for start in range(max(0, end - self.longest), end):
            token = text[start:end] + close
            if token in self.vocabulary and (not start or self.stay_apart(before[start][0], token)):
                return token, before[start][1] + 1
        raise ValueError(f"the vocabulary has no token for {text[end - 1]!r}")

    def prefixes(self, text: str) -> list[tuple[str, int]]:
        """last_token() of every proper prefix.  Short ones are remembered, as words share them."""
        states = [("", 0)]
        for end in range(1, len(text)):
            state = self.begun.get(text[:end]) if end < SHORT else None
            if state is None:
                state = self.last_token(text, end, states)
                if end < SHORT:
                    self.begun[text[:end]] = state
            states.append(state)
        return states

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of every prefix of a word, in bytes, as if the word ended there."""
        text = "".join([self.letters[b] for b in word.encode()])
        states = self.prefixes(text)
        return [self.last_token(text, end, states, END)[1] for end in range(1, len(text) + 1)]

    def total(self, word: str) -> int:
        if len(self.totals) > REMEMBERED:
            self.totals.clear()
        if len(self.begun) > REMEMBERED:
            self.begun.clear()
        text = "".join([self.letters[b] for b in word.encode()])
        self.totals[word] = n = self.last_token(text, len(text), self.prefixes(text), END)[1]
        return n

    def normal(self, text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def count(self, text: str) -> int:
        """Tokens of the whole text; strings of special tokens are one token each.
        No word holds a space, so what stands between spaces is counted once and
        remembered."""
        parts = self.special.split(text) if "<" in text else [text]
        n = len(parts) - 1
        for part in parts:
            if len(self.stretches) > REMEMBERED:
                self.stretches.clear()
            stretches = part.split(" ")
            counts = [self.stretches.get(s) for s in stretches]
            if None in counts:
                counts = [self.stretch_total(s) if c is None else c for s, c in zip(stretches, counts)]
            n += sum(counts)
        return n

    def stretch_total(self, stretch: str) -> int:
        self.stretches[stretch] = n = sum([self.totals.get(w) or self.total(w) for w in self.words.findall(self.normal(stretch))])
        return n

    def table(self, text: str) -> PrefixTable:
        return PrefixTable(self, text)


class PrefixTable:
    """The count at every prefix of a text, by characters of its normal form:
    composed and lower-cased, special tokens as they are."""

    def __init__(self, counter: PrefixCounter, text: str):
        self.counter, self.text = counter, ""
        spans: list[tuple[int, int, str]] = []
        at = 0
        for found in [*counter.special.finditer(text), None]:
            part, offset = counter.normal(text[at : found.start() if found else len(text)]), len(self.text)
            spans += [(m.start() + offset, m.end() + offset, m[0]) for m in counter.words.finditer(part)]
            self.text += part
            if found:
                spans.append((len(self.text), len(self.text) + len(found[0]), ""))
                self.text, at = self.text + found[0], found.end()
        self.starts, self.ends, self.words = (list(x) for x in zip(*spans)) if spans else ([], [], [])
        self.totals = [0, *accumulate((counter.totals.get(w) or counter.total(w)) if w else 1 for w in self.words)]

    def at(self, chars: int) -> int:
        """Tokens of the first `chars` characters."""
        k = int(np.searchsorted(self.ends, chars, side="right"))
        if k == len(self.ends) or chars <= self.starts[k]:
            return self.totals[k]
        start = self.starts[k]
        if self.words[k]:
            return self.totals[k] + self.counter.word_prefixes(self.words[k][: chars - start])[-1]
        return self.totals[k] + self.counter.count(self.text[start:chars])

    def longest_within(self, budget: int) -> int:
        """Characters of the longest prefix that ends with a word, or whole text, within the budget."""
        k = int(np.searchsorted(self.totals, budget, side="right"))
        return len(self.text) if k == len(self.totals) else self.starts[k - 1]


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_documents(docs: DataFrame, vocabulary_path: str, budget: int) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens, fits_chars) per document: its UTF-8 length,
    exact token count, and how many characters of its normal form fit the budget without cutting a
    word.  Null texts count as empty, with 0 tokens.  vocabulary_path is a file
    that every executor has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(vocabulary_path)
        for batch in batches:
            sizes, counts, fits = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sizes.append(len(text.encode("utf-8", "surrogatepass")))
                counts.append(n := own.count(text))
                fits.append(own.table(text).longest_within(budget) if n > budget else len(own.normal(text)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, counts, fits))], names=["doc_id", "n_bytes", "n_tokens", "fits_chars"])

    return docs.select("doc_id", "text").mapInArrow(run, COUNTED)
