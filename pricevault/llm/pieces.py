"""Encoding and decoding with the merge-type vocabulary of a SentencePiece model.

Pairs of adjacent symbols wait in an agenda and merge in order of score.  No
piece of such a vocabulary runs from a letter into a space, so a text falls
into stretches, each some spaces and what follows them, that merge on their
own.  Each task keeps the ids of the stretches it has met.  Stretches that are
new in an Arrow batch are also encoded by the sentencepiece library, whose ids
count where the two differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from pricevault.llm.merges import merge

SPACE = "▁"
STRETCHES = re.compile(" *[^ ]+| +").findall
#: Stretches that a task remembers, and documents that it returns at once.
REMEMBERED = 800_000
ROWS_AT_ONCE = 256

ENCODED = "doc_id bigint, ids binary, decoded string, corrected bigint"


class Encoder:
    """Encodes texts as the library does with this model, between begin and end ids."""

    def __init__(self, model_path: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_path)
        usual = [i for i in range(lib.get_piece_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.codes = [i.to_bytes(4, "little") for i in range(lib.get_piece_size())]
        self.ids = {lib.id_to_piece(i): self.codes[i] for i in usual}
        by_score = sorted(usual, key=lambda i: (-lib.get_score(i), i))
        self.ranks = {lib.id_to_piece(i): place for place, i in enumerate(by_score)}
        self.bytes = [self.codes[lib.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError(f"{model_path} joins spaces to what comes before them")
        self.runs = runs_of(self.ids).findall
        self.known_runs: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.corrected = 0

    def run_ids(self, run: str) -> bytes:
        """Ids of one run by merging; characters without a piece become bytes."""
        ids = self.ids
        out = b"".join([ids[p] if p in ids else b"".join([self.bytes[b] for b in p.encode()]) for p in merge(list(run), self.ranks)])
        if len(self.known_runs) > REMEMBERED:
            self.known_runs.clear()
        self.known_runs[run] = out
        return out

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches and check them against the library, which puts a
        space before what it is given and so can't be asked for a lone one."""
        for stretch, expected in zip(stretches, self.library.encode([s[1:] for s in stretches], num_threads=1)):
            ids = b"".join([self.known_runs.get(run) or self.run_ids(run) for run in self.runs(stretch.replace(" ", SPACE))])
            if len(stretch) > 1 and ids != (checked := b"".join([self.codes[i] for i in expected])):
                ids, self.corrected = checked, self.corrected + 1
            self.known[stretch] = ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split, found, known = [], [], self.known.get
        for text in texts:
            split.append(STRETCHES(" " + text.replace(SPACE, " ")) if text else [])
            found.append([known(s) for s in split[-1]])
        if new := {s for own, ids in zip(split, found) if None in ids for s, i in zip(own, ids) if i is None}:
            self.learn(list(new))
            found = [[known(s) for s in own] if None in ids else ids for own, ids in zip(split, found)]
        begin, end = self.codes[self.library.bos_id()], self.codes[self.library.eos_id()]
        return [b"".join([begin, *ids, end]) for ids in found]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(i, "<u4").tolist() for i in ids], num_threads=1)


def runs_of(pieces: Iterable[str]) -> re.Pattern:
    """What a text can be cut into without cutting a piece: spaces with the letters
    after them, and runs of other characters; or just what follows spaces, if
    the vocabulary joins letters to others."""
    inner = [p.lstrip(SPACE) for p in pieces]
    letter = "[^\\W\\d_" + "".join(sorted({re.escape(c) for p in inner for c in p if not c.isalpha() and re.match(r"[^\W\d_]", c)})) + "]"
    if any(re.search(f"{letter}(?!{letter}).|(?!{letter}).{letter}", p, re.S) for p in inner):
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
    return re.compile(f"{SPACE}*{letter}+|{SPACE}*(?:(?!{letter})[^{SPACE}])+|{SPACE}+")


@lru_cache(maxsize=2)
def encoder(model_path: str) -> Encoder:
    return Encoder(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """One row (doc_id, ids, decoded, corrected) per document.

    ids are all token ids, begin and end included, as little-endian unsigned
    32-bit integers; decoded is the text that the library makes of them;
    corrected counts stretches on which the library had to correct the merging,
    at the first document of the batch in which they came up.  Null texts count as empty, and
    an empty text has the begin and end ids only.  model_path is a file that
    every executor has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                before = own.corrected
                ids = own.encode([text or "" for text in part.column(1).to_pylist()])
                corrected = [own.corrected - before] + [0] * (len(ids) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(own.decode(ids), pa.string()), pa.array(corrected, pa.int64())],
                    names=["doc_id", "ids", "decoded", "corrected"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)
