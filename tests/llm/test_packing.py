"""Sequences of whole documents: ids against the tokenizers library, places against packing item by item."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest
import tokenizers

from pricevault.llm.packing import Plan, WordIds, pack_documents, sequences
from pricevault.llm.queries import packed_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "I'm DON'T 's", "ΑΣ ΟΔΟΣ. ΣΣ", "İstanbul J̌ ǅ é ạ̀", "日本語 😀 ไทย", "<|startoftext|>a<|endoftext|> b <|x", "a\r\n\tb  123 ½", "x" * 3000, "The the, THE"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(VOCABULARY)


@pytest.mark.parametrize("text", ODD)
def test_ids_equal_the_library(library, text):
    assert np.frombuffer(WordIds(VOCABULARY).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def one_by_one(counts: dict[int, int], capacity: int) -> int:
    """Sequences needed when every piece is placed on its own."""
    items = sorted((length for length, n in counts.items() for _ in range(n)), reverse=True)
    long, gaps = [x for x in items if 3 * x > capacity], []
    while long:
        gap = capacity - long.pop(0)
        partner = next((i for i, x in enumerate(long) if x <= gap), None)
        gaps.append(gap if partner is None else gap - long.pop(partner))
    gaps.sort()
    for length in (x for x in items if 3 * x <= capacity):
        at = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(60))
def test_plan_equals_packing_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 20, 100, 2048])
    counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(rng.randint(0, 60))}
    plan = Plan(counts, capacity)
    rows, places = sorted(plan.rows), {}
    for i, (length, since, first, each, offset) in enumerate(rows):
        until = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
        for k in range(until - since):
            places.setdefault(first + k // each, []).append((offset + k % each * length, length))
    assert sum(map(len, places.values())) == sum(counts.values())
    assert len(places) == plan.sequences == one_by_one(counts, capacity)
    for pieces in places.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_a_plan_stays_small():
    plan = Plan({length: 10**9 + length % 7 for length in range(1, 2049)}, 2048)
    assert len(plan.rows) < 5 * 2048


def test_documents_come_back_whole(spark, library):
    texts = [(i % 9, text, i) for i, text in enumerate([*ODD, None, "", *("word " * n for n in (1, 5, 30, 70, 200))])]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, length int")
    packed = pack_documents(docs.repartition(3), VOCABULARY, capacity=64, keep_ids=True).cache()
    ids = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed).collect()}
    rows = packed.collect()
    assert all(len(x) <= 64 for x in ids.values()) and sum(map(len, ids.values())) == sum(r.length for r in rows)
    found = {}
    for r in rows:
        part = ids[r.sequence_id][r.offset : r.offset + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        found.setdefault(r.doc_id, []).append((r.start, r.piece, part))
    expected = {}
    for doc_id, text, _ in texts:
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.setdefault(doc_id, []).extend((at, at // 64, whole[at : at + 64]) for at in range(0, len(whole), 64))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_query_fills_its_sequences(spark, small_dir):
    packed = packed_documents(spark, small_dir)
    used = packed.groupBy("sequence_id").agg({"length": "sum", "offset": "min"}).collect()
    total = sum(r["sum(length)"] for r in used)
    assert max(r["sum(length)"] for r in used) <= 2048 and {r["min(offset)"] for r in used} == {0}
    assert len(used) <= 1.05 * total / 2048 + 1
