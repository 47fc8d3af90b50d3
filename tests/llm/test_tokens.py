"""Token counts and ids against the tokenizers and sentencepiece libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from pricevault.llm.pieces import Encoder, encode_documents
from pricevault.llm.token_counts import PrefixCounter, count_documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = [
    "", " ", "  a", " a  b ", "\n\t x", "I'm DON'T it's 'tis '' 's", "ΑΣ ΟΔΟΣ. ΣΣ", "İstanbul Straße ǅ", "é ạ̀", "日本語 한국어 ไทย",
    "😀😀 👩‍👩‍👧", "<|startoftext|>a<|endoftext|> b", "a<|endoftext|", "<s> </s> <unk> <0x41>", "▁a ▁▁b", "a▁", "123 4567 ½ ²", "²." * 3,
    "\x01\x1c\x1f\x85​ 　z", "...!!!???", "a\r\nb", "﻿a", "ﬁ ﬂ", "_under_score__", "x" * 3000, "the" * 700,
]


def made_up(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(["the", "ing", "er", " ", " ", "É", "ß", "'s", "1", ",", "\n", "x", "ond", "☃"]) for _ in range(300))


@pytest.mark.parametrize("text", [*ODD, *map(made_up, range(12))])
def test_counts_and_ids_equal_the_libraries(text):
    expected = tokenizers.Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).ids
    assert counter.count(text) == len(expected) == counter.table(text).totals[-1]
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ids = library.encode(text, add_bos=True, add_eos=True)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids
    assert encoder.decode(encoder.encode([text])) == [library.decode(ids)]
    assert encoder.corrected == 0


@pytest.mark.parametrize("text", [*ODD[:20], made_up(99)[:150]])
def test_count_at_every_prefix(text):
    library, table = tokenizers.Tokenizer.from_file(WORDS), counter.table(text)
    if "<|" in text:
        return  # a cut special token is ordinary text, which is lower-cased already
    for chars in range(len(table.text) + 1):
        assert table.at(chars) == len(library.encode(table.text[:chars], add_special_tokens=False).ids)


def test_budget():
    table = counter.table("one two three")
    assert [table.longest_within(n) for n in range(5)] == [0, 4, 8, 13, 13]


def test_documents(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "One two", 4), (None, "", 5), (7, "word " * 30_000, 6)], "doc_id bigint, text string, n_tokens int")
    assert sorted(map(tuple, count_documents(docs, WORDS, 2).collect()), key=str) == sorted([(1, 0, 0, 0), (1, 7, 2, 7), (None, 0, 0, 0), (7, 150_000, 30_000, 10)], key=str)
    rows = {(r.doc_id, r.decoded): r for r in encode_documents(docs, PIECES).collect()}
    assert rows[1, ""].ids == rows[None, ""].ids and len(rows[1, ""].ids) == 8
    assert rows[1, "One two"].corrected == 0 and (7, "word " * 30_000) in rows
    assert count_documents(docs.limit(0), WORDS, 2).count() == encode_documents(docs.limit(0), PIECES).count() == 0


counter, encoder = PrefixCounter(WORDS), Encoder(PIECES)
