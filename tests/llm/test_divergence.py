"""The source audit against exact sums in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pricevault.llm import divergence
from pricevault.llm.queries import source_divergence

TERMS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plainly(rows: list[tuple], least_docs: int, most_terms: int) -> list[tuple]:
    uses, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in TERMS.findall(text or "")]
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang, known in docs.items():
        kept = [t for t, n in known.items() if n >= least_docs]
        own = {source: uses[lang, source] for l, source in uses if l == lang}

        def shares(counts: Counter) -> dict[str, int]:
            below = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // below for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            others = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:most_terms]
            out += [(lang, s, part, item.decode(), -v, i + 1) for part, found in (("pair", others), ("term", terms)) for i, (v, item) in enumerate(found)]
    return sorted(out)


def results(audited) -> list[tuple]:
    return sorted(map(tuple, audited.select("lang", "source", "part", "item", "value", "rank").collect()))


@pytest.mark.parametrize("block", [64, 2])
def test_made_up_documents(spark, monkeypatch, block):
    """Texts, languages and sources are made up for this test."""
    monkeypatch.setattr(divergence, "BLOCK", block)
    rng = random.Random(5)
    words = ["a", "A", "ab", "Zebra", "eightlet", "ninelette", "straße", "Été", "sixteenletters00x", "seventeenlettersx", "seventeenlettersy", "x" * 40, "x" * 41, "日本語日本語日本語", "é" * 9, "_", "7", "a b"]
    rows = [(rng.choice(["de", "fr", None, ""]), rng.choice(["s1", "s2", "ß", None, "s10"]), rng.choice([" ", "", "-"]).join(rng.choices(words, k=rng.randint(0, 12)))) for _ in range(150)]
    rows += [("de", "s1", None), ("it", "only", "uno due"), ("it", "empty", None), ("de", "s2", "Long " * 20_000), *[("fr", "ß", "a ab a")] * 5]
    docs = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(rows)], "lang string, source string, text string, n int, term string")
    assert results(divergence.audit(docs, 4, 3)) == plainly(rows, 4, 3)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_many_terms_of_one_length(spark):
    rows = [("l", f"s{i % 2}", " ".join(f"{a}{b}{'q' * (i % 3 * 9)}" for a in "abcdefgh" for b in "stuvwxyz")) for i in range(12)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert results(divergence.audit(docs, 1, 500)) == plainly(rows, 1, 500)


def test_query(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "source", "text").collect()]
    assert results(source_divergence(spark, small_dir)) == plainly(rows, 30, 50)
