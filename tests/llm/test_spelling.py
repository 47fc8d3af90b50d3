"""Near words and usual forms against a comparison of all words with each other."""

from __future__ import annotations

import random

from pricevault.llm.spelling import count_words, group_variants, near_words


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plainly(words: dict[str, int], ratio: int) -> set[tuple]:
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: b if b and words[b] >= ratio * words[a] else None for a, b in best.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {(a, form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()}


def check(spark, words: dict[str, int], ratio: int = 10) -> None:
    table = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n bigint, form int")
    assert set(map(tuple, group_variants(table, ratio).collect())) == plainly(words, ratio)


def test_random_words(spark):
    """The words are made up of few letters, so that many are near."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))): 10 ** rng.randint(0, 5) for _ in range(700)}
    check(spark, words, ratio=10)


def test_chains_runs_and_long_words(spark):
    words = {"colour" + "s" * k: 10**k for k in range(12)}  # every form has a more frequent one
    words |= {"aaaaaaa": 5, "aaaaaaaa": 5, "aaaaaaaaa": 90, "straße": 3, "strasse": 40, "straβe": 30, "日本語の本": 2, "日本の本": 50}
    long = "lorem" * 300
    words |= {long: 1, long[:700] + long[701:]: 10, long[:-1]: 3, "x" + long: 100, long[:20] + "é" + long[21:]: 4}
    check(spark, words)


def test_ties_take_the_first_in_code_point_order(spark):
    check(spark, {"handler": 1, "hendler": 20, "hundler": 20, "händler": 20, "handlers": 20})


def test_counting(spark):
    docs = spark.createDataFrame([(1, "Grüße GRÜßE grüßend grüßenD×x", 1), (1, "GRüßEND-grüßend_x", 2), (None, None, 3), (2, "", 4), (3, "seventy " * 50_000, 5)], "doc_id bigint, text string, n int")
    assert set(map(tuple, count_words(docs).collect())) == {("grüßend", 3), ("seventy", 50_000)}
    assert set(map(tuple, count_words(docs, 5, 1).collect())) == {("grüße", 1), ("grÜße", 1), ("grüßend", 3), ("grüßend×x", 1), ("seventy", 50_000)}
    assert count_words(docs.limit(0)).count() == near_words(count_words(docs.limit(0))).count() == group_variants(count_words(docs.limit(0))).count() == 0
