"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from pricevault.llm import simhash


def plain_fingerprint(text, shingle=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    pieces = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(fps, radius):
    roots = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= radius:
                old, new = max(roots[i], roots[j]), min(roots[i], roots[j])
                roots = [new if r == old else r for r in roots]
    return roots


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two THREE", "a b c d", "a b c d e a b c d e", "ÀÉ b\x0bc\x0cd e f g", "x " * 70000])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_fingerprint_column_matches_spark_hash(spark):
    row = spark.sql("select xxhash64('a b c d') as h").first()
    assert simhash.fingerprint("A b  c\nd") == row.h % (1 << 64)


def clustered(seed, n):
    """Made-up fingerprints: chains and clusters of near ones, and some far from all."""
    rng = np.random.default_rng(seed)
    fps = [int(x) for x in rng.integers(0, 1 << 63, n // 4)]
    while len(fps) < n:
        near = fps[int(rng.integers(0, len(fps)))]
        for bit in rng.choice(64, int(rng.integers(1, 8)), replace=False):
            near ^= 1 << int(bit)
        fps.append(near)
    return list(dict.fromkeys(fps))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_groups(radius):
    fps = clustered(radius, 300)
    tiles = np.sort(np.arange(len(fps)) % 3)
    expected = []
    for tile in range(3):
        own = [f for f, t in zip(fps, tiles) if t == tile]
        expected += [r + len(expected) for r in plain_roots(own, radius)]
    assert simhash.bit_sliced_groups(np.array(fps, np.uint64), tiles, radius).tolist() == expected


@pytest.mark.parametrize("n,groups", [(2, 1), (65, 1), (128, 64), (900, 1)])
def test_planes_of_any_shape(n, groups):
    fps = np.arange(n, dtype=np.uint64) << np.uint64(40)
    tiles = np.sort(np.arange(n) % groups)
    labels = simhash.bit_sliced_groups(fps, tiles, 7)
    assert len(set(labels.tolist())) == groups


@pytest.mark.parametrize("blocks,tile", [(5, 1 << 13), (6, 1 << 13), (5, 16)])
def test_no_link_is_lost(spark, monkeypatch, blocks, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    fps = clustered(11, 250)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    edges = simhash.near_links(spark.createDataFrame([(f,) for f in signed], "fp bigint"), 4, blocks)
    got = {r.node: r.root for r in simhash.connected(edges).collect()}
    groups = {}
    for fp, root in zip(signed, plain_roots(fps, 4)):
        groups.setdefault(root, set()).add(fp)
    for members in groups.values():
        assert len({got.get(m, m) for m in members}) == 1
    assert len({got.get(m, m) for m in signed}) == len(groups)


def test_groups_and_survivors(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(4, long, "b"), (2, long + " end", "a"), (9, None, None), (7, "", "c"), (5, "quite another text here now", "c"), (None, long, "a"), (2, long + " end", "a"), (None, "alone in the world it is", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, fp int")
    groups = sorted(((r.doc_id, r.component_id) for r in simhash.group_documents(docs).collect()), key=str)
    assert groups == sorted([(4, 2), (2, 2), (2, 2), (9, 7), (7, 7), (5, 5), (None, 2), (None, None)], key=str)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 5, 7, None]


def test_unlike_texts_stay_without_a_doc_id_of_their_own(spark):
    copied = " ".join(f"word{i}" for i in range(400))
    alone = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(1, copied), (None, copied), (None, copied), (None, alone[0]), (None, alone[1]), (3, alone[2]), (3, alone[3]), (None, alone[3])]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, copied), (None, alone[0]), (None, alone[1]), (3, alone[2]), (3, alone[3])], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.group_documents(docs).count() == 0
    assert simhash.one_per_group(docs).count() == 0
