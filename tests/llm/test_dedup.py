"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelfx.llm import components, exact_dedup, simhash


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# Made-up rows: null, empty, blank, repeated, accented and long texts, and a column named like the result's.
ROWS = [(1, "Abc", 9), (2, "aBC", 9), (3, None, 9), (4, "", 9), (5, "É", 9), (6, "é", 9), (7, " ", 9),
        (8, "abc", 9), (8, "abc", 9), (9, "x" * 300_000, 9), (10, "X" * 300_000, 9), (11, "abd", 9)]
SCHEMA = "doc_id long, text string, keep_id int"


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.substring(c, 1, 1)], ids=["sha256", "colliding"])
def test_exact_copies(spark, digest):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(lower_ascii(text), []).append(i)
    want = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.mark_copies(docs, digest=digest).collect())) == want
    kept = exact_dedup.drop_copies(docs, digest=digest)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(docs).count() == exact_dedup.drop_copies(docs).count() == 0
    assert simhash.near_copies(docs).count() == simhash.drop_near_copies(docs).count() == 0


def plain_fingerprint(text):
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", lower_ascii(text)) if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, limit):
    """Smallest id reachable from each id, by comparing all pairs."""
    best = {i: i for i in prints}
    while True:
        new = {i: min(best[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= limit) for i in prints}
        if new == best:
            return best
        best = new


def test_near_copies(spark):
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choice("abcdefg") for _ in range(4)) for _ in range(400)]
    texts = [None, "", " \t", "one", "ONE", "one two", "Überall  ÜBER\x0ball x"]
    for _ in range(25):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randint(100, 600))]
        for _ in range(rnd.randint(1, 6)):
            texts.append(" ".join(words))
            words[rnd.randrange(len(words))] = "changed"
    docs = spark.createDataFrame([(i * 7 % 1009, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {i * 7 % 1009: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = groups_of(prints, 3)
    got = simhash.near_copies(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(want)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("seed", range(4))
def test_gray_index_finds_all_links(seed):
    rnd = np.random.default_rng(seed)
    centres = rnd.integers(0, 1 << 63, 6, dtype=np.uint64)
    bits = np.unique(np.concatenate([c ^ (np.uint64(1) << rnd.integers(0, 12, 80, dtype=np.uint64)) ^ (np.uint64(1) << rnd.integers(0, 40, 80, dtype=np.uint64)) for c in centres]))
    cell = (bits >> np.uint64(60)).astype(np.int64)
    order = np.lexsort((simhash.gray_rank(bits), cell))
    bits, cell = bits[order], cell[order]
    a, b = simhash.link_cells(bits, cell, 3, tests=500)
    near = (np.bitwise_count(bits[:, None] ^ bits[None]) <= 3) & (cell[:, None] == cell[None])
    want = np.arange(len(bits))
    while not np.array_equal(new := np.where(near, want, len(bits)).min(1), want):
        want = new
    got = np.arange(len(bits))
    got[a] = b
    assert np.array_equal(got, want)


def test_components(spark):
    rnd = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rnd.randrange(60), rnd.randrange(60)) for _ in range(35)] + [(7, 7), (1000, 999)]
    best = {v: v for e in edges for v in e}
    for _ in best:
        for a, b in edges:
            best[a] = best[b] = min(best[a], best[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.vertex: r.component for r in got} == {v: c for v, c in best.items() if v != c}
