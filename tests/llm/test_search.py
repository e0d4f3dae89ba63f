"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelfx.llm import search


def terms(text: str | None) -> list[str]:
    return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_force(docs: list[tuple[int, str | None]], items: dict[int, str | None], most: int) -> list[tuple]:
    found = [(i, Counter(terms(t))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    n, total = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(w for _, c in found for w in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in found:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text) if w in c)
            scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [300, 1_000_000])
def test_search(spark, block):
    rnd = random.Random(block)
    words = [*"abcdefghijklmnop", "été", "Ünder", "X1", "中文", "don't", "a-b"]
    weights = [1 / k for k in range(1, len(words) + 1)]
    # Made-up texts: copies, ties, one very long, null and blank ones.
    docs = [(3 * i - 300, " ".join(rnd.choices(words, weights, k=rnd.choice([1, 5, 60, 300])))) for i in range(400)]
    docs += [(5000 + i, docs[7][1]) for i in range(60)] + [(1, None), (2, ""), (4, "..."), (2**40, "a b " * 20_000)]
    items = {k: " ".join(rnd.choices(words, k=rnd.randint(1, 40))) for k in range(25)} | {90: None, 91: "unknown", 92: docs[7][1]}
    asked = spark.createDataFrame([*items.items(), (3, items[3])], "item_id long, text string")
    table = spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, score int, terms string").repartition(3)
    got = search.search(table, asked, most=10, block_postings=block, block_items=12)
    assert sorted(map(tuple, got.collect())) == by_force(docs, items, 10)
    assert search.search(table.limit(0), asked).count() == 0 and search.search(table, asked.limit(0)).count() == 0


def test_intervals_are_searched_best_first():
    rnd = np.random.default_rng(1)
    term, document = np.nonzero(rnd.random((6, 500)) < 0.4)
    impact = rnd.integers(1, 1000, len(term))
    block = search.Block(np.arange(500) * 2, term, document, impact)
    for start, stop in ((0, 1), (3, 90), (17, 201)):
        assert block.largest(np.array([start]), np.array([stop]))[0] == start + impact[start:stop].argmax()
    times = np.array([1, 0, 3, 1, 1, 2])
    score = np.bincount(document, impact * times[term]).astype(int)
    want = sorted(((s, -2 * d) for d, s in enumerate(score.tolist())), reverse=True)[:9]
    assert sorted(block.search(np.arange(6), times, 9, [], leaf=5), reverse=True) == want
