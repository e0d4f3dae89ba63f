"""Collocations and their trie against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelfx.llm import collocations


def by_force(rows: list[tuple[str | None, str | None]], least: int, longest: int, most: int) -> list[tuple]:
    times, total = {}, Counter()
    for lang, text in rows:
        found = times.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in times.items():
        scored = []
        for phrase, a in found.items():
            if a < least or len(phrase) < 2:
                continue
            inside = [q for q, b in found.items() if b >= max(a, least) and len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            cuts = [(1000 * a * total[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            if not inside:
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most", [2000, 7])
def test_collocations(spark, most):
    rnd = random.Random(5)
    vocabulary = ["the", "The", "of", "New York", "été", "Ünder", "x\0y", "a b", "ad hoc committee on rules now", "-", "中文"]
    # Made-up texts with frequent phrases, one very long, one repeated, null texts and languages.
    rows = [(rnd.choice(["en", "fr", None]), "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "\t ", ". ", "\n"]) for _ in range(rnd.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " . "), ("fr", "the of " * 5000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "lang string, text string, rank int, phrase string").repartition(5)
    got = collocations.collocations(docs, least_times=12, most=most)
    assert sorted(map(tuple, got.collect())) == by_force(rows, 12, 5, most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_bursts_and_spills_whole_subtrees():
    rnd = np.random.default_rng(3)
    trie, want, spilled = collocations.PhraseTrie(burst=20), Counter(), Counter()
    for _ in range(20):
        rows = rnd.integers(1, 7, (300, 4)).astype(">u4")
        rows[rnd.random(300) < 0.3, 3] = 0
        rows = rows[np.lexsort(rows.T[::-1])]
        want.update(map(tuple, rows.tolist()))
        trie.add(rows)
        if trie.size > 600:
            part = trie.take_largest(300)
            assert trie.size <= 300 and not trie.children.keys() & part.children.keys()
            for found, counts in part.runs(4):
                assert np.array_equal(np.lexsort(found.T[::-1]), np.arange(len(found)))
                spilled.update(dict(zip(map(tuple, found.tolist()), counts.tolist())))
    for found, counts in trie.runs(4):
        spilled.update(dict(zip(map(tuple, found.tolist()), counts.tolist())))
    assert spilled == want


def test_filter_never_misses(spark):
    words = [(lang, f"w{i}") for lang in ("en", "fr") for i in range(500)]
    bits = collocations.bit_filter(spark.createDataFrame(words, "lang string, phrase string"))
    assert collocations.passes(bits, collocations.hash_words("en", [w.encode() for lang, w in words if lang == "en"])).all()
    assert collocations.passes(bits, collocations.hash_words("de", [b"z%d" % i for i in range(5000)])).mean() < 0.01


def test_small_containers_are_sorted_as_one():
    rnd = np.random.default_rng(4)
    # Word 500 has so many phrases that its container bursts; the others have about two each.
    rows = np.concatenate([rnd.integers(1, 1000, (2000, 3)), np.column_stack([np.full(900, 500), rnd.integers(1, 1000, (900, 2))])]).astype(">u4")
    rows = rows[np.lexsort(rows.T[::-1])]
    trie = collocations.PhraseTrie(burst=100)
    trie.add(rows)
    runs = list(trie.runs(3))
    assert len(runs) == 3 and [len(set(found[:, 0].tolist())) > 1 for found, _ in runs] == [True, False, True]
    want = Counter(map(tuple, rows.tolist()))
    assert [tuple(r) for found, _ in runs for r in found.tolist()] == sorted(want)
    assert [n for _, counts in runs for n in counts.tolist()] == [want[r] for r in sorted(want)]
