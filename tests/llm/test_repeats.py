"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelfx.llm import repeats


def by_force(docs: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    first = {}
    data = {i: (t or "").encode() for i, t in docs.items()}
    for i in sorted(data, reverse=True):
        for s in range(len(data[i]) - length + 1):
            first[data[i][s : s + length]] = i
    out = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - length + 1):
            if first[b[s : s + length]] < i:
                gone[s : s + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[i] = (len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone[:-1]]))
    return out


@pytest.mark.parametrize("length", [50, 33])
def test_remove_repeats(spark, length):
    rnd = random.Random(length)
    # Made-up texts: shared passages of many lengths, runs of one symbol, NUL bytes, accents, nulls and copies.
    letters = "ab cé\0"
    passages = ["".join(rnd.choice(letters) for _ in range(rnd.randint(20, 200))) for _ in range(12)] + ["a" * 300, "ab" * 80, "\0" * 90]
    docs = {0: None, 5: "", 9: "short", 2**40: "a" * 1000}
    for i in range(60):
        docs[100 - i] = "".join(rnd.choice(passages) if rnd.random() < 0.4 else "".join(rnd.choice(letters) for _ in range(rnd.randint(1, 120))) for _ in range(6))
    docs[200] = docs[100]
    got = repeats.remove_repeats(spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, spans int").repartition(5), length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == by_force(docs, length)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
