"""Toxicity classifier on held-out rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from panelfx.llm import toxicity


def test_learns_from_confirmed_and_unlabelled_texts(spark):
    rnd = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("al", "Be", "cé") for b in ("mo", "ri", "ta") for c in ("", "n", "s", "ly")]

    def text(toxic):
        # Made-up insults: some are whole words, one is a stem with many endings.
        insults = ["grobnik", "zorfel"] if rnd.random() < 0.5 else ["snargl" + rnd.choice(words)]
        found = [rnd.choice(words) for _ in range(rnd.randint(5, 120))] + toxic * [rnd.choice(insults) for _ in range(3)]
        rnd.shuffle(found)
        return rnd.choice([" ", ", ", "\n"]).join(found)

    toxic = [int(rnd.random() < 0.15) for _ in range(3000)]
    rows = [(i, text(t)) for i, t in enumerate(toxic)] + [(9000, None), (9001, ""), (9002, "..."), (9003, "almo " * 50_000), (5, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, score string, toxic int").repartition(4)
    # Few toxic texts are confirmed; others carry a clean label or none.
    labels = spark.createDataFrame([(i, t, 1) for i, t in enumerate(toxic) if i % 2] + [(None, 1, 1), (77_777, 1, 0), (8, None, 1), (7, toxic[7], 1)], "doc_id long, toxic int, quality int")
    got = toxicity.scored_documents(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    judged = [(toxic[r.doc_id], r.predicted) for r in got if r.held_out and r.doc_id < 3000 and r.doc_id != 5]
    assert np.mean([p for t, p in judged if t]) > 0.9 and np.mean([p for t, p in judged if not t]) < 0.01
    assert toxicity.scored_documents(docs.limit(0), labels).count() == 0
    assert {r.predicted for r in toxicity.scored_documents(docs.where("doc_id < 50"), labels.limit(0)).collect()} == {0}


def test_labels_of_held_out_documents_have_no_effect(spark):
    docs = spark.createDataFrame([(i, f"text {'foul' if i % 3 == 0 else 'fair'} {i % 11}") for i in range(400)], "doc_id long, text string")
    right = [(i, int(i % 3 == 0)) for i in range(400)]
    turned = [(i, 1 - t if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, t in right]
    one, two = ({r.doc_id: r.score for r in toxicity.scored_documents(docs, spark.createDataFrame(x, "doc_id long, toxic int")).collect()} for x in (right, turned))
    assert one == two


def test_risk_stays_positive_when_the_classes_are_separable():
    texts = pa.array(["foul word"] * 40 + ["fair word"] * 160)
    text, word = toxicity.features(texts)
    model = toxicity.fit(text, word, np.arange(200) < 20, prior=20 / 180)
    # Toxic texts among the unlabelled ones are found, though they counted as clean.
    assert (model.scores(texts)[:40] > 0.5).all() and (model.scores(texts)[40:] < 0.2).all()
