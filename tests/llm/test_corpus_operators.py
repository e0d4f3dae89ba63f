"""Mixing, classification, packing, coded ids, fingerprints, licences and archives on made-up rows."""

from __future__ import annotations

import gc
import hashlib
import math
import os
import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelfx.llm import huffman, licences, mixing, multiset_hash, packing, quality, tokens, warc

WORDS = ["alpha", "Beta", "gamma,", "delta", "été", "x1", "don't", "好的", "...", "end"]


def made_up(n: int, seed: int = 1) -> dict[int, str | None]:
    """Texts with nulls, blanks, copies and a very long one."""
    rnd = random.Random(seed)
    docs = {0: None, 3: "", 4: " \n ", 7: "hello <|endoftext|> world <|ENDOFTEXT|>", 5: "word " * 30_000, 6: "a￿b c"}
    for i in range(n):
        docs[10 + 3 * i] = rnd.choice([" ", "  ", "\n"]).join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 900)))
    docs[10**12] = docs[10]
    return docs


def table(spark, docs, extra="1"):
    return spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("start", F.lit(extra)).withColumn("n", F.lit(2))


def ids_of(path, text):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], path))
    return [*t.encode(text or "", add_special_tokens=False).ids, 2]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_agrees_with_the_tokenizer_on_whole_texts(file):
    rnd = random.Random(1)
    symbols = ["a", "B", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u2009", "\u0085", "\u200b", "é", "\u0301", "中", "'s", "1", "!", "\r\n", "\x1f", "İ", "ﬁ"]
    texts = [None, "", " ", *("".join(rnd.choices(symbols, k=rnd.randint(1, 25))) for _ in range(3000))]
    encoder = tokens.TextEncoder(tokens.tokenizer_json(file), cached_units=500)
    for part in (pa.array(texts[:1500]), pa.array(texts).slice(1000), pa.array(texts[:1]), pa.array(texts[:0], pa.string())):
        ids, counts = encoder.encode(part)
        whole = encoder.tokenizer.encode_batch([t or "" for t in part.to_pylist()], add_special_tokens=False)
        assert counts.tolist() == [len(c.ids) for c in whole]
        assert ids.tolist() == [i for c in whole for i in c.ids]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_keeps_marks_with_their_letters(file):
    # Made up: small letters that compose where their capitals don't, and marks in an order that only a capital leaves behind.
    texts = ["J\u030c j\u030c", "j\u030c", "J", "\u030c", "İ\u0331 \u0307\u0331", "\u0307\u0331", "H\u0331,h\u0331.", "ΟΔΟΣ. Σ,a_b-c's"]
    encoder = tokens.TextEncoder(tokens.tokenizer_json(file))
    whole = [c.ids for c in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for part in ([*zip(texts, whole)], [*zip(texts, whole)][::-1]):
        ids, counts = encoder.encode(pa.array([t for t, _ in part]))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [w for _, w in part]


def test_encoder_learns_a_word_once_wherever_it_stands():
    encoder = tokens.TextEncoder(tokens.tokenizer_json("word_bpe_49k.json"))
    encoder.encode(pa.array(["Harbour harbour, (harbour)\nHARBOUR.", "harbour\tharbour; harbour"]))
    assert set(encoder.known) == {"harbour", "(harbour", "(", ")", ",", ".", ";"}


def test_encoder_frees_its_memory_at_once():
    encoder = tokens.TextEncoder(tokens.tokenizer_json("word_bpe_49k.json"))
    encoder.encode(pa.array(["some words"]))
    gone = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert gone() is None
    finally:
        gc.enable()


def test_packing(spark):
    docs = made_up(40)
    pieces = packing.pack(table(spark, docs), tokens.tokenizer_json("word_bpe_49k.json"), 2, window=256, shard_tokens=3000).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc, text in docs.items():
        ids, at = ids_of("word_bpe_49k.json", text), 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and bytes(p.ids) == packed(ids[at : at + p.length])
            at += p.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack(table(spark, docs).limit(0), tokens.tokenizer_json("word_bpe_49k.json"), 2).count() == 0


def test_pipeline_returns_the_ids_of_every_copy(spark):
    docs = {i: f"{WORDS[i % 10]} text {i}" for i in range(60)}
    rows = table(spark, docs).withColumn("source", F.when(F.col("doc_id") < 4, "small").otherwise("big"))
    mixed = corpus_pipeline.mix_sources(spark, rows, "").cache()
    found = {}
    for p in sorted(corpus_pipeline.pack(spark, mixed, "").collect(), key=lambda p: p.start):
        found[p.doc_id, p.copy] = found.get((p.doc_id, p.copy), b"") + bytes(p.ids)
    assert max(copy for _, copy in found) > 1
    assert found == {(r.doc_id, r.copy): packed(ids_of("word_bpe_49k.json", docs[r.doc_id])) for r in mixed.collect()}


def test_best_neighbour_comes_first():
    docs = [np.array(x) for x in ([1, 2, 3, 4], [1, 9, 9, 9], [1, 2, 3, 5], [7, 7, 8, 8])]
    seen = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=10)
    index = packing.Shard(docs, np.log1p((4 - seen + 0.5) / (seen + 0.5)))
    assert index.neighbours(0, np.array([False, True, True, True]), 5).tolist() == [2, 1]


def test_coded_ids(spark):
    docs = made_up(40, 2)
    got = {r.doc_id: r for r in huffman.stored_ids(table(spark, docs), tokens.tokenizer_json("byte_bpe_50k.json"), 2).collect()}
    start = 0
    for doc in sorted(docs):
        ids = ids_of("byte_bpe_50k.json", docs[doc])
        assert (got[doc].start, got[doc].n_tokens, bytes(got[doc].ids)) == (start, len(ids), packed(ids))
        start += len(ids)
    assert huffman.stored_ids(table(spark, docs).limit(0), tokens.tokenizer_json("byte_bpe_50k.json"), 2).count() == 0


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 1], [1] * 9, [2**k for k in range(30)], [0, 0]])
def test_code_is_complete_and_short(counts):
    counts = np.array(counts)
    lengths = huffman.code_lengths(counts, longest=12 if len(counts) < 20 else 6)
    used = lengths[counts > 0].astype(int)
    assert (lengths[counts == 0] == 0).all() and (used <= 12).all()
    if len(used) > 1:
        assert sum(2.0**-n for n in used) == 1
    if len(counts) == 30:
        assert used.max() == 6 and (np.diff(used) <= 0).all()


def test_fingerprints(spark):
    docs = made_up(30, 3)
    ids, got = sorted(docs), {r.doc_id: r for r in multiset_hash.compare_edits(table(spark, docs)).collect()}
    assert sorted(got) == ids
    for doc, following in zip(ids, [*ids[1:], ids[0]]):
        text, after = docs[doc] or "", docs[following] or ""
        half = len(text) // 2
        new = text[: len(text) - half] + after[:half]
        assert got[doc].n_chars == len(text) and got[doc].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert (got[doc].fingerprint == got[doc].edited_fingerprint) == (new == text)
        assert 0 <= got[doc].near_next <= 1 and 0 <= got[doc].near_edited <= 1
    few = multiset_hash.with_next(table(spark, docs), "doc_id", "text", block_rows=5)
    assert few.where("own").count() == len(docs) and few.select("block").distinct().count() > 3
    assert multiset_hash.compare_edits(table(spark, docs).limit(0)).count() == 0


def test_likeness_of_short_and_repeated_lines():
    lines = [f"item {i}" for i in range(200)]
    a, b = (multiset_hash.fingerprint("\n".join(x)) for x in (lines, [*lines[:-1], "other"]))
    c = multiset_hash.fingerprint("\n".join(f"thing {i}" for i in range(200)))
    assert multiset_hash.likeness(a, b) > 0.9 > 0.2 > multiset_hash.likeness(a, c)
    many = "the same line of some length\n" * 40_000
    half = many[: len(many) // 2] + "something else entirely, once\n" * 3
    assert multiset_hash.likeness(multiset_hash.fingerprint(many), multiset_hash.fingerprint(half)) > 0.7
    assert multiset_hash.likeness(a, multiset_hash.fingerprint("")) == 0.0


def test_fingerprints_add_up():
    a, b, c = "first paragraph of some length", "second one, also long enough", "third"
    whole = multiset_hash.fingerprint("\n".join([a, b, c]))
    assert np.array_equal(whole, multiset_hash.fingerprint("\n".join([c, a, b])))
    assert np.array_equal(whole - multiset_hash.fingerprint(b), multiset_hash.fingerprint(f"{a}\n{c}"))
    assert not np.array_equal(multiset_hash.fingerprint(f"{a}\n{a}"), multiset_hash.fingerprint(a))


def test_mixing(spark):
    rows = [(i, None if i % 50 == 0 else "text", "big" if i % 10 else None if i % 20 else "small", 7) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.mix_sources(docs, {"big": 0.5, "small": 0.45, "": 0.05}, copy_column="copy")
    got = mixed.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("copy") == 1).alias("docs")).collect()
    for source, size, share in (("big", 18_000, 0.5), ("small", 1000, 0.45), (None, 1000, 0.05)):
        r, rate = next(r for r in got if r.source == source), 20_000 * share / size
        assert abs(r.n - rate * size) < 5 * math.sqrt(rate * size)
        assert abs(r.docs - size * (1 - math.exp(-rate))) < 5 * math.sqrt(size * math.exp(-rate)) + 1
    assert mixed.drop("copy").columns == docs.columns and mixed.agg(F.count_distinct("doc_id", "copy")).first()[0] == mixed.count()
    heavy = mixing.mix_sources(docs.limit(40), {"big": 1.0}, copy_column="copy")
    assert heavy.where("source != 'big'").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    # A column with the name of the copies' number gives way to it.
    clash = mixing.mix_sources(docs.withColumn("Copy", F.lit("x")), copy_column="copy")
    assert clash.columns == [*docs.columns, "copy"] and clash.agg(F.max("copy")).first()[0] >= 1


def test_quality_on_held_out_rows(spark):
    rnd = random.Random(4)

    def text(grade):
        words = [rnd.choice(WORDS) + str(rnd.randrange(200)) for _ in range(rnd.randint(20, 200))]
        return " ".join([*words, *{0: ["insult"], 1: ["%%%"], 2: []}[grade]])  # made-up marks of toxic and poor texts

    grades = [rnd.choice([0, 1, 2, 2, 2, 2]) for _ in range(1500)]
    docs = spark.createDataFrame([(i, text(g), "k") for i, g in enumerate(grades)] + [(5000, None, "k"), (5001, "", "k")], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(g == 2), int(g == 0)) for i, g in enumerate(grades[:900])] + [(1, None, None)], "doc_id long, quality int, toxic int")
    rated = quality.rate(docs, quality.train(docs, quality.graded(labels))).select("row.doc_id", "expected_grade", "kept").collect()
    assert len(rated) == 1502
    right = [r.kept == (grades[r.doc_id] == 2) for r in rated if 900 <= r.doc_id < 5000]
    assert sum(right) > 0.97 * len(right)
    mean = [np.mean([r.expected_grade for r in rated if 900 <= r.doc_id < 5000 and grades[r.doc_id] == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and quality.keep_good(docs, labels.limit(0)).count() == 1502
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_licences_against_all_pairs(spark):
    lines = ["Released under the MIT license", "LICENSED under the: Apache License, Version 2.0", "Licensed under the Apache License", "nothing here", "", None,
             "word " * 20_000, "Intro line\nLicensed under CC BY-NC 4.0.\nmore", licences.NOTICES["GPL-3.0"][1], licences.NOTICES["GPL-3.0"][1].replace(", ", ",\n")]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").withColumn("dice", F.lit("x"))

    def pairs(text):
        words = licences.words_of(text)
        return {*zip(words, words[1:])}

    for r in licences.find_licences(docs).collect():
        best = (0.0, None)
        for unit in [*(lines[r.doc_id] or "").split("\n"), lines[r.doc_id] or ""]:
            for name, notices in licences.NOTICES.items():
                for a, b in ((pairs(unit), pairs(n)) for n in notices):
                    best = max(best, (2 * len(a & b) / (len(a) + len(b)), name), key=lambda x: x[0])
        assert (r.licence, r.dice) == ((best[1], pytest.approx(best[0])) if best[0] >= 0.8 else (None, None)), r
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_every_licence_in_longer_texts(spark):
    notices = licences.all_notices()
    prose = " ".join(WORDS * 30)
    texts = {
        1: (notices["MIT"][-1].replace("<year> <copyright holders>", "2021 A. Writer"), {"MIT"}),
        2: (f"{prose}\n{notices['GPL-3.0'][-1]}\n{prose}", {"GPL-3.0"}),
        3: ("Copyright 2021 X. Licensed under the MIT License. All rights reserved.", {"MIT"}),
        4: (f"{prose} Licensed under the\nApache License, Version 2.0. {prose}\nLicensed under CC BY 4.0.\n{prose}", {"Apache-2.0", "CC-BY-4.0"}),
        5: (f"{prose}\n{notices['CC-BY-NC-4.0'][0]}\n{prose}", {"CC-BY-NC-4.0"}),
        6: (prose, {None}),
    }
    got = licences.find_licences(spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")).collect()
    assert {i: {r.licence for r in got if r.doc_id == i} for i in texts} == {i: found for i, (_, found) in texts.items()}
    assert len(got) == 7


def test_archives(spark):
    page = "<p>" + "same page " * 30 + "é</p>"
    rows = [(1, "http://b.example.org/x?q=1", page), (2, "http://a.example.org/y", page), (3, None, None), (4, "no url", "short"), (5, "https://A.example.org/y", "short"),
            (6, "http://b.example.org/x?q=1", page), (7, "http://example.org:80/\r\nx", "z" * 200_000), (8, "http://c.net", "\r\n\r\n" * 40)]
    rows += [(100 + i, f"http://h{i % 7}.example.net/{i}", f"page {i % 90} " * 20) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit(1))
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html, i)
    want = set()
    for i, _, html in rows:
        data = (html or "").encode()
        to = first[html] if len(data) >= 100 and first[html] < i else None
        want.add((i, len(data), hashlib.sha256(data).hexdigest(), "response" if to is None else "revisit", to))
    got = warc.archive_pages(pages).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want
    assert warc.archive_pages(pages.limit(0)).count() == 0
