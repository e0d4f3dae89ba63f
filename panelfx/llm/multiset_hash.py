"""Fingerprints of texts as sums over their paragraphs.

Every paragraph is hashed to a wide vector; a text's fingerprint is the sum of its paragraphs'
vectors modulo 2**32.  The order of paragraphs doesn't matter, and a paragraph is inserted or
deleted by adding or subtracting its vector.  The first lanes hold the paragraph's digest, so
different multisets of paragraphs differ there.  The others count the paragraph's 12-byte
strings (a shorter paragraph counts as one string), each with a hashed lane and sign; they stay small, and their scalar product tells how
much wording two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.session import ship_package

DIGEST_LANES, LANES, GRAM = 16, 256, 12
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def fingerprint(text: str | None) -> np.ndarray:
    """The sum of the vectors of all paragraphs (lines) of a text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    paragraphs = data.split(b"\n")
    digests = b"".join([hashlib.blake2b(p, digest_size=4 * DIGEST_LANES).digest() for p in paragraphs])
    lanes = np.frombuffer(digests, "<u4").reshape(-1, DIGEST_LANES)
    total = np.zeros(LANES, np.uint32)
    total[:DIGEST_LANES] = lanes.sum(0, dtype=np.uint32)
    wide = LANES - DIGEST_LANES
    sizes = np.fromiter(map(len, paragraphs), np.int64, len(paragraphs))
    short = np.bincount(lanes[(sizes > 0) & (sizes < GRAM), 0] % (2 * wide), minlength=2 * wide)
    total[DIGEST_LANES:] += (short[:wide] - short[wide:]).astype(np.uint32)
    for at in range(0, len(data) - GRAM + 1, 1 << 18):
        part = data[at : at + (1 << 18) + GRAM - 1]
        words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,)).astype(np.uint64)
        mixed = (words[: 8 - GRAM] * MIX[0]) ^ (words[GRAM - 8 :] * MIX[1])
        mixed = (mixed ^ mixed >> np.uint64(32)) * MIX[2] >> np.uint64(33)
        breaks = np.cumsum(np.frombuffer(b"\0" + part, np.uint8) == 10)
        mixed = mixed[breaks[GRAM:] == breaks[:-GRAM]]  # strings within one paragraph
        both = np.bincount((mixed % np.uint64(2 * wide)).astype(np.int64), minlength=2 * wide)
        total[DIGEST_LANES:] += (both[:wide] - both[wide:]).astype(np.uint32)
    return total


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, else about the share of wording in common, from 0 to 1."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[DIGEST_LANES:].view(np.int32).astype(np.float64) for v in (a, b))
    size = x @ x + y @ y
    return float(np.clip(2 * (x @ y) / size, 0, 1)) if size else 0.0


def with_next(documents: DataFrame, id_column: str, text_column: str, block_rows: int = 4096) -> DataFrame:
    """Deal documents into blocks of consecutive identifiers, each followed by the next block's first one.

    Returns block, turn, doc_id, text, own, sorted within partitions: the row behind an ``own`` row is
    that of the next document (behind the last one: the first).
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    count = rows.count()
    blocks = max(1, count // block_rows)
    shares = F.array(*[F.lit(k / blocks) for k in range(blocks)])
    first = rows.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares, max(10_000, 20 * blocks)).alias("cuts")).first()
    cuts = np.unique(np.array([first.least, *(first.cuts or [])] if count else [0], np.int64))

    @F.pandas_udf("array<struct<block: int, turn: int, own: boolean>>")
    def places(ids):
        import pandas as pd

        out = []
        at = np.searchsorted(cuts, ids.to_numpy(), "right") - 1
        for block, head in zip(at.tolist(), (cuts[at] == ids.to_numpy()).tolist()):
            place = [{"block": block, "turn": 0, "own": True}]
            if head:
                place.append({"block": block - 1, "turn": 1, "own": False} if block else {"block": len(cuts) - 1, "turn": 1, "own": False})
            out.append(place)
        return pd.Series(out)

    dealt = rows.withColumn("place", F.explode(places("doc_id"))).select("place.*", "doc_id", "text")
    return dealt.repartition("block").sortWithinPartitions("block", "turn", "doc_id", "text").select("block", "doc_id", "text", "own")


def edited(text: str, following: str) -> str:
    """``text`` with its last floor(n / 2) characters replaced by as many (or all) of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version that borrows from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hexadecimal),
    near_edited and near_next (likeness to the edited text and to the next document).  Null
    counts as empty.  Repeated identifiers follow each other in the order of their texts; an empty
    table gives no rows; other columns are not read.
    """
    ship_package(documents.sparkSession)
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for b in batches:
            out = []
            for block, doc, text, own in zip(*[c.to_pylist() for c in b.columns]):
                own_print = fingerprint(text)
                if before and before[0] == block and before[3]:
                    changed = edited(before[2], text)
                    new = fingerprint(changed)
                    out.append((before[1], len(before[2]), hashlib.sha256(changed.encode()).hexdigest(), before[4].astype("<u4").tobytes().hex(),
                                new.astype("<u4").tobytes().hex(), likeness(before[4], new), likeness(before[4], own_print)))
                before = (block, doc, text, own, own_print)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return with_next(documents, id_column, text_column).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compare_edits(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
