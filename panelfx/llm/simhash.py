"""Near-duplicates by SimHash: fingerprints within a few bits of each other are linked.

Fingerprints are searched through a hierarchical index in Gray order.  In that order neighbours
differ in few bits, so a run of neighbours agrees on many bits.  An upper node holds the bits
its run agrees on (a mask and a pattern); a query adds up its differences on the way down and
leaves a whole run as soon as they exceed the limit.

To spread the search, each different fingerprint is sent to one cell per band of its bits:
with one band more than the bits that may differ, two near fingerprints agree in some band and
meet there.  A cell returns links that connect all that is near within it, one per fingerprint at
most, so a large group of near copies costs no pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.components import connected_components
from panelfx.llm.staging import staged
from panelfx.session import ship_package

BITS = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the XXH64 of all ``shingle``-word runs (repeats included) of the text with A-Z
    lower-cased; of the whole sequence if it has fewer words; zero if it has none."""
    words = WORD.findall((text or "").encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every document."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(run, f"doc_id {kind}, bits long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the reflected Gray sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(label: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := label[label], label):
        label = up
    return label


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of each pair (a, b); a class's label is its first member."""
    while True:
        x, y = label[a], label[b]
        if not (apart := x != y).any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        label = _roots(label)


class GrayIndex:
    """Fingerprints of one or more cells, each cell in Gray order, under nodes of ``fan`` members."""

    def __init__(self, bits: np.ndarray, cell: np.ndarray, fan: int = 16):
        self.bits, self.levels = bits, []
        mask, pattern, owner = np.full(len(bits), ~np.uint64(0)), bits, cell
        while True:
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(owner)])
            place = np.arange(len(owner)) - np.repeat(first, size)
            start = np.flatnonzero(place % fan == 0)
            ends = np.r_[start[1:], len(owner)]
            agreed = np.bitwise_and.reduceat(mask, start)
            spread = np.bitwise_or.reduceat(pattern, start) ^ np.bitwise_and.reduceat(pattern, start)
            agreed &= ~spread
            self.levels.append((agreed, pattern[start] & agreed, start, ends))
            mask, pattern, owner = agreed, pattern[start] & agreed, owner[start]
            if len(start) == len(first):
                break
        self.cells = owner

    def near(self, queries: np.ndarray, tops: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query number, member) within ``limit`` bits; ``tops``: each query's top node."""
        query, node = np.arange(len(queries)), tops
        for mask, pattern, start, ends in reversed(self.levels):
            close = np.bitwise_count((queries[query] ^ pattern[node]) & mask[node]) <= limit
            query, node = query[close], node[close]
            n = ends[node] - start[node]
            query, node = np.repeat(query, n), np.repeat(start[node] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        close = np.bitwise_count(queries[query] ^ self.bits[node]) <= limit
        return query[close], node[close]


def link_cells(bits: np.ndarray, cell: np.ndarray, limit: int, tests: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions a, b) that connect all members of a cell that are near, directly or through others.

    ``bits`` must be grouped by ``cell`` and in Gray order within it.  About ``tests``
    comparisons are held in memory at a time.
    """
    index = GrayIndex(bits, cell)
    top = np.searchsorted(index.cells, cell) if len(cell) else cell
    size = np.bincount(top, minlength=1)[top]
    label, chunk = np.arange(len(bits)), np.cumsum(size) // tests
    for at in np.split(np.arange(len(bits)), np.flatnonzero(np.diff(chunk)) + 1):
        a, b = index.near(bits[at], top[at], limit)
        label = _unite(label, at[a], b)
    linked = np.flatnonzero(label != np.arange(len(bits)))
    return linked, label[linked]


def near_links(prints: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) between the ids of ``prints`` (id, bits; different fingerprints)."""
    ship_package(prints.sparkSession)
    bands = limit + 1
    edges = [BITS * k // bands for k in range(bands + 1)]
    cells = F.array(*[F.struct(F.lit(k).alias("band"), F.shiftrightunsigned(F.shiftleft("bits", BITS - high), BITS - high + low).alias("value"))
                      for k, (low, high) in enumerate(zip(edges, edges[1:]))])
    dealt = (prints.select("id", "bits", F.explode(cells).alias("cell")).select("id", "bits", F.xxhash64("cell.band", "cell.value").alias("cell"))
             .repartition("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        held = pa.Table.from_batches(batches)
        ids, bits, cell = (held.column(c).to_numpy() for c in ("id", "bits", "cell"))
        order = np.lexsort((gray_rank(bits.view(np.uint64)), cell))
        ids, bits, cell = ids[order], bits[order].view(np.uint64), cell[order]
        met = np.r_[False, cell[1:] == cell[:-1]]
        met[:-1] |= met[1:]  # those alone in their cell have no one to meet
        ids, bits, cell = ids[met], bits[met], cell[met]
        if len(ids):
            a, b = link_cells(bits, cell, limit)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_copies(documents: DataFrame, shingle: int = 3, limit: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``limit`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that can be
    reached.  Null and blank texts have fingerprint zero and are linked like any other.  Repeated
    rows are listed as often as they come; an empty table gives no rows; other columns
    are not read.
    """
    if not 0 <= limit < 16:
        raise ValueError("limit must be from 0 to 15 bits")
    prints = staged(fingerprints(documents, id_column, text_column, shingle), "fingerprints")
    distinct = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "different_fingerprints")
    groups = connected_components(near_links(distinct, limit)).withColumnRenamed("vertex", "id")
    named = staged(distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id")), "fingerprint_groups")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, shingle: int = 3, limit: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of ``near_copies`` (that with the group's smallest identifier),
    with all columns unchanged; one of them where whole rows repeat."""
    keep = near_copies(documents, shingle, limit, id_column, text_column).select(F.col("component_id").alias("_keep")).distinct()
    rows = documents.select(F.col(id_column).alias("_id"), F.struct("*").alias("_row")).join(staged(keep, "kept_ids"), F.col("_id") == F.col("_keep"))
    return rows.groupBy("_id").agg(F.first("_row").alias("_row")).select("_row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, three bits."""
    return near_copies(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
