"""Packing documents into training windows by lexical retrieval.

Documents are turned into token ids and sorted by a signature of their rarest-hashed ids, which
brings texts with common wording together, and cut into shards of a bounded number of tokens.
Each shard has an inverted index with BM25 weights (document frequencies count all
documents).  A window starts with the next unused document as its seed; the index returns the
seed's best unused neighbours, which fill the window one after the other.  The last one is cut
where the window ends; its rest stays in the index for a later window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.staging import staged
from panelfx.llm.tokens import gather_ranges, id_counts, id_dtype, shared_encoder, token_table, tokenizer_json

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def wording(vocabulary_size: int):
    """A signature of the three ids that come first in a fixed random order; common wording, equal signatures."""
    place = np.random.default_rng(7).permutation(vocabulary_size).astype(id_dtype(vocabulary_size))

    def signature(ids: np.ndarray) -> int:
        found = np.sort(place[ids], kind="stable")
        first = found[np.r_[True, found[1:] != found[:-1]][: len(found)]][:3].tolist() + [0, 0, 0]
        return first[0] << 40 | first[1] << 20 | first[2]

    return signature


class Shard:
    """Inverted index over the unused parts of some documents (``docs``: arrays of ids)."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, k1: float = 1.2, b: float = 0.75, terms: int = 24):
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        pairs, tf = np.unique(np.concatenate(docs).astype(np.int64) | np.repeat(np.arange(len(docs)), sizes) << 32, return_counts=True)
        doc, term = pairs >> 32, pairs & 0xFFFFFFFF
        weight = rarity[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * sizes[doc] / sizes.mean()))
        best = np.lexsort((-weight, doc))
        rank = np.arange(len(doc)) - np.searchsorted(doc, np.arange(len(docs)))[doc]
        query = best[rank < terms]
        self.asked, self.first = term[query], np.searchsorted(doc[query], np.arange(len(docs) + 1))
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        bounds = np.searchsorted(term[order], np.arange(len(rarity) + 1))
        self.start, self.size = bounds[:-1], np.diff(bounds)
        self.n = len(docs)

    def neighbours(self, seed: int, unused: np.ndarray, most: int) -> np.ndarray:
        """The unused documents most like the seed, best first, ``most`` at a time."""
        terms = self.asked[self.first[seed] : self.first[seed + 1]]
        found = gather_ranges(self.start[terms], self.size[terms])
        score = np.bincount(self.docs[found], self.weights[found], self.n)
        open_docs = np.flatnonzero((score > 0) & unused)
        if len(open_docs) > most:
            open_docs = open_docs[np.argpartition(-score[open_docs], most)[:most]]
        return open_docs[np.argsort(-score[open_docs], kind="stable")]


def fill_windows(lengths: np.ndarray, index: Shard, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length); the last one may be short.

    ``lengths`` are the tokens that each document has to place.
    """
    left, at, seed = lengths.copy(), np.zeros(len(lengths), np.int64), 0
    while seed < len(left):
        if not left[seed]:
            seed += 1
            continue
        pieces, room, doc, found = [], window, seed, iter(())
        while True:
            take = int(min(room, left[doc]))
            pieces.append((doc, int(at[doc]), take))
            at[doc] += take
            left[doc] -= take
            room -= take
            if not room:
                break
            doc = next((d for d in found if left[d]), None)
            if doc is None:
                again = index.neighbours(seed, left > 0, 16)
                found = iter(again.tolist())
                # Nothing in common with the seed is left: go on in the order of signatures.
                doc = next(found, None)
                if doc is None and not len(rest := np.flatnonzero(left[seed:])[:1]):
                    break
                doc = int(seed + rest[0]) if doc is None else doc
        yield pieces


def power_cuts(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a short window into sequences whose lengths are powers of two, which need no padding."""
    total = sum(p[2] for p in pieces)
    queue = list(reversed(pieces))
    while total:
        room = size = 1 << total.bit_length() - 1
        part = []
        while room:
            doc, start, length = queue.pop()
            take = min(room, length)
            part.append((doc, start, take))
            if take < length:
                queue.append((doc, start + take, length - take))
            room -= take
        total -= size
        yield part


def pack(documents: DataFrame, tokenizer: str, end_id: int, window: int = 4096, shard_tokens: int = 2_000_000,
         id_column: str = "doc_id", text_column: str = "text", copy_column: str | None = None) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; returns one row per piece.

    A document is its text's ids and ``end_id``.  Columns: doc_id, start and length (which of the
    document's ids), doc_tokens, sequence_id, offset (place in the sequence, without gaps),
    ids (the piece's ids as little-endian unsigned 32-bit integers) and, if named, ``copy_column``,
    which tells the copies of a repeated document apart.  What remains of a
    partition fills sequences with a power of two as length, so no padding is needed at all.
    Null and empty texts consist of the end id; repeated rows are packed one by one; an empty
    table gives no rows; other columns are not read.
    """
    spark = documents.sparkSession
    vocabulary_size = shared_encoder(tokenizer).vocabulary_size
    dtype = id_dtype(vocabulary_size)
    copy = [copy_column] if copy_column else []
    kind = PIECES + "".join(f", `{c}` long" for c in copy)
    tokens = staged(token_table(documents, tokenizer, end_id, id_column, text_column, wording(vocabulary_size), copy_column), "tokens")
    size = tokens.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("tokens")).first()
    if not size.rows:
        return spark.createDataFrame([], kind)
    seen = id_counts(tokens, vocabulary_size, per_document=True)
    rarity = np.log1p((size.rows - seen + 0.5) / (seen + 0.5))
    parts = max(1, round(size.tokens / shard_tokens))

    def place(docs: list[tuple[tuple, np.ndarray, int]], last: bool, number: Iterator[int]) -> tuple[list[tuple], list[tuple[tuple, np.ndarray, int]]]:
        rows = []

        def add(pieces: list[tuple[int, int, int]]) -> None:
            offset, sequence = 0, next(number)
            for doc, start, length in pieces:
                (doc_id, *copy_number), ids, skipped = docs[doc]
                rows.append((doc_id, skipped + start, length, skipped + len(ids), sequence, offset, ids[start : start + length].astype("<u4").tobytes(), *copy_number))
                offset += length

        lengths = np.array([len(ids) for _, ids, _ in docs])
        whole = lengths // window * window
        for doc in np.flatnonzero(whole).tolist():
            for start in range(0, int(whole[doc]), window):
                add([(doc, start, window)])
        open_docs = np.flatnonzero(lengths > whole)
        if not len(open_docs):
            return rows, []
        index = Shard([docs[d][1][whole[d] :] for d in open_docs], rarity)
        for pieces in fill_windows(lengths[open_docs] - whole[open_docs], index, window):
            pieces = [(int(open_docs[d]), int(whole[open_docs[d]]) + start, length) for d, start, length in pieces]
            if sum(p[2] for p in pieces) == window:
                add(pieces)
            elif last:
                for part in power_cuts(pieces):
                    add(part)
            else:  # goes on with the next shard
                return rows, [(docs[d][0], docs[d][1][start:], docs[d][2] + start) for d, start, _ in pieces]
        return rows, []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_encoder.cache_clear()  # this worker may have encoded texts before; the index needs the room
        pa.default_memory_pool().release_unused()
        first = TaskContext.get().partitionId() << 40
        number = iter(range(first, first + (1 << 40)))
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                            ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()), *((c, pa.int64()) for c in copy)])
        docs, held = [], 0

        def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(rows), 2_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at : at + 2_000]), schema)], schema=schema)

        for batch in batches:
            for packed, *key in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
                docs.append((tuple(key), np.frombuffer(packed.as_py(), dtype), 0))
                held += len(docs[-1][1])
                if held >= shard_tokens:
                    rows, docs = place(docs, False, number)
                    held = sum(len(d[1]) for d in docs)
                    yield from table(rows)
        if docs:
            yield from table(place(docs, True, number)[0])

    # Within a shard, documents with equal signatures come in the order of their identifiers.
    shards = tokens.repartitionByRange(parts, "signature", "doc_id", *copy).sortWithinPartitions("signature", "doc_id", *copy)
    return shards.select("tokens", "doc_id", *copy).mapInArrow(run, kind)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of 4096 tokens with the lower-case word vocabulary; id 2 ends a document."""
    return with_checksums(pack(documents, tokenizer_json("word_bpe_49k.json", tokenizer_dir), end_id=2))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, as pieces with checksums."""
    return pack_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
