"""Token ids in files, coded by a canonical length-limited Huffman code.

The code comes from the ids' counts over the whole corpus.  Documents are written in the order
of their identifiers, in blocks that can be read on their own.  A block lists its documents, a
checkpoint (bit offset) for every ``STRIDE`` ids, and the coded bits.  Decoding starts at all
checkpoints of a block at once and looks up one id per checkpoint and step in a table.

File: magic, number of symbols, one byte per symbol (its code's length), then blocks.
Block: documents, ids, checkpoints, payload bytes (four 64-bit numbers), then doc_id and number of
ids of each document (64 bits each), checkpoints (64 bits each) and the payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.staging import staged
from panelfx.llm.store import SharedFolder
from panelfx.llm.tokens import id_counts, id_dtype, shared_encoder, token_table, tokenizer_json
from panelfx.session import run_folder

MAGIC, STRIDE, LONGEST = b"IDSHUF01", 256, 20
BLOCKS = "file string, at long, size long, ids long, first_id long"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code with at most ``longest`` bits (package-merge); unused ids get 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError("more ids than codes of this length")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, kinds = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packages])
        place = np.argsort(both, kind="stable")
        level = both[place]
        kinds.append(place < len(leaves))
    take = 2 * len(leaves) - 2
    for leaf in reversed(kinds):
        own = int(leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


@dataclass
class Code:
    """Canonical code words: in the order of length, then id."""

    lengths: np.ndarray

    def __post_init__(self):
        self.order = np.lexsort((np.arange(len(self.lengths)), self.lengths))[np.count_nonzero(self.lengths == 0) :]
        spans = 1 << (LONGEST - self.lengths[self.order].astype(np.int64))
        self.words = np.zeros(len(self.lengths), np.uint64)
        self.words[self.order] = (np.cumsum(spans) - spans) >> (LONGEST - self.lengths[self.order].astype(np.int64))

    def table(self) -> np.ndarray:
        """The id whose code the next ``LONGEST`` bits start with."""
        out = np.repeat(self.order, 1 << (LONGEST - self.lengths[self.order].astype(np.int64)))
        return np.pad(out, (0, (1 << LONGEST) - len(out)))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Checkpoints and coded bits."""
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        start = end - size
        word, shift = start >> 5, (64 - (start & 31) - size).astype(np.uint64)
        bits = self.words[ids] << shift
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        joined = np.bitwise_or.reduceat(bits, first)
        out = np.zeros(int(word[-1]) + 4, np.uint32)  # room for reading a whole table index at the end
        out[word[first]] |= (joined >> np.uint64(32)).astype(np.uint32)
        out[word[first] + 1] |= joined.astype(np.uint32)
        return start[::STRIDE], out.astype(">u4").tobytes()

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
        """The ``n`` ids of a payload."""
        windows = np.ndarray((len(payload) - 7,), ">u8", payload, strides=(1,))
        at, out = checkpoints.copy(), np.zeros((len(checkpoints), STRIDE), np.uint32)
        last = 8 * (len(payload) - 8)
        for step in range(min(STRIDE, n)):
            place = np.minimum(at, last)
            peek = (windows[place >> 3].astype(np.uint64) << (place & 7).astype(np.uint64)) >> np.uint64(64 - LONGEST)
            found = table[peek]
            out[:, step] = found
            at += self.lengths[found]
        return out.reshape(-1)[:n]


def pack_block(code: Code, docs: list[tuple[int, np.ndarray]]) -> bytes:
    checkpoints, payload = code.encode(np.concatenate([ids for _, ids in docs]))
    counts = [len(ids) for _, ids in docs]
    head = np.array([len(docs), sum(counts), len(checkpoints), len(payload), *[d for d, _ in docs], *counts, *checkpoints.tolist()], "<i8")
    return head.tobytes() + payload


def unpack_block(code: Code, data: bytes, table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """doc_id and ids of each document of a block."""
    docs, ids, points, size = np.frombuffer(data, "<i8", 4).tolist()
    head = np.frombuffer(data, "<i8", 2 * docs + points, 32)
    start = 32 + head.nbytes
    flat = code.decode(data[start : start + size], head[2 * docs :], ids, table)
    ends = np.cumsum(head[docs : 2 * docs])
    for doc, a, z in zip(head[:docs].tolist(), [0, *ends.tolist()], ends.tolist()):
        yield doc, flat[a:z]


def write_ids(tokens: DataFrame, vocabulary_size: int, folder: str, block_ids: int = 1 << 20, file_ids: int = 1 << 25) -> DataFrame:
    """Write ``tokens`` (doc_id, tokens, n) to files in the order of doc_id.

    Returns the blocks' directory: file, at, size (bytes), ids, first_id (ids of all documents before it).
    """
    total = tokens.agg(F.sum("n")).first()[0] or 0
    code = Code(code_lengths(id_counts(tokens, vocabulary_size)))
    dtype = id_dtype(vocabulary_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, held, blocks, out, at, first = [], 0, [], None, 0, 0
        part = TaskContext.get().partitionId()

        def flush() -> None:
            nonlocal docs, held, at, first
            block = pack_block(code, docs)
            out.write(block)
            blocks.append((part, name, at, len(block), held, first))
            at, first, docs, held = at + len(block), first + held, [], 0

        for b in batches:
            for doc, packed in zip(b.column(0).to_pylist(), b.column(1)):
                if out is None:
                    name, out = SharedFolder(folder).create(f"ids-{part:05d}", ".huf")
                    head = MAGIC + np.array([vocabulary_size], "<i8").tobytes() + code.lengths.tobytes()
                    out.write(head)
                    at = len(head)
                docs.append((doc, np.frombuffer(packed.as_py(), dtype)))
                held += len(docs[-1][1])
                if held >= block_ids:
                    flush()
        if docs:
            flush()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["part", "file", "at", "size", "ids", "first_id"])

    ordered = tokens.repartitionByRange(max(1, -(-total // file_ids)), "doc_id").sortWithinPartitions("doc_id")
    blocks = staged(ordered.select("doc_id", "tokens").mapInArrow(run, "part long, " + BLOCKS), "id_blocks")
    # One number per file: the ids of all files before it.
    sizes = {r.part: r.ids for r in blocks.groupBy("part").agg(F.sum("ids").alias("ids")).collect()}
    before, starts = 0, []
    for part in sorted(sizes):
        starts.append((part, before))
        before += sizes[part]
    starts = tokens.sparkSession.createDataFrame(starts, "part long, before long")
    return blocks.join(starts, "part").select("file", "at", "size", "ids", (F.col("first_id") + F.col("before")).alias("first_id"))


def read_ids(blocks: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)
    of every document in the listed blocks; each block is read and decoded on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, codes = SharedFolder(folder), {}
        for b in batches:
            for row in b.to_pylist():
                with store.open(row["file"]) as f:
                    if (known := codes.get(row["file"])) is None:
                        magic, symbols = f.read(len(MAGIC)), int(np.frombuffer(f.read(8), "<i8")[0])
                        if magic != MAGIC:
                            raise ValueError(f"{row['file']} is no file of coded ids")
                        code = Code(np.frombuffer(f.read(symbols), np.uint8))
                        codes = {row["file"]: (known := (code, code.table()))}
                    f.seek(row["at"])
                    data = f.read(row["size"])
                start, rows = row["first_id"], []
                for doc, ids in unpack_block(known[0], data, known[1]):
                    rows.append((doc, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids"])

    spread = blocks.repartition(max(1, blocks.count() // 4), "file", "at")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_ids(documents: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ids of all documents to files, each followed by ``end_id``, and read the files back.

    Null and empty texts consist of the end id; repeated identifiers are written one after the
    other; an empty table gives no rows; other columns are not read.
    """
    tokens = staged(token_table(documents, tokenizer, end_id, id_column, text_column), "tokens")
    folder = run_folder(documents.sparkSession, "coded_ids")
    return read_ids(write_ids(tokens, shared_encoder(tokenizer).vocabulary_size, folder), folder)


def document_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, number and CRC-32 of every document's ids, as read back from the coded files."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    ids = stored_ids(documents, tokenizer_json("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
