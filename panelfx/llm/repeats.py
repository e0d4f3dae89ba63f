"""Removal of passages that repeat across documents, by a column-wise suffix sort.

Every string of ``length`` bytes that also starts in a document with a smaller identifier is
removed.  Suffixes are sorted as in the column-wise construction of the Burrows-Wheeler transform of
many texts: each round puts one more symbol in front of every text's suffix, a stable
sort by that symbol updates the order, and the common prefixes of neighbours follow from
those of the round before.  Strings are equal where neighbours share ``length`` symbols.

Whole documents would need as many rounds as the longest one has bytes.  So the texts that are
sorted are short fragments in which equal strings stand in the same column.  Each string has
an anchor, the substring of ``ANCHOR`` bytes with the least hash; equal strings have equal anchors
at equal places.  Only anchors that several documents have are followed up, and a fragment holds
the strings around one of them.  Fragments with the same anchor meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.staging import staged
from panelfx.llm.tokens import text_slices
from panelfx.session import ship_package

ANCHOR = 20
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
NONE = np.iinfo(np.int64).max


def anchors(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The anchors of all strings of ``length`` bytes in some texts.

    Per anchor: text (number), name (64-bit hash), at (its place in the texts put together), and first
    and last (starts of the strings that it is the anchor of).
    """
    data = b"".join(texts)
    width = length - ANCHOR + 1
    if len(data) < length:
        return {k: np.zeros(0, np.uint64 if k == "name" else np.int64) for k in ("text", "name", "at", "first", "last")}
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    n = len(data) - ANCHOR + 1
    mixed = words[:n] * MIX[0] ^ words[8 : 8 + n] * MIX[1] ^ words[ANCHOR - 8 : ANCHOR - 8 + n] * MIX[2]
    mixed = (mixed ^ mixed >> np.uint64(31)) * MIX[3]
    mixed ^= mixed >> np.uint64(29)
    # The hash's upper half decides, then the place; window minima by doubling.
    least = mixed >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    start = np.arange(len(at))
    text = np.searchsorted(ends, start, "right")
    inside = start + length <= ends[np.minimum(text, len(ends) - 1)]
    start, text, at = start[inside], text[inside], at[inside]
    head = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])][: len(at)])
    last = np.r_[head[1:], len(at)] - 1
    return {"text": text[head], "name": mixed[at[head]], "at": at[head], "first": start[head], "last": start[last] if len(head) else head}


def dealt(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """Rows of ``columns`` packed by bucket."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield {"bucket": int(bucket[rows[0]])} | {k: v[rows].tobytes() for k, v in columns.items()}


def joined(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def equal_strings(fragments: np.ndarray, low: np.ndarray, high: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each fragment (row of symbols) and start column the least owner of that string.

    ``low`` and ``high`` bound the columns at which a fragment's strings start; elsewhere the result is NONE.
    """
    n, width = fragments.shape
    order, common = np.arange(n), np.zeros(n + 1, np.int16)
    least = np.full((n, width - length + 1), NONE)
    for column in range(width - 1, -1, -1):
        symbol = fragments[order, column]
        place = np.argsort(symbol, kind="stable")
        same = np.flatnonzero(symbol[place[1:]] == symbol[place[:-1]]) + 1
        # What two suffixes with equal new symbols share: the symbol, and the least of all that lay between them.
        between = np.minimum.reduceat(common, np.stack([place[same - 1] + 1, place[same] + 1], 1).ravel())[::2] if len(same) else same
        common = np.zeros(n + 1, np.int16)
        common[same] = between + 1
        order = order[place]
        if column <= width - length:
            head = common[:n] < length
            valid = (low[order] <= column) & (column <= high[order])
            first = np.minimum.reduceat(np.where(valid, owner[order], NONE), np.flatnonzero(head))
            least[order[valid], column] = first[np.cumsum(head) - 1][valid]
    return least


def repeated_spans(documents: DataFrame, length: int, bucket_bytes: int = 16_000_000, part_bytes: int = 8_000_000) -> DataFrame:
    """Spans (doc_id, start, stop: bytes) of ``documents`` (doc_id, content: binary) that an earlier document has.

    Documents are handled in parts of about ``part_bytes``, anchors and fragments in buckets that stem from about
    ``bucket_bytes`` of text.  What a part has in common travels once, with the documents that have it.
    """
    size = documents.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    buckets, parts, reach = np.uint64(size // bucket_bytes + 1), size // part_bytes + 1, length - ANCHOR
    documents = documents.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    def bucket_of(names: np.ndarray) -> np.ndarray:
        return ((names & np.uint64(0xFFFFFFFF)) % buckets).astype(np.int64)

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_slices(batch, "content"):
                found = anchors(b.column(1).to_pylist(), length)
                name, doc, part = found["name"], b.column(0).to_numpy()[found["text"]], b.column(2).to_numpy()[found["text"]]
                # The least and the greatest document of a part tell all that matters about an anchor.
                order = np.lexsort((doc, part, name))
                name, doc, part = name[order], doc[order], part[order]
                new = np.r_[True, (name[1:] != name[:-1]) | (part[1:] != part[:-1])][: len(name)]
                ends = new | np.r_[new[1:], True][: len(name)]
                name, doc, part = name[ends], doc[ends], part[ends]
                if rows := list(dealt(bucket_of(name), {"names": name, "docs": doc, "parts": part})):
                    yield pa.RecordBatch.from_pylist(rows)

    def shared_names(table: pa.Table) -> pa.Table:
        names, docs, of = joined(table, "names", np.uint64), joined(table, "docs", np.int64), joined(table, "parts", np.int32)
        order = np.argsort(names)
        names, docs, of = names[order], docs[order], of[order]
        head = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        several = np.minimum.reduceat(docs, head) < np.maximum.reduceat(docs, head)
        keep = np.repeat(several, np.diff(np.r_[head, len(names)]))
        names, of = names[keep], of[keep]
        order = np.argsort(of, kind="stable")
        names, of = names[order], of[order]
        new = np.r_[True, (names[1:] != names[:-1]) | (of[1:] != of[:-1])][: len(of)]
        names, of = names[new], of[new]
        head = np.flatnonzero(np.r_[True, of[1:] != of[:-1]][: len(of)])
        ends = np.r_[head[1:], len(of)]
        return pa.table({"part": pa.array(of[head], pa.int32()), "names": pa.array([names[a:z].tobytes() for a, z in zip(head.tolist(), ends.tolist())], pa.binary())})

    def cut_fragments(some: pa.Table, shared: pa.Table) -> pa.Table:
        known, rows = np.unique(joined(shared, "names", np.uint64)), []
        for batch in some.select(["doc_id", "content"]).to_batches() if len(known) else []:
            for b in text_slices(batch, "content"):
                texts = b.column(1).to_pylist()
                found = anchors(texts, length)
                place = np.minimum(np.searchsorted(known, found["name"]), len(known) - 1)
                found = {k: v[known[place] == found["name"]] for k, v in found.items()}
                if not len(found["at"]):
                    continue
                data = np.frombuffer(b"".join(texts), np.uint8)
                zero = found["at"] - reach
                column = np.arange(length + reach)
                place = zero[:, None] + column
                used = (place >= found["first"][:, None]) & (place < found["last"][:, None] + length)
                fragment = np.where(used, data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint8)
                fragment = np.concatenate([fragment, np.stack([found["first"] - zero, found["last"] - zero], 1).astype(np.uint8)], 1)
                doc = b.column(0).to_numpy()[found["text"]]
                offset = np.r_[0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))][found["text"]]
                bucket = bucket_of(found["name"])
                order = np.argsort(bucket, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    kinds, which = np.unique(np.ascontiguousarray(fragment[part]).view(f"V{fragment.shape[1]}").ravel(), return_inverse=True)
                    rows.append({"bucket": int(bucket[part[0]]), "fragments": kinds.tobytes(), "which": which.astype(np.uint32).tobytes(),
                                 "docs": doc[part].tobytes(), "zeros": (zero - offset)[part].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("fragments", "which", "docs", "zeros"))]))

    def sort_fragments(table: pa.Table) -> pa.Table:
        wide = length + reach + 2
        held = [np.frombuffer(x, np.uint8).reshape(-1, wide) for x in table.column("fragments").to_pylist()]
        which = [np.frombuffer(x, np.uint32).astype(np.int64) for x in table.column("which").to_pylist()]
        first = np.cumsum([0, *map(len, held)])
        which = np.concatenate([w + a for w, a in zip(which, first)])
        # Equal fragments of different parts are sorted as one.
        kinds, same = np.unique(np.concatenate(held).view(f"V{wide}").ravel(), return_inverse=True)
        fragments, which = kinds.view(np.uint8).reshape(-1, wide), same[which]
        docs, zeros = joined(table, "docs", np.int64), joined(table, "zeros", np.int64)
        owner = np.full(len(fragments), NONE)
        np.minimum.at(owner, which, docs)
        least = equal_strings(fragments[:, :-2], fragments[:, -2], fragments[:, -1], owner, length)
        out = []
        for at in range(0, len(docs), 100_000):
            here = slice(at, at + 100_000)
            hit = least[which[here]] < docs[here, None]
            some = hit.any(1)
            # A fragment's strings overlap, so what is covered is one span.
            start = zeros[here] + hit.argmax(1)
            stop = zeros[here] + hit.shape[1] - 1 - hit[:, ::-1].argmax(1) + length
            out.append(pa.table({"doc_id": docs[here][some], "start": start[some], "stop": stop[some]}))
        return pa.concat_tables(out)

    names = documents.mapInArrow(name_anchors, "bucket long, names binary, docs binary, parts binary")
    shared = staged(names.groupBy("bucket").applyInArrow(shared_names, "part int, names binary"), "shared_anchors")
    fragments = documents.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(cut_fragments, "bucket long, fragments binary, which binary, docs binary, zeros binary")
    return fragments.groupBy("bucket").applyInArrow(sort_fragments, "doc_id long, start long, stop long")


def remove_repeats(documents: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in an earlier document.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (binary: what remains).
    Texts are UTF-8 bytes, null counts as empty; overlaps count, and strings are judged on the
    input.  Strings repeated within one document alone stay.  Whole rows that repeat count as one
    document and get the same result; an empty table gives no rows; other columns are not read.
    """
    if not ANCHOR < length <= 200:
        raise ValueError("length must be from 21 to 200 bytes")
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("content"))
    spans = staged(repeated_spans(texts, length), "repeated_spans")
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, content, found in zip(*[c.to_pylist() for c in batch.columns]):
                kept, at, runs, removed = [], 0, 0, 0
                for span in found or []:
                    start, stop = span["start"], span["stop"]
                    if start > at or not runs:
                        kept.append(content[at:start])
                        runs += 1
                    if stop > at:
                        removed += stop - max(start, at)
                        at = stop
                kept.append(content[at:])
                rows.append((doc, len(content), removed, runs, b"".join(kept)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans.hint("merge"), "doc_id", "left").select("doc_id", "content", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without 50-byte strings of earlier ones."""
    out = remove_repeats(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
