"""Ranked lexical search with range-maximum tables over posting lists.

Documents are searched in blocks.  A block keeps, for each term, the documents that hold it and what it adds to
their score (its impact).  One sparse table answers which posting has the largest impact in any stretch
of any list.  For a query, the sum of its terms' largest impacts bounds every score in an
interval of documents.  The interval with the highest bound is searched first: it is split at the document
with the largest single impact, which is scored, and both halves get bounds of their own.
The search ends when no bound can beat the documents found so far.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfx.llm.staging import staged
from panelfx.llm.tokens import gather_ranges, text_slices
from panelfx.llm.words import BREAK, WORD, split_words
from panelfx.session import ship_package

KINDS = np.full(256, BREAK, np.uint8)
KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = WORD
#: Parts of the score: a term's frequency saturates at K1, B of it follows the document's length (in hundredths).
K1, B, SCALE = 12, 25, 1_000_000_000


def terms_of(text: str | None) -> list[bytes]:
    return split_words(pa.array([text], pa.string()), KINDS).words.to_pylist()


class Block:
    """Posting lists of some documents, numbered in the order of their identifiers.

    ``document``, ``term`` and ``impact`` describe one posting each, sorted by term and document.
    """

    def __init__(self, doc_ids: np.ndarray, term: np.ndarray, document: np.ndarray, impact: np.ndarray):
        self.doc_ids, self.document, self.impact = doc_ids, document, impact
        self.keys = term.astype(np.int64) << 32 | document
        longest = int(np.bincount(term).max()) if len(term) else 1
        table = [np.arange(len(term), dtype=np.int32)]
        for level in range(longest.bit_length() - 1):
            left, right = table[-1][: -(1 << level)], table[-1][1 << level :]
            best = np.where(impact[left] >= impact[right], left, right)
            table.append(np.r_[best, table[-1][len(best) :]])
        self.table = np.stack(table)

    def largest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The posting with the largest impact, the first of equal ones, in each range (not empty)."""
        level = np.frexp((stop - start).astype(np.float64))[1] - 1
        left, right = self.table[level, start], self.table[level, stop - (1 << level)]
        return np.where(self.impact[left] >= self.impact[right], left, right)

    def search(self, terms: np.ndarray, times: np.ndarray, most: int, found: list[tuple[int, int]], leaf: int = 2048) -> list[tuple[int, int]]:
        """The best ``most`` documents, those ``found`` in other blocks included, as a heap of (score, -doc_id).

        Intervals with up to ``leaf`` postings are scored as a whole.
        """
        start, stop = np.searchsorted(self.keys, terms << 32), np.searchsorted(self.keys, terms + 1 << 32)
        queue, number = [], itertools.count()

        def offer(score: int, document: int) -> None:
            entry = (score, -int(self.doc_ids[document]))
            if len(found) < most:
                heapq.heappush(found, entry)
            elif entry > found[0]:
                heapq.heapreplace(found, entry)

        def score_all(start: np.ndarray, stop: np.ndarray, times: np.ndarray, first: int) -> None:
            at = gather_ranges(start, stop - start)
            score = np.zeros(int(self.document[stop - 1].max()) - first + 1, np.int64)
            np.add.at(score, self.document[at] - first, self.impact[at] * np.repeat(times, stop - start))
            good = np.flatnonzero(score >= (max(1, found[0][0]) if len(found) == most else 1))
            if len(good) > most:
                good = np.sort(good[np.argsort(-score[good], kind="stable")[:most]])
            for document in good.tolist():
                offer(int(score[document]), first + document)

        def add(start: np.ndarray, stop: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
            some = stop > start
            if not some.any():
                return
            start, stop, terms, times = start[some], stop[some], terms[some], times[some]
            best = self.largest(start, stop)
            each = self.impact[best] * times
            bound, first = int(each.sum()), int(self.document[start].min())
            if bound > 0 and (len(found) < most or (bound, -int(self.doc_ids[first])) > found[0]):
                heapq.heappush(queue, (-bound, first, next(number), start, stop, terms, times, int(self.document[best[each.argmax()]])))

        add(start, stop, terms, times)
        while queue:
            bound, first, _, start, stop, terms, times, middle = heapq.heappop(queue)
            if len(found) == most and (-bound, -int(self.doc_ids[first])) <= found[0]:
                if -bound < found[0][0]:
                    break
                continue
            if (stop - start).sum() <= leaf:
                score_all(start, stop, times, first)
                continue
            cut = np.searchsorted(self.keys, terms << 32 | middle)
            hit = (cut < stop) & (self.document[np.minimum(cut, stop - 1)] == middle)
            offer(int((self.impact[cut[hit]] * times[hit]).sum()), middle)
            add(start, cut, terms, times)
            add(cut + hit, stop, terms, times)
        return found


def postings(documents: DataFrame, vocabulary: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n (terms of the whole text), terms (numbers of those in ``vocabulary``) and tf of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: k for k, w in enumerate(vocabulary)}
        for batch in batches:
            for b in text_slices(batch, text_column, 8_000_000):
                found = split_words(b.column(1), KINDS)
                coded = found.words.dictionary_encode()
                known = np.fromiter((number.get(w, -1) for w in coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
                term = known[coded.indices.to_numpy()]
                pairs, tf = np.unique(found.text[term >= 0] << 32 | term[term >= 0], return_counts=True)
                borders = pa.py_buffer(np.searchsorted(pairs, np.arange(len(b) + 1) << 32) * 4)
                packed = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(b), [None, borders, pa.py_buffer(x.astype("<u4"))]).cast(pa.binary())
                          for x in (pairs & 0xFFFFFFFF, tf)]
                yield pa.RecordBatch.from_arrays([b.column(0).cast(pa.int64()), pa.array(np.bincount(found.text, minlength=len(b))), *packed], ["doc_id", "n", "terms", "tf"])

    return documents.select(id_column, text_column).mapInArrow(run, "doc_id long, n long, terms binary, tf binary")


def holders(lists: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for b in batches:
            seen += np.bincount(np.frombuffer(b"".join(b.column(0).to_pylist()), "<u4"), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(seen)], ["term", "df"])

    found = lists.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(size, np.int64)
    df[found.column("term").to_numpy()] = found.column("df").to_numpy()
    return df


def best_per_task(documents: DataFrame, items: dict[int, Counter], most: int, block_postings: int) -> DataFrame:
    """Each task's best documents for some items (identifier: terms): item_id, doc_id, score."""
    vocabulary = sorted(set().union(*items.values()))
    number = {w: k for k, w in enumerate(vocabulary)}
    queries = {k: (np.array([number[w] for w in terms], np.int64), np.array(list(terms.values()), np.int64)) for k, terms in items.items()}
    lists = staged(postings(documents, vocabulary), "posting_lists")
    size = lists.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = holders(lists, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * size.documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[int, int]]] = {k: [] for k in queries}

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).sort_by("doc_id")
            doc_ids, n = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
            lists = table.column("terms").to_pylist()
            term, tf = (np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in (lists, table.column("tf").to_pylist()))
            document = np.repeat(np.arange(len(lists)), [len(x) // 4 for x in lists])
            length = 100 - B + B * n * size.documents // size.terms
            impact = weight[term] * (SCALE * tf // (1000 * tf + K1 * length[document]))
            order = np.argsort(term << 32 | document)
            block = Block(doc_ids, term[order], document[order], impact[order])
            for k, (terms, times) in queries.items():
                block.search(terms, times, most, found[k])

        held, postings_held = [], 0
        for b in batches:
            b = b.filter(pc.greater(pc.binary_length(b.column("terms")), 0))
            if len(b):
                held.append(b)
                postings_held += pc.sum(pc.binary_length(b.column("terms"))).as_py() // 4
            if postings_held > block_postings:
                search(held)
                held, postings_held = [], 0
        if held:
            search(held)
        rows = [(k, -doc, score) for k, best in found.items() for score, doc in best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item_id", "doc_id", "score"])

    return lists.mapInArrow(run, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, most: int = 20, block_postings: int = 1_000_000, block_items: int = 5_000,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rank all ``documents`` for each of ``items`` (item_id, text); returns the ``most`` best ones with a score above 0.

    Terms are runs of letters, digits and anything outside ASCII, with A-Z lower-cased.  Returns
    item_id, rank (from 1), doc_id and score; equal scores in the order of doc_id.  Each term of an
    item adds its weight floor(1000 * ln((2 N + 2) / (2 df + 1))) times its saturated frequency, as often as the
    item has it.  Items are searched about ``block_items`` at a time.  Null and empty texts have no terms: such documents
    aren't counted or found, such items have no rows.  Repeated rows of ``documents`` are ranked one by one,
    those of ``items`` count once, and different texts with one item_id make one item.  Empty tables give
    no rows; other columns are not read.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    asked = items.select("item_id", "text").distinct()
    blocks = -(-asked.count() // block_items)
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        terms: dict[int, Counter] = {}
        for item in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect():
            terms.setdefault(item.item_id, Counter()).update(terms_of(item.text))
        found = found.unionByName(best_per_task(texts, terms, most, block_postings))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    folder = data_dir.rstrip("/")
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
