"""Phrases whose words occur together more often than by chance, counted in HAT-tries.

A task counts phrases in a trie of word numbers that stays shallow: below a word lies a hash container
with the rest of each phrase, which bursts into one container per next word when it grows too
large.  When the trie is full, its largest subtrees leave it whole, as sorted runs; Spark
deals runs out by the first words of their phrases, and the runs of a prefix are merged in one place.

A phrase is at most as frequent as its parts.  So words are counted first, then pairs of frequent words, then
longer phrases made of frequent pairs.  What is frequent travels to the tasks as a bit filter of a fixed
size: it never misses a frequent part, and a rare one that slips through is dropped with the final counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfx.llm.staging import staged
from panelfx.llm.tokens import text_slices
from panelfx.llm.words import BLANK, BREAK, WORD, split_words
from panelfx.session import ship_package

KINDS = np.full(256, WORD, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
FILTER_BITS = 25
MIX = np.uint64(0x9E3779B97F4A7C15)
PACK, UNPACK = zstandard.compress, zstandard.decompress


def hash_words(lang: str, words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word in its language."""
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ first >> np.uint64(29)) * MIX + second
    return (mixed ^ mixed >> np.uint64(32)) * MIX


def bit_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a hash in a filter."""
    return hashes >> np.uint64(64 - FILTER_BITS), hashes & np.uint64((1 << FILTER_BITS) - 1)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    one, two = (bits[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1 for p in bit_places(hashes))
    return (one & two).astype(bool)


def bit_filter(phrases: DataFrame) -> np.ndarray:
    """The filter of ``phrases`` (lang, phrase: a word or a pair).  Its size doesn't depend on their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, bool)
        for b in batches:
            langs = b.column(0).to_numpy(zero_copy_only=False)
            for lang in set(langs.tolist()):
                parts = [p.encode().split(b" ") for p in b.column(1).filter(pa.array(langs == lang)).to_pylist()]
                hashes = hash_words(lang, [p[0] for p in parts])
                if len(parts[0]) == 2:
                    hashes = hash_pairs(hashes, hash_words(lang, [p[1] for p in parts]))
                for places in bit_places(hashes):
                    bits[places] = True
        cells = np.packbits(bits, bitorder="little").view("<i8")
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "bits"])

    cells = phrases.select("lang", "phrase").mapInArrow(run, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, "<i8")
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return out.view(np.uint8)


class PhraseTrie:
    """Counts of phrases, given as rows of word numbers (4 bytes, high byte first; zero behind a phrase's end).

    A child is a container (rest of the phrase: count) or, after it has burst, a trie node of its own.
    """

    def __init__(self, burst: int = 50_000):
        self.children: dict[int, Counter | PhraseTrie] = {}
        self.burst, self.size = burst, 0

    def add(self, rows: np.ndarray, counts: list[int] | None = None) -> int:
        """Count sorted ``rows`` (once each, or ``counts`` times); returns by how much the trie has grown."""
        before = self.size
        heads = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]]).tolist()
        rest = np.ascontiguousarray(rows[:, 1:])
        keys = rest.view(f"S{4 * rest.shape[1]}").ravel().tolist()
        for word, a, z in zip(rows[heads, 0].tolist(), heads, [*heads[1:], len(rows)]):
            child = self.children.get(word)
            if isinstance(child, PhraseTrie):
                self.size += child.add(rest[a:z], counts and counts[a:z])
                continue
            if child is None:
                child = self.children[word] = Counter()
            held = len(child)
            if counts:
                for key, n in zip(keys[a:z], counts[a:z]):
                    child[key] += n
            else:
                child.update(keys[a:z])
            self.size += len(child) - held
            if len(child) > self.burst and rest.shape[1] > 1:
                node = self.children[word] = PhraseTrie(self.burst)
                self.size += node.add(*sorted_rows(child, rest.shape[1])) - len(child)
        return self.size - before

    def runs(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All phrases in order, with their counts; most words have few, so neighbouring containers are sorted as one."""
        for burst, words in groupby(sorted(self.children), lambda word: isinstance(self.children[word], PhraseTrie)):
            words = list(words)
            children = [self.children[word] for word in words]
            if burst:
                for word, child in zip(words, children):
                    for rows, counts in child.runs(width - 1):
                        yield np.concatenate([np.full((len(rows), 1), word, ">u4"), rows], 1), counts
                continue
            rest = np.array([*chain.from_iterable(children)], f"S{4 * (width - 1)}").view(">u4").reshape(-1, width - 1)
            counts = np.array([*chain.from_iterable(child.values() for child in children)])
            rows = np.concatenate([np.repeat(np.array(words, np.uint32), [*map(len, children)])[:, None], rest], 1)
            order = np.lexsort(rows.T[::-1])
            yield rows[order].astype(">u4"), counts[order]

    def take_largest(self, most: int) -> PhraseTrie:
        """Remove the largest subtrees until at most ``most`` phrases remain; they form the returned trie."""
        sizes = {w: c.size if isinstance(c, PhraseTrie) else len(c) for w, c in self.children.items()}
        out = PhraseTrie(self.burst)
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= most:
                break
            out.children[word] = self.children.pop(word)
            self.size -= sizes[word]
            out.size += sizes[word]
        return out


def sorted_rows(container: Counter, width: int) -> tuple[np.ndarray, list[int]]:
    """A container's phrases as sorted rows, and their counts."""
    keys = sorted(container)
    rows = np.array(keys, f"S{4 * width}").view(">u4").reshape(-1, width)
    return rows, [container[k] for k in keys]


def packed_runs(lang: str, words: list[bytes], trie: PhraseTrie, least: int, longest: int, cells: int) -> Iterator[pa.RecordBatch]:
    """A trie's phrases and all their beginnings of ``least`` words or more, as sorted runs: lang, cell, phrases, times.

    Each run holds the phrases of one cell: phrases with the same first ``least`` words share a cell.
    """
    if not trie.size:
        return
    rows, counts = (np.concatenate(x) for x in zip(*trie.runs(longest)))
    hashes, vocabulary = np.r_[np.uint64(0), hash_words(lang, words)], pa.array([b"", *words], pa.binary()).cast(pa.string())
    prefix = hashes[rows[:, 0]]
    for k in range(1, least):
        prefix = hash_pairs(prefix, hashes[rows[:, k]])
    cell = (prefix >> np.uint64(20)) % np.uint64(cells)
    new = np.r_[True, (rows[1:, : least - 1] != rows[:-1, : least - 1]).any(1)]
    found = []
    for size in range(least, longest + 1):
        new = new | np.r_[True, rows[1:, size - 1] != rows[:-1, size - 1]]
        head = np.flatnonzero(new)
        total = np.add.reduceat(counts, head)
        full = rows[head, size - 1] > 0
        phrase = pc.binary_join_element_wise(*[vocabulary.take(pa.array(rows[head[full], k].astype(np.int64))) for k in range(size)], " ")
        found.append((cell[head[full]], phrase, total[full]))
    cell, phrase, total = np.concatenate([f[0] for f in found]), pa.chunked_array([f[1] for f in found]).combine_chunks(), np.concatenate([f[2] for f in found])
    order = np.argsort(cell, kind="stable")
    borders = np.flatnonzero(np.r_[True, np.diff(cell[order]) > 0, True])
    runs = pc.binary_join(pa.ListArray.from_arrays(borders.astype(np.int32), phrase.take(pa.array(order))), "\n").to_pylist()
    times = total[order].astype("<u8")
    for at in range(0, len(runs), 500):
        some = range(at, min(at + 500, len(runs)))
        columns = [pa.array([lang] * len(some)), pa.array(cell[order[borders[at : some.stop]]].astype(np.int64)), pa.array([PACK(runs[k].encode(), 1) for k in some]),
                   pa.array([PACK(times[borders[k] : borders[k + 1]].tobytes(), 1) for k in some])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "cell", "phrases", "times"])


def merged_runs(least_times: int):
    """Merges all runs of a cell and keeps phrases that occur ``least_times`` times or more."""

    def merge(runs: pa.Table) -> pa.Table:
        phrases = pa.concat_arrays([pa.array(UNPACK(p).decode().split("\n")) for p in runs.column("phrases").to_pylist()])
        times = np.frombuffer(b"".join(map(UNPACK, runs.column("times").to_pylist())), "<u8").astype(np.int64)
        total = pa.table({"phrase": phrases, "times": times}).group_by("phrase").aggregate([("times", "sum")])
        total = total.filter(pc.greater_equal(total.column("times_sum"), least_times))
        return pa.table({"lang": pa.array([runs.column("lang")[0].as_py()] * len(total), pa.string()), "phrase": total.column("phrase"), "times": total.column("times_sum")})

    return merge


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one language at a time from rows (lang, text)."""
    for batch in batches:
        for b in text_slices(batch, "text", 8_000_000):
            langs = b.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                yield lang, b.column(1).filter(pc.equal(langs.indices, k))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, phrase, times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in by_language(batches):
            found = split_words(some, KINDS).words.value_counts()
            words = found.field(0).cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words)), words, found.field(1)], ["lang", "phrase", "times"])

    return texts.mapInArrow(run, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def phrase_counts(texts: DataFrame, least: int, longest: int, least_times: int, cells: int, words: np.ndarray, pairs: np.ndarray | None = None,
                  room: int = 1_000_000) -> DataFrame:
    """Phrases of ``least`` to ``longest`` words that occur ``least_times`` times or more: lang, phrase, times.

    Phrases with a word that the filter ``words`` lacks, or a pair of neighbours that ``pairs`` lacks, are left out.  A
    task's tries hold about ``room`` phrases; runs are merged in ``cells`` parts per language.
    """

    def rows_of(lang: str, some: pa.Array, numbers: dict[bytes, int]) -> np.ndarray:
        found = split_words(some, KINDS)
        coded = found.words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        hashes = hash_words(lang, distinct)
        number = np.zeros(len(distinct), np.uint32)
        for k in np.flatnonzero(passes(words, hashes)).tolist():
            number[k] = numbers.setdefault(distinct[k], len(numbers) + 1)
        which = coded.indices.to_numpy()
        ids = number[which]
        linked = (ids[1:] > 0) & (ids[:-1] > 0) & (found.piece[1:] == found.piece[:-1])
        if pairs is not None:
            at = np.flatnonzero(linked)
            linked[at] = passes(pairs, hash_pairs(hashes[which[at]], hashes[which[at + 1]]))
        linked = np.r_[linked, np.zeros(longest, bool)]
        n = len(ids)
        rows, alive = np.zeros((n, longest), np.uint32), ids > 0
        ids = np.r_[ids, np.zeros(longest, np.uint32)]
        rows[:, 0] = ids[:n]
        for k in range(1, longest):
            alive = alive & linked[k - 1 : k - 1 + n]
            rows[:, k] = np.where(alive, ids[k : k + n], 0)
        rows = rows[rows[:, least - 1] > 0]
        keys = [rows[:, k].astype(np.uint64) << np.uint64(32) | (rows[:, k + 1] if k + 1 < longest else np.uint64(0)) for k in range(0, longest, 2)]
        return rows[np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])].astype(">u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        numbers: dict[str, dict[bytes, int]] = {}
        for lang, some in by_language(batches):
            rows = rows_of(lang, some, numbers.setdefault(lang, {}))
            if len(rows):
                tries.setdefault(lang, PhraseTrie()).add(rows)
            while sum(t.size for t in tries.values()) > room:
                fullest = max(tries, key=lambda x: tries[x].size)
                yield from packed_runs(fullest, [*numbers[fullest]], tries[fullest].take_largest(tries[fullest].size // 2), least, longest, cells)
        for lang in list(tries):
            yield from packed_runs(lang, [*numbers[lang]], tries.pop(lang), least, longest, cells)

    runs = texts.mapInArrow(run, "lang string, cell long, phrases binary, times binary")
    return runs.groupBy("lang", "cell").applyInArrow(merged_runs(least_times), "lang string, phrase string, times long")


def score_phrases(phrases: DataFrame, parts: DataFrame, totals: DataFrame, absorbed: int = 100) -> DataFrame:
    """Score ``phrases`` (lang, phrase, times) by their weakest cut.

    ``parts`` counts all words and phrases that can be a part, ``totals`` (lang, n) all words.  Returns lang,
    phrase, a, l, r, n, score = floor(1000 * a * n / (l * r)) of the cut with the least score.  Phrases
    inside a longer one that has at least ``absorbed`` percent of their occurrences are left out.
    """
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = (phrases.withColumn("words", words).select("lang", "phrase", F.col("times").alias("a"), "words", cut.alias("cut"))
            .withColumn("first", F.array_join(F.slice("words", 1, F.col("cut")), " "))
            .withColumn("rest", F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ")).drop("words"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side]).drop(side)
    exact = {c: f"cast({c} as decimal(18,0))" for c in "alrn"}
    score = F.expr(f"(1000 * ({exact['a']} * {exact['n']})) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("w"))
    # Whatever a much longer phrase absorbs, one that is longer by a word absorbs too.
    inner = F.explode(F.array(F.array_join(F.slice("words", 1, F.size("words") - 1), " "), F.array_join(F.slice("words", 2, F.size("words") - 1), " ")))
    longer = (phrases.withColumn("words", words).where(F.size("words") > 2).select("lang", inner.alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("w.a"), F.lit(True)))
    return kept.select("lang", "phrase", "w.a", "w.l", "w.r", "w.n", "w.score")


def collocations(documents: DataFrame, least_times: int = 100, longest: int = 5, most: int = 2000, absorbed: int = 100,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words in each language.

    Words are runs of anything but blanks and tabs, inside pieces that end at punctuation or a line break;
    only A-Z are lower-cased.  Phrases occur ``least_times`` times or more.  Returns lang, rank, phrase,
    a (its occurrences), l and r (those of its parts), n (all words of the language) and score; equal
    scores by more occurrences, then by the phrase's bytes.  Null texts count as empty, a null
    language is ``und``; repeated rows count as often as they come; an empty table gives no rows; other
    columns are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    every = staged(word_counts(texts), "word_counts")
    totals = every.groupBy("lang").agg(F.sum("times").alias("n"))
    frequent = every.where(F.col("times") >= least_times)
    words = bit_filter(frequent)
    # A cell merges what some million words leave, and there are never fewer than a thousand.
    cells = max(1024, (totals.agg(F.sum("n")).first()[0] or 0) // 4_000_000)
    phrases = staged(phrase_counts(texts, 2, 2, least_times, cells, words), "frequent_pairs")
    if longest > 2:
        more = phrase_counts(texts, 3, longest, least_times, cells, words, bit_filter(phrases))
        phrases = phrases.unionByName(staged(more, "frequent_phrases"))
    scored = staged(score_phrases(phrases, frequent.unionByName(phrases), totals, absorbed), "scored_phrases")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task sorts a whole language.
    share = Window.partitionBy("lang", "share").orderBy(*order)
    best = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
