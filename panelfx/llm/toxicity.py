"""Toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic and nobody has vouched for the rest, so clean examples are missing.  The
classifier minimises a risk that doesn't need them: unlabelled texts count as clean, and what the toxic ones among
them add to that, known from the confirmed examples and the share of toxic texts (the class prior), is taken off again.
Of a fixed sample this difference can fall below zero, which no true risk does; steps then go the other
way until it is positive again (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.tokens import text_slices
from panelfx.llm.words import BLANK, WORD, split_words
from panelfx.session import ship_package

KINDS = np.full(256, BLANK, np.uint8)
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = WORD
BITS = 20


def features(texts: pa.Array, stem: int = 5, share: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number of a text, hash), each once, in order.

    Hashes stand for the text's words and for the stems (first ``stem`` bytes) that begin at least a ``share`` of
    its words: inflected and compounded insults have few words but one stem in common.
    """
    found = split_words(texts, KINDS)
    coded = found.words.dictionary_encode()
    distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()

    def pairs(seed: int, end: int | None) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w[:end], seed) >> 64 - BITS for w in distinct), np.int64, len(distinct))
        return np.unique(found.text << BITS | hashes[which], return_counts=True)

    words, (stems, times) = pairs(0, None)[0], pairs(1, stem)
    total = np.bincount(found.text, minlength=len(texts))
    both = np.union1d(words, stems[times >= share * total[stems >> BITS]])
    return both >> BITS, both & (1 << BITS) - 1


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Classifier:
    """One weight per hash and a constant; a text's features add up to its log odds of being toxic."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, word = features(texts)
        return logistic(self.constant + np.bincount(text, self.weights[word], len(texts)))


def fit(text: np.ndarray, word: np.ndarray, toxic: np.ndarray, prior: float, penalty: float = 0.015, rounds: int = 150, least_texts: int = 4) -> Classifier:
    """Fit on pairs (``text``, ``word``) of texts that are confirmed as ``toxic`` or unlabelled.

    ``prior`` is the share of toxic texts among the unlabelled.  What fewer than ``least_texts`` confirmed texts have gets
    no weight; ``penalty`` times the absolute weights, less the more texts are confirmed, keeps those of chance words at zero.  Without confirmed
    or unlabelled texts every text gets the prior.
    """
    weights = np.zeros(1 << BITS)
    prior = float(np.clip(prior, 1e-4, 0.99))
    base = float(np.log(prior / (1 - prior)))
    if not toxic.any() or toxic.all():
        return Classifier(weights, base)
    common = np.bincount(word[toxic[text]], minlength=1 << BITS) >= least_texts
    used, place = np.flatnonzero(common), np.cumsum(common) - 1
    text, word = text[common[word]], place[word[common[word]]]
    confirmed, unlabelled = toxic / toxic.sum(), ~toxic / (~toxic).sum()
    w, constant, penalty = np.zeros(len(used)), base, penalty / np.sqrt(toxic.sum())
    # Adaptive steps: each weight's gradient is scaled by how large it usually is.
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, rounds + 1):
        odds = constant + np.bincount(text, w[word], len(toxic))
        p = logistic(odds)
        # Logistic losses of calling a text clean, and what they change with the log odds.
        clean = np.logaddexp(0, odds)
        as_clean = unlabelled @ clean - prior * (confirmed @ clean)
        slope = (unlabelled - prior * confirmed) * p
        slope = slope - prior * confirmed * (1 - p) if as_clean >= 0 else -slope
        gradient = np.append(np.bincount(word, slope[text], len(used)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        pace = 0.1 * (1 - step / (rounds + 1)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        moved = np.append(w, constant) - pace * mean / (1 - 0.9**step)
        w = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - pace[:-1] * penalty, 0)
        constant = float(moved[-1])
    weights[used] = w
    return Classifier(weights, constant)


def train(documents: DataFrame, labels: DataFrame, most_toxic: int = 4_000, most_unlabelled: int = 8_000) -> Classifier:
    """Fit on at most ``most_toxic`` documents that ``labels`` (doc_id, toxic) confirms and ``most_unlabelled`` of all
    ``documents``, each chosen by the hash of their identifier.

    The class prior is the share of toxic documents among the labelled ones (a tenth without labels).
    """
    ship_package(documents.sparkSession)
    rated = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = rated.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    confirmed = rated.where("toxic = 1").select("doc_id", F.lit(True).alias("confirmed")).orderBy(*order).limit(most_toxic)
    others = documents.select("doc_id", F.lit(False).alias("confirmed")).distinct().orderBy(*order).limit(most_unlabelled)
    # Both samples are bounded by their limits.
    sample = documents.select("doc_id", "text").join(F.broadcast(confirmed.unionByName(others)), "doc_id").select("confirmed", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_slices(batch, "text"):
                text, word = features(b.column(1))
                ends = np.searchsorted(text, np.arange(len(b) + 1)).tolist()
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array([word[a:z].astype("<u4").tobytes() for a, z in zip(ends, ends[1:])], pa.binary())], ["confirmed", "words"])

    rows = sample.mapInArrow(run, "confirmed boolean, words binary").toArrow()
    sets = rows.column("words").to_pylist()
    text = np.repeat(np.arange(len(sets)), [len(s) // 4 for s in sets])
    toxic = rows.column("confirmed").to_numpy().astype(bool)
    return fit(text, np.frombuffer(b"".join(sets), "<u4").astype(np.int64), toxic, 0.1 if share is None else share)


def score(documents: DataFrame, model: Classifier, threshold: float = 0.5) -> DataFrame:
    """All columns of ``documents`` as struct ``row``, with score (0 to 1) and predicted (1 from ``threshold`` on).

    Whole texts are scored; null and empty ones have no words and get the constant's score.
    """
    ship_package(documents.sparkSession)
    used = np.flatnonzero(model.weights)
    found, constant = model.weights[used], model.constant

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << BITS)
        weights[used] = found
        own = Classifier(weights, constant)
        parts = [own.scores(b.column(0)) for b in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return documents.select(F.struct("*").alias("row"), rate("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(identifier: Column) -> Column:
    """A fifth of all documents, on which the classifier can be judged: it learns nothing from their labels."""
    return F.crc32(identifier.cast("string").cast("binary")) % 5 == 0


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all ``documents`` with a classifier trained on the labels of those that aren't held out.

    Returns doc_id, held_out, score and predicted.  Repeated rows get equal scores, labels of unknown documents are
    ignored, an empty table gives no rows; other columns are not read.
    """
    texts = documents.select("doc_id", "text")
    model = train(texts.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic"))
    return score(texts, model).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    folder = data_dir.rstrip("/")
    return scored_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
