"""Ordinal quality classifier: a cumulative-link regression on graded ratings.

Each text is the set of its hashed words and symbol runs.  One weight per hash is shared by all
grades; ordered thresholds cut the weighted sum into grades: P(grade <= k) is the logistic
function of threshold k less the sum.  The model is fitted on a bounded sample of the rated
documents and then scores every document in full.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.session import ship_package

TOKEN = re.compile(r"\w+|[^\w\s]+")
TOXIC, POOR, GOOD = 0, 1, 2


@functools.lru_cache(maxsize=200_000)
def bucket(token: str, bits: int) -> int:
    return xxhash.xxh64_intdigest(token) >> (64 - bits)


def features(text: str | None, bits: int) -> np.ndarray:
    """Sorted hashes of the different words and symbol runs of a text (null: none)."""
    return np.unique(np.array([bucket(t, bits) for t in set(TOKEN.findall((text or "").lower()))], np.int64))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """``weights`` by hash (most are zero) and ordered ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (row) and threshold k (column)."""
        return 1 - logistic(self.thresholds[None] - scores[:, None])


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, bits: int, grade_count: int = 3,
                penalty: float = 4e-4, rounds: int = 300, least_rows: int = 4) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps with an absolute-value ``penalty`` on weights.

    Hashes in fewer than ``least_rows`` texts get no weight.  Without ratings every text gets the top grade.
    """
    weights = np.zeros(1 << bits)
    if not len(rows):
        return OrdinalModel(weights, np.linspace(-31.0, -30.0, grade_count - 1))
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    column, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    common = np.bincount(column, minlength=1 << bits) >= least_rows
    used, where = np.flatnonzero(common), np.cumsum(common) - 1
    row, column = row[common[column]], where[column[common[column]]]
    n, below = len(rows), np.cumsum(np.bincount(grades, minlength=grade_count))[:-1]
    cuts = np.log((below + 0.5) / (n - below + 0.5))
    w = v = np.zeros(len(used))
    c = d = cuts
    step, pace = 1.0, 1.0

    def loss(w: np.ndarray, c: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        s = np.bincount(row, w[column], n)
        at = np.concatenate([[-40.0], c, [40.0]])
        high, low = logistic(at[grades + 1] - s), logistic(at[grades] - s)
        p = np.maximum(high - low, 1e-12)
        by_cut = np.bincount(grades + 1, high * (1 - high) / p, grade_count + 1) - np.bincount(grades, low * (1 - low) / p, grade_count + 1)
        return -np.log(p).mean(), np.bincount(column, ((1 - high - low) / n)[row], len(used)), -by_cut[1:-1] / n

    for _ in range(rounds):
        now, gw, gc = loss(v, d)
        while True:
            new = v - step * gw
            new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
            cut = np.maximum.accumulate(d - step * gc + 1e-6 * np.arange(len(d)))
            dw, dc = new - v, cut - d
            if loss(new, cut)[0] <= now + gw @ dw + gc @ dc + (dw @ dw + dc @ dc) / (2 * step) + 1e-12 or step < 1e-9:
                break
            step /= 2
        ahead = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        v, d = new + (pace - 1) / ahead * (new - w), cut + (pace - 1) / ahead * (cut - c)
        w, c, pace, step = new, cut, ahead, step * 1.3
    weights[used] = w
    return OrdinalModel(weights, c)


def graded(labels: DataFrame) -> DataFrame:
    """doc_id and grade from the flags quality and toxic: toxic 0, poor 1, good 2.

    Of repeated ratings the worst counts; a missing flag counts as harmless, a row without both is no rating.
    """
    worst = labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id").agg(
        F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"), F.min(F.coalesce("quality", F.lit(1))).alias("quality"))
    return worst.select("doc_id", F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).otherwise(GOOD).alias("grade"))


def train(documents: DataFrame, ratings: DataFrame, most_ratings: int = 10_000, bits: int = 20) -> OrdinalModel:
    """Fit on at most ``most_ratings`` rated documents, chosen by the hash of their identifier."""
    ship_package(documents.sparkSession)
    sample = ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_ratings)
    rated = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [features(t.as_py(), bits) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([f.astype("<u4").tobytes() for f in found], pa.binary())], ["grade", "features"])

    rows = rated.mapInArrow(run, "grade int, features binary").toArrow()
    found = [np.frombuffer(f.as_py(), "<u4").astype(np.int64) for f in rows.column("features")]
    return fit_ordinal(found, rows.column("grade").to_numpy().astype(np.int64), bits)


def rate(documents: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """All columns of ``documents`` as struct ``row`` with expected_grade, tail_probability (of the
    top grade) and kept (that probability is ``least`` or more).

    Null and empty texts have no features and get the grades' base rates.
    """
    ship_package(documents.sparkSession)
    bits, used = int(np.log2(len(model.weights))), np.flatnonzero(model.weights)
    weight = dict(zip(used.tolist(), model.weights[used].tolist()))
    plain = OrdinalModel(np.zeros(1), model.thresholds)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts):
        import pandas as pd

        known: dict[str, float] = {}
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            tokens = set(TOKEN.findall((text or "").lower()))
            if len(known) > 500_000:
                known = {}
            for t in tokens.difference(known):
                known[t] = weight.get(xxhash.xxh64_intdigest(t) >> (64 - bits), 0.0)
            # A hash counts once, however many words share it.
            scores[i] = sum({xxhash.xxh64_intdigest(t) >> (64 - bits): w for t in tokens if (w := known[t])}.values())
        tails = plain.tails(scores)
        return pd.DataFrame({"expected_grade": tails.sum(1), "tail_probability": tails[:, -1]})

    scored = documents.select(F.struct("*").alias("row"), F.col("text").alias("text")).withColumn("rating", grade("text"))
    return scored.select("row", "rating.*", (F.col("rating.tail_probability") >= least).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier, trained on ``labels``, keeps."""
    return rate(documents, train(documents, graded(labels))).where("kept").select("row.*")


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of the top grade and decision for every document."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    model = train(documents, graded(spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")))
    return rate(documents, model).select("row.doc_id", "expected_grade", "tail_probability", "kept")
