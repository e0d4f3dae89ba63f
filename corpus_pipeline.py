"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, as a table with the columns of
``documents``, and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfx.llm import exact_dedup, mixing, packing, quality, simhash
from panelfx.llm.staging import staged
from panelfx.llm.tokens import tokenizer_json


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier, trained on the rated documents, rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, up to three bits apart."""
    return simhash.drop_near_copies(docs, shingle=3, limit=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents until a source weighs the square root of its size; ``copy`` numbers a document's copies."""
    return mixing.mix_sources(docs, copy_column="copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into sequences of 4096 tokens of the lower-case word vocabulary; id 2 ends a document."""
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json"), end_id=2, copy_column="copy")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "corpus_stage")
    return STAGES[-1][1](spark, docs, sf_dir)
