"""Exact deduplication as a stateful stream.

Documents arrive as a file stream.  Streaming state, kept on disk by RocksDB and never
expired, holds one entry per text digest: the identifier that stays (the largest), the file
that holds it (so that its content can be found again) and the number of documents seen.
Each micro-batch writes the entries it changed; a restart resumes from the stream's
checkpoint and rewrites the same batch folder.

Digests only propose copies.  Every document whose digest was hit is compared by its full
bytes: its whole normalised text is a grouping and join key, so two texts with the same digest
end up in different groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.staging import staged
from panelfx.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: State lives on disk; a task that has committed its part frees the local copy of it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normal_text(text: Column) -> Column:
    """Text with only A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def digest_state(keys: DataFrame, files_per_batch: int = 64) -> DataFrame:
    """Stream the staged ``keys`` (digest, id, file) and return the state's final entries.

    Columns: digest, last_id, file, seen.
    """
    spark = keys.sparkSession
    folder = run_folder(spark, "exact_dedup")
    arrived, arrivals = keys.schema, f"{folder}/arrivals"
    keys.write.parquet(arrivals)
    found = (spark.readStream.schema(arrived).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
             .groupBy("digest").agg(F.max(F.struct("id", "file")).alias("entry"), F.count(F.lit(1)).alias("seen")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changed/batch={number}")

    before = {key: spark.conf.get(key) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (found.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    changed = spark.read.schema(found.schema).option("recursiveFileLookup", "true").parquet(f"{folder}/changed")
    last = changed.groupBy("digest").agg(F.max(F.struct("seen", "entry")).alias("last"))
    return last.select("digest", F.col("last.entry.id").alias("last_id"), F.col("last.entry.file").alias("file"), F.col("last.seen").alias("seen"))


def _hits(rows: DataFrame, digest) -> tuple[DataFrame, DataFrame]:
    """The digests that more than one of ``rows`` (doc_id, content, more) has, and these rows with their
    digest; both staged.  The join is a sort-merge join at every size, as the hits grow with the input."""
    rows = rows.withColumn("digest", digest(F.col("content")))
    keys = rows.select("digest", F.col("doc_id").alias("id"), F.input_file_name().alias("file"))
    hits = staged(digest_state(keys).where("seen > 1").select("digest"), "digest_hits")
    return hits, staged(rows.join(hits.hint("merge"), "digest"), "digest_hit_rows")


def mark_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest=sha256) -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text).  Texts are
    equal when identical after lower-casing A-Z; null equals the empty text.  The largest
    identifier of equal texts stays; if whole rows repeat, each is listed, and all rows with the
    kept identifier are marked as kept.  An empty table gives no rows.  Other columns, whatever
    their names, are not read.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), normal_text(F.col(text_column)).alias("content"))
    hits, hit = _hits(rows, digest)
    groups = staged(hit.groupBy("digest", "content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "equal_texts")
    copies = hit.join(groups, ["digest", "content"]).select("doc_id", "keep_id", "group_size", sha256(F.col("content")).alias("text_sha256"))
    alone = (rows.select("doc_id", digest(F.col("content")).alias("digest"), sha256(F.col("content")).alias("text_sha256"))
             .join(hits, "digest", "left_anti").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"))
    return alone.unionByName(copies).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest=sha256) -> DataFrame:
    """The rows of ``documents`` that stay: one for each different text, that with the largest
    identifier (one of them where whole rows repeat), with all columns unchanged."""
    rows = documents.select(F.col(id_column).alias("doc_id"), normal_text(F.col(text_column)).alias("content"), F.struct("*").alias("row"))
    hits, hit = _hits(rows, digest)
    last = hit.groupBy("digest", "content").agg(F.max_by("row", "doc_id").alias("row"))
    alone = rows.select("row", digest(F.col("content")).alias("digest")).join(hits.hint("merge"), "digest", "left_anti")
    return alone.select("row.*").unionByName(last.select("row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents, with the one that stays."""
    return mark_copies(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
