"""Structured Streaming jobs over arriving area readings.

``area_days_stream_upsert`` keeps a table keyed by (node_id, date) in which late
and corrected readings replace earlier versions: each micro-batch is validated
against the areas table (a stream-static join), reduced to its latest version per
key, and written as that batch's delta; readers merge the deltas by the version
order (latest ``loaded_at``, then largest ``reading_id``), which makes the result
independent of arrival order.  A batch that is re-run after a restart overwrites its
own delta, so nothing is lost or doubled.

``stream_adoption_curve`` keeps, per node, the version currently counted for each of
its reading days in streaming state (``applyInPandasWithState``).  When a newer
version arrives the old one is retracted from its month and the new one added, so the
monthly counts always count one latest version per reading, whatever the order of
arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelfx.functions.columns import month_start
from panelfx.session import run_folder, ship_package
from panelfx.sources import ingest
from panelfx.sources.tables import read_table

VERSION_COLUMNS = ingest.VERSION_ORDER


#: Stored bytes of new readings that make up a micro-batch.
BATCH_BYTES = 1 << 30


def reading_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw readings as a file stream (schema taken from the stored table).

    Everything matching ``area_days*.parquet`` in ``data_dir`` is picked up as it lands:
    single files and table folders of part files alike, so new extracts can be
    dropped beside the table.  Every micro-batch costs a round of tasks over all state
    partitions, so batches are cut by volume, however many files it comes in; only
    ``files_per_trigger`` cuts them by number of files.
    """
    schema = read_table(spark, data_dir, "area_days").schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(schema).option(*limit)
            .parquet(f"{data_dir.rstrip('/')}/area_days*.parquet"))


def _clean_batch(batch: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = ingest.check_readings(batch, areas)
    bad = checked.where(F.col("reject_reason").isNotNull()).select(*batch.columns, "reject_reason")
    good = ingest.clean_readings(batch, areas)
    return good, bad


def upsert_writer(areas: DataFrame, table_dir: str, quarantine_dir: str):
    """foreachBatch function: write the batch's latest versions and its rejected rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = _clean_batch(batch, areas)
        good.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
    return write


def merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: for each (node_id, date) the latest version over all written batches."""
    deltas = spark.read.parquet(table_dir).drop("batch_id")
    return ingest.latest_versions(deltas).select(*ingest.CLEAN_COLUMNS)


def area_days_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Stream the readings into the keyed clean table and return its final state."""
    folder = out_dir or run_folder(spark, "area_days_stream")
    areas = read_table(spark, data_dir, "areas")
    q = (reading_stream(spark, data_dir, files_per_trigger).writeStream
         .foreachBatch(upsert_writer(areas, f"{folder}/table", f"{folder}/quarantine"))
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return merged_table(spark, f"{folder}/table")


CURVE_DELTA_SCHEMA = "month int, d_rows long, d_treated long"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Per node: the version currently counted for each of its reading days.  Days and months are days since 1970, load
# times microseconds: Python turns every date or time in a state into an object of its own, numbers go as they are.
COUNTED_STATE_SCHEMA = "days array<int>, loaded array<long>, rids array<long>, months array<int>, flags array<boolean>"
_STATE_FIELDS = ["day", "loaded_at", "reading_id", "month", "treated"]


def count_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per node: for each reading day whose arriving version is newer than the counted one,
    retract the counted version from its month and count the new one.

    One call per node and batch (not per reading); the node's counted versions are kept
    as arrays in state, and the comparison runs on whole columns.
    """
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    new = [np.concatenate([b[c].to_numpy() for b in parts]) for c in _STATE_FIELDS]
    new[1] = new[1].astype("datetime64[us]").astype("int64")
    old = [np.array(c) for c in state.get] if state.exists else [c[:0] for c in new]
    day, loaded, reading, month, treated = both = [np.concatenate(c) for c in zip(new, old)]
    counted = np.arange(len(day)) >= len(new[0])
    # A day's latest version comes last; of equal ones it is the counted one, as the sort is stable.
    order = np.lexsort((reading, loaded, day))
    latest = order[np.append(day[order][1:] != day[order][:-1], True)]
    arrived = latest[~counted[latest]]
    if not len(arrived):
        return
    state.update(tuple(c[latest].tolist() for c in both))
    changed = np.append(arrived, np.flatnonzero(counted & np.isin(day, day[arrived])))
    change = np.where(counted[changed], -1, 1)
    months, at = np.unique(month[changed], return_inverse=True)
    sums = [np.bincount(at, change * by).astype("int64") for by in (1, treated[changed])]
    yield pd.DataFrame({"month": months, "d_rows": sums[0], "d_treated": sums[1]})


def curve_writer(delta_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("month_start").agg(F.sum("d_rows").alias("d_rows"), F.sum("d_treated").alias("d_treated"))
         .write.mode("overwrite").parquet(f"{delta_dir}/batch_id={batch_id}"))
    return write


def curve_from_deltas(spark: SparkSession, delta_dir: str) -> DataFrame:
    """Monthly rows, treated rows and treated share from the accumulated deltas."""
    d = spark.read.parquet(delta_dir)
    out = (d.groupBy("month_start").agg(F.sum("d_rows").alias("n_rows"), F.sum("d_treated").alias("n_treated"))
           .where(F.col("n_rows") > 0))
    return out.select("month_start", F.col("n_rows").cast("long"), F.col("n_treated").cast("long"),
                      (F.col("n_treated") / F.col("n_rows")).alias("treated_share"))


def stream_adoption_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the monthly adoption curve over a stream of readings; return its final state."""
    ship_package(spark)
    current = spark.conf.get(STATE_STORE_KEY, "") or ""
    if current == "" or current.endswith("HDFSBackedStateStoreProvider"):
        # Every counted version is kept for good (late rows are never dropped), so
        # unless another store was chosen the state lives in RocksDB on local disk
        # rather than in executor memory.
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    folder = out_dir or run_folder(spark, "adoption_stream")
    areas = read_table(spark, data_dir, "areas")
    raw = reading_stream(spark, data_dir, files_per_trigger)
    checked = ingest.check_readings(raw, areas).where(F.col("reject_reason").isNull())
    events = checked.select("node_id", "date", "loaded_at", "reading_id",
                            month_start("year", "month").alias("month_start"),
                            (F.col("market_operation") == F.lit(1)).alias("treated"))
    versions = events.select("node_id", F.unix_date("date").alias("day"), "loaded_at", "reading_id",
                             F.unix_date("month_start").alias("month"), "treated")
    deltas = versions.groupBy("node_id").applyInPandasWithState(
        count_latest, CURVE_DELTA_SCHEMA, COUNTED_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    deltas = deltas.select(F.date_from_unix_date("month").alias("month_start"), "d_rows", "d_treated")
    q = (deltas.writeStream.outputMode("append").foreachBatch(curve_writer(f"{folder}/deltas"))
         .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return curve_from_deltas(spark, f"{folder}/deltas")
