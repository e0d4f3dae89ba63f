"""Scans and sinks: Parquet tables, tab-separated files, staged panels, Stata files."""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``data_dir`` (lazily; Catalyst prunes columns)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tsv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Tab-separated scan with a header; ``NA`` is read as NULL.

    With no schema every column is read as a string; pass a schema to type it.
    Inference is avoided because it costs a full extra pass over the data.
    """
    reader = spark.read.option("sep", "\t").option("header", True).option("nullValue", "NA")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_tsv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Tab-separated sink with a header row.

    Summary tables are small, so by default they are written as one part file.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("sep", "\t").option("header", True)
        .option("nullValue", "NA").csv(path))
    return path


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write a prepared table as Parquet and return a fresh scan of it.

    The reload cuts the lineage, so later jobs (and a restarted job) start from the
    staged rows instead of recomputing them, and survive lost executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_dta(spark: SparkSession, pattern: str, schema: StructType | str) -> DataFrame:
    """Read a set of Stata ``.dta`` files as one table.

    Files are listed with the ``binaryFile`` source and decoded in parallel, one file
    per task, by ``pandas.read_stata`` inside ``mapInPandas``.
    """
    files = spark.read.format("binaryFile").load(pattern).select("content")
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def decode(batches):
        for batch in batches:
            for blob in batch["content"]:
                frame = pd.read_stata(io.BytesIO(blob), convert_categoricals=False)
                yield frame.reindex(columns=names)

    return files.mapInPandas(decode, out_schema)
