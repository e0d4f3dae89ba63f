"""Tables written between the steps of a job, in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelfx.session import run_folder

#: Deletes a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared folder and read it back.

    Later steps read committed files, so a lost executor costs a few tasks and not the
    steps before, and what was shuffled to make the table is deleted at once.
    """
    spark = table.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)
