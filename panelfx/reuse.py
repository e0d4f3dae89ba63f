"""Reuse of inputs within one estimator run.

An estimator reads its prepared panel several times (level lists, cell aggregates,
scores).  Inside ``small_table`` the panels a job builds are persisted once
(memory, spilling to disk) and released when the job's result, a table bounded by
event times, cohorts and terms, has been collected.  Lost cached blocks are rebuilt
from lineage, so a lost executor costs a recomputation, not the run.
"""

from __future__ import annotations

import functools
import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_local = threading.local()


def keep(df: DataFrame, outside: bool = False) -> DataFrame:
    """Persist ``df`` for the rest of the enclosing ``small_table`` run.

    Outside such a run nothing is persisted, unless ``outside`` is set (then the
    caller's DataFrame stays cached until the caller unpersists it).
    """
    scope = getattr(_local, "scope", None)
    if scope is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if outside else df
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    scope.append(kept)
    return kept


def small_table(fn):
    """Run ``fn(spark, data_dir, ...)`` with its kept inputs persisted; return its result as
    a local DataFrame and release the persisted inputs."""
    @functools.wraps(fn)
    def run(spark, data_dir, *args, **kwargs):
        outer = getattr(_local, "scope", None)
        _local.scope = []
        try:
            out = fn(spark, data_dir, *args, **kwargs)
            rows = out.collect()
            return spark.createDataFrame(rows, out.schema)
        finally:
            for df in _local.scope:
                df.unpersist()
            _local.scope = outer
    return run
