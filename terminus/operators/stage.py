"""Materialising intermediate results.

A result that several later steps reuse, or that a step writes back over its
own input, is written once as Parquet under the session's checkpoint folder
and read back. That cuts the lineage like ``DataFrame.checkpoint()`` but keeps
the data columnar and compressed, and a lost executor only costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from terminus.session import scratch_path

# Rows that one task gets where it has to hold them in memory to compare them.
TASK_ROWS = 500_000


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the default parallelism.

    A feed that arrives as a few large unsplittable files scans in a few
    tasks; CPU-heavy parsing after such a scan is worth one round-robin
    shuffle. Scans that are already wide are left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def tasks_for(df: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """How many tasks ``df`` takes at ``task_rows`` rows each, at least the default parallelism.

    A table that is stored well is small on disk and long in rows, so neither the
    size of its files nor a fixed number of shuffle partitions bounds what a task holds.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // task_rows))
