"""Surrogate keys that are stable on rerun and never collide with stored ids.

Parquet has no sequences, so new ids are the current maximum plus a position
that depends only on the data: sorted names for dimension members, and
per-file offsets plus the line number for trips. No step numbers all rows of a
large table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side
from terminus.operators.ordering import running_before


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id of a table, 0 when it is empty (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def _file_blocks(lines: DataFrame) -> DataFrame:
    """Each file's first line and the width of its span of line numbers."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("_first_line"),
        (F.max("line_no") - F.min("line_no") + 1).cast("long").alias("_span"))


def trip_ids_needed(lines: DataFrame) -> int:
    """How many ids ``line_trip_ids`` spreads over ``lines``."""
    return _file_blocks(lines).agg(F.sum("_span")).first()[0] or 0


def line_trip_ids(lines: DataFrame, base: int) -> DataFrame:
    """``lines`` (with ``file_name`` and ``line_no``) plus a new ``trip_id``.

    Each file gets a block of ids as wide as its span of line numbers; blocks
    follow file names in byte order, and a line's id is its place in its
    file's block. Ids are distinct when (file_name, line_no) is, exceed
    ``base`` and do not depend on partitioning. Only the per-file table is
    ordered, in range-partitioned buckets.
    """
    files = running_before(_file_blocks(lines), [F.col("file_name").asc()], "_offset", weight=F.col("_span"))
    return (lines.join(small_side(files), "file_name")
            .withColumn("trip_id", F.lit(base).cast("long") + F.col("_offset")
                        + (F.col("line_no") - F.col("_first_line")).cast("long") + 1)
            .drop("_first_line", "_span", "_offset"))
