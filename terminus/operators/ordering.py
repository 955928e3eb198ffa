"""Positions and running totals over a whole ordered table, without one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task. Here the rows are range-partitioned on the order instead, so each
bucket holds one contiguous stretch of it. Each bucket's total is summed, the
totals (one row per bucket, bounded by the partition count, not by the data)
give each bucket its start, and the running total inside a bucket is a window
over that bucket only. Range partitioning keeps equal sort keys in one
bucket, so ties never straddle two buckets.

The bucketed rows are written out once before the totals are taken, so a
recomputed task after a lost executor sees the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side
from terminus.operators.stage import stage


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_before(df: DataFrame, order: list[Column], name: str,
                   weight: Column | None = None, groups: list[str] | None = None) -> DataFrame:
    """``df`` plus ``name``: the sum of ``weight`` (1 when None) over the rows
    before each row in ``order``, within ``groups`` when given.

    Rows that compare equal in ``order`` are taken in an arbitrary order, so
    give an order that is total when the result must be reproducible.
    """
    groups = groups or []
    w = (F.lit(1) if weight is None else weight).cast("long")
    bucketed = stage(df.withColumn("_w", w)
                     .repartitionByRange(_buckets(df), *[F.col(g) for g in groups], *order)
                     .withColumn("_bucket", F.spark_partition_id()), "ordered-buckets")
    keys = [*groups, "_bucket"]
    earlier = (Window.partitionBy(*groups).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (bucketed.groupBy(*keys).agg(F.sum("_w").alias("_size"))
              .withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
              .drop("_size"))
    inside = (Window.partitionBy(*keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.withColumn(name, F.coalesce(F.sum("_w").over(inside), F.lit(0)))
            .join(small_side(starts), keys)
            .withColumn(name, F.col(name) + F.col("_start"))
            .drop("_w", "_bucket", "_start"))


def positions(df: DataFrame, order: list[Column], name: str,
              groups: list[str] | None = None) -> DataFrame:
    """``df`` plus ``name``: each row's 1-based place in ``order`` (within
    ``groups``); the ROW_NUMBER of the whole table."""
    return (running_before(df, order, name, groups=groups)
            .withColumn(name, F.col(name) + 1))
