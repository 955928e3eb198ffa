"""Ranking and top-k over aggregated rows.

A rank over a whole result needs every row in one ordered sequence. Taking the
top ``k`` rows first (a per-partition top-k and a merge, never a full sort) and
ranking only those gives the same ranks, because every row that outranks a
kept row is itself kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side
from terminus.operators.ordering import running_before


def top_k_ranked(df: DataFrame, k: int, measure: str, tie_breakers: list[str],
                 rank_name: str) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending then ``tie_breakers``,
    with ``rank_name`` = rank of ``measure`` among all rows (ties share)."""
    order: list[Column] = [F.col(measure).desc()] + [F.col(c).asc() for c in tie_breakers]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(measure).desc())))


def rank_within(df: DataFrame, groups: list[str], measure: str, rank_name: str) -> DataFrame:
    """Rank of ``measure`` (descending) within each group; ties share a rank."""
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc())
    return df.withColumn(rank_name, F.rank().over(w))


def number_within(df: DataFrame, groups: list[str], measure: str, tie_breakers: list[str],
                  name: str) -> DataFrame:
    """Row number by ``measure`` descending, ties broken by ``tie_breakers``."""
    w = Window.partitionBy(*groups).orderBy(
        F.col(measure).desc(), *[F.col(c).asc() for c in tie_breakers])
    return df.withColumn(name, F.row_number().over(w))


def rank_all(df: DataFrame, measure: str, rank_name: str) -> DataFrame:
    """``df`` plus ``rank_name``: the rank of ``measure`` descending over all
    rows, ties sharing a rank with gaps (nulls last, tied together).

    A rank is one plus the number of rows with a larger measure. The rows are
    first counted per measure value, so a value shared by a third of the
    table is one row; the counts are summed in order across buckets
    (``running_before``) and joined back by value.
    """
    values = df.groupBy(measure).agg(F.count("*").alias("_ties"))
    ranks = running_before(values, [F.col(measure).desc()], "_above", weight=F.col("_ties"))
    ranks = small_side(ranks.select(F.col(measure).alias("_value"),
                                    (F.col("_above") + 1).alias(rank_name)))
    return (df.join(ranks, df[measure].eqNullSafe(ranks["_value"]))
            .drop("_value"))
