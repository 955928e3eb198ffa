"""Whole-table positions and ranks computed in buckets equal Spark's
single-window ROW_NUMBER and RANK, whatever the data's shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terminus.operators.ordering import positions, running_before
from terminus.operators.ranking import rank_all

SCHEMA = "id int, name string, v int, g string"


def _rows(seed: int, n: int):
    # Made-up rows: one measure value holds a third of the rows, names and
    # measures include nulls, empty text and non-ASCII characters.
    rnd = random.Random(seed)

    def name():
        head = rnd.choice([None, "a", "b", "zz", "é", ""])
        return None if head is None else head + str(rnd.randint(0, 40))

    return [(i, name(), rnd.choice([None, 5, 5, 5, 7, 1, 2, 100, 100]), rnd.choice("xyz"))
            for i in range(n)]


@pytest.mark.parametrize("seed,n", [(1, 1), (2, 7), (3, 2500)])
def test_rank_all_matches_single_window_rank(spark, seed, n):
    df = spark.createDataFrame(_rows(seed, n), SCHEMA)
    got = rank_all(df, "v", "r").select("id", "r")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc()))).select("id", "r")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("seed,n", [(4, 3), (5, 2500)])
def test_positions_match_row_number(spark, seed, n):
    df = spark.createDataFrame(_rows(seed, n), SCHEMA)
    got = positions(df, [F.col("g"), F.col("name").desc(), F.col("id")], "p").select("id", "p")
    want = df.withColumn("p", F.row_number().over(
        Window.orderBy("g", F.col("name").desc(), "id"))).select("id", "p")
    assert sorted(got.collect()) == sorted(want.collect())


def test_grouped_positions_and_weighted_sums(spark):
    df = spark.createDataFrame(_rows(6, 2000), SCHEMA)
    got = positions(df, [F.col("name"), F.col("id")], "p", groups=["g"]).select("id", "p")
    want = df.withColumn("p", F.row_number().over(
        Window.partitionBy("g").orderBy("name", "id"))).select("id", "p")
    assert sorted(got.collect()) == sorted(want.collect())
    got = running_before(df, [F.col("id")], "s", weight=F.coalesce("v", F.lit(0)))
    want = df.withColumn("s", F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert sorted(got.select("id", "s").collect()) == sorted(want.select("id", "s").collect())


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert positions(df, [F.col("id")], "p").count() == 0
    assert rank_all(df, "v", "r").count() == 0
