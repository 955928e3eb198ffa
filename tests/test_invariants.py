"""Results do not depend on the session time zone or on partitioning, and
the counts of the feed and the fact add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terminus import jobs
from tests.compare import rows_of_spark
from tests.conftest import data_dir

QUERIES = ["market_share", "peak_routes", "daily_group_stats", "terminal_daily_series",
           "parse_arrival_lines", "busiest_arrival_hours", "line_counts_by_file"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_time_zone_and_partitioning(spark, name):
    folder = data_dir("sf0.001")
    base = sorted(rows_of_spark(getattr(jobs, name)(spark, folder)), key=str)
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        # A zone with daylight-saving changes, and an odd partition count.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(rows_of_spark(getattr(jobs, name)(spark, folder)), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert other == base


def test_line_counts_add_up(spark):
    folder = data_dir("sf0.01")
    counts = dict(jobs.load_warehouse(spark, folder).collect())
    assert counts["lines_read"] == (counts["lines_redelivered"] + counts["lines_incomplete"]
                                   + counts["lines_malformed"] + counts["lines_loaded"])
    per_file = jobs.line_counts_by_file(spark, folder).agg(
        F.sum("lines"), F.sum(F.col("incomplete") + F.col("malformed") + F.col("loadable"))).first()
    assert per_file[0] == per_file[1] == counts["lines_read"]


def test_band_and_daily_totals_add_up(spark):
    folder = data_dir("sf0.01")
    split = jobs.route_peak_split(spark, folder)
    assert split.where(F.col("peak_passengers") + F.col("off_peak_passengers")
                       != F.col("total_passengers")).count() == 0
    daily = jobs.daily_group_stats(spark, folder).agg(F.sum("total_trips"), F.sum("total_passengers")).first()
    trips = spark.read.parquet(f"{folder}/trips.parquet").dropDuplicates(["trip_id"]).agg(
        F.count("*"), F.sum("passengers")).first()
    assert tuple(daily) == tuple(trips)
    shares = jobs.market_share(spark, folder).groupBy("terminal").agg(
        F.sum("market_share_pct").alias("s")).collect()
    assert all(abs(float(r["s"]) - 100) < 0.5 for r in shares)
