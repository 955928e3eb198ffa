"""Tasks hold a bounded number of rows, however long a table is and however few shuffle partitions are set."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from terminus import jobs
from terminus.operators.dedupe import distinct_trips
from terminus.operators.stage import TASK_ROWS
from terminus.plans import feed, load, service
from terminus.sources.schema import ARRIVAL_LINES, DAILY_STATS, TRIPS, WAREHOUSE_SCHEMAS


def test_copies_are_compared_in_tasks_of_bounded_size(spark):
    trips = spark.range(6 * TASK_ROWS).select(F.col("id").alias("trip_id"))
    sizes = [r["count"] for r in distinct_trips(trips).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6 * TASK_ROWS and max(sizes) < 1.1 * TASK_ROWS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_are_sought_in_tasks_of_bounded_size(spark):
    lines = spark.range(5 * TASK_ROWS).select(*[F.col("id").cast(f.dataType).alias(f.name) if f.name in ("line_no", "terminal")
                                                else F.lit(None).cast(f.dataType).alias(f.name) for f in ARRIVAL_LINES.fields])
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION", plan_of(feed.repeated_lines(lines)))]
    assert dealt == [10]


# Feed lines made up for the tests.
def line(no, arrived):
    return ("a.csv", no, dt.datetime(2025, 1, 1), "Norte", "Alfa", "Rionegro", "Oriente", "Bus", "25/12/2024 05:00", arrived, "4")


@pytest.fixture()
def lines(spark, scratch):
    """Three lines in a stored table, as filters can move into its scan."""
    path = os.path.join(scratch, "lines")
    spark.createDataFrame([line(1, "25/12/2024 06:00"), line(2, "25/12/2024 6:1"), line(3, "25/13/2024 06:00")], ARRIVAL_LINES).write.parquet(path)
    return spark.read.parquet(path)


def test_days_to_refresh_parse_every_line_once(spark, lines):
    day = dt.date(2024, 12, 25)
    stats = spark.createDataFrame([(1, day, 1, 1, 2, 3, 4, dt.datetime(2025, 1, 2)),
                                   (2, dt.date(2024, 12, 24), 1, 1, 2, 3, 4, dt.datetime(2025, 1, 2))], DAILY_STATS)
    found = feed.days_to_refresh(lines, stats)
    assert [tuple(r) for r in found.collect()] == [(day, 2, 1, dt.datetime(2025, 1, 2))]
    assert not re.search(r"Filter [^\n]*make_timestamp", plan_of(found))


def test_blocking_values_parse_every_time_once(lines):
    found = load.blocking_values(lines)
    assert [tuple(r) for r in found.collect()] == [("a.csv", 3, "arrived_at", "25/13/2024 06:00")]
    assert not re.search(r"Generate [^\n]*make_timestamp", plan_of(found))


def test_the_busiest_company_is_shared_by_days(spark):
    at = lambda day, hour: dt.datetime(2024, 12, day, hour)
    trips = [(n, 1, 1, 1, 1, at(1, 22), at(3, 2), n, at(3, 2).date()) for n in (1, 2)] + [(3, 1, 1, 1, 1, at(3, 1), at(3, 3), 5, at(3, 3).date())]
    found = service.vehicles_on_the_road(spark.createDataFrame(trips, TRIPS), spark.createDataFrame([(1, "A")], "company_id int, name string"),
                                         spark.createDataFrame([(1, "Bus")], "vehicle_class_id int, name string"))
    assert [tuple(r) for r in found.collect()] == [("A", "Bus", 3, 3, at(3, 1), 8)]
    assert re.search(r"hashpartitioning\(company#\d+, vehicle_class#\d+, day#\d+", plan_of(found))


def test_an_export_shuffles_only_ids_and_copies(spark, scratch):
    time = dt.datetime(2024, 12, 1, 5)
    rows = {"terminals": [(1, 'North; "old"')], "companies": [(5, "Bus")], "subregions": [(1, "East")], "cities": [(1, "Alta", 1)],
            "vehicle_classes": [(1, "Van")], "daily_stats": [],
            "trips": [(n, 1, company, 1, 1, time, time, 3, time.date()) for n, company in ((1, 5), (2, 5), (2, 5), (3, 6), (3, 6))]}
    for name, schema in WAREHOUSE_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(os.path.join(scratch, "in", f"{name}.parquet"))
    exported = jobs.export_arrival_files(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    assert sorted(r.trip_id for r in exported.collect()) == [1, 2]
    assert "hashpartitioning(trip_id" not in plan_of(exported)
    assert [r.trip_id for r in spark.read.parquet(os.path.join(scratch, "out", "not_exported")).collect()] == [3]
    written = [r.value for r in spark.read.text(os.path.join(scratch, "out", "files")).collect() if "nombre_terminal" not in r.value]
    assert written == 2 * ['"North; ""old""";Bus;Alta;East;Van;01/12/2024 05:00;01/12/2024 05:00;3']
