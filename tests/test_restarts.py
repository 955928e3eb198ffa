"""Jobs that stop half-way, feeds in several parts, and clock changes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from terminus import jobs
from terminus.functions.arithmetic import duration_seconds
from terminus.plans import load
from terminus.sources.feed import read_arrival_csv, read_arrival_lines
from terminus.sources.tables import Warehouse
from terminus.streaming import jobs as streaming
from tests.conftest import data_dir


class Stopped(Exception):
    pass


def stop(*_, **__):
    raise Stopped


def test_stopped_load_is_invisible_and_loads_once_after_another_job(spark, scratch, monkeypatch):
    folder, root = data_dir("sf0.001"), os.path.join(scratch, "wh")
    wh = Warehouse(spark, root, folder)
    before = wh.read("trips").count()
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "commit", stop)
        with pytest.raises(Stopped):
            jobs.load_warehouse(spark, folder, root)
    assert wh.read("trips").count() == before
    jobs.build_terminal_dimension(spark, folder, root)
    assert wh.read("trips").count() == before
    counts = {r["item"]: r["count"] for r in jobs.load_warehouse(spark, folder, root).collect()}
    assert wh.read("trips").count() == before + counts["lines_loaded"]


def test_nightly_batch_goes_on_after_its_load(spark, scratch, monkeypatch):
    folder, root = data_dir("sf0.001"), os.path.join(scratch, "wh")
    wh = Warehouse(spark, root, folder)
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_refresh", stop)
        with pytest.raises(Stopped):
            jobs.load_and_refresh(spark, folder, warehouse_dir=root)
    loaded = wh.read("trips").count()
    refreshed = jobs.load_and_refresh(spark, folder, warehouse_dir=root)
    assert refreshed.count() > 0
    assert wh.read("trips").count() == loaded


def test_stopped_refresh_and_reset_of_a_used_warehouse(spark, scratch, monkeypatch):
    folder, root = data_dir("sf0.001"), os.path.join(scratch, "wh")
    wh = Warehouse(spark, root, folder)
    stored = wh.read("daily_stats")
    day = stored.orderBy("arrival_date").limit(1)
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "commit", stop)
        with pytest.raises(Stopped):
            wh.write_days("daily_stats", day)
    assert wh.read("daily_stats").exceptAll(stored).count() == 0
    wh.write_days("daily_stats", day)
    first = day.first().arrival_date
    rest = stored.where(F.col("arrival_date") != first).count()
    assert wh.read("daily_stats").count() == rest + 1
    wh.reset()
    assert wh.read("terminals").count() == wh.read("daily_stats").count() == wh.read("trips").count() == 0


def test_streams_read_a_folder_whose_deliveries_span_batches(spark, scratch):
    lines = read_arrival_lines(spark, data_dir("sf0.001"))
    landing = os.path.join(scratch, "landing")
    # Every delivery has lines in each of the three parts.
    for part in range(3):
        (lines.where(F.col("line_no") % 3 == part).coalesce(1).write.mode("append").parquet(landing))
    whole = streaming.stream_daily_stats(spark, data_dir("sf0.001") + "/arrival_lines.parquet",
                                         os.path.join(scratch, "whole"))
    parts = streaming.stream_daily_stats(spark, landing, os.path.join(scratch, "parts"), max_files_per_trigger=1)
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_durations_do_not_depend_on_the_session_zone(spark):
    # Sydney's clocks skip from 02:00 to 03:00 on this day.
    rows = spark.createDataFrame([(dt.datetime(2024, 10, 6, 1, 30), dt.datetime(2024, 10, 6, 3, 30))],
                                 "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        found = rows.select(duration_seconds("a", "b"), duration_seconds("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == (7200, -7200)


def test_csv_files_with_another_column_order_are_refused(spark, scratch):
    names = ["terminal", "company", "origin_city", "subregion", "vehicle_class", "departed_at", "arrived_at",
             "passengers"]
    for name, columns in (("a.csv", names), ("b.csv", names[::-1])):
        with open(os.path.join(scratch, name), "w") as out:
            out.write(";".join(columns) + "\n" + ";".join(columns) + "\n")
    with pytest.raises(ValueError, match="other columns"):
        read_arrival_csv(spark, scratch)
    assert read_arrival_csv(spark, os.path.join(scratch, "b.csv")).first().terminal == "terminal"


def test_feed_identity_tells_feeds_apart(spark):
    lines = read_arrival_lines(spark, data_dir("sf0.001"))
    assert load.feed_identity(lines) == load.feed_identity(lines.repartition(3))
    assert load.feed_identity(lines) != load.feed_identity(lines.where("line_no > 1"))
