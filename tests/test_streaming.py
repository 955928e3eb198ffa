"""Streams of deliveries: one file per micro-batch, a redelivery landing in a
later batch, a stop and a restart from the checkpoint. The drained results
must equal the batch computation over all lines. Lines are invented."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from terminus.plans import feed, load
from terminus.sources.schema import ARRIVAL_LINES
from terminus.sources.tables import Warehouse
from terminus.streaming import jobs as streaming
from tests.compare import rows_of_spark


def _line(file, no, received, company="Alfa", arr="25/12/2024 06:00", pax="4", city="Rionegro"):
    return (file, no, dt.datetime.fromisoformat(received), "Norte", company, city, "Oriente",
            "Bus", "25/12/2024 05:00", arr, pax)


DELIVERIES = [
    [_line("a.csv", 1, "2025-01-01 06:00:00"), _line("a.csv", 2, "2025-01-01 06:00:00", pax="x"),
     _line("a.csv", 3, "2025-01-01 06:00:00", arr="24/12/2024 18:00", company="Beta")],
    [_line("b.csv", 1, "2025-01-02 06:00:00", arr="1/11/2024 7:05"),
     _line("b.csv", 2, "2025-01-02 06:00:00", company="NULL")],
    # The first file again, unchanged: it must not count twice.
    [_line("a.csv", 1, "2025-01-03 06:00:00"), _line("a.csv", 2, "2025-01-03 06:00:00", pax="x"),
     _line("a.csv", 3, "2025-01-03 06:00:00", arr="24/12/2024 18:00", company="Beta")],
    [_line("c.csv", 1, "2025-01-04 06:00:00", city="Andes", arr="25/12/2024 17:30", pax=" 9"),
     _line("c.csv", 2, "2025-01-04 06:00:00", city="Andes", arr="25/12/2024 17:30", pax=" 9")],
]


def _land(spark, landing, deliveries):
    for i, rows in enumerate(deliveries):
        df = spark.createDataFrame(rows, ARRIVAL_LINES).coalesce(1)
        df.write.mode("overwrite").parquet(os.path.join(landing, f"delivery-{i:03d}"))


def _all_lines(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], ARRIVAL_LINES)


def _batch_daily(lines):
    from pyspark.sql import functions as F
    from terminus.functions.arithmetic import duration_seconds, mean_minutes
    ok = feed.loadable_lines(lines)
    return (ok.withColumn("arrival_date", F.to_date("arrived"))
            .groupBy("arrival_date", "terminal", "company")
            .agg(F.count("*").alias("total_trips"),
                 F.sum("passengers_int").cast("long").alias("total_passengers"),
                 F.sum(duration_seconds("departed", "arrived")).alias("s"))
            .select("arrival_date", "terminal", "company", "total_trips", "total_passengers",
                    mean_minutes("s", "total_trips").alias("avg_minutes")))


def test_replayed_batch_is_not_added_twice(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _land(spark, landing, DELIVERIES[:2])
    streaming.stream_daily_stats(spark, landing, out, max_files_per_trigger=1)
    # A stop after the last batch wrote its sums but before the stream
    # committed it: the batch runs again from the checkpoint.
    commits_dir = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits_dir) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits_dir, name)
        if os.path.exists(path):
            os.remove(path)
    again = streaming.stream_daily_stats(spark, landing, out, max_files_per_trigger=1)
    want = _batch_daily(spark.createDataFrame([r for d in DELIVERIES[:2] for r in d], ARRIVAL_LINES))
    assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(want), key=str)


@pytest.mark.parametrize("stop_after", [None, 2])
def test_daily_stats_stream_equals_batch(spark, scratch, stop_after):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    first = DELIVERIES if stop_after is None else DELIVERIES[:stop_after]
    _land(spark, landing, first)
    partial = streaming.stream_daily_stats(spark, landing, out, max_files_per_trigger=1)
    assert partial.count() > 0
    if stop_after is not None:
        _land(spark, os.path.join(scratch, "landing"), [])
        for i, rows in enumerate(DELIVERIES[stop_after:], start=stop_after):
            df = spark.createDataFrame(rows, ARRIVAL_LINES).coalesce(1)
            df.write.mode("overwrite").parquet(os.path.join(landing, f"delivery-{i:03d}"))
        streaming.stream_daily_stats(spark, landing, out, max_files_per_trigger=1)
    got = sorted(rows_of_spark(streaming.stream_daily_stats(
        spark, landing, out, max_files_per_trigger=1)), key=str)
    want = sorted(rows_of_spark(_batch_daily(_all_lines(spark))), key=str)
    assert got == want
    assert sum(r[3] for r in got) == 5


def test_route_band_stream_counts_each_line_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, DELIVERIES)
    got = {(r["origin_city"], r["band"]): (r["passengers"], r["trips"]) for r in
           streaming.stream_route_band_totals(spark, landing, os.path.join(scratch, "o"),
                                              max_files_per_trigger=1).collect()}
    assert got == {("Rionegro", "peak"): (12, 3), ("Andes", "peak"): (18, 2)}


def test_validation_stream_quarantines_every_delivery(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, DELIVERIES)
    got = streaming.stream_line_validation(spark, landing, os.path.join(scratch, "q"),
                                           max_files_per_trigger=1)
    want = feed.validate_arrival_lines(_all_lines(spark))
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(want), key=str)


def test_load_stream_equals_one_batch_load(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, DELIVERIES)
    streamed = Warehouse(spark, os.path.join(scratch, "wh1"))
    streamed.reset()
    counts = dict(streaming.stream_load_arrivals(
        spark, landing, streamed, os.path.join(scratch, "state"), max_files_per_trigger=1).collect())
    batch = Warehouse(spark, os.path.join(scratch, "wh2"))
    batch.reset()
    want = dict(load.load_warehouse(batch, _all_lines(spark))[0].collect())
    assert counts == want
    assert streamed.read("trips").count() == batch.read("trips").count() == 5
    assert ({r["name"] for r in streamed.read("companies").collect()}
            == {r["name"] for r in batch.read("companies").collect()})
    # Running the drained stream again loads nothing more.
    streaming.stream_load_arrivals(spark, landing, streamed, os.path.join(scratch, "state"),
                                   max_files_per_trigger=1)
    assert streamed.read("trips").count() == 5


@pytest.mark.parametrize("order", [[2, 1, 0, 3], [3, 2, 0, 1]])
def test_streams_equal_the_batch_in_any_landing_order(spark, scratch, order):
    """The second delivery of a file lands first, with a line less than the first one has."""
    deliveries = [DELIVERIES[i] if i != 2 else DELIVERIES[2][:1] for i in order]
    lines = spark.createDataFrame([r for d in deliveries for r in d], ARRIVAL_LINES)
    landing = os.path.join(scratch, "landing")
    batch, streamed = (Warehouse(spark, os.path.join(scratch, name)) for name in ("batch", "streamed"))
    for wh in (batch, streamed):
        wh.reset()
    for rows in deliveries:  # one after another, as the order of landing counts
        spark.createDataFrame(rows, ARRIVAL_LINES).coalesce(1).write.mode("append").parquet(landing)
        daily = streaming.stream_daily_stats(spark, landing, os.path.join(scratch, "daily"))
        counts = streaming.stream_load_arrivals(spark, landing, streamed, os.path.join(scratch, "state"))
    assert sorted(rows_of_spark(daily), key=str) == sorted(rows_of_spark(_batch_daily(lines)), key=str)
    assert dict(counts.collect()) == dict(load.load_warehouse(batch, lines)[0].collect())
    named = lambda wh: sorted(rows_of_spark(wh.read("trips").join(wh.read("companies"), "company_id").select(
        "name", "departed_at", "arrived_at", "passengers")), key=str)
    assert named(streamed) == named(batch)


def test_streams_over_an_empty_folder(spark, scratch):
    landing = os.path.join(scratch, "nothing")
    assert streaming.stream_daily_stats(spark, landing, os.path.join(scratch, "a")).collect() == []
    assert streaming.stream_route_band_totals(spark, landing, os.path.join(scratch, "b")).collect() == []
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    assert {r["count"] for r in streaming.stream_load_arrivals(spark, landing, wh, os.path.join(scratch, "c")).collect()} == {0}


def test_a_batch_reads_only_the_parts_it_touches(spark, scratch):
    from terminus.streaming.state import StateTable
    table = StateTable(spark, os.path.join(scratch, "state"), "day", "day string, n long")
    for batch, day in enumerate(["a", "b", "a", "c"]):
        table.renew(spark.createDataFrame([(day, batch)], "day string, n long"), [day], batch)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 1), ("c", 3)]
    assert [tuple(r) for r in table.read(["a", "z"], batch_id=2).collect()] == [("a", 0)]
    assert len(table.read(["a"]).inputFiles()) == 1 and table.read(["z"]).collect() == []
