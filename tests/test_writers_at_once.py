"""Several writers of one warehouse: notes, reserved ids, loads at once, and what replaced rows leave alone.

All names, lines and trips written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from terminus import jobs
from terminus.operators.dedupe import distinct_trips
from terminus.plans import load, merging, reports
from terminus.sources.notes import Notes
from terminus.sources.schema import ARRIVAL_LINES, TRIPS
from terminus.sources.tables import Warehouse
from tests.conftest import data_dir


def feed(spark, name: str, companies: list[str], lines: int = 12, city: str = "Rionegro"):
    return spark.createDataFrame(
        [(name, i, dt.datetime(2025, 1, 1, 6), "Norte", companies[i % len(companies)], city, "Oriente", "Bus",
          "25/12/2024 05:00", "25/12/2024 06:00", "4") for i in range(1, lines + 1)], ARRIVAL_LINES)


def test_each_number_has_one_writer(spark, scratch):
    writers = [Notes(spark, f"{scratch}/notes") for _ in range(8)]
    assert writers[0].read() == {}

    def write(i):
        return [writers[i].add(lambda earlier: {"writer": i, "before": len(earlier)})[0] for _ in range(5)]

    with ThreadPoolExecutor(8) as pool:
        taken = sum(pool.map(write, range(8)), [])
    assert sorted(taken) == list(range(1, 41))
    assert [note["before"] for note in Notes(spark, f"{scratch}/notes").read().values()] == list(range(40))
    assert not writers[0].put(7, {}) and {f for f in os.listdir(f"{scratch}/notes") if f.isdigit()} == {str(n) for n in taken}


def test_loads_planned_at_once_share_names_and_no_ids(spark, scratch):
    root = os.path.join(scratch, "wh")
    Warehouse(spark, root).reset()
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    plans = [load.plan_load(first, feed(spark, "a", ["Both", "Only a"])),
             load.plan_load(second, feed(spark, "b", ["Both", "Only b"], city="Marinilla"))]
    assert plans[0].load_id != plans[1].load_id
    for wh, plan in [(second, plans[1]), (first, plans[0])]:
        assert load.check_plan(plan) == []
        load.write_plan(wh, plan)
    trips = Warehouse(spark, root).read("trips")
    assert trips.count() == trips.select("trip_id").distinct().count() == 24
    companies = [tuple(r) for r in first.read("companies").collect()]
    assert len(companies) == len({r[0] for r in companies}) == 3 and {r[1] for r in companies} == {"Both", "Only a", "Only b"}
    named = {r["name"]: r["n"] for r in trips.join(first.read("companies"), "company_id").groupBy("name").agg(F.count("*").alias("n")).collect()}
    assert named == {"Both": 12, "Only a": 6, "Only b": 6}
    assert first.read("terminals").count() == 1 and first.read("cities").count() == 2


def test_previews_reserve_nothing(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    lines = feed(spark, "a", ["A"])
    shown = [sorted(r.trip_id for r in load.plan_load(wh, lines, preview=True).trips.collect()) for _ in range(2)]
    load.load_warehouse(wh, lines)
    assert shown[0] == shown[1] == sorted(r.trip_id for r in wh.read("trips").collect()) == list(range(1, 13))


def test_feeds_loaded_at_once_equal_one_after_the_other(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    names = lambda wh, table: sorted(r["name"] for r in wh.read(table).select("name").collect())
    tables = ["terminals", "companies", "subregions", "vehicle_classes", "cities"]
    apart = Warehouse(spark, f"{scratch}/apart", folder)
    before = {t: apart.read(t).count() for t in [*tables, "trips"]}
    jobs.load_warehouse(spark, folder, apart.root)
    jobs.load_csv_files(spark, folder, apart.root)

    # The files' load stops; the lines' load goes on, and isn't repeated afterwards.
    both = Warehouse(spark, f"{scratch}/both", folder)
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_load_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.load_feeds_at_once(spark, folder, both.root)
    gained = {r.table_name: (r.rows_added, r.new_ids) for r in jobs.load_feeds_at_once(spark, folder, both.root).collect()}
    for table in [*tables, "trips"]:
        added = apart.read(table).count() - before[table]
        assert gained[table] == (added, added) and both.read(table).count() == before[table] + added
    assert all(names(apart, t) == names(both, t) for t in tables)


def trip(trip_id: int, day: int, company: int, passengers: int = 5):
    time = dt.datetime(2024, 12, day, 9)
    return (trip_id, 1, company, 1, 1, time, time + dt.timedelta(hours=1), passengers, time.date())


@pytest.fixture()
def variants(spark, scratch):
    """Trips of three days; company 2 is a variant of 1 and runs on the second day only."""
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    load_id = wh.next_load_id()
    wh.write_slice("companies", spark.createDataFrame([(1, "Bus"), (2, "BUS"), (3, "Other")], "company_id int, name string"), load_id)
    wh.write_slice("terminals", spark.createDataFrame([(1, "Norte")], "terminal_id int, name string"), load_id)
    rows = [trip(1, 1, 1), trip(2, 2, 2), trip(2, 2, 2), trip(3, 2, 3), trip(4, 3, 3)]
    wh.write_slice("trips", spark.createDataFrame(rows, TRIPS), load_id)
    wh.commit(load_id, 4, 5)
    return wh


def test_a_merge_rewrites_only_days_of_merged_members(spark, variants):
    wh = variants
    assert [tuple(r) for r in merging.merge_names(wh).collect()] == [("companies", None, "bus", 2, 2)]
    assert sorted((r.trip_id, r.company_id) for r in wh.read("trips").collect()) == [(1, 1), (2, 1), (2, 1), (3, 3), (4, 3)]
    latest = max(wh.load_log().collect()).load_id
    assert {r.arrival_date.day for r in wh.read_slice("trips", latest).collect()} == {2}


def test_what_is_loaded_during_a_rewrite_stays(spark, variants):
    wh, other = variants, Warehouse(spark, variants.root)
    load_id = wh.next_load_id()
    once = distinct_trips(wh.read_before("trips", load_id))
    added = other.next_load_id()
    other.write_slice("trips", spark.createDataFrame([trip(9, 2, 3)], TRIPS), added)
    other.commit(added, 9, 1)
    wh.replace_table("trips", once, load_id)
    wh.commit(load_id)
    assert sorted(r.trip_id for r in wh.read("trips").collect()) == [1, 2, 3, 4, 9]


def test_of_two_rewrites_at_once_the_second_is_refused(spark, variants):
    wh, other = variants, Warehouse(spark, variants.root)
    ids = [w.next_load_id() for w in (wh, other)]
    for w, load_id in zip((wh, other), ids):
        w.replace_table("trips", w.read_before("trips", load_id), load_id)
    other.commit(ids[1])
    with pytest.raises(RuntimeError, match="run it again"):
        wh.commit(ids[0])
    assert wh.read("trips").count() == 5


def test_a_stopped_job_returns_the_groups_it_has_merged(spark, scratch, monkeypatch):
    folder, root = data_dir("sf0.001"), os.path.join(scratch, "wh")
    with monkeypatch.context() as patched:
        patched.setattr(load, "finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.load_and_merge_names(spark, folder, root)
    loaded = Warehouse(spark, root, folder).read("trips").count()
    again = jobs.load_and_merge_names(spark, folder, root)
    whole = jobs.load_and_merge_names(spark, folder, os.path.join(scratch, "whole"))
    assert again.count() > 0 and again.exceptAll(whole).count() == whole.exceptAll(again).count() == 0
    assert Warehouse(spark, root, folder).read("trips").count() == loaded


def test_reports_compare_only_rows_that_can_have_copies(spark, scratch):
    folder, root = data_dir("sf0.001"), os.path.join(scratch, "wh")
    marks = {r.arrival_date: (r.rows, r.distinct_trips, r.known_unique) for r in jobs.trips_known_unique(spark, folder, root).collect()}
    wh = Warehouse(spark, root, folder)
    counted = wh.read("trips").groupBy("arrival_date").agg(F.count("*").alias("n"), F.count_distinct("trip_id").alias("d"))
    assert marks == {r.arrival_date: (r.n, r.d, r.n == r.d) for r in counted.collect()}
    compared = {r.arrival_date for r in wh.read_trips().where("NOT known_unique").select("arrival_date").distinct().collect()}
    assert compared == {day for day, (_, _, unique) in marks.items() if not unique} and len(compared) < len(marks)
    report = lambda rows: reports.market_share(rows, wh.read("terminals"), wh.read("companies"))
    assert report(wh.read_trips()).exceptAll(report(wh.read("trips"))).count() == 0


def test_withdrawn_deliveries_leave_no_trace(spark, scratch, monkeypatch):
    folder, root = data_dir("sf0.001"), os.path.join(scratch, "wh")
    day = "2024-12-24"
    with monkeypatch.context() as patched:  # a stop between the withdrawal and its end
        patched.setattr(load, "finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.withdraw_deliveries(spark, folder, day, warehouse_dir=root)
    report = jobs.withdraw_deliveries(spark, folder, day, warehouse_dir=root).collect()
    wh = Warehouse(spark, root, folder)

    # The same lines without those of the day, loaded into another warehouse.
    lines = jobs.read_arrival_lines(spark, folder)
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    kept = lines.join(first.where(F.to_date("received_at") != day), ["file_name", "received_at"])
    other = Warehouse(spark, os.path.join(scratch, "other"), folder)
    load.load_warehouse(other, lines.join(first, ["file_name", "received_at"]).limit(0))
    load.load_warehouse(other, kept)
    described = lambda w: (w.read("trips").join(w.read("companies"), "company_id").join(w.read("terminals").withColumnRenamed("name", "at"), "terminal_id")
                           .select("name", "at", "departed_at", "arrived_at", "passengers", "arrival_date"))
    assert described(wh).exceptAll(described(other)).count() == described(other).exceptAll(described(wh)).count() == 0
    assert report and sum(r.withdrawn_trips for r in report) > 0 and all(r.avg_minutes is None for r in report if not r.total_trips)

    stats = {(r.arrival_date, r.terminal, r.company): r.total_trips for r in wh.read("daily_stats").join(
        wh.read("terminals").select("terminal_id", F.col("name").alias("terminal")), "terminal_id").join(
        wh.read("companies").select("company_id", F.col("name").alias("company")), "company_id").collect()}
    assert all(stats.get((r.arrival_date, r.terminal, r.company), 0) == r.total_trips for r in report)
