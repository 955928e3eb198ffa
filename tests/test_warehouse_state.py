"""State scenarios of the warehouse: repeatable refreshes, restarts of a load,
and all-or-nothing loads. Each test builds its own small tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from terminus.plans import daily, load
from terminus.sources.schema import ARRIVAL_LINES, TRIPS
from terminus.sources.tables import Warehouse

DAY = dt.date(2024, 12, 25)
AS_OF = dt.datetime(2025, 1, 5)
LATER = dt.datetime(2025, 1, 6)


def _trip(trip_id, terminal, company, dep, arr, pax):
    dep = dt.datetime.fromisoformat(dep)
    arr = dt.datetime.fromisoformat(arr)
    return (trip_id, terminal, company, 1, 1, dep, arr, pax, arr.date())


def _warehouse(spark, scratch, trips):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    load_id = wh.next_load_id()
    wh.replace_table("terminals", spark.createDataFrame([(1, "Norte"), (2, "Sur")],
                                                        "terminal_id int, name string"), load_id)
    wh.replace_table("companies", spark.createDataFrame([(1, "Alfa"), (2, "Beta")],
                                                        "company_id int, name string"), load_id)
    wh.replace_table("trips", spark.createDataFrame(trips, TRIPS), load_id)
    wh.commit(load_id, max(t[0] for t in trips) if trips else 0)
    return wh


def _refresh(wh, days, as_of):
    merged = daily.refresh_days(wh.read("trips"), wh.read("daily_stats"), days, as_of)
    wh.write_days("daily_stats", _stage(merged))


def _stage(df):
    from terminus.operators.stage import stage
    return stage(df, "test-refresh")


def _stats(wh):
    return {(r["arrival_date"], r["terminal_id"], r["company_id"]):
            (r["stat_id"], r["total_trips"], r["total_passengers"], r["avg_minutes"], r["updated_at"])
            for r in wh.read("daily_stats").collect()}


BASE_TRIPS = [
    _trip(1, 1, 1, "2024-12-25 05:00", "2024-12-25 05:59", 40),
    _trip(2, 1, 1, "2024-12-25 04:58", "2024-12-25 06:00", 40),
    _trip(2, 1, 1, "2024-12-25 04:58", "2024-12-25 06:00", 40),   # a copy: counts once
    _trip(3, 2, 2, "2024-12-25 20:10", "2024-12-25 20:00", 2),
    _trip(4, 2, 2, "2024-12-25 16:10", "2024-12-25 15:59", 3),
    _trip(5, 1, 2, "2024-12-24 23:30", "2024-12-25 10:00", 23),
    _trip(6, 1, 1, "2024-12-26 08:00", "2024-12-26 09:00", 10),
]


def test_refresh_twice_keeps_ids_and_measures(spark, scratch):
    wh = _warehouse(spark, scratch, BASE_TRIPS)
    _refresh(wh, [DAY], AS_OF)
    first = _stats(wh)
    assert first[(DAY, 1, 1)][1:4] == (2, 80, 61)
    assert first[(DAY, 2, 2)][1:4] == (2, 5, -11)
    assert first[(DAY, 1, 2)][1:4] == (1, 23, 630)
    assert len(first) == 3
    _refresh(wh, [DAY], LATER)
    second = _stats(wh)
    assert {k: v[:4] for k, v in second.items()} == {k: v[:4] for k, v in first.items()}
    assert {v[4] for v in second.values()} == {LATER}


def test_rerun_with_same_clock_changes_nothing(spark, scratch):
    wh = _warehouse(spark, scratch, BASE_TRIPS)
    _refresh(wh, [DAY], AS_OF)
    first = _stats(wh)
    _refresh(wh, [DAY], AS_OF)
    assert _stats(wh) == first


def test_new_trip_replaces_measures_and_keeps_id(spark, scratch):
    wh = _warehouse(spark, scratch, BASE_TRIPS)
    _refresh(wh, [DAY, DAY + dt.timedelta(days=1)], AS_OF)
    before = _stats(wh)
    extra = spark.createDataFrame([_trip(7, 1, 1, "2024-12-25 07:00", "2024-12-25 08:00", 5)], TRIPS)
    load_id = wh.next_load_id()
    wh.write_slice("trips", extra, load_id)
    wh.commit(load_id, 7, 1)
    _refresh(wh, [DAY], LATER)
    after = _stats(wh)
    assert after[(DAY, 1, 1)][0] == before[(DAY, 1, 1)][0]
    assert after[(DAY, 1, 1)][1:3] == (3, 85)
    other_day = (DAY + dt.timedelta(days=1), 1, 1)
    assert after[other_day] == before[other_day]


def test_vanished_group_keeps_its_old_row(spark, scratch):
    wh = _warehouse(spark, scratch, BASE_TRIPS)
    _refresh(wh, [DAY], AS_OF)
    kept = [t for t in BASE_TRIPS if t[2] != 2]
    load_id = wh.next_load_id()
    wh.replace_table("trips", spark.createDataFrame(kept, TRIPS), load_id)
    wh.commit(load_id)
    _refresh(wh, [DAY], LATER)
    after = _stats(wh)
    assert after[(DAY, 2, 2)][4] == AS_OF
    assert after[(DAY, 1, 1)][4] == LATER


def test_refresh_of_a_day_without_trips_changes_nothing(spark, scratch):
    wh = _warehouse(spark, scratch, BASE_TRIPS)
    _refresh(wh, [DAY], AS_OF)
    before = _stats(wh)
    _refresh(wh, [dt.date(2024, 12, 1)], LATER)
    assert _stats(wh) == before


def test_new_group_ids_are_above_the_maximum_and_distinct(spark, scratch):
    wh = _warehouse(spark, scratch, BASE_TRIPS)
    _refresh(wh, None, AS_OF)
    ids = [v[0] for v in _stats(wh).values()]
    assert len(ids) == len(set(ids)) == 4
    assert min(ids) >= 1


def test_mean_minutes_of_a_key_without_trips_is_null(spark, scratch):
    wh = _warehouse(spark, scratch, BASE_TRIPS)
    keys = spark.createDataFrame([(DAY, 1, 1), (DAY, 9, 9)],
                                 "arrival_date date, terminal_id int, company_id int")
    got = {(r["terminal_id"]): r["avg_minutes"] for r in
           daily.avg_trip_minutes(wh.read("trips"), keys).collect()}
    assert got == {1: 61, 9: None}


# Invented feed lines for the load tests.
def _line(file, no, terminal="Norte", company="Alfa", dep="25/12/2024 05:00",
          arr="25/12/2024 06:00", pax="4", received="2025-01-01 06:00:00"):
    return (file, no, dt.datetime.fromisoformat(received), terminal, company, "Rionegro",
            "Oriente", "Bus", dep, arr, pax)


def test_strict_load_with_a_bad_time_writes_nothing(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    lines = spark.createDataFrame([
        _line("a.csv", 1), _line("a.csv", 2, dep="31/11/2024 05:07"),
        _line("a.csv", 3, arr="25/12/2024 06:00:00"), _line("a.csv", 4, pax=None,
                                                            dep="2024-12-25 05:00"),
        _line("a.csv", 5, terminal="T" * 101)], ARRIVAL_LINES)
    blocked = {(r["line_no"], r["field"]) for r in load.load_strict(wh, lines).collect()}
    assert blocked == {(2, "departed_at"), (3, "arrived_at"), (4, "departed_at"), (5, "terminal")}
    assert wh.read("trips").count() == 0
    assert wh.read("terminals").count() == 0


def test_strict_load_of_clean_lines_loads_them(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    lines = spark.createDataFrame([_line("a.csv", 1), _line("a.csv", 2, company="Beta")],
                                  ARRIVAL_LINES)
    assert load.load_strict(wh, lines).count() == 0
    assert wh.read("trips").count() == 2


def test_redelivery_is_skipped_and_copies_are_trips(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    lines = spark.createDataFrame([
        _line("a.csv", 1), _line("a.csv", 2),
        _line("a.csv", 1, received="2025-01-03 06:00:00"),
        _line("a.csv", 2, received="2025-01-03 06:00:00")], ARRIVAL_LINES)
    counts = dict(load.load_warehouse(wh, lines)[0].collect())
    assert counts["lines_redelivered"] == 2
    assert counts["lines_loaded"] == 2
    assert wh.read("trips").count() == 2


def test_stopped_load_reruns_to_the_same_tables(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    lines = spark.createDataFrame([_line("a.csv", i, company=f"C{i % 3}") for i in range(1, 8)],
                                  ARRIVAL_LINES)
    plan = load.plan_load(wh, lines)
    # A stop after the first slices were written, before the load committed.
    wh.write_slice("companies", plan.added["companies"], plan.load_id)
    wh.write_slice("trips", plan.trips.select("trip_id", *load.FACT_COLUMNS[2:]), plan.load_id)
    load.load_warehouse(wh, lines)
    trips = wh.read("trips")
    assert trips.count() == 7
    assert trips.select("trip_id").distinct().count() == 7
    assert wh.read("companies").count() == 3
    assert wh.load_log().where("trips_loaded = 7").count() == 1


def test_unknown_names_become_members_and_load(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    first = spark.createDataFrame([_line("a.csv", 1)], ARRIVAL_LINES)
    load.load_warehouse(wh, first)
    second = spark.createDataFrame([_line("b.csv", 1), _line("b.csv", 2, company="Nueva")],
                                   ARRIVAL_LINES)
    counts = dict(load.load_warehouse(wh, second)[0].collect())
    assert counts["companies_added"] == 1 and counts["lines_loaded"] == 2
    companies = {r["name"]: r["company_id"] for r in wh.read("companies").collect()}
    assert companies["Nueva"] > companies["Alfa"]
    assert wh.read("trips").where(F.col("company_id") == companies["Nueva"]).count() == 1
