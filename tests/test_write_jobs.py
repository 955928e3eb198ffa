"""Jobs whose new ids are free to choose: their rows are compared with DuckDB
except for those ids, which must be distinct, above the stored maximum and
leave stored ids unchanged."""

from __future__ import annotations

import pytest

from terminus import jobs
from terminus.plans.sql import load as sql
from tests.compare import duck, rows_of_spark
from tests.conftest import data_dir

NEW_DAYS = "arrival_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _refresh_expected(con, day_filter: str | None):
    groups = sql("daily_group_stats")
    where = f"WHERE {day_filter}" if day_filter else ""
    return con.execute(f"""
        WITH g AS ({groups}), s AS (SELECT * FROM daily_stats),
        touched AS (SELECT * FROM g {where})
        SELECT t.arrival_date, t.terminal_id, t.company_id, t.total_trips, t.total_passengers,
               t.avg_minutes, TIMESTAMP '2025-01-05 00:00:00' AS updated_at, s.stat_id AS old_id
        FROM touched t LEFT JOIN s USING (arrival_date, terminal_id, company_id)
        UNION ALL
        SELECT s.arrival_date, s.terminal_id, s.company_id, s.total_trips, s.total_passengers,
               s.avg_minutes, s.updated_at, s.stat_id
        FROM s WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.arrival_date = s.arrival_date
                 AND g.terminal_id = s.terminal_id AND g.company_id = s.company_id)
             {"AND s." + day_filter if day_filter else ""}
    """).fetchall()


def _check_refresh(got_df, expected, max_stored):
    got = {(r["arrival_date"], r["terminal_id"], r["company_id"]): r for r in got_df.collect()}
    want = {(r[0], r[1], r[2]): r for r in expected}
    assert set(got) == set(want)
    new_ids = []
    for key, w in want.items():
        g = got[key]
        assert (g["total_trips"], g["total_passengers"], g["avg_minutes"], g["updated_at"]) == \
            tuple(w[3:7]), key
        if w[7] is not None:
            assert g["stat_id"] == w[7]
        else:
            new_ids.append(g["stat_id"])
    assert len(new_ids) == len(set(new_ids))
    assert all(i > max_stored for i in new_ids)


@pytest.mark.parametrize("job,table,field,limit", [
    ("build_terminal_dimension", "terminals", "terminal", 100),
    ("build_company_dimension", "companies", "company", 255),
    ("build_subregion_dimension", "subregions", "subregion", 100),
    ("build_vehicle_class_dimension", "vehicle_classes", "vehicle_class", 100),
])
def test_build_flat_dimension(spark, folder, job, table, field, limit):
    con = duck(folder)
    id_col = con.execute(f"SELECT * FROM {table} LIMIT 0").description[0][0]
    stored = dict(con.execute(f"SELECT name, {id_col} FROM {table}").fetchall())
    tokens = sql("scan_arrival_lines").split(f"CASE WHEN {field} IN ")[1].split(" THEN")[0]
    candidates = {r[0] for r in con.execute(
        f"SELECT DISTINCT {field} FROM arrival_lines WHERE {field} IS NOT NULL "
        f"AND {field} NOT IN {tokens} AND length({field}) <= {limit}").fetchall()}
    got = {r["name"]: r[id_col] for r in getattr(jobs, job)(spark, folder).collect()}
    assert set(got) == set(stored) | candidates
    assert all(got[n] == i for n, i in stored.items())
    new = [got[n] for n in set(got) - set(stored)]
    assert len(new) == len(set(new)) and all(i > max(stored.values()) for i in new)


def test_build_city_dimension(spark, folder):
    con = duck(folder)
    stored = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT c.city_id, c.name, s.name FROM cities c JOIN subregions s USING (subregion_id)").fetchall()}
    tokens = sql("scan_arrival_lines").split("CASE WHEN terminal IN ")[1].split(" THEN")[0]
    pairs = {tuple(r) for r in con.execute(
        f"SELECT DISTINCT origin_city, subregion FROM arrival_lines WHERE origin_city IS NOT NULL "
        f"AND subregion IS NOT NULL AND origin_city NOT IN {tokens} AND subregion NOT IN {tokens} "
        f"AND length(origin_city) <= 100 AND length(subregion) <= 100").fetchall()}
    got = {(r["name"], r["subregion"]): r["city_id"] for r in
           jobs.build_city_dimension(spark, folder).collect()}
    assert set(got) == set(stored.values()) | pairs
    for city_id, pair in stored.items():
        assert got[pair] == city_id
    new = [i for p, i in got.items() if p not in set(stored.values())]
    assert len(new) == len(set(new)) and all(i > max(stored) for i in new)


def test_assign_trip_ids_laws(spark, folder):
    con = duck(folder)
    max_trip = con.execute("SELECT max(trip_id) FROM trips").fetchone()[0]
    first = jobs.assign_trip_ids(spark, folder)
    again = jobs.assign_trip_ids(spark, folder)
    a = {(r[0], r[1]): r[2] for r in first.collect()}
    b = {(r[0], r[1]): r[2] for r in again.collect()}
    assert a == b
    ids = list(a.values())
    assert len(ids) == len(set(ids)) and min(ids) > max_trip
    counts = dict(jobs.load_warehouse(spark, folder).collect())
    assert len(a) == counts["lines_loaded"]


def test_build_fact_matches_loadable_lines(spark, folder):
    con = duck(folder)
    want = con.execute(sql("days_to_refresh").split("n AS (")[0].rstrip().rstrip(",") + """
        SELECT file_name, line_no, departed, arrived, passengers_int, CAST(arrived AS DATE)
        FROM classified WHERE status = 'loadable'""").fetchall()
    got = rows_of_spark(jobs.build_fact(spark, folder).select(
        "file_name", "line_no", "departed_at", "arrived_at", "passengers", "arrival_date"))
    assert sorted(got) == sorted(tuple(r) for r in want)
    nulls = jobs.build_fact(spark, folder).where(
        "terminal_id IS NULL OR company_id IS NULL OR origin_city_id IS NULL "
        "OR vehicle_class_id IS NULL").count()
    assert nulls == 0


def test_load_and_refresh(spark, folder, scratch):
    con = duck(folder)
    classified = sql("days_to_refresh").split("n AS (")[0].rstrip().rstrip(",")
    expected = con.execute(classified + """,
        loaded AS (SELECT terminal, company, departed AS departed_at, arrived AS arrived_at,
                          passengers_int AS passengers FROM classified WHERE status = 'loadable'),
        days AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS d FROM loaded),
        stored AS (SELECT tm.name AS terminal, c.name AS company, t.departed_at, t.arrived_at,
                          t.passengers
                   FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t
                   JOIN terminals tm USING (terminal_id) JOIN companies c USING (company_id)),
        allt AS (SELECT * FROM stored UNION ALL SELECT * FROM loaded)
        SELECT CAST(arrived_at AS DATE) AS day, terminal, company, count(*) AS n,
               sum(passengers) AS p,
               CAST(sign(sum(date_diff('second', departed_at, arrived_at))) *
                    ((abs(sum(date_diff('second', departed_at, arrived_at))) + 30 * count(*))
                     // (60 * count(*))) AS INTEGER) AS m
        FROM allt WHERE CAST(arrived_at AS DATE) IN (SELECT d FROM days)
        GROUP BY 1, 2, 3""").fetchall()
    wh_dir = f"{scratch}/wh"
    got = jobs.load_and_refresh(spark, folder, warehouse_dir=wh_dir)
    from terminus.sources.tables import Warehouse
    wh = Warehouse(spark, wh_dir, folder)
    terminals = {r[0]: r[1] for r in wh.read("terminals").collect()}
    companies = {r[0]: r[1] for r in wh.read("companies").collect()}
    stored_ids = {(r[0], r[1], r[2]): r[3] for r in con.execute(
        "SELECT arrival_date, terminal_id, company_id, stat_id FROM daily_stats").fetchall()}
    rows = got.collect()
    fresh = {}
    for r in rows:
        key = (r["arrival_date"], r["terminal_id"], r["company_id"])
        if key in stored_ids:
            assert r["stat_id"] == stored_ids[key]
        if r["updated_at"].year == 2025 and r["updated_at"].month == 1 and r["updated_at"].day == 5:
            named = (r["arrival_date"], terminals.get(r["terminal_id"]), companies.get(r["company_id"]))
            fresh[named] = (r["total_trips"], r["total_passengers"], r["avg_minutes"])
    want = {(e[0], e[1], e[2]): (e[3], e[4], e[5]) for e in expected}
    assert fresh == want
    ids = [r["stat_id"] for r in rows]
    assert len(ids) == len(set(ids))
