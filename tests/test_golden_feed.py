"""A small delivered file, end to end: CSV intake, load, reports and refresh.

The file is invented for the test. Its expected results were worked out by
hand: it covers the band edges, unpadded dates, overnight trips, a city name
in two subregions, a duplicated line, negative durations, halves in both
roundings, ties in both rankings and three kinds of missing value.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from terminus.plans import daily, load, reports
from terminus.sources.feed import read_arrival_csv
from terminus.sources.tables import Warehouse

# Invented feed file for the test, with the delivered (Spanish) header.
GOLDEN_CSV = """\
nombre_terminal;nombre_empresa;nombre_ciudad_origen;subregion;clase_vehiculo;fecha_salida;fecha_llegada;cantidad_pasajeros
Norte;Alfa;Rionegro;Oriente;Bus;25/12/2024 05:00;25/12/2024 05:59;40
Norte;Alfa;Rionegro;Oriente;Bus;25/12/2024 04:58;25/12/2024 06:00;40
Norte;Alfa;Apartadó;Urabá;Bus;1/12/2024 1:00;1/12/2024 9:59;34
Norte;Beta;La Unión;Oriente;Van;24/12/2024 23:30;25/12/2024 10:00;23
Norte;Gamma;La Unión;Pacífico;Van;25/12/2024 08:00;25/12/2024 16:00;23
Sur;Alfa;Jardín;Suroeste;Bus;25/12/2024 17:00;25/12/2024 19:59;23
Sur;Alfa;Jardín;Suroeste;Bus;25/12/2024 17:00;25/12/2024 19:59;23
Sur;Beta;Andes;Suroeste;Bus;25/12/2024 20:10;25/12/2024 20:00;2
Sur;Beta;Andes;Suroeste;Bus;25/12/2024 16:10;25/12/2024 15:59;3
Sur;Delta;Andes;Suroeste;Bus;25/12/2024 10:00;25/12/2024 12:00;
Sur;Alfa;Urrao;;Bus;25/12/2024 10:00;25/12/2024 12:00;7
Sur;NA;Andes;Suroeste;Chiva;25/12/2024 10:00;25/12/2024 12:00;9
Sur;Alfa;Jardín;Suroeste;Bus;25/12/2024 21:00;26/12/2024 00:00;0
"""
AS_OF = dt.datetime(2025, 1, 5)


@pytest.fixture()
def loaded(spark, scratch):
    feed_dir = os.path.join(scratch, "landing")
    os.makedirs(feed_dir)
    with open(os.path.join(feed_dir, "arrivals.csv"), "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_CSV)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.reset()
    lines = read_arrival_csv(spark, feed_dir, received_at="2025-01-01 06:00:00")
    counts, plan = load.load_warehouse(wh, lines)
    return wh, lines, dict(counts.collect()), plan


def test_csv_intake_numbers_lines(spark, loaded):
    _, lines, _, _ = loaded
    rows = lines.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 14))
    assert rows[9]["passengers"] is None
    assert rows[11]["company"] == "NA"


def test_load_counts_and_dimensions(spark, loaded):
    wh, _, counts, _ = loaded
    assert counts["lines_read"] == 13
    assert counts["lines_loaded"] == 10
    assert counts["lines_incomplete"] == 3
    assert counts["lines_malformed"] == 0
    assert counts["lines_redelivered"] == 0
    assert (counts["terminals_added"], counts["companies_added"], counts["subregions_added"],
            counts["cities_added"], counts["vehicle_classes_added"]) == (2, 4, 4, 6, 3)
    names = {r["name"] for r in wh.read("companies").collect()}
    assert names == {"Alfa", "Beta", "Gamma", "Delta"}
    assert "Urrao" not in {r["name"] for r in wh.read("cities").collect()}
    trip_ids = [r["trip_id"] for r in wh.read("trips").collect()]
    assert len(trip_ids) == len(set(trip_ids)) == 10


def test_market_share(spark, loaded):
    wh, _, _, _ = loaded
    got = [tuple(r) for r in reports.market_share(
        wh.read("trips"), wh.read("terminals"), wh.read("companies")).collect()]
    assert got == [
        ("Norte", 1, "Alfa", 3, 114, Decimal("71.25")),
        ("Norte", 2, "Beta", 1, 23, Decimal("14.38")),
        ("Norte", 3, "Gamma", 1, 23, Decimal("14.38")),
        ("Sur", 1, "Alfa", 3, 46, Decimal("90.20")),
        ("Sur", 2, "Beta", 2, 5, Decimal("9.80")),
    ]


def test_peak_routes_cut_inside_a_tie(spark, loaded):
    wh, _, _, _ = loaded
    args = (wh.read("trips"), wh.read("cities"), wh.read("terminals"))
    full = [tuple(r) for r in reports.peak_routes(*args, k=100).collect()]
    assert full == [
        (1, "Rionegro", "Norte", 80, 40, 40, 0),
        (2, "Jardín", "Sur", 46, 46, 0, 46),
        (2, "La Unión", "Norte", 46, 23, 23, 0),
        (4, "Apartadó", "Norte", 34, 34, 0, 34),
        (5, "Andes", "Sur", 5, 0, 5, -5),
    ]
    cut = [tuple(r) for r in reports.peak_routes(*args, k=2).collect()]
    assert cut == full[:2]


def test_refresh_and_report_christmas(spark, loaded):
    wh, _, _, _ = loaded
    merged = daily.refresh_days(wh.read("trips"), wh.read("daily_stats"),
                                [dt.date(2024, 12, 25)], AS_OF)
    wh.write_days("daily_stats", merged)
    got = [tuple(r) for r in daily.daily_stats_report(
        wh.read("daily_stats"), wh.read("terminals"), wh.read("companies"),
        "2024-12-25").collect()]
    assert got == [
        ("Norte", "Alfa", 2, 80, 61, AS_OF),
        ("Norte", "Beta", 1, 23, 630, AS_OF),
        ("Norte", "Gamma", 1, 23, 480, AS_OF),
        ("Sur", "Alfa", 2, 46, 179, AS_OF),
        ("Sur", "Beta", 2, 5, -11, AS_OF),
    ]


def test_loading_the_file_again_doubles_trips_with_new_ids(spark, loaded):
    wh, lines, _, _ = loaded
    counts, _ = load.load_warehouse(wh, lines)
    counts = dict(counts.collect())
    assert counts["lines_loaded"] == 10
    assert sum(counts[f"{t}_added"] for t in load.DIMENSION_TABLES) == 0
    ids = [r["trip_id"] for r in wh.read("trips").collect()]
    assert len(ids) == len(set(ids)) == 20
