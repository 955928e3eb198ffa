"""Integrity checks and feed checks on a few rows, with results worked out by hand.

All names, files and trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from terminus import jobs
from terminus.plans import dimensions, feed, quality
from terminus.sources.schema import CONTENT_FIELDS, WAREHOUSE_SCHEMAS
from tests.conftest import data_dir

ROWS = {
    "terminals": [dict(terminal_id=1, name="North"), dict(terminal_id=2, name="South"),
                  dict(terminal_id=2, name="South ")],
    "companies": [dict(company_id=5, name="Bus"), dict(company_id=6, name="BUS")],
    "subregions": [dict(subregion_id=1, name="East"), dict(subregion_id=2, name="West")],
    "cities": [dict(city_id=1, name="Alta", subregion_id=1), dict(city_id=2, name="Baja", subregion_id=9)],
    "vehicle_classes": [dict(vehicle_class_id=1, name="Van")],
    "trips": [dict(trip_id=1, terminal_id=1, company_id=5, origin_city_id=1, vehicle_class_id=1),
              dict(trip_id=2, terminal_id=3, company_id=5, origin_city_id=7, vehicle_class_id=1),
              dict(trip_id=3, terminal_id=3, company_id=None, origin_city_id=7, vehicle_class_id=1)],
    "daily_stats": [dict(stat_id=1, terminal_id=1, company_id=8)],
}


@pytest.fixture(scope="module")
def tables(spark):
    made = {}
    for name, schema in WAREHOUSE_SCHEMAS.items():
        fields = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        made[name] = spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in ROWS[name]], fields)
    return made


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=str)


def test_ids_without_a_parent(tables):
    assert rows(quality.check_foreign_keys(tables)) == [
        ("cities", "subregion_id", 9, 1), ("daily_stats", "company_id", 8, 1),
        ("trips", "origin_city_id", 7, 2), ("trips", "terminal_id", 3, 2)]


def test_report_counts_every_constraint(tables):
    report = {(r.kind, r.table_name, r.columns): r.violations for r in quality.integrity_report(tables).collect()}
    assert {key[1:]: n for key, n in report.items() if key[0] == "foreign_key"} == {
        ("cities", "subregion_id"): 1, ("trips", "terminal_id"): 2, ("trips", "company_id"): 0,
        ("trips", "origin_city_id"): 2, ("trips", "vehicle_class_id"): 0,
        ("daily_stats", "terminal_id"): 0, ("daily_stats", "company_id"): 1}
    assert report["primary_key", "terminals", "terminal_id"] == 1
    assert report["primary_key", "trips", "trip_id"] == 0
    assert report["not_null", "trips", "company_id"] == 1


def test_members_without_trips(tables):
    assert rows(quality.unused_dimension_members(tables)) == [
        ("cities", 2, "Baja"), ("companies", 6, "BUS"), ("subregions", 2, "West"),
        ("terminals", 2, "South "), ("terminals", 2, "South")]


def test_names_that_differ_in_case_or_spaces(tables):
    assert rows(quality.name_variants(tables), "dimension", "variant_key", "members", "names") == [
        ("companies", "bus", 2, ["BUS", "Bus"]), ("terminals", "south", 2, ["South", "South "])]


def test_members_the_next_load_adds(spark, tables):
    lines = spark.createDataFrame(
        [("North", "New Co", "Alta", "East", "Van"), ("North", "New Co", "Alta", "West", "NA"),
         ("", "Bus", "Nueva", "East", "Van")], "terminal string, company string, origin_city string, "
        "subregion string, vehicle_class string")
    assert rows(dimensions.new_dimension_members(lines, tables)) == [
        ("city", "Alta", "West", 1), ("city", "Nueva", "East", 1), ("company", "New Co", None, 2)]


def test_files_delivered_again(spark):
    first, second = dt.datetime(2024, 12, 2), dt.datetime(2024, 12, 3)
    content = ["x"] * len(CONTENT_FIELDS)
    changed = ["y"] + content[1:]
    lines = spark.createDataFrame(
        [("same", 1, first, *content), ("same", 2, first, *changed),
         ("same", 1, second, *content), ("same", 2, second, *changed),
         ("changed", 1, first, *content), ("changed", 1, second, *changed),
         ("longer", 1, first, *content), ("longer", 1, second, *content), ("longer", 2, second, *content),
         ("once", 1, first, *content)], ["file_name", "line_no", "received_at", *CONTENT_FIELDS])
    assert rows(feed.redelivered_files(lines), "file_name", "deliveries", "first_lines", "same_content") == [
        ("changed", 2, 1, False), ("longer", 2, 1, False), ("same", 2, 2, True)]


def test_foreign_keys_read_the_trips_once(spark):
    plan = jobs.check_foreign_keys(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<terminal_id:int,company_id:int,origin_city_id:int") == 1
