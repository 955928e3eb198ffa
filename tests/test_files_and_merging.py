"""Whole semicolon files in and out, merged names, and copies per day.

All names, files and trips written out here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from terminus.plans import load, merging, trips
from terminus.sources import files
from terminus.sources.feed import CSV_HEADER
from terminus.sources.schema import CONTENT_FIELDS, WAREHOUSE_SCHEMAS
from terminus.sources.tables import Warehouse, read_table
from tests.conftest import data_dir

HEADER = ";".join(CSV_HEADER)
FILES = "file_id long, file_name string, content string"


def texts(df, *keys):
    return sorted(tuple(row) for row in df.select(*keys, *CONTENT_FIELDS).fillna("\0").collect())


def test_layouts_of_one_record_read_alike(spark):
    values = ["A;b", 'say "hi"', "two\nlines", "S ", " V", "1/2/2024 3:4", "", "7"]
    quoted = ['"' + v.replace('"', '""') + '"' for v in values]
    plain = f"{HEADER}\n{';'.join(quoted)}\n"
    turned = "\ufeff" + ";".join(f'"{h}"' for h in [*list(CSV_HEADER)[::-1], "placa"]) + "\r\n\r\n" + ";".join(
        [*quoted[::-1], "x"]) + "\r\n\r\n"
    made = spark.createDataFrame([(1, "a", plain), (2, "b", turned), (3, "b", plain.rstrip("\n")), (4, "c", "placa\nx\n"),
                                  (5, "d", None), (6, "e", HEADER)], FILES)
    split = files.split_files(made)
    assert texts(files.read_records(split), "file_id", "line_no") == [(n, 1, *values) for n in (1, 2, 3)]
    lacking = {row.file_id: len(row.lacking) for row in split.collect()}
    assert lacking == {1: 0, 2: 0, 3: 0, 4: 8, 5: 8, 6: 0}


def test_short_records_and_stray_quotes(spark):
    made = spark.createDataFrame([(1, "a", f'{HEADER}\n;b"c;"d"e;;;;\n')], FILES)
    row = files.read_records(files.split_files(made)).first()
    assert [row[f] for f in CONTENT_FIELDS] == ["", 'b"c', '"d"e', "", "", "", "", None]


def test_delivered_files_read_as_by_the_standard_csv_reader(spark):
    table = read_table(spark, data_dir("sf0.001"), "csv_files")
    expected = []
    for file_id, content in table.select("file_id", "content").collect():
        header, *records = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""), delimiter=";") if r]
        if set(CSV_HEADER) <= set(header):
            places = [header.index(h) for h in CSV_HEADER]
            expected += [(file_id, n, *[r[i] if i < len(r) else "\0" for i in places]) for n, r in enumerate(records, 1)]
    assert expected
    assert texts(files.read_records(files.split_files(table)), "file_id", "line_no") == sorted(expected)


@pytest.fixture()
def stored(spark, scratch):
    """A small warehouse whose companies, subregions and cities hold variants."""
    time = lambda hour: dt.datetime(2024, 10, 6, hour, 5)
    day = dt.date(2024, 10, 6)
    rows = {
        "terminals": [(1, 'North; "old"')], "companies": [(5, "Bus"), (6, "BUS "), (7, "Other")],
        "subregions": [(1, "East"), (2, "east"), (3, "West")],
        "cities": [(1, "Alta", 1), (2, "ALTA", 2), (3, "Alta", 3)], "vehicle_classes": [(1, "Two\nlines")],
        "trips": [(1, 1, 5, 1, 1, time(1), time(2), 3, day), (2, 1, 6, 2, 1, time(2), time(3), 4, day),
                  (2, 1, 6, 2, 1, time(2), time(3), 4, day), (3, 1, 7, 3, 1, time(1), time(4), 5, day),
                  (4, 1, 8, 3, 1, time(1), time(4), 5, day)],
        "daily_stats": [(1, day, 1, 5, 1, 3, 60, time(5)), (2, day, 1, 6, 3, 4, 20, time(6)), (3, day, 1, 7, 1, 5, None, time(5))],
    }
    for name, schema in WAREHOUSE_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(os.path.join(scratch, "snapshot", f"{name}.parquet"))
    return Warehouse(spark, os.path.join(scratch, "wh"), os.path.join(scratch, "snapshot"))


def test_variants_merge_with_all_that_refers_to_them(stored):
    groups = sorted((tuple(r) for r in merging.merge_names(stored).collect()), key=str)
    assert groups == [("cities", "east", "alta", 2, 2), ("companies", None, "bus", 2, 2), ("subregions", None, "east", 2, 2)]
    assert {tuple(r) for r in stored.read("cities").collect()} == {(1, "Alta", 1), (3, "Alta", 3)}
    assert {r.name for r in stored.read("companies").collect()} == {"Bus", "Other"}
    moved = sorted((r.trip_id, r.company_id, r.origin_city_id) for r in stored.read("trips").collect())
    assert moved == [(1, 5, 1), (2, 5, 1), (2, 5, 1), (3, 7, 3), (4, 8, 3)]
    stats = sorted((r.stat_id, r.company_id, r.total_trips, r.total_passengers, r.avg_minutes)
                   for r in stored.read("daily_stats").collect())
    assert stats == [(1, 5, 4, 7, 30), (3, 7, 1, 5, None)]
    assert merging.merge_names(stored).count() == 0


def test_written_files_read_back_as_written(spark, stored, scratch):
    dims = {t: stored.read(t) for t in load.DIMENSION_TABLES}
    made = files.trip_texts(stored.read("trips").dropDuplicates(["trip_id"]), dims)
    assert {r.trip_id: r.complete for r in made.collect()} == {1: True, 2: True, 3: True, 4: False}
    complete = made.where("complete")
    assert complete.where("trip_id = 1").first().arrived_at == "06/10/2024 02:05"
    out = os.path.join(scratch, "files")
    files.write_files(complete, out)
    read = (spark.read.text(out, wholetext=True)
            .select(F.monotonically_increasing_id().alias("file_id"), F.lit("f").alias("file_name"), F.col("value").alias("content")))
    assert texts(files.read_records(files.split_files(read))) == texts(complete)


def test_days_with_copies_and_ids_after_a_reset(stored):
    assert [tuple(r)[1:] for r in trips.copies_by_day(stored.read("trips")).collect()] == [(5, 4, False)]
    stored.commit(stored.next_load_id(), max_trip_id=4)
    assert stored.largest_trip_id() == 4
    stored.reset()
    assert stored.largest_trip_id() == 0
