"""Quoted line breaks in files that are cut into many blocks.

All records are made up for the tests.
"""

from __future__ import annotations

import csv
import os
import random

import pytest

from terminus.sources.feed import CSV_HEADER
from terminus.sources.long_files import read_long_csv
from terminus.sources.schema import CONTENT_FIELDS


@pytest.fixture()
def small_blocks(spark):
    """Files are cut every 300 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_cut_files_read_as_by_the_standard_csv_reader(spark, scratch, small_blocks):
    draw = random.Random(5)
    pieces = ["a", "ñ", ";", '"', '""', "\n", "\n\n", "\r\n", '";"', ' "', '"\n"', "bus", "x" * 90]
    folder = os.path.join(scratch, "files")
    os.mkdir(folder)
    for name, columns, end in (("a.csv", list(CSV_HEADER), "\n"), ("b.csv", ["placa", *list(CSV_HEADER)[::-1]], "\r\n")):
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
            out.write("\ufeff")
            rows = csv.writer(out, delimiter=";", lineterminator=end)
            rows.writerow(columns)
            for n in range(150):
                rows.writerow([str(n), *["".join(draw.choices(pieces, k=draw.randrange(5))) for _ in columns[1:]]])
                out.write(end * (n % 7 == 0))
    expected = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), newline="", encoding="utf-8-sig") as text:
            header, *records = [r for r in csv.reader(text, delimiter=";") if r]
        for n, record in enumerate(records, 1):
            expected[name, n] = [record[header.index(h)] or None for h in CSV_HEADER]
    lines = read_long_csv(spark, folder)
    found = {(os.path.basename(r.file_name), r.line_no): [r[f] for f in CONTENT_FIELDS] for r in lines.collect()}
    assert len(expected) == 300 and found == expected
    assert lines.where("received_at IS NULL").count() == 0
    assert spark.read.text(folder).rdd.getNumPartitions() > 50


def test_a_file_without_a_needed_column_is_refused(spark, scratch):
    with open(os.path.join(scratch, "c.csv"), "w") as out:
        out.write("placa;nombre_terminal\nx;y\n")
    with pytest.raises(ValueError, match="c.csv lacks columns .*company"):
        read_long_csv(spark, os.path.join(scratch, "c.csv"))
