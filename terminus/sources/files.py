"""Semicolon files as whole texts: reading records out of them and writing trips into them.

A file has a header line and one record per line. Fields may be quoted and then
hold semicolons, line breaks and quotes, each written twice. Files differ in
column order, extra columns, quoting and line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side
from terminus.sources.feed import CSV_HEADER
from terminus.sources.schema import CONTENT_FIELDS

# A field that is quoted from end to end, or else any text up to a semicolon or line end.
# The quantifiers never give back what they took, so long fields need no stack.
QUOTED = r'"(?:[^"]++|"")*+"(?=\r?(?:[;\n]|\z))'
FIELD = rf"(?:{QUOTED}|[^;\n]*+)"
RECORD = rf"{FIELD}(?:;{FIELD})*+"
# Records per written file, so that reading a file as one text stays cheap.
FILE_RECORDS = 200_000


def record_fields(record: Column) -> Column:
    """The unquoted texts of a record."""
    found = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({FIELD})"), 1)
    return F.transform(found, lambda x: F.when(
        x.rlike(rf"\A{QUOTED}"), F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def split_files(files: DataFrame) -> DataFrame:
    """``files`` (file_id, file_name, content) with their records, header and places of the eight fields.

    Adds ``records`` (texts, header excluded), ``places`` (1-based column of each
    content field, 0 if absent) and ``lacking`` (headers that the file lacks).
    Empty lines and a leading byte order mark do not count.
    """
    text = F.regexp_replace(F.coalesce("content", F.lit("")), r"\A\x{FEFF}", "")
    lines = F.transform(F.regexp_extract_all(text, F.lit(RECORD), 0), lambda x: F.regexp_replace(x, r"\r\z", ""))
    header_of = {field: header for header, field in CSV_HEADER.items()}
    headers = [header_of[field] for field in CONTENT_FIELDS]
    return (files.select("file_id", "file_name", F.filter(lines, lambda x: x != "").alias("lines"))
            .withColumn("header", record_fields(F.coalesce(F.get("lines", 0), F.lit(""))))
            .select("file_id", "file_name", F.slice("lines", F.lit(2), F.greatest(F.size("lines"), F.lit(1))).alias("records"),
                    F.array(*[F.array_position("header", h) for h in headers]).alias("places"),
                    F.array_except(F.array(*[F.lit(h) for h in headers]), "header").alias("lacking")))


def read_records(split: DataFrame) -> DataFrame:
    """Arrival lines of all files that have the eight columns; ``file_id`` is kept.

    ``file_name`` gets the file's id added, since names may repeat, ``line_no`` counts
    the file's records from 1 and ``received_at`` is null. A file is split where
    its text lies; its records are then dealt over the cluster, so a very
    long file is parsed by many tasks.
    """
    records = (split.where(F.size("lacking") == 0)
               .select("file_id", F.concat_ws("#", "file_name", "file_id").alias("file_name"), "places",
                       F.posexplode("records").alias("at", "record"))
               .repartition("file_id", "at").withColumn("fields", record_fields(F.col("record"))))
    return records.select(
        "file_name", (F.col("at") + 1).alias("line_no"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        *[F.get("fields", (F.get("places", i) - 1).cast("int")).alias(field) for i, field in enumerate(CONTENT_FIELDS)],
        "file_id")


def _minute_text(time: str) -> Column:
    """``dd/MM/yyyy HH:mm`` of a wall-clock time, whatever the session's time zone."""
    text = F.col(time).cast("string")
    part = lambda start, length: F.substring(text, start, length)
    return F.concat(part(9, 2), F.lit("/"), part(6, 2), F.lit("/"), part(1, 4), F.lit(" "), part(12, 5))


def with_members(trips: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``trips`` with the names of their members and ``complete``: whether all of them exist.

    Of members that share an id the first name counts.
    """
    def members(table: str, key: str, field: str) -> DataFrame:
        return dims[table].groupBy(F.col(key)).agg(F.min("name").alias(field), F.lit(True).alias(f"has_{field}"))

    cities = (dims["cities"].groupBy(F.col("city_id").alias("origin_city_id"))
              .agg(F.min(F.struct("name", "subregion_id")).alias("city"))
              .select("origin_city_id", F.col("city.name").alias("origin_city"), "city.subregion_id")
              .join(members("subregions", "subregion_id", "subregion"), "subregion_id").drop("subregion_id"))
    named = trips
    for side, key in ((members("terminals", "terminal_id", "terminal"), "terminal_id"),
                      (members("companies", "company_id", "company"), "company_id"), (cities, "origin_city_id"),
                      (members("vehicle_classes", "vehicle_class_id", "vehicle_class"), "vehicle_class_id")):
        named = named.join(small_side(side), key, "left")
    found = [F.col(f"has_{field}").isNotNull() for field in ("terminal", "company", "subregion", "vehicle_class")]
    return named.select(*trips.columns, "terminal", "company", "origin_city", "subregion", "vehicle_class",
                        (found[0] & found[1] & found[2] & found[3]).alias("complete"))


def trip_texts(trips: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """trip_id, the eight texts of every trip, and ``complete``; ``trips`` holds each trip once."""
    return with_members(trips, dims).select(
        "trip_id", "terminal", "company", "origin_city", "subregion", "vehicle_class",
        _minute_text("departed_at").alias("departed_at"), _minute_text("arrived_at").alias("arrived_at"),
        F.col("passengers").cast("string").alias("passengers"), "complete")


def write_files(texts: DataFrame, path: str) -> None:
    """Write the eight texts of each row as semicolon files with headers under ``path``.

    Only texts that hold semicolons, quotes or line breaks are quoted: quotes around every
    field would make up a tenth of a file.
    """
    (texts.select(*[F.col(field).alias(header) for header, field in CSV_HEADER.items()])
     .write.option("sep", ";").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("maxRecordsPerFile", FILE_RECORDS).option("encoding", "UTF-8").csv(path))
