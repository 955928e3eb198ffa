"""Intake of the raw arrivals feed.

The feed arrives either as the ``arrival_lines`` table (one row per delivered
line, with the file it came in and when that delivery landed) or as the
semicolon files themselves. Both are read as text with an explicit schema;
null tokens become real nulls only where a job asks for it, because several
reports must see the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from terminus.functions.tokens import without_tokens
from terminus.sources.schema import ARRIVAL_LINES, CONTENT_FIELDS
from terminus.operators.stage import spread
from terminus.sources.tables import read_table

# Header of the delivered semicolon files, mapped to this package's names.
CSV_HEADER = {
    "nombre_terminal": "terminal",
    "nombre_empresa": "company",
    "nombre_ciudad_origen": "origin_city",
    "subregion": "subregion",
    "clase_vehiculo": "vehicle_class",
    "fecha_salida": "departed_at",
    "fecha_llegada": "arrived_at",
    "cantidad_pasajeros": "passengers",
}


def read_arrival_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``arrival_lines`` table of a table folder, raw text kept as is.

    Checks of the feed parse every line, so a feed delivered as a few
    unsplittable files is spread over the cluster first.
    """
    return spread(read_table(spark, folder, "arrival_lines"))


def scan_arrival_lines(lines: DataFrame) -> DataFrame:
    """Every line with null tokens in the eight content fields turned into nulls."""
    return lines.select(
        "file_name", "line_no", "received_at",
        *[without_tokens(c).alias(c) for c in CONTENT_FIELDS],
    )


def _refuse_mixed_headers(spark: SparkSession, path: str, columns: list[str]) -> None:
    """Fail if a file's header line names other columns, or in another order, than ``columns``.

    Spark takes the header of one file for all, so such a file's values would
    land in the wrong columns. Header lines start at byte 0 of their file.
    """
    first = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("at"))
             .where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")))
    names = F.transform(F.split("header", ";"), lambda c: F.btrim(c, F.lit('" \r\ufeff')))
    other = first.where(names != F.array(*[F.lit(c) for c in columns])).select("file").first()
    if other:
        raise ValueError(f"{other[0]} has other columns than the files read with it; read each layout on its own")


def read_arrival_csv(spark: SparkSession, path: str, received_at: str | None = None) -> DataFrame:
    """Read delivered semicolon files into the ``arrival_lines`` layout.

    Columns are picked by header name (Spanish or English headers), every field
    stays text, and only a truly empty field is read as null, so the remaining
    null tokens meet the same rules as the table feed. ``file_name`` is the
    file's path and ``line_no`` its 1-based data line. ``received_at`` is the
    given wall-clock time, or the file's modification time in the session time
    zone. Files with line breaks inside quotes are read by
    ``terminus.sources.long_files`` instead.

    Line numbers are computed without ordering a whole file in one task: rows
    of one file split keep their order inside a task, so each split gets an
    offset from the row counts of the splits before it.
    """
    raw = (spark.read.option("sep", ";").option("header", "true").option("escape", '"')
           .option("encoding", "UTF-8")
           .option("inferSchema", "false").option("mode", "PERMISSIVE")
           .csv(path))
    _refuse_mixed_headers(spark, path, raw.columns)
    renames = {c: CSV_HEADER.get(c, c) for c in raw.columns}
    missing = [c for c in CONTENT_FIELDS if c not in renames.values()]
    if missing:
        raise ValueError(f"feed file lacks columns {missing}")
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_pos"),
        *[F.col(f"`{c}`").alias(renames[c]) for c in raw.columns if renames[c] in CONTENT_FIELDS],
    )
    splits = rows.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    stamp = (F.lit(received_at).cast("timestamp_ntz") if received_at
             else F.col("_mtime").cast("timestamp_ntz"))
    out = rows.join(splits, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        stamp.alias("received_at"),
        *CONTENT_FIELDS,
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in ARRIVAL_LINES.fields])
