"""Long semicolon files with line breaks inside quotes, read by many tasks.

Where a record ends depends on all quotes before it, so such a file is usually
read from start to end by one task. Here Spark cuts it into blocks of lines. What
a line does to the quotes is worked out for both cases, entered outside and inside
a quoted field. These effects add up along the lines of a block, then along
the blocks of a file (one row each), which tells for every line whether it starts a
record and which. Only lines of records that have several are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side
from terminus.operators.stage import stage
from terminus.sources.feed import CSV_HEADER
from terminus.sources.files import FIELD, record_fields
from terminus.sources.schema import ARRIVAL_LINES, CONTENT_FIELDS

# A quoted field that goes on after its line, and everything before it in a line entered outside quotes.
OPEN = r'"(?:[^"]++|"")*+\z'
OPENS = rf"(?:(?!{OPEN})(?>{FIELD});)*+{OPEN}"
# A line entered inside quotes that ends inside them: in the same field or, after its end, in another.
STAYS = rf'(?:[^"]++|"")*+(?:\z|"[^;]*+;{OPENS})'


def _add_up(rows: DataFrame, groups: list[str], order: str) -> DataFrame:
    """``rows`` with the effect of each one turned into that of all rows of its group up to it.

    ``from_outside`` and ``from_inside`` say whether one ends inside quotes. If both
    agree, nothing before that row matters; if they swap, it turns the state around.
    """
    so_far = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    settles = F.col("from_outside") == F.col("from_inside")
    turned = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    return (rows.withColumn("turns", F.count_if(F.col("from_outside") & ~F.col("from_inside")).over(so_far))
            .withColumn("settled", F.last(F.when(settles, F.struct(F.col("from_outside").alias("inside"), "turns")), True).over(so_far))
            .withColumns({"from_outside": F.coalesce("settled.inside", F.lit(False)) != turned,
                          "from_inside": F.coalesce("settled.inside", F.lit(True)) != turned})
            .drop("turns", "settled"))


def number_records(lines: DataFrame) -> DataFrame:
    """``lines`` (file, block, at, value) with ``record``, counted from 1 in each file, and ``whole``.

    ``at`` orders the lines of a block. ``whole`` marks lines that are a record by
    themselves. Empty lines outside quotes are left out.
    """
    in_block = Window.partitionBy("file", "block").orderBy("at")
    effects = _add_up(lines.withColumns({"from_outside": F.col("value").rlike(rf"\A{OPENS}"),
                                         "from_inside": F.col("value").rlike(rf"\A{STAYS}")}), ["file", "block"], "at")
    empty = F.col("value").isin("", "\r")
    both = effects.withColumns({"outside": F.struct(F.lag("from_outside", 1, False).over(in_block).alias("before"),
                                                    F.col("from_outside").alias("after")),
                                "inside": F.struct(F.lag("from_inside", 1, True).over(in_block).alias("before"),
                                                   F.col("from_inside").alias("after"))})
    counted = stage(both.withColumns({f"records_{side}": F.count_if(~F.col(f"{side}.before") & ~empty).over(in_block)
                                      for side in ("outside", "inside")}), "quoted-lines")

    # One row per block from here.
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = _add_up(counted.groupBy("file", "block").agg(
        F.max_by("from_outside", "at").alias("from_outside"), F.max_by("from_inside", "at").alias("from_inside"),
        F.max("records_outside").alias("records_outside"), F.max("records_inside").alias("records_inside")), ["file"], "block")
    entered = blocks.withColumn("entered_inside", F.lag("from_outside", 1, False).over(in_file))
    here = F.when(F.col("entered_inside"), F.col("records_inside")).otherwise(F.col("records_outside"))
    starts = entered.select("file", "block", "entered_inside", F.coalesce(
        F.sum(here).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))

    side = F.when(F.col("entered_inside"), F.struct("inside.*", F.col("records_inside").alias("n"))).otherwise(
        F.struct("outside.*", F.col("records_outside").alias("n")))
    return (counted.join(small_side(starts), ["file", "block"]).withColumn("side", side)
            .where(F.col("side.before") | ~empty)
            .select("file", "block", "at", "value", (F.col("earlier") + F.col("side.n")).alias("record"),
                    (~F.col("side.before") & ~F.col("side.after")).alias("whole")))


def read_long_csv(spark: SparkSession, path: str, received_at: str | None = None) -> DataFrame:
    """Semicolon files whose quoted fields may hold line breaks, in the ``arrival_lines`` layout.

    Each file's columns are found by its own header; a file that lacks one of the eight
    is an error. ``line_no`` counts a file's records from 1, without the header;
    ``received_at`` is the given time or else the file's modification time. Empty
    fields are null. A quote closes a field only before a semicolon or line end.
    """
    read = spark.read.option("lineSep", "\n").text(path)
    lines = read.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"),
                        F.when(F.col("_metadata.file_block_start") == 0, F.regexp_replace("value", r"\A\x{FEFF}", ""))
                        .otherwise(F.col("value")).alias("value"))
    numbered = stage(number_records(lines), "numbered-lines")
    parts = numbered.where("NOT whole").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
    records = (numbered.where("whole").select("file", "record", F.col("value").alias("text"))
               .unionByName(parts.select("file", "record", F.array_join("lines.value", "\n").alias("text")))
               .select("file", "record", record_fields(F.regexp_replace("text", r"\r\z", "")).alias("fields")))

    header_of = {field: header for header, field in CSV_HEADER.items()}
    place = lambda field: F.greatest(F.array_position("fields", header_of[field]), F.array_position("fields", field)).cast("int")
    headers = stage(records.where("record = 1").select("file", F.array(*[place(f) for f in CONTENT_FIELDS]).alias("places")), "headers")
    lacking = headers.where(F.array_contains("places", 0)).first()
    if lacking:
        missing = [f for f, at in zip(CONTENT_FIELDS, lacking.places) if not at]
        raise ValueError(f"{lacking.file} lacks columns {missing}")
    times = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("modificationTime").cast("timestamp_ntz").alias("landed"))
    stamp = F.lit(received_at).cast("timestamp_ntz") if received_at else F.col("landed")
    found = records.where("record > 1").join(small_side(headers if received_at else headers.join(times, "file")), "file")
    return found.select(F.col("file").alias("file_name"), (F.col("record") - 1).cast("int").alias("line_no"), stamp.alias("received_at"),
                        *[F.nullif(F.get("fields", F.get("places", i) - 1), F.lit("")).alias(f) for i, f in enumerate(CONTENT_FIELDS)]
                        ).select([F.col(f.name).cast(f.dataType) for f in ARRIVAL_LINES.fields])
