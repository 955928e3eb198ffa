"""Checks and profiles of the delivered arrival lines, before any load.

A *delivery* is one (file_name, received_at) pair. Only the earliest delivery
of a file is loaded; later ones are redeliveries. A line of a loaded delivery is

* *incomplete* when one of its eight content fields is missing (null or a null
  token);
* *malformed* when it is complete but a time is not ``d/M/yyyy H:m``, the
  passenger count is not an integer within int, or a name is longer than its
  column allows;
* *loadable* otherwise. Identical lines in one delivery are separate trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terminus.functions.parsing import (is_out_of_int_range, parse_passengers,
                                        time_from_parts, time_parts)
from terminus.functions.text import char_length
from terminus.functions.tokens import is_missing, without_tokens
from terminus.operators.lookup import small_side
from terminus.operators.stage import TASK_ROWS, tasks_for
from terminus.sources.schema import CONTENT_FIELDS, NAME_FIELDS, NAME_LIMITS, TIME_FIELDS

LINE_KEY = ["file_name", "line_no", "received_at"]
INCOMPLETE, MALFORMED, LOADABLE, REDELIVERED = "incomplete", "malformed", "loadable", "redelivered"


def too_long(field: str) -> Column:
    """A present name longer than its declared length (in code points)."""
    return ~is_missing(field) & (char_length(field) > NAME_LIMITS[field])


def usable_name(field: str) -> Column:
    """A name that may become a dimension member: present and within bounds."""
    return ~is_missing(field) & (char_length(field) <= NAME_LIMITS[field])


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def parse_arrival_lines(lines: DataFrame) -> DataFrame:
    """Every line with its times and passenger count parsed, null where invalid."""
    out = parsed_fields(lines)
    return out.select(*LINE_KEY, "departed", "arrived", "passengers_int",
                      F.to_date("arrived").alias("arrival_date"),
                      (F.col("departed").isNotNull() & F.col("arrived").isNotNull()
                       & F.col("passengers_int").isNotNull()).alias("parsed"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, received_at) of each file's earliest delivery; one row per file."""
    return lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))


def parsed_fields(lines: DataFrame, keep_clean: bool = False) -> DataFrame:
    """Lines plus their parsed values and per-field flags, each computed once.

    Adds ``departed``, ``arrived``, ``passengers_int``, ``incomplete`` (a
    content field is missing) and ``too_long`` (a name is over its bound).
    The text is cleaned of null tokens in one projection and parsed in the
    next, so no expression is evaluated twice per line.
    """
    clean = lines.select("*", *[without_tokens(c).alias(f"_c_{c}") for c in CONTENT_FIELDS])
    clean = clean.select("*", time_parts("_c_departed_at", cleaned=True).alias("_p_departed"),
                         time_parts("_c_arrived_at", cleaned=True).alias("_p_arrived"))
    kept = [f"_c_{c}" for c in CONTENT_FIELDS] if keep_clean else []
    parsed = clean.select(
        *lines.columns, *kept,
        time_from_parts("_p_departed").alias("departed"),
        time_from_parts("_p_arrived").alias("arrived"),
        parse_passengers("_c_passengers", cleaned=True).alias("passengers_int"),
        _any([F.col(f"_c_{c}").isNull() for c in CONTENT_FIELDS]).alias("incomplete"),
        _any([F.coalesce(char_length(f"_c_{c}") > NAME_LIMITS[c], F.lit(False))
              for c in NAME_FIELDS]).alias("too_long"))
    return parsed


def classify_lines(lines: DataFrame, first_only: bool = False) -> DataFrame:
    """Lines with ``status`` (redelivered, incomplete, malformed, loadable) and
    the parsed ``departed``, ``arrived`` and ``passengers_int``.

    The earliest delivery of each file is found by aggregation and joined back
    with a checked broadcast (one row per file), so no file's lines are
    gathered into one task. ``first_only``: the lines are known to be first
    deliveries already (as a stream batch sorts them), so that step is skipped.
    """
    if first_only:
        marked = parsed_fields(lines).withColumn("_first", F.lit(True))
    else:
        first = first_deliveries(lines).withColumn("_first", F.lit(True))
        marked = parsed_fields(lines).join(small_side(first), ["file_name", "received_at"],
                                           "left")
    malformed = (F.col("departed").isNull() | F.col("arrived").isNull()
                 | F.col("passengers_int").isNull() | F.col("too_long"))
    status = (F.when(F.col("_first").isNull(), F.lit(REDELIVERED))
              .when(F.col("incomplete"), F.lit(INCOMPLETE))
              .when(malformed, F.lit(MALFORMED))
              .otherwise(F.lit(LOADABLE)))
    return marked.select(*lines.columns, status.alias("status"), "departed", "arrived",
                         "passengers_int")


def loadable_lines(lines: DataFrame, first_only: bool = False) -> DataFrame:
    """The lines a load turns into trips, with parsed values.

    A filter on the status would be moved below the parsing by the optimizer
    and parse every line twice; reports that only aggregate loadable lines
    use :func:`is_loadable` inside their aggregates instead, and the load
    stages the classified lines before filtering them.
    """
    return classify_lines(lines, first_only).where(is_loadable())


def is_loadable() -> F.Column:
    """Condition on classified lines: the line becomes a trip."""
    return F.col("status") == LOADABLE


def scoped_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's first delivery, before any parsing."""
    first = first_deliveries(lines)
    return lines.join(small_side(first), ["file_name", "received_at"], "left_semi")


def validate_arrival_lines(lines: DataFrame) -> DataFrame:
    """One row per (line, field) in trouble, with its first reason and raw value."""
    parsed = parsed_fields(lines, keep_clean=True)
    checks = []
    for f in CONTENT_FIELDS:
        reason = F.when(F.col(f"_c_{f}").isNull(), F.lit("missing"))
        if f in NAME_FIELDS:
            reason = reason.when(char_length(f"_c_{f}") > NAME_LIMITS[f], F.lit("too_long"))
        elif f in TIME_FIELDS:
            parsed_col = "departed" if f == "departed_at" else "arrived"
            reason = reason.when(F.col(parsed_col).isNull(), F.lit("bad_time"))
        else:
            reason = reason.when(F.col("passengers_int").isNull(), F.lit("bad_number"))
        checks.append(F.struct(F.lit(f).alias("field"), reason.alias("reason"),
                               F.col(f).alias("value")))
    return (parsed.select(*LINE_KEY, F.inline(F.array(*checks)))
            .where(F.col("reason").isNotNull())
            .select(*LINE_KEY, "field", "reason", "value"))


def drop_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Lines whose eight content fields are all present, unchanged."""
    return lines.where(~_any([is_missing(c) for c in CONTENT_FIELDS]))


def check_bounds(lines: DataFrame) -> DataFrame:
    """Raw values over the warehouse's bounds: long names, passengers beyond int."""
    checks = [F.struct(F.lit(f).alias("field"), too_long(f).alias("bad"),
                       char_length(f).cast("int").alias("length"), F.col(f).alias("value"))
              for f in NAME_FIELDS]
    checks.append(F.struct(F.lit("passengers").alias("field"),
                           is_out_of_int_range("passengers").alias("bad"),
                           char_length("passengers").cast("int").alias("length"),
                           F.col("passengers").alias("value")))
    return (lines.select(*LINE_KEY, F.inline(F.array(*checks)))
            .where(F.col("bad"))
            .select(*LINE_KEY, "field", "length", "value"))


def line_counts_by_file(lines: DataFrame) -> DataFrame:
    """Per delivery: lines read, incomplete, malformed, loadable, arrival span."""
    parsed = parsed_fields(lines)
    malformed = (~F.col("incomplete")
                 & (F.col("departed").isNull() | F.col("arrived").isNull()
                    | F.col("passengers_int").isNull() | F.col("too_long")))
    return (parsed.groupBy("file_name", "received_at")
            .agg(F.count("*").alias("lines"),
                 F.count_if(F.col("incomplete")).alias("incomplete"),
                 F.count_if(malformed).alias("malformed"),
                 F.min("arrived").alias("first_arrival"),
                 F.max("arrived").alias("last_arrival"))
            .select("file_name", "received_at", "lines", "incomplete", "malformed",
                    (F.col("lines") - F.col("incomplete") - F.col("malformed")).alias("loadable"),
                    "first_arrival", "last_arrival"))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether later deliveries repeat the first.

    Later deliveries are compared with the first line by line: joined on
    (file_name, line_no) to the first delivery's lines, a delivery repeats the
    first when it has as many lines and each matches on all eight fields.
    """
    deliveries = lines.groupBy("file_name", "received_at").agg(F.count("*").alias("_lines"))
    per_file = deliveries.groupBy("file_name").agg(
        F.count("*").alias("deliveries"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by("_lines", "received_at").alias("first_lines"))
    per_file = per_file.where(F.col("deliveries") > 1)
    files = small_side(per_file.select("file_name", "first_received"))
    scoped = lines.join(files, "file_name")
    first = (scoped.where(F.col("received_at") == F.col("first_received"))
             .select("file_name", "line_no", *[F.col(c).alias(f"_f_{c}") for c in CONTENT_FIELDS],
                     F.lit(True).alias("_present")))
    later = scoped.where(F.col("received_at") != F.col("first_received"))
    same = _all_equal([F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in CONTENT_FIELDS])
    compared = (later.join(first, ["file_name", "line_no"], "left")
                .withColumn("_match", F.col("_present").isNotNull() & same)
                .groupBy("file_name", "received_at")
                .agg(F.count("*").alias("_n"), F.count_if(~F.col("_match")).alias("_bad")))
    verdict = (compared.join(per_file.select("file_name", "first_lines"), "file_name")
               .groupBy("file_name")
               .agg(F.bool_and((F.col("_bad") == 0) & (F.col("_n") == F.col("first_lines")))
                    .alias("same_content")))
    return (per_file.join(verdict, "file_name", "left")
            .select("file_name", "deliveries", "first_received", "last_received",
                    F.col("first_lines").cast("long"),
                    F.coalesce(F.col("same_content"), F.lit(False)).alias("same_content")))


def _all_equal(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Identical lines within one delivery, with how many copies there are.

    Most lines are a group of their own, so they are first dealt out by their texts,
    as many to a task as it can hold.
    """
    alike = ["file_name", "received_at", *CONTENT_FIELDS]
    return (lines.repartition(tasks_for(lines, TASK_ROWS // 2), *alike).groupBy(*alike)
            .agg(F.count("*").alias("copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("copies") > 1)
            .select("file_name", "received_at", "copies", "first_line_no", *CONTENT_FIELDS))


def raw_name_values(lines: DataFrame) -> DataFrame:
    """Distinct raw values of each name column, with line and file counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in NAME_FIELDS])
    values = (lines.select("file_name", F.inline(pairs))
              .where(~is_missing("value")))
    return (values.groupBy("column_name", "value")
            .agg(F.count("*").alias("lines"), F.countDistinct("file_name").alias("files")))


def late_lines_by_file(lines: DataFrame, min_days_late: int = 2) -> DataFrame:
    """Per delivery: loadable lines that arrived ``min_days_late`` or more
    calendar days before the delivery landed, and the oldest such arrival day.

    Lines mostly arrive the day before their file is delivered; late lines
    land in days whose statistics may already be stored, so this shows how
    far back each delivery reaches and which days a load has to refresh.
    Deliveries without late lines give no row.
    """
    classified = classify_lines(lines)
    days_late = F.datediff(F.to_date("received_at"), F.to_date("arrived"))
    late = is_loadable() & (days_late >= min_days_late)
    return (classified.groupBy("file_name", "received_at")
            .agg(F.count_if(late).alias("late_lines"),
                 F.min(F.when(late, F.to_date("arrived"))).alias("oldest_arrival_date"),
                 F.max(F.when(late, days_late)).cast("int").alias("max_days_late"))
            .where(F.col("late_lines") > 0))


def days_to_refresh(lines: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Arrival days of loadable lines that have stored statistics, with the numbers of both.

    The two sides are summed together, not joined: a join on the arrival day would
    filter by it first, below the parsing, and parse every line several times.
    """
    new = (classify_lines(lines).groupBy(F.to_date("arrived").alias("arrival_date"))
           .agg(F.count_if(is_loadable()).alias("new_trips"), F.lit(0).cast("long").alias("stored_rows"),
                F.lit(None).cast("timestamp_ntz").alias("latest_update")))
    stored = (daily_stats.groupBy("arrival_date")
              .agg(F.lit(0).cast("long").alias("new_trips"), F.count("*").alias("stored_rows"), F.max("updated_at").alias("latest_update")))
    return (new.unionByName(stored).groupBy("arrival_date")
            .agg(F.sum("new_trips").alias("new_trips"), F.sum("stored_rows").alias("stored_rows"), F.max("latest_update").alias("latest_update"))
            .where("new_trips > 0 AND stored_rows > 0"))
