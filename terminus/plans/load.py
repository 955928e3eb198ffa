"""Loading delivered arrival lines into the warehouse.

A load reads the feed once, classifies every line (see ``terminus.plans.feed``)
and then, with one checkpoint of the classified lines reused by every step:

1. finds the dimension members it lacks among the usable names of the loaded
   deliveries (incomplete and malformed lines included) and numbers them above
   the current maximum;
2. resolves the ids of every loadable line, parses its times and passenger
   count and numbers the new trips above the largest stored ``trip_id``;
3. checks the new rows (unique ids, resolved parents, no nulls, bounds) and
   writes nothing if a check fails;
4. writes its slices: new members, new trips (partitioned by day) and the
   malformed lines with their reasons (the quarantine), then records itself
   in the load log.

Each slice is written under the load's own number and is visible only once the
log holds that number. What a stopped load wrote is never read, and running it
again loads every line exactly once, whatever other jobs did in between.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terminus.functions.text import char_length
from terminus.operators.keys import line_trip_ids, trip_ids_needed
from terminus.operators.stage import stage
from terminus.plans.dimensions import ALL_DIMENSIONS as DIMENSION_TABLES
from terminus.plans.dimensions import candidates, reserve_members, resolve_ids
from terminus.plans.feed import (INCOMPLETE, LOADABLE, MALFORMED, REDELIVERED, classify_lines,
                                 parsed_fields, scoped_lines, validate_arrival_lines)
from terminus.session import ensure_checkpoint_dir
from terminus.sources.schema import DIMENSIONS, NAME_FIELDS, NAME_LIMITS, TIME_FIELDS
from terminus.sources.tables import Warehouse

QUARANTINE = "quarantine"
LOADED_DELIVERIES = "loaded_deliveries"
JOB_STEPS = "_job_steps"
FINISHED_STEPS = "_finished_steps"
COUNT_ITEMS = ["lines_read", "lines_redelivered", "lines_incomplete", "lines_malformed",
               "lines_loaded", "terminals_added", "companies_added", "subregions_added",
               "cities_added", "vehicle_classes_added"]
FACT_COLUMNS = ["file_name", "line_no", "terminal_id", "company_id", "origin_city_id",
                "vehicle_class_id", "departed_at", "arrived_at", "passengers", "arrival_date"]
BLOCKING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("field", T.StringType()), T.StructField("value", T.StringType())])


class LoadCheckFailed(RuntimeError):
    """New rows broke a declared constraint; nothing was written."""


def build_fact(classified: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Loadable lines as trip rows with resolved ids, before trip ids are given.

    ``dims`` are the dimensions after the load's new members are appended.
    """
    loadable = classified.where(F.col("status") == LOADABLE)
    resolved = resolve_ids(loadable, dims)
    return resolved.select(
        "file_name", "line_no", "received_at", F.col("terminal_id").cast("int"),
        F.col("company_id").cast("int"), F.col("origin_city_id").cast("int"),
        F.col("vehicle_class_id").cast("int"), F.col("departed").alias("departed_at"),
        F.col("arrived").alias("arrived_at"), F.col("passengers_int").alias("passengers"),
        F.to_date("arrived").alias("arrival_date"))


def line_counts(by_status: dict[str, int]) -> dict[str, int]:
    """Numbers of lines by status, under the names that a load reports."""
    names = {REDELIVERED: "lines_redelivered", INCOMPLETE: "lines_incomplete", MALFORMED: "lines_malformed", LOADABLE: "lines_loaded"}
    return {"lines_read": sum(by_status.values())} | {name: by_status.get(status, 0) for status, name in names.items()}


@dataclass
class LoadPlan:
    """Everything a load will write, computed before the first write."""

    load_id: int
    classified: DataFrame
    added: dict[str, DataFrame]
    trips: DataFrame
    quarantine: DataFrame
    base_trip_id: int
    # Found by the checks.
    trips_loaded: int = 0
    max_trip_id: int = 0

    def counts(self) -> DataFrame:
        """One row per item: line counts by status and members added per dimension."""
        spark = self.classified.sparkSession
        status = self.classified.groupBy("status").count().collect()
        values = line_counts({r["status"]: r["count"] for r in status})
        added = None
        for table in DIMENSION_TABLES:
            part = self.added[table].select(F.lit(table).alias("dim"))
            added = part if added is None else added.unionByName(part)
        per_dim = {r["dim"]: r["count"] for r in added.groupBy("dim").count().collect()}
        for table in DIMENSION_TABLES:
            values[f"{table}_added"] = per_dim.get(table, 0)
        return spark.createDataFrame([(k, int(values[k])) for k in COUNT_ITEMS],
                                     "item string, count bigint")


def plan_load(wh: Warehouse, lines: DataFrame, load_id: int | None = None,
              first_only: bool = False, preview: bool = False) -> LoadPlan:
    """Classify the feed and compute every row the load will write.

    A ``preview`` is never written, so it leaves the ids it shows to the next load.

    ``first_only``: every line is known to belong to its file's first
    delivery (a stream batch after its redelivery check).
    """
    ensure_checkpoint_dir(wh.spark)
    load_id = load_id or wh.next_load_id()
    classified = stage(classify_lines(lines, first_only), "classified")
    scoped = classified.where(F.col("status") != REDELIVERED)
    needed = trip_ids_needed(classified.where(F.col("status") == LOADABLE))
    added, after, base = reserve_members(wh, load_id, candidates(scoped), needed, keep=not preview)
    trips = stage(line_trip_ids(build_fact(classified, after), base), "new-trips")
    quarantine = validate_arrival_lines(
        classified.where(F.col("status") == MALFORMED).select(*lines.columns))
    return LoadPlan(load_id, classified, added, trips, quarantine, base)


def check_plan(plan: LoadPlan) -> list[str]:
    """Constraint violations among the new rows; empty when the load may write.

    New members of all five dimensions are checked in one aggregate pass,
    new trips in another.
    """
    problems = []
    members = None
    for table in DIMENSION_TABLES:
        id_col, _ = DIMENSIONS[table]
        limit = 255 if table == "companies" else 100
        part = plan.added[table].select(F.lit(table).alias("dim"), F.col(id_col).alias("id"),
                                        "name", F.lit(limit).alias("limit"))
        members = part if members is None else members.unionByName(part)
    rows = members.groupBy("dim").agg(
        F.count("*").alias("n"), F.countDistinct("id").alias("ids"),
        F.count_if(F.col("id").isNull() | F.col("name").isNull()).alias("nulls"),
        F.count_if(char_length("name") > F.col("limit")).alias("long")).collect()
    for row in rows:
        if row["n"] != row["ids"]:
            problems.append(f"{row['dim']}: duplicate new ids")
        if row["nulls"]:
            problems.append(f"{row['dim']}: null id or name")
        if row["long"]:
            problems.append(f"{row['dim']}: name over its length")
    ids = ["terminal_id", "company_id", "origin_city_id", "vehicle_class_id"]
    row = plan.trips.agg(
        F.count("*").alias("n"), F.countDistinct("trip_id").alias("ids"), F.max("trip_id").alias("top"),
        F.count_if(F.col("trip_id") <= plan.base_trip_id).alias("low"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in ids + [
            "departed_at", "arrived_at", "passengers", "arrival_date"]])).alias("nulls")).first()
    if row["n"] != row["ids"]:
        problems.append("trips: duplicate new trip ids")
    if row["low"]:
        problems.append("trips: new trip id not above the stored maximum")
    if row["nulls"]:
        problems.append("trips: unresolved id or null value")
    plan.trips_loaded, plan.max_trip_id = row["n"], max(plan.base_trip_id, row["top"] or 0)
    return problems


def write_plan(wh: Warehouse, plan: LoadPlan) -> None:
    """Write a checked load's slices, then record it in the load log."""
    for table in DIMENSION_TABLES:
        wh.write_slice(table, plan.added[table], plan.load_id)
    wh.write_slice("trips", plan.trips.select("trip_id", *FACT_COLUMNS[2:]), plan.load_id)
    wh.write_table(f"{QUARANTINE}/load_id={plan.load_id}", plan.quarantine)
    # A file's trips have ids of their own block, by which its delivery can be found again.
    wh.write_table(f"{LOADED_DELIVERIES}/load_id={plan.load_id}", plan.trips.groupBy("file_name", "received_at").agg(
        F.min("trip_id").alias("first_trip_id"), F.max("trip_id").alias("last_trip_id")))
    wh.commit(plan.load_id, plan.max_trip_id, plan.trips_loaded, unique_trips=True)


def load_warehouse(wh: Warehouse, lines: DataFrame, load_id: int | None = None,
                   first_only: bool = False) -> tuple[DataFrame, LoadPlan]:
    """Run a load end to end; returns the per-item counts and the plan."""
    plan = plan_load(wh, lines, load_id, first_only)
    problems = check_plan(plan)
    if problems:
        raise LoadCheckFailed("; ".join(problems))
    counts = plan.counts()
    write_plan(wh, plan)
    return counts, plan


def blocking_values(lines: DataFrame) -> DataFrame:
    """Values that stop an all-or-nothing load, among the loaded deliveries.

    Times are parsed before incomplete lines are dropped, so any present time
    that is malformed blocks; a malformed passenger count blocks on a complete
    line; an over-long name blocks on any line.
    """
    parsed = parsed_fields(scoped_lines(lines), keep_clean=True)
    bad = {f: char_length(f"_c_{f}") > NAME_LIMITS[f] for f in NAME_FIELDS}
    bad |= {f: F.col(f"_c_{f}").isNotNull() & F.col(value).isNull() for f, value in zip(TIME_FIELDS, ("departed", "arrived"))}
    bad["passengers"] = ~F.col("incomplete") & F.col("passengers_int").isNull()
    checks = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), is_bad.alias("bad")) for f, is_bad in bad.items()]
    return (parsed.select("file_name", "line_no", F.inline(F.array(*checks)))
            .where(F.col("bad")).select("file_name", "line_no", "field", "value"))


def load_strict(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """All-or-nothing load: the blocking values, or an empty result after a load."""
    blocking = stage(blocking_values(lines), "blocking")
    if blocking.limit(1).count() > 0:
        return blocking
    load_warehouse(wh, lines)
    return wh.spark.createDataFrame([], BLOCKING_SCHEMA)


def feed_identity(lines: DataFrame) -> str:
    """A text that tells one feed from another by its files, deliveries and lines."""
    line = F.xxhash64("file_name", "received_at", "line_no").cast("decimal(38,0)")
    count, total = lines.agg(F.count("*"), F.sum(line)).first()
    return f"{count}/{total}"


def files_identity(delivered: DataFrame) -> str:
    """The same for a table of whole files."""
    file = F.xxhash64("file_id", "file_name", "content").cast("decimal(38,0)")
    count, total = delivered.agg(F.count("*"), F.sum(file)).first()
    return f"{count}/{total}"


def load_once(wh: Warehouse, job: str, feed: str, run: Callable[[int], object]) -> int:
    """Load a feed by ``run(load number)`` unless an unfinished run of ``job`` has loaded it; returns the load's number."""
    for load_id, step in _unfinished(wh, job):
        if step["feed"] == feed:
            return load_id
    load_id = wh.next_load_id()
    wh.notes(JOB_STEPS).put(load_id, {"job": job, "feed": feed})
    run(load_id)
    return load_id


def finish(wh: Warehouse, *load_ids: int) -> None:
    """Note that nothing is left to do after these loads of a job."""
    for load_id in load_ids:
        wh.notes(FINISHED_STEPS).put(load_id, {})


def _unfinished(wh: Warehouse, job: str) -> list[tuple[int, dict]]:
    """The loads of a job that are stored but were not followed up."""
    done = wh.notes(FINISHED_STEPS).numbers()
    return [(n, step) for n, step in wh.notes(JOB_STEPS).read().items()
            if step["job"] == job and n not in done and wh.is_committed(n)]


def load_then(wh: Warehouse, lines: DataFrame, job: str, follow_up: Callable[[list, int], None]) -> list:
    """Load ``lines``, then call ``follow_up(days, load number)`` with the days of the new trips; returns them.

    The job's step is kept with the warehouse. If an earlier run of ``job`` stopped
    after its load, its follow-up is finished first, and the load is not
    repeated when it was of the same feed.
    """
    feed = feed_identity(lines)
    for load_id, step in _unfinished(wh, job):
        if step["feed"] != feed:
            _follow_up(wh, load_id, follow_up)
    return _follow_up(wh, load_once(wh, job, feed, lambda load_id: load_warehouse(wh, lines, load_id)), follow_up)


def _follow_up(wh: Warehouse, load_id: int, follow_up) -> list:
    """Follow up on a committed load; a list of days is bounded by the calendar."""
    days = [r[0] for r in wh.read_slice("trips", load_id).select("arrival_date").distinct().collect()]
    follow_up(days, load_id)
    finish(wh, load_id)
    return days


def load_together(wh: Warehouse, job: str, feeds: dict[str, tuple[str, Callable[[int], object]]]) -> list[int]:
    """Load several feeds at the same time; returns the loads' numbers.

    ``feeds`` has for each name the feed's identity and the load to run. None waits for another to
    finish. Run again after a stop, only those that are not stored yet are loaded, until
    ``finish`` is called for all.
    """
    with ThreadPoolExecutor(len(feeds)) as pool:
        running = [pool.submit(inheritable_thread_target(wh.spark)(load_once), wh, f"{job}/{name}", feed, run)
                   for name, (feed, run) in feeds.items()]
        return [load.result() for load in running]
