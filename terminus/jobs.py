"""Runnable jobs over a folder of tables.

Each function takes a SparkSession and the folder that holds the feed and the
warehouse snapshot as ``<name>.parquet`` tables, and returns a DataFrame.
Reports only read. Jobs that write (loads, refreshes, rewrites, quarantines)
take ``warehouse_dir``: a writable warehouse folder layered over the snapshot.
Left out, a fresh folder under the session's ``spark.checkpoint.dir`` is used,
so a run never touches the snapshot it reads.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terminus.functions.tokens import without_tokens
from terminus.plans import daily, dimensions, feed, load, merging, quality, reports, service, trips, withdrawal
from terminus.operators.dedupe import distinct_rows
from terminus.operators.stage import stage
from terminus.session import scratch_path
from terminus.sources import files
from terminus.sources.feed import read_arrival_lines
from terminus.sources.feed import scan_arrival_lines as _scan
from terminus.sources.schema import CONTENT_FIELDS
from terminus.sources.tables import UNIQUE_DAYS, Warehouse, read_table
from terminus.streaming import jobs as streaming_jobs

# Defaults of the parameterised jobs: a representative day and group of the
# stored history, the refresh clock, and the day of the end-to-end check.
DEFAULT_DAY = "2024-11-25"
DEFAULT_TERMINAL_ID = 1
DEFAULT_COMPANY_ID = 17
DEFAULT_FIRST_DAY = "2024-11-01"
DEFAULT_LAST_DAY = "2024-11-30"
DEFAULT_AS_OF = dt.datetime(2025, 1, 5, 0, 0, 0)
REPORT_DAY = "2024-12-25"
WITHDRAWN_DAY = "2024-12-24"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), source_dir)


def _days(first_day: str, last_day: str) -> list[dt.date]:
    first = dt.date.fromisoformat(first_day)
    last = dt.date.fromisoformat(last_day)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


# ------------------------------------------------------------------- reports

def market_share(spark, source_dir):
    return reports.market_share(_t(spark, source_dir, "trips"), _t(spark, source_dir, "terminals"),
                                _t(spark, source_dir, "companies"))


def company_totals(spark, source_dir):
    return reports.company_totals(_t(spark, source_dir, "trips"),
                                  _t(spark, source_dir, "terminals"),
                                  _t(spark, source_dir, "companies"))


def market_share_by_month(spark, source_dir):
    return reports.market_share_by_month(_t(spark, source_dir, "trips"),
                                         _t(spark, source_dir, "terminals"),
                                         _t(spark, source_dir, "companies"))


def market_share_from_stats(spark, source_dir, first_day=DEFAULT_FIRST_DAY,
                            last_day=DEFAULT_LAST_DAY):
    return reports.market_share_from_stats(_t(spark, source_dir, "daily_stats"),
                                           _t(spark, source_dir, "terminals"),
                                           _t(spark, source_dir, "companies"),
                                           first_day, last_day)


def peak_share_by_company(spark, source_dir):
    return reports.peak_share_by_company(_t(spark, source_dir, "trips"),
                                         _t(spark, source_dir, "companies"))


def peak_routes(spark, source_dir, k=100):
    return reports.peak_routes(_t(spark, source_dir, "trips"), _t(spark, source_dir, "cities"),
                               _t(spark, source_dir, "terminals"), k)


def route_band_totals(spark, source_dir):
    return reports.route_band_totals(_t(spark, source_dir, "trips"),
                                     _t(spark, source_dir, "cities"),
                                     _t(spark, source_dir, "terminals"))


def route_peak_split(spark, source_dir):
    return reports.route_peak_split(_t(spark, source_dir, "trips"),
                                    _t(spark, source_dir, "cities"),
                                    _t(spark, source_dir, "terminals"))


def route_ranking(spark, source_dir):
    return reports.route_ranking(_t(spark, source_dir, "trips"), _t(spark, source_dir, "cities"),
                                 _t(spark, source_dir, "terminals"))


def top_routes_per_terminal(spark, source_dir, k=10):
    return reports.top_routes_per_terminal(_t(spark, source_dir, "trips"),
                                           _t(spark, source_dir, "cities"),
                                           _t(spark, source_dir, "terminals"), k)


def duration_by_route(spark, source_dir):
    return reports.duration_by_route(_t(spark, source_dir, "trips"),
                                     _t(spark, source_dir, "cities"),
                                     _t(spark, source_dir, "terminals"))


def subregion_band_passengers(spark, source_dir):
    return reports.subregion_band_passengers(
        _t(spark, source_dir, "trips"), _t(spark, source_dir, "cities"),
        _t(spark, source_dir, "subregions"), _t(spark, source_dir, "terminals"))


def band_totals_by_terminal(spark, source_dir):
    return reports.band_totals_by_terminal(_t(spark, source_dir, "trips"),
                                           _t(spark, source_dir, "terminals"))


def busiest_arrival_hours(spark, source_dir):
    return reports.busiest_arrival_hours(_t(spark, source_dir, "trips"),
                                         _t(spark, source_dir, "terminals"))


def terminal_daily_series(spark, source_dir):
    return reports.terminal_daily_series(_t(spark, source_dir, "trips"),
                                         _t(spark, source_dir, "terminals"))


def vehicle_class_totals(spark, source_dir):
    return reports.vehicle_class_totals(_t(spark, source_dir, "trips"),
                                        _t(spark, source_dir, "terminals"),
                                        _t(spark, source_dir, "vehicle_classes"))


def city_name_collisions(spark, source_dir):
    return reports.city_name_collisions(_t(spark, source_dir, "cities"),
                                        _t(spark, source_dir, "trips"))


def vehicles_on_the_road(spark, source_dir):
    return service.vehicles_on_the_road(_t(spark, source_dir, "trips"), _t(spark, source_dir, "companies"),
                                        _t(spark, source_dir, "vehicle_classes"))


def route_service_gaps(spark, source_dir):
    return service.route_service_gaps(_t(spark, source_dir, "trips"))


# ---------------------------------------------------------------- trip views

def trip_durations(spark, source_dir):
    return trips.trip_durations(_t(spark, source_dir, "trips"))


def trip_time_bands(spark, source_dir):
    return trips.trip_time_bands(_t(spark, source_dir, "trips"))


def overnight_trips(spark, source_dir):
    return trips.overnight_trips(_t(spark, source_dir, "trips"))


def negative_duration_trips(spark, source_dir):
    return trips.negative_duration_trips(_t(spark, source_dir, "trips"))


def trips_on_day(spark, source_dir, day=DEFAULT_DAY):
    return trips.trips_on_day(_t(spark, source_dir, "trips"), day)


def trips_for_group(spark, source_dir, day=DEFAULT_DAY, terminal_id=DEFAULT_TERMINAL_ID,
                    company_id=DEFAULT_COMPANY_ID):
    return trips.trips_for_group(_t(spark, source_dir, "trips"), day, terminal_id, company_id)


def active_groups_on_day(spark, source_dir, day=DEFAULT_DAY):
    return trips.active_groups_on_day(_t(spark, source_dir, "trips"), day)


# --------------------------------------------------------------------- daily

def daily_group_stats(spark, source_dir):
    return daily.daily_group_stats(_t(spark, source_dir, "trips"))


def avg_trip_minutes(spark, source_dir):
    return daily.avg_trip_minutes(_t(spark, source_dir, "trips"),
                                  _t(spark, source_dir, "daily_stats"))


def daily_stats_report(spark, source_dir, day=DEFAULT_DAY):
    return daily.daily_stats_report(_t(spark, source_dir, "daily_stats"),
                                    _t(spark, source_dir, "terminals"),
                                    _t(spark, source_dir, "companies"), day)


def stats_drift(spark, source_dir):
    return daily.stats_drift(_t(spark, source_dir, "trips"), _t(spark, source_dir, "daily_stats"))


def _refresh(wh: Warehouse, days, as_of) -> DataFrame:
    load_id = wh.next_load_id()
    merged = daily.refresh_days(wh.read_trips(), wh.read("daily_stats"), days, as_of, partial(wh.reserve_stat_ids, load_id))
    merged = stage(merged, "refresh")
    wh.write_days("daily_stats", merged, load_id)
    return merged


def refresh_daily_stats(spark, source_dir, first_day=DEFAULT_FIRST_DAY,
                        last_day=DEFAULT_LAST_DAY, as_of=DEFAULT_AS_OF, warehouse_dir=None):
    """Refresh the chosen days and return their rows of daily_stats afterwards."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    days = _days(first_day, last_day)
    _refresh(wh, days, as_of)
    return wh.read("daily_stats").where(F.col("arrival_date").isin(days))


def refresh_all_days(spark, source_dir, as_of=DEFAULT_AS_OF, warehouse_dir=None):
    """Refresh every day with trips and return the whole of daily_stats."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    _refresh(wh, None, as_of)
    return wh.read("daily_stats")


# ---------------------------------------------------------------------- feed

def scan_arrival_lines(spark, source_dir):
    return _scan(read_arrival_lines(spark, source_dir))


def parse_arrival_lines(spark, source_dir):
    return feed.parse_arrival_lines(read_arrival_lines(spark, source_dir))


def validate_arrival_lines(spark, source_dir, warehouse_dir=None):
    """Every problem field of every line, also written as a quarantine table."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    wh.write_table("line_quarantine", feed.validate_arrival_lines(read_arrival_lines(spark, source_dir)))
    return wh.read_side("line_quarantine")


def drop_incomplete_lines(spark, source_dir):
    return feed.drop_incomplete_lines(read_arrival_lines(spark, source_dir))


def check_bounds(spark, source_dir):
    return feed.check_bounds(read_arrival_lines(spark, source_dir))


def line_counts_by_file(spark, source_dir):
    return feed.line_counts_by_file(read_arrival_lines(spark, source_dir))


def redelivered_files(spark, source_dir):
    return feed.redelivered_files(read_arrival_lines(spark, source_dir))


def repeated_lines(spark, source_dir):
    return feed.repeated_lines(_t(spark, source_dir, "arrival_lines"))


def raw_name_values(spark, source_dir):
    return feed.raw_name_values(read_arrival_lines(spark, source_dir))


def late_lines_by_file(spark, source_dir):
    return feed.late_lines_by_file(read_arrival_lines(spark, source_dir))


def days_to_refresh(spark, source_dir):
    """Days the next load adds trips to although their statistics are stored."""
    return feed.days_to_refresh(read_arrival_lines(spark, source_dir), _t(spark, source_dir, "daily_stats"))


# ---------------------------------------------------------------- dimensions

def _dims(spark, source_dir) -> dict[str, DataFrame]:
    return {t: _t(spark, source_dir, t) for t in load.DIMENSION_TABLES}


def resolve_line_ids(spark, source_dir):
    lines = read_arrival_lines(spark, source_dir)
    return dimensions.resolve_ids(lines, _dims(spark, source_dir)).select(
        "file_name", "line_no", "received_at", "terminal_id", "company_id", "subregion_id",
        "origin_city_id", "vehicle_class_id")


def new_dimension_members(spark, source_dir):
    return dimensions.new_dimension_members(read_arrival_lines(spark, source_dir),
                                            _dims(spark, source_dir))


def _build_flat(spark, source_dir, table, warehouse_dir):
    """Append the feed's new names to one flat dimension; return it afterwards."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    dimensions.build_dimensions(wh, read_arrival_lines(spark, source_dir), [table])
    return wh.read(table)


def build_terminal_dimension(spark, source_dir, warehouse_dir=None):
    return _build_flat(spark, source_dir, "terminals", warehouse_dir)


def build_company_dimension(spark, source_dir, warehouse_dir=None):
    return _build_flat(spark, source_dir, "companies", warehouse_dir)


def build_subregion_dimension(spark, source_dir, warehouse_dir=None):
    return _build_flat(spark, source_dir, "subregions", warehouse_dir)


def build_vehicle_class_dimension(spark, source_dir, warehouse_dir=None):
    return _build_flat(spark, source_dir, "vehicle_classes", warehouse_dir)


def build_city_dimension(spark, source_dir, warehouse_dir=None):
    """Append new subregions, then new (city, subregion) pairs; return the
    cities with their subregion names."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    dimensions.build_dimensions(wh, read_arrival_lines(spark, source_dir), ["subregions", "cities"])
    return dimensions.with_names(wh.read("cities"), wh.read("subregions"))


# ---------------------------------------------------------------------- load

def build_fact(spark, source_dir, warehouse_dir=None):
    """Trip rows of the loadable lines with resolved ids, before trip ids."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    plan = load.plan_load(wh, read_arrival_lines(spark, source_dir), preview=True)
    return plan.trips.drop("trip_id").select(*load.FACT_COLUMNS)


def assign_trip_ids(spark, source_dir, warehouse_dir=None):
    """New trip ids of the lines the next load would append."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    plan = load.plan_load(wh, read_arrival_lines(spark, source_dir), preview=True)
    return plan.trips.select("file_name", "line_no", "trip_id")


def load_warehouse(spark, source_dir, warehouse_dir=None):
    wh = _warehouse(spark, source_dir, warehouse_dir)
    counts, _ = load.load_warehouse(wh, read_arrival_lines(spark, source_dir))
    return counts


def load_strict(spark, source_dir, warehouse_dir=None):
    wh = _warehouse(spark, source_dir, warehouse_dir)
    return load.load_strict(wh, read_arrival_lines(spark, source_dir))


def market_share_after_load(spark, source_dir, warehouse_dir=None):
    wh = _warehouse(spark, source_dir, warehouse_dir)
    load.load_warehouse(wh, read_arrival_lines(spark, source_dir))
    return reports.market_share(wh.read_trips(), wh.read("terminals"), wh.read("companies"))


def refresh_and_report(spark, source_dir, day=REPORT_DAY, as_of=DEFAULT_AS_OF,
                       warehouse_dir=None):
    """Load the feed, refresh one day and report that day's statistics.

    The number of trips stored after the load is kept in the warehouse's
    ``load_report`` table.
    """
    wh = _warehouse(spark, source_dir, warehouse_dir)

    def refresh(days, _):
        report = spark.createDataFrame([("trips_stored", wh.read("trips").count())], "item string, count bigint")
        wh.write_table("load_report", report)
        _refresh(wh, [dt.date.fromisoformat(day)], as_of)

    load.load_then(wh, read_arrival_lines(spark, source_dir), "refresh_and_report", refresh)
    return daily.daily_stats_report(wh.read("daily_stats"), wh.read("terminals"),
                                    wh.read("companies"), day)


def load_and_refresh(spark, source_dir, as_of=DEFAULT_AS_OF, warehouse_dir=None):
    """Nightly batch: load, then refresh every day that received trips.

    Run again after a stop, it goes on where it stopped.
    """
    wh = _warehouse(spark, source_dir, warehouse_dir)
    days = load.load_then(wh, read_arrival_lines(spark, source_dir), "load_and_refresh",
                          lambda days, _: _refresh(wh, days, as_of) if days else None)
    return wh.read("daily_stats").where(F.col("arrival_date").isin(days))


def rebuild_warehouse(spark, source_dir, as_of=DEFAULT_AS_OF, warehouse_dir=None):
    """Empty all tables, load the feed from scratch and refresh every day.

    Returns each table's rows before and after, and its smallest id. Run again
    after a stop, it starts anew and ends with the same tables.
    """
    wh = _warehouse(spark, source_dir, warehouse_dir)
    before = stage(quality.table_sizes({t: wh.read(t) for t in quality.WAREHOUSE_TABLES}), "sizes")
    wh.reset()
    load.load_warehouse(wh, read_arrival_lines(spark, source_dir))
    _refresh(wh, None, as_of)
    after = quality.table_sizes({t: wh.read(t) for t in quality.WAREHOUSE_TABLES})
    return (before.select("table_name", F.col("rows").alias("rows_before"))
            .join(after.withColumnRenamed("rows", "rows_after"), "table_name"))


def trips_known_unique(spark, source_dir, warehouse_dir=None):
    """Load the feed, then mark the arrival days whose trips hold no copies.

    The marks are kept in the warehouse's ``unique_days`` table, where reports
    can look up whether they need to remove copies.
    """
    wh = _warehouse(spark, source_dir, warehouse_dir)
    load.load_then(wh, read_arrival_lines(spark, source_dir), "trips_known_unique",
                   lambda *_: wh.write_table(UNIQUE_DAYS, stage(trips.copies_by_day(wh.read_trips()), "copies-by-day")))
    return wh.read_side(UNIQUE_DAYS)


def load_and_merge_names(spark, source_dir, warehouse_dir=None):
    """Load the feed, then merge dimension members whose names are variants; returns the merged groups."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    merged = []
    load.load_then(wh, read_arrival_lines(spark, source_dir), "load_and_merge_names",
                   lambda _, load_id: merged.append(merging.merge_names(wh, load_id)))
    return merged[-1]


def withdraw_deliveries(spark, source_dir, day=WITHDRAWN_DAY, as_of=DEFAULT_AS_OF, warehouse_dir=None):
    """Load and refresh, then take back what was delivered on a day; returns the groups that lost trips.

    Run again after a stop, it goes on where it stopped.
    """
    wh = _warehouse(spark, source_dir, warehouse_dir)
    lines = read_arrival_lines(spark, source_dir)
    delivered = (lines.where(F.to_date("received_at") == F.lit(day).cast("date"))
                 .select("file_name", "received_at").distinct())
    gone = []

    def follow_up(days, load_id):
        # A refresh after the withdrawal would change nothing, but costs as much as the first.
        if days and not withdrawal.is_withdrawn(wh, load_id):
            _refresh(wh, days, as_of)
        gone.append(withdrawal.withdraw(wh, delivered, as_of, load_id))

    load.load_then(wh, lines, "withdraw_deliveries", follow_up)
    return withdrawal.withdrawal_report(wh, gone[-1])


# --------------------------------------------------------------------- files

def load_csv_files(spark, source_dir, warehouse_dir=None):
    """Load whole semicolon files; returns every record with its outcome.

    Files that lack a column are refused whole and listed, with the headers they
    lack, in the warehouse's ``refused_files`` table.
    """
    wh = _warehouse(spark, source_dir, warehouse_dir)
    plan = _load_files(wh, _t(spark, source_dir, "csv_files"), wh.next_load_id())
    outcome = F.when(feed.is_loadable(), "loaded").otherwise(F.col("status"))
    return plan.classified.select("file_id", F.col("line_no").alias("record_no"),
                                  *[without_tokens(c).alias(c) for c in CONTENT_FIELDS], outcome.alias("outcome"))


def _load_files(wh: Warehouse, delivered: DataFrame, load_id: int) -> load.LoadPlan:
    split = stage(files.split_files(delivered), "split-files")
    wh.write_table(f"refused_files/load_id={load_id}",
                   split.where(F.size("lacking") > 0).select("file_id", "file_name", "lacking"))
    return load.load_warehouse(wh, files.read_records(split), load_id, first_only=True)[1]


def load_feeds_at_once(spark, source_dir, warehouse_dir=None):
    """Load delivered lines and whole files at the same time; returns what each table gained.

    Run again after a stop, each feed is loaded only if it is not stored yet.
    """
    wh = _warehouse(spark, source_dir, warehouse_dir)
    lines, delivered = read_arrival_lines(spark, source_dir), _t(spark, source_dir, "csv_files")
    load_ids = load.load_together(wh, "load_feeds_at_once", {
        "lines": (load.feed_identity(lines), lambda load_id: load.load_warehouse(wh, lines, load_id)),
        "files": (load.files_identity(delivered), lambda load_id: _load_files(wh, delivered, load_id))})
    gained = stage(quality.rows_gained(wh, load_ids), "rows-gained")
    load.finish(wh, *load_ids)
    return gained


def export_arrival_files(spark, source_dir, out_dir=None):
    """Write the stored trips as semicolon files with names; returns the texts written for each trip.

    The files go to ``<out_dir>/files``. Trips that lack a dimension member are
    left out and listed in ``<out_dir>/not_exported``.
    """
    out = (out_dir or scratch_path(spark, "export")).rstrip("/")
    once, dims = distinct_rows(_t(spark, source_dir, "trips")), _dims(spark, source_dir)
    exported = files.trip_texts(once, dims).where("complete").drop("complete")
    files.write_files(exported, f"{out}/files")
    files.with_members(once, dims).where("NOT complete").select(*once.columns).write.parquet(f"{out}/not_exported")
    return exported


# ------------------------------------------------------------------- quality

def _warehouse_tables(spark, source_dir) -> dict[str, DataFrame]:
    return {t: _t(spark, source_dir, t) for t in quality.WAREHOUSE_TABLES}


def check_unique_keys(spark, source_dir):
    return quality.check_unique_keys(_warehouse_tables(spark, source_dir))


def check_foreign_keys(spark, source_dir):
    return quality.check_foreign_keys(_warehouse_tables(spark, source_dir))


def check_not_null(spark, source_dir):
    return quality.check_not_null(_warehouse_tables(spark, source_dir))


def integrity_report(spark, source_dir):
    return quality.integrity_report(_warehouse_tables(spark, source_dir))


def unused_dimension_members(spark, source_dir):
    return quality.unused_dimension_members(_warehouse_tables(spark, source_dir))


def name_variants(spark, source_dir):
    return quality.name_variants(_warehouse_tables(spark, source_dir))


def row_counts(spark, source_dir):
    tables = _warehouse_tables(spark, source_dir)
    tables["arrival_lines"] = read_arrival_lines(spark, source_dir)
    return quality.row_counts(tables)


def dedupe_trips(spark, source_dir, warehouse_dir=None):
    """Rewrite trips without copies, one row per trip id, partitioned by day."""
    wh = _warehouse(spark, source_dir, warehouse_dir)
    quality.rewrite_distinct_trips(wh)
    return wh.read("trips")


# ----------------------------------------------------------------- streaming
# The feed table of a table folder, a file or a folder of part files, is read as
# a stream; a landing folder of delivered files can be given instead.

def _landing(source_dir: str, landing: str | None) -> str:
    return landing or f"{source_dir.rstrip('/')}/arrival_lines.parquet"


def stream_daily_stats(spark, source_dir, landing=None, out_dir=None):
    path = _landing(source_dir, landing)
    return streaming_jobs.stream_daily_stats(
        spark, path, out_dir or scratch_path(spark, "stream-daily-stats"))


def stream_route_band_totals(spark, source_dir, landing=None, out_dir=None):
    path = _landing(source_dir, landing)
    return streaming_jobs.stream_route_band_totals(
        spark, path, out_dir or scratch_path(spark, "stream-route-bands"))


def stream_line_validation(spark, source_dir, landing=None, out_dir=None):
    path = _landing(source_dir, landing)
    return streaming_jobs.stream_line_validation(
        spark, path, out_dir or scratch_path(spark, "stream-validation"))


def stream_load_arrivals(spark, source_dir, landing=None, warehouse_dir=None, state_dir=None):
    path = _landing(source_dir, landing)
    wh = _warehouse(spark, source_dir, warehouse_dir)
    return streaming_jobs.stream_load_arrivals(
        spark, path, wh, state_dir or f"{wh.root}/_stream")
