"""Daily statistics per arrival day, terminal and company.

The summary table ``daily_stats`` holds, per (arrival_date, terminal_id,
company_id), the trips, passengers and rounded mean trip minutes as of its last
refresh. A refresh recomputes chosen days from the fact in one pruned scan and
one aggregation, then upserts them (see ``terminus.operators.upsert``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.functions.arithmetic import duration_seconds, mean_minutes
from terminus.operators.dedupe import distinct_trips
from terminus.operators.keys import max_id
from terminus.operators.stage import stage
from terminus.operators.lookup import lookup, names, small_side
from terminus.operators.upsert import STAT_KEY, merge_daily_stats


def daily_group_stats(trips: DataFrame, days=None) -> DataFrame:
    """Trips, passengers and mean minutes per (arrival day, terminal, company).

    ``days``: optional list of dates; the stored ``arrival_date`` partition
    column prunes the scan to them.
    """
    if days is not None:
        day_list = [F.lit(d).cast("date") for d in days]
        trips = trips.where(F.col("arrival_date").isin(day_list)
                            & F.to_date("arrived_at").isin(day_list))
    t = distinct_trips(trips, ["terminal_id", "company_id", "passengers",
                               "departed_at", "arrived_at"])
    grouped = (t.withColumn("arrival_date", F.to_date("arrived_at"))
               .withColumn("_sec", duration_seconds("departed_at", "arrived_at"))
               .groupBy("arrival_date", "terminal_id", "company_id")
               .agg(F.count("*").alias("total_trips"),
                    F.sum("passengers").cast("long").alias("total_passengers"),
                    F.sum("_sec").alias("_sum_sec")))
    return grouped.select("arrival_date", "terminal_id", "company_id", "total_trips",
                          "total_passengers",
                          mean_minutes("_sum_sec", "total_trips").alias("avg_minutes"))


def avg_trip_minutes(trips: DataFrame, keys: DataFrame) -> DataFrame:
    """Rounded mean trip minutes for each (arrival_date, terminal_id, company_id)
    key, null for a key without trips.

    Only the keys' days are read, and the keys are joined to grouped stats, not
    looked up one at a time.
    """
    keys = keys.select(*STAT_KEY).distinct()
    days = keys.select("arrival_date").distinct()
    t = trips.join(lookup_days(days), "arrival_date", "left_semi")
    stats = daily_group_stats(t).select(*STAT_KEY, "avg_minutes")
    return keys.join(stats, STAT_KEY, "left").select(*STAT_KEY, "avg_minutes")


def lookup_days(days: DataFrame) -> DataFrame:
    """A set of days, broadcast when small, to filter the fact by."""
    return small_side(days)


def refresh_days(trips: DataFrame, daily_stats: DataFrame, days, as_of,
                 reserve: Callable[[int, int], int] | None = None) -> DataFrame:
    """daily_stats rows of ``days`` after recomputing and upserting them.

    ``days`` is a list of dates, or None for every day that has trips. Returns
    the merged rows of the touched days (stored rows of vanished groups
    included); writing them is the caller's step. New rows get ids above the largest
    one, or above what ``reserve(largest id, ids needed at most)`` returns.
    """
    # One row per group: computed once and reused by the merge's several
    # joins and its per-day numbering.
    fresh = stage(daily_group_stats(trips, days), "fresh-daily-stats")
    if days is None:
        touched = fresh.select("arrival_date").distinct()
        stored = daily_stats.join(lookup_days(touched), "arrival_date", "left_semi")
    else:
        stored = daily_stats.where(F.col("arrival_date").isin([F.lit(d).cast("date") for d in days]))
    base = max_id(daily_stats, "stat_id")
    if reserve is not None:
        base = reserve(base, fresh.count())
    merged = merge_daily_stats(stored, fresh, as_of, base)
    return merged.select(
        F.col("stat_id").cast("int"), "arrival_date", F.col("terminal_id").cast("int"),
        F.col("company_id").cast("int"), F.col("total_trips").cast("int"),
        F.col("total_passengers").cast("int"), F.col("avg_minutes").cast("int"),
        F.col("updated_at").cast("timestamp_ntz"))


def daily_stats_report(daily_stats: DataFrame, terminals: DataFrame, companies: DataFrame,
                       day) -> DataFrame:
    """One day's stored statistics with terminal and company names."""
    rows = daily_stats.where(F.col("arrival_date") == F.lit(day).cast("date"))
    named = lookup(lookup(rows, names(terminals, "terminal_id", "terminal"), "terminal_id"),
                   names(companies, "company_id", "company"), "company_id")
    return (named.select("terminal", "company", "total_trips", "total_passengers",
                         "avg_minutes", "updated_at")
            .orderBy(F.col("terminal").asc(), F.col("total_passengers").desc(),
                     F.col("company").asc()))


def stats_drift(trips: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Keys whose stored statistics differ from what the trips give now."""
    actual = daily_group_stats(trips).select(
        *STAT_KEY, F.col("total_trips").alias("actual_trips"),
        F.col("total_passengers").alias("actual_passengers"),
        F.col("avg_minutes").alias("actual_avg_minutes"))
    stored = daily_stats.select(
        *STAT_KEY, F.col("total_trips").alias("stored_trips"),
        F.col("total_passengers").alias("stored_passengers"),
        F.col("avg_minutes").alias("stored_avg_minutes"), F.lit(True).alias("_stored"))
    actual = actual.withColumn("_actual", F.lit(True))
    both = stored.join(actual, STAT_KEY, "full_outer")
    status = (F.when(both["_stored"].isNull(), F.lit("missing"))
              .when(both["_actual"].isNull(), F.lit("orphaned"))
              .when((F.col("stored_trips") != F.col("actual_trips"))
                    | (F.col("stored_passengers") != F.col("actual_passengers"))
                    | ~F.col("stored_avg_minutes").eqNullSafe(F.col("actual_avg_minutes")),
                    F.lit("changed")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*STAT_KEY, "status", "stored_trips", "stored_passengers",
                    "stored_avg_minutes", F.col("actual_trips").cast("long"),
                    F.col("actual_passengers").cast("long"),
                    F.col("actual_avg_minutes").cast("int")))
