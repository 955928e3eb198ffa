"""Trip-level views: durations, bands, odd trips and slices of one day.

All return one row per ``trip_id``. Slices of a day filter on the stored
``arrival_date`` partition column as well as on the arrival time itself, so a
day's read touches only that day's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.functions.arithmetic import duration_seconds
from terminus.functions.bands import PEAK_HOURS, band
from terminus.operators.dedupe import KNOWN_UNIQUE, distinct_trips

TRIP_COLUMNS = ["trip_id", "terminal_id", "company_id", "origin_city_id", "vehicle_class_id",
                "departed_at", "arrived_at", "passengers", "arrival_date"]


def arriving_on(trips: DataFrame, day) -> DataFrame:
    """Trips whose arrival falls on ``day`` (00:00 inclusive to next 00:00 exclusive)."""
    d = F.lit(day).cast("date")
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(d, 1).cast("timestamp_ntz")
    return trips.where((F.col("arrival_date") == d)
                       & (F.col("arrived_at") >= start) & (F.col("arrived_at") < end))


def trip_durations(trips: DataFrame) -> DataFrame:
    """Signed seconds and minutes from departure to arrival of every trip."""
    t = distinct_trips(trips, ["departed_at", "arrived_at"])
    sec = duration_seconds("departed_at", "arrived_at")
    return t.select("trip_id", sec.alias("duration_seconds"),
                    (sec.cast("double") / F.lit(60.0)).alias("duration_minutes"))


def trip_time_bands(trips: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """Arrival hour and peak/off-peak band of every trip."""
    t = distinct_trips(trips, ["arrived_at"])
    return t.select("trip_id", F.hour("arrived_at").cast("int").alias("arrival_hour"),
                    band("arrived_at", peak_hours).alias("band"))


def overnight_trips(trips: DataFrame) -> DataFrame:
    """Trips arriving on a later calendar day than they depart."""
    days = F.datediff(F.to_date("arrived_at"), F.to_date("departed_at"))
    # Copies are identical, so the few trips sought are picked before copies are dropped.
    t = distinct_trips(trips.where(days > 0), ["terminal_id", "company_id", "departed_at", "arrived_at"])
    return (t.select("trip_id", "terminal_id", "company_id", "departed_at", "arrived_at",
                    days.cast("int").alias("days_spanned")))


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    """Trips recorded as arriving before they departed."""
    t = distinct_trips(trips.where(F.col("arrived_at") < F.col("departed_at")),
                       ["terminal_id", "company_id", "departed_at", "arrived_at"])
    minutes = F.call_function("div", duration_seconds("departed_at", "arrived_at"), F.lit(60))
    return (t.select("trip_id", "terminal_id", "company_id", "departed_at", "arrived_at",
                    minutes.cast("long").alias("duration_minutes")))


def trips_on_day(trips: DataFrame, day) -> DataFrame:
    """All trips arriving on ``day``, one row per trip."""
    return distinct_trips(arriving_on(trips, day)).select(*TRIP_COLUMNS)


def trips_for_group(trips: DataFrame, day, terminal_id: int, company_id: int) -> DataFrame:
    """The trips of one arrival day, terminal and company."""
    t = arriving_on(trips, day).where((F.col("terminal_id") == terminal_id)
                                      & (F.col("company_id") == company_id))
    return distinct_trips(t).select(*TRIP_COLUMNS)


def active_groups_on_day(trips: DataFrame, day) -> DataFrame:
    """Distinct (terminal_id, company_id) with a trip arriving on ``day``."""
    return arriving_on(trips, day).select("terminal_id", "company_id").distinct()


def copies_by_day(trips: DataFrame) -> DataFrame:
    """Rows and distinct trips of each arrival day, and whether they are equally many.

    Of rows known to have no copy (``known_unique``) only the number is taken.
    """
    known = F.col(KNOWN_UNIQUE) if KNOWN_UNIQUE in trips.columns else F.lit(False)
    alone = trips.where(known).groupBy("arrival_date").agg(F.count("*").alias("rows"), F.count("*").alias("distinct_trips"))
    compared = trips.where(~known).groupBy("arrival_date").agg(F.count("*").alias("rows"), F.count_distinct("trip_id").alias("distinct_trips"))
    return (alone.union(compared).groupBy("arrival_date").agg(F.sum("rows").alias("rows"), F.sum("distinct_trips").alias("distinct_trips"))
            .withColumn("known_unique", F.col("rows") == F.col("distinct_trips")))
