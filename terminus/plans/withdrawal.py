"""Taking loaded deliveries back out of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.operators.keys import max_id
from terminus.operators.lookup import names, small_side
from terminus.operators.stage import stage
from terminus.operators.upsert import STAT_KEY, merge_daily_stats
from terminus.plans.daily import daily_group_stats
from terminus.plans.load import LOADED_DELIVERIES
from terminus.sources.tables import Warehouse

WITHDRAWN = "withdrawn_trips"


def withdraw(wh: Warehouse, deliveries: DataFrame, as_of=None, after: int = 0, with_stats: bool = True) -> DataFrame:
    """Remove the trips loaded from some deliveries (file_name, received_at); returns them.

    Only the days of these trips are rewritten. Of daily_stats, rows of groups that
    lost a trip are computed anew, or go if no trip is left; all others stay. Trips and
    statistics change together. The removed trips are kept in the warehouse's
    ``withdrawn_trips`` table. Withdrawing again changes nothing and returns no trips,
    unless ``after`` names the load that the withdrawal follows: then those of the first time are returned.
    """
    if after and (before := _withdrawn(wh, after)) is not None:
        return before
    load_id = wh.next_load_id()
    trips = wh.read_before("trips", load_id)
    loaded = wh.read_side(LOADED_DELIVERIES)
    if loaded is None:
        return trips.limit(0)
    blocks = stage(loaded.join(small_side(deliveries), ["file_name", "received_at"], "left_semi"), "withdrawn-deliveries")
    low, high = blocks.agg(F.min("first_trip_id"), F.max("last_trip_id")).first()
    committed = {r[0] for r in blocks.select("load_id").distinct().collect() if wh.is_committed(r[0])}
    ids = blocks.where(F.col("load_id").isin(committed)).select(
        F.explode(F.sequence("first_trip_id", "last_trip_id")).alias("trip_id"))
    path = f"{WITHDRAWN}/after={after}/load_id={load_id}"
    # Loads give out rising ids, so the bounds skip most of what is stored.
    wh.write_table(path, trips.where(F.col("trip_id").between(F.lit(low), F.lit(high))).join(ids, "trip_id", "left_semi"))
    gone = wh.spark.read.schema(trips.schema).parquet(wh.path(path))
    days = [r[0] for r in gone.select("arrival_date").distinct().collect()]
    if not days:
        return gone
    left = stage(trips.where(F.col("arrival_date").isin(days)).join(gone.select("trip_id"), "trip_id", "left_anti"), "trips-left")
    wh.replace_table("trips", left, load_id, days)
    if with_stats:
        groups = gone.select(*STAT_KEY).distinct()
        stats = wh.read_before("daily_stats", load_id)
        fresh = daily_group_stats(left.join(small_side(groups), STAT_KEY, "left_semi"))
        stored = stats.where(F.col("arrival_date").isin(days))
        renewed = merge_daily_stats(stored.join(fresh, STAT_KEY, "left_semi"), fresh, as_of, max_id(stats, "stat_id"))
        others = stored.join(small_side(groups), STAT_KEY, "left_anti").select(*renewed.columns)
        wh.replace_table("daily_stats", others.unionByName(renewed), load_id, days)
    wh.commit(load_id)
    return gone


def _withdrawn(wh: Warehouse, after: int) -> DataFrame | None:
    """The trips that a committed withdrawal after a load removed."""
    found = wh.read_side(f"{WITHDRAWN}/after={after}")
    loads = [] if found is None else [r[0] for r in found.select("load_id").distinct().collect() if wh.is_committed(r[0])]
    return found.where(F.col("load_id") == loads[0]).drop("load_id") if loads else None


def is_withdrawn(wh: Warehouse, after: int) -> bool:
    """Whether the withdrawal that follows a load is stored."""
    return _withdrawn(wh, after) is not None


def withdrawal_report(wh: Warehouse, gone: DataFrame) -> DataFrame:
    """Each group that lost trips, with what is left of it."""
    lost = gone.groupBy(*STAT_KEY).agg(F.count("*").alias("withdrawn_trips"))
    days = [r[0] for r in lost.select("arrival_date").distinct().collect()]
    left = daily_group_stats(wh.read_trips(), days)
    return (lost.join(left, STAT_KEY, "left")
            .join(small_side(names(wh.read("terminals"), "terminal_id", "terminal")), "terminal_id")
            .join(small_side(names(wh.read("companies"), "company_id", "company")), "company_id")
            .select("arrival_date", "terminal", "company", "withdrawn_trips",
                    F.coalesce("total_trips", F.lit(0)).cast("long").alias("total_trips"),
                    F.coalesce("total_passengers", F.lit(0)).cast("long").alias("total_passengers"),
                    F.col("avg_minutes").cast("int").alias("avg_minutes")))
