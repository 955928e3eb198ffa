"""Merging dimension members whose names are variants of each other.

Names that differ only in letter case, surrounding white space or Unicode form
stand for one member. The smallest id of such a group stays with its name, and
everything that refers to the others moves to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terminus.functions.text import variant_key
from terminus.operators.dedupe import distinct_trips
from terminus.operators.lookup import small_side
from terminus.operators.stage import stage
from terminus.operators.upsert import STAT_KEY
from terminus.plans.dimensions import FLAT_DIMENSIONS
from terminus.sources.schema import DIMENSIONS
from terminus.sources.tables import Warehouse

TRIP_COLUMNS = {"terminals": "terminal_id", "companies": "company_id", "cities": "origin_city_id",
                "vehicle_classes": "vehicle_class_id"}
GROUPS = "_merged_groups"


def variant_members(dims: dict[str, DataFrame]) -> DataFrame:
    """dimension, id, subregion_key, variant_key and kept (the id that stands for it) of every member.

    Cities share a kept id only if their subregions do. A member without a name stands for itself.
    """
    no_text = F.lit(None).cast("string")
    flat = reduce(DataFrame.unionByName, [
        dims[t].select(F.lit(t).alias("dimension"), F.col(DIMENSIONS[t][0]).alias("id"), "name") for t in FLAT_DIMENSIONS])
    kept = lambda *group: F.when(F.col("variant_key").isNotNull(), F.min("id").over(
        Window.partitionBy(*group, "variant_key"))).otherwise(F.col("id")).alias("kept")
    flat = stage(flat.distinct().withColumn("variant_key", variant_key("name")), "variant-keys").select(
        "dimension", "id", no_text.alias("subregion_key"), "variant_key", kept("dimension"))
    homes = flat.where("dimension = 'subregions'").select(
        F.col("id").alias("subregion_id"), F.col("variant_key").alias("subregion_key"), F.col("kept").alias("home"))
    cities = (dims["cities"].distinct().withColumn("variant_key", variant_key("name"))
              .join(small_side(homes), "subregion_id", "left")
              .select(F.lit("cities").alias("dimension"), F.col("city_id").alias("id"), "subregion_key", "variant_key",
                      F.coalesce("home", "subregion_id").alias("home"))
              .select("dimension", "id", "subregion_key", "variant_key", kept("home")))
    return flat.unionByName(cities)


def _combined_stats(stats: DataFrame) -> DataFrame:
    """One row per day, terminal and company: sums, and the mean minutes weighted by trips."""
    timed = F.when(F.col("avg_minutes").isNotNull(), F.col("total_trips"))
    mean = F.round(F.sum(F.col("avg_minutes").cast("long") * timed) / F.nullif(F.sum(timed), F.lit(0)))
    return stats.groupBy(*STAT_KEY).agg(
        F.min("stat_id").alias("stat_id"), F.sum("total_trips").alias("total_trips"),
        F.sum("total_passengers").alias("total_passengers"),
        F.when(F.count("*") == 1, F.min("avg_minutes")).otherwise(mean).alias("avg_minutes"),
        F.max("updated_at").alias("updated_at"))


def merge_names(wh: Warehouse, after: int = 0) -> DataFrame:
    """Merge all variants in the warehouse; returns each group of two or more with its trips afterwards.

    Trips, statistics and dimensions change together when the write is
    committed; a stopped merge changes nothing. Only days with trips of a merged
    member are rewritten, and without variants nothing is written. ``after``
    names the load that the merge follows: if a merge after it is already
    stored, the groups of that one are returned.
    """
    groups = None if not after else _stored_groups(wh, after)
    if groups is None:
        load_id = wh.next_load_id()
        dims = {t: wh.read_before(t, load_id) for t in DIMENSIONS}
        members = stage(variant_members(dims), "variant-members")
        groups = stage(members.groupBy("dimension", "kept").agg(
            F.count("*").alias("members"), F.min("subregion_key").alias("subregion_key"), F.min("variant_key").alias("variant_key"))
            .where("members > 1"), "variant-groups")
        moves = members.where("id <> kept")
        if not moves.isEmpty():
            wh.write_table(f"{GROUPS}/after={after}/load_id={load_id}", groups)
            _write_merged(wh, load_id, dims, moves)
    return (groups.join(_trips_by_member(wh), ["dimension", "kept"], "left")
            .select("dimension", "subregion_key", "variant_key", "members", F.coalesce("trips", F.lit(0)).alias("trips")))


def _stored_groups(wh: Warehouse, after: int) -> DataFrame | None:
    """The groups of the committed merge that followed a load."""
    found = wh.read_side(f"{GROUPS}/after={after}")
    merges = [] if found is None else [r[0] for r in found.select("load_id").distinct().collect() if wh.is_committed(r[0])]
    return found.where(F.col("load_id") == merges[0]).drop("load_id") if merges else None


def _write_merged(wh: Warehouse, load_id: int, dims: dict[str, DataFrame], moves: DataFrame) -> None:
    def moved(df: DataFrame, columns: dict[str, str]) -> DataFrame:
        """``df`` with kept ids in some columns, and whether one of them has changed (``moved``)."""
        df = df.withColumn("moved", F.lit(False))
        for dimension, column in columns.items():
            to = moves.where(F.col("dimension") == dimension).select(F.col("id").alias(column), F.col("kept").alias("_kept"))
            df = (df.join(small_side(to), column, "left").withColumn("moved", F.col("moved") | F.col("_kept").isNotNull())
                  .withColumn(column, F.coalesce("_kept", column)).drop("_kept"))
        return df

    def touched(df: DataFrame) -> list:
        return [r[0] for r in df.where("moved").select("arrival_date").distinct().collect()]

    for table, (id_col, _) in DIMENSIONS.items():
        gone = moves.where(F.col("dimension") == table).select(F.col("id").alias(id_col))
        left = dims[table].join(small_side(gone), id_col, "left_anti")
        wh.replace_table(table, moved(left, {"subregions": "subregion_id"}) if table == "cities" else left, load_id)
    trips = moved(wh.read_before("trips", load_id), TRIP_COLUMNS)
    if days := touched(trips):
        wh.replace_table("trips", trips.where(F.col("arrival_date").isin(days)), load_id, days)
    stats = moved(wh.read_before("daily_stats", load_id), {t: TRIP_COLUMNS[t] for t in ("terminals", "companies")})
    if days := touched(stats):
        wh.write_slice("daily_stats", _combined_stats(stats.where(F.col("arrival_date").isin(days))), load_id)
    wh.commit(load_id)


def _trips_by_member(wh: Warehouse) -> DataFrame:
    """dimension, kept (a member's id) and its trips, each trip counted once; subregions through their cities."""
    ids = F.array(*[F.struct(F.lit(t).alias("dimension"), F.col(c).alias("kept")) for t, c in TRIP_COLUMNS.items()])
    counted = stage(distinct_trips(wh.read_trips(), list(TRIP_COLUMNS.values())).select(F.inline(ids))
                    .groupBy("dimension", "kept").agg(F.count("*").alias("trips")), "member-trips")
    homes = wh.read("cities").select(F.col("city_id").alias("kept"), "subregion_id")
    through = (counted.where("dimension = 'cities'").join(homes, "kept").groupBy(F.col("subregion_id").alias("kept"))
               .agg(F.sum("trips").alias("trips")).withColumn("dimension", F.lit("subregions")))
    return counted.unionByName(through)
