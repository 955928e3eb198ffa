"""Analytical reports over the trip fact.

Every report counts a trip once (copies of a trip share its ``trip_id``),
joins dimensions by id with a checked broadcast and leaves out trips whose id
has no member. Aggregation happens on ids before names are attached, so the
fact is shuffled once for de-duplication and the joins see only grouped rows;
grouping again by name afterwards keeps results right if two ids ever share a
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terminus.functions.arithmetic import duration_seconds, mean_minutes, percent_2dp
from terminus.functions.bands import PEAK_HOURS, band, is_peak
from terminus.operators.dedupe import distinct_trips
from terminus.operators.lookup import lookup, names, small_side
from terminus.operators.ranking import number_within, rank_all, rank_within, top_k_ranked


def _peak_passengers(peak_hours=PEAK_HOURS):
    return F.sum(F.when(is_peak("arrived_at", peak_hours), F.col("passengers"))
                 .otherwise(F.lit(0)))


# ---------------------------------------------------------------- market share

def company_totals(trips: DataFrame, terminals: DataFrame, companies: DataFrame) -> DataFrame:
    """Trips and passengers per (terminal name, company name)."""
    by_id = (distinct_trips(trips, ["terminal_id", "company_id", "passengers"])
             .groupBy("terminal_id", "company_id")
             .agg(F.count("*").alias("total_trips"), F.sum("passengers").alias("total_passengers")))
    named = lookup(lookup(by_id, names(terminals, "terminal_id", "terminal"), "terminal_id"),
                   names(companies, "company_id", "company"), "company_id")
    return (named.groupBy("terminal", "company")
            .agg(F.sum("total_trips").cast("long").alias("total_trips"),
                 F.sum("total_passengers").cast("long").alias("total_passengers")))


def rank_market_share(totals: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Rank companies within each terminal (and ``groups``) by passengers and
    add their exact share of the terminal's passengers."""
    groups = (groups or []) + ["terminal"]
    w_total = Window.partitionBy(*groups)
    ranked = number_within(totals, groups, "total_passengers", ["company"], "company_rank")
    ranked = ranked.withColumn("_terminal_total", F.sum("total_passengers").over(w_total))
    return (ranked.withColumn("market_share_pct",
                              percent_2dp("total_passengers", "_terminal_total"))
            .drop("_terminal_total"))


def market_share(trips: DataFrame, terminals: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies ranked within each terminal by passengers, with market share."""
    ranked = rank_market_share(company_totals(trips, terminals, companies))
    return (ranked.select("terminal", F.col("company_rank").cast("int"), "company",
                          "total_trips", "total_passengers", "market_share_pct")
            .orderBy("terminal", "company_rank"))


def market_share_by_month(trips: DataFrame, terminals: DataFrame,
                          companies: DataFrame) -> DataFrame:
    """The market-share ranking computed separately for each arrival month."""
    by_id = (distinct_trips(trips, ["terminal_id", "company_id", "passengers", "arrived_at"])
             .withColumn("month", F.trunc(F.to_date("arrived_at"), "month"))
             .groupBy("month", "terminal_id", "company_id")
             .agg(F.count("*").alias("total_trips"), F.sum("passengers").alias("total_passengers")))
    named = lookup(lookup(by_id, names(terminals, "terminal_id", "terminal"), "terminal_id"),
                   names(companies, "company_id", "company"), "company_id")
    totals = (named.groupBy("month", "terminal", "company")
              .agg(F.sum("total_trips").cast("long").alias("total_trips"),
                   F.sum("total_passengers").cast("long").alias("total_passengers")))
    ranked = rank_market_share(totals, ["month"])
    return (ranked.select("month", "terminal", F.col("company_rank").cast("int"), "company",
                          "total_trips", "total_passengers", "market_share_pct")
            .orderBy("month", "terminal", "company_rank"))


def market_share_from_stats(daily_stats: DataFrame, terminals: DataFrame, companies: DataFrame,
                            first_day, last_day) -> DataFrame:
    """Market share over a date range from the stored daily statistics."""
    stats = (daily_stats
             .where(F.col("arrival_date").between(F.lit(first_day).cast("date"),
                                                  F.lit(last_day).cast("date")))
             .groupBy("terminal_id", "company_id")
             .agg(F.sum("total_trips").alias("total_trips"),
                  F.sum("total_passengers").alias("total_passengers")))
    named = lookup(lookup(stats, names(terminals, "terminal_id", "terminal"), "terminal_id"),
                   names(companies, "company_id", "company"), "company_id")
    totals = (named.groupBy("terminal", "company")
              .agg(F.sum("total_trips").cast("long").alias("total_trips"),
                   F.sum("total_passengers").cast("long").alias("total_passengers")))
    ranked = rank_market_share(totals)
    return (ranked.select("terminal", F.col("company_rank").cast("int"), "company",
                          "total_trips", "total_passengers", "market_share_pct")
            .orderBy("terminal", "company_rank"))


def peak_share_by_company(trips: DataFrame, companies: DataFrame,
                          peak_hours=PEAK_HOURS) -> DataFrame:
    """Share of each company's passengers that arrive in the peak bands."""
    by_id = (distinct_trips(trips, ["company_id", "passengers", "arrived_at"])
             .groupBy("company_id")
             .agg(F.sum("passengers").alias("total_passengers"),
                  _peak_passengers(peak_hours).alias("peak_passengers")))
    named = lookup(by_id, names(companies, "company_id", "company"), "company_id")
    totals = (named.groupBy("company")
              .agg(F.sum("total_passengers").cast("long").alias("total_passengers"),
                   F.sum("peak_passengers").cast("long").alias("peak_passengers")))
    return totals.withColumn("peak_share_pct", percent_2dp("peak_passengers", "total_passengers"))


# ---------------------------------------------------------------------- routes

def _route_ids(trips: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """Passengers and trips per (origin_city_id, terminal_id), split by band."""
    return (distinct_trips(trips, ["origin_city_id", "terminal_id", "passengers", "arrived_at"])
            .groupBy("origin_city_id", "terminal_id")
            .agg(F.count("*").alias("trips"),
                 F.count_if(is_peak("arrived_at", peak_hours)).alias("peak_trips"),
                 F.sum("passengers").alias("total_passengers"),
                 _peak_passengers(peak_hours).alias("peak_passengers")))


def _named_routes(by_id: DataFrame, cities: DataFrame, terminals: DataFrame,
                  sums: list[str]) -> DataFrame:
    named = lookup(lookup(by_id, names(cities, "city_id", "origin_city")
                          .withColumnRenamed("city_id", "origin_city_id"), "origin_city_id"),
                   names(terminals, "terminal_id", "terminal"), "terminal_id")
    return (named.groupBy("origin_city", "terminal")
            .agg(*[F.sum(c).cast("long").alias(c) for c in sums]))


def route_peak_split(trips: DataFrame, cities: DataFrame, terminals: DataFrame,
                     peak_hours=PEAK_HOURS) -> DataFrame:
    """Every route (city name, terminal name) with peak and off-peak passengers."""
    routes = _named_routes(_route_ids(trips, peak_hours), cities, terminals,
                           ["total_passengers", "peak_passengers"])
    return routes.select(
        "origin_city", "terminal", "total_passengers", "peak_passengers",
        (F.col("total_passengers") - F.col("peak_passengers")).alias("off_peak_passengers"),
        (2 * F.col("peak_passengers") - F.col("total_passengers")).alias("peak_minus_off_peak"))


def route_band_totals(trips: DataFrame, cities: DataFrame, terminals: DataFrame,
                      peak_hours=PEAK_HOURS) -> DataFrame:
    """Passengers and trips per route and band, bands with trips only."""
    routes = _named_routes(_route_ids(trips, peak_hours), cities, terminals,
                           ["trips", "peak_trips", "total_passengers", "peak_passengers"])
    peak = routes.select("origin_city", "terminal", F.lit("peak").alias("band"),
                         F.col("peak_passengers").alias("passengers"),
                         F.col("peak_trips").alias("trips"))
    off = routes.select("origin_city", "terminal", F.lit("off_peak").alias("band"),
                        (F.col("total_passengers") - F.col("peak_passengers")).alias("passengers"),
                        (F.col("trips") - F.col("peak_trips")).alias("trips"))
    return peak.unionByName(off).where(F.col("trips") > 0)


def route_ranking(trips: DataFrame, cities: DataFrame, terminals: DataFrame) -> DataFrame:
    """All routes ranked by total passengers; ties share a rank, with gaps.

    The rank is taken over distinct totals in range-partitioned buckets
    (``rank_all``), so no step holds the whole route table in one task.
    """
    routes = route_peak_split(trips, cities, terminals)
    ranked = rank_all(routes, "total_passengers", "route_rank")
    return (ranked.select(F.col("route_rank").cast("int"), "origin_city", "terminal",
                          "total_passengers")
            .orderBy("route_rank", "origin_city", "terminal"))


def peak_routes(trips: DataFrame, cities: DataFrame, terminals: DataFrame, k: int = 100,
                peak_hours=PEAK_HOURS) -> DataFrame:
    """The ``k`` busiest routes with their peak/off-peak split and global rank."""
    routes = route_peak_split(trips, cities, terminals, peak_hours)
    top = top_k_ranked(routes, k, "total_passengers", ["origin_city", "terminal"], "route_rank")
    return (top.select(F.col("route_rank").cast("int"), "origin_city", "terminal",
                       "total_passengers", "peak_passengers", "off_peak_passengers",
                       "peak_minus_off_peak")
            .orderBy("route_rank", "origin_city", "terminal"))


def top_routes_per_terminal(trips: DataFrame, cities: DataFrame, terminals: DataFrame,
                            k: int = 10) -> DataFrame:
    """Each terminal's ``k`` busiest origin cities, cut by rows."""
    routes = route_peak_split(trips, cities, terminals)
    ranked = rank_within(routes, ["terminal"], "total_passengers", "terminal_rank")
    ranked = number_within(ranked, ["terminal"], "total_passengers", ["origin_city"], "_row")
    return (ranked.where(F.col("_row") <= k)
            .select("terminal", F.col("terminal_rank").cast("int"), "origin_city",
                    "total_passengers", "peak_passengers", "off_peak_passengers")
            .orderBy("terminal", "terminal_rank", "origin_city"))


def duration_by_route(trips: DataFrame, cities: DataFrame, terminals: DataFrame) -> DataFrame:
    """Mean, shortest and longest trip minutes per route."""
    by_id = (distinct_trips(trips, ["origin_city_id", "terminal_id", "departed_at", "arrived_at"])
             .withColumn("_sec", duration_seconds("departed_at", "arrived_at"))
             .groupBy("origin_city_id", "terminal_id")
             .agg(F.count("*").alias("trips"), F.sum("_sec").alias("_sum_sec"),
                  F.min("_sec").alias("_min_sec"), F.max("_sec").alias("_max_sec")))
    named = lookup(lookup(by_id, names(cities, "city_id", "origin_city")
                          .withColumnRenamed("city_id", "origin_city_id"), "origin_city_id"),
                   names(terminals, "terminal_id", "terminal"), "terminal_id")
    routes = named.groupBy("origin_city", "terminal").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("_sum_sec").alias("_sum_sec"),
        F.min("_min_sec").alias("_min_sec"), F.max("_max_sec").alias("_max_sec"))
    return routes.select(
        "origin_city", "terminal", "trips",
        mean_minutes("_sum_sec", "trips").alias("avg_minutes"),
        F.call_function("div", F.col("_min_sec"), F.lit(60)).alias("min_minutes"),
        F.call_function("div", F.col("_max_sec"), F.lit(60)).alias("max_minutes"))


def subregion_band_passengers(trips: DataFrame, cities: DataFrame, subregions: DataFrame,
                              terminals: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """Passengers from each origin subregion into each terminal, by band."""
    by_id = _route_ids(trips, peak_hours)
    city_sub = lookup(cities.select("city_id", "subregion_id"),
                      names(subregions, "subregion_id", "subregion"), "subregion_id")
    named = lookup(lookup(by_id, city_sub.withColumnRenamed("city_id", "origin_city_id"),
                          "origin_city_id"),
                   names(terminals, "terminal_id", "terminal"), "terminal_id")
    out = named.groupBy("subregion", "terminal").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("total_passengers").cast("long").alias("passengers"),
        F.sum("peak_passengers").cast("long").alias("peak_passengers"))
    return out.select("subregion", "terminal", "trips", "passengers", "peak_passengers",
                      (F.col("passengers") - F.col("peak_passengers")).alias("off_peak_passengers"))


# ------------------------------------------------------------------- terminals

def band_totals_by_terminal(trips: DataFrame, terminals: DataFrame,
                            peak_hours=PEAK_HOURS) -> DataFrame:
    """Trips and passengers per terminal and band, with the band's share."""
    by_id = (distinct_trips(trips, ["terminal_id", "passengers", "arrived_at"])
             .withColumn("band", band("arrived_at", peak_hours))
             .groupBy("terminal_id", "band")
             .agg(F.count("*").alias("trips"), F.sum("passengers").alias("passengers")))
    named = lookup(by_id, names(terminals, "terminal_id", "terminal"), "terminal_id")
    totals = named.groupBy("terminal", "band").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("passengers").cast("long").alias("passengers"))
    totals = totals.withColumn("_terminal_total",
                               F.sum("passengers").over(Window.partitionBy("terminal")))
    return (totals.withColumn("share_pct", percent_2dp("passengers", "_terminal_total"))
            .drop("_terminal_total"))


def busiest_arrival_hours(trips: DataFrame, terminals: DataFrame) -> DataFrame:
    """Passengers by arrival hour at each terminal, hours ranked by passengers."""
    by_id = (distinct_trips(trips, ["terminal_id", "passengers", "arrived_at"])
             .withColumn("arrival_hour", F.hour("arrived_at"))
             .groupBy("terminal_id", "arrival_hour")
             .agg(F.count("*").alias("trips"), F.sum("passengers").alias("passengers")))
    named = lookup(by_id, names(terminals, "terminal_id", "terminal"), "terminal_id")
    totals = named.groupBy("terminal", "arrival_hour").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("passengers").cast("long").alias("passengers"))
    ranked = rank_within(totals, ["terminal"], "passengers", "hour_rank")
    return ranked.select("terminal", F.col("arrival_hour").cast("int"), "trips", "passengers",
                         F.col("hour_rank").cast("int"))


def terminal_daily_series(trips: DataFrame, terminals: DataFrame,
                          peak_hours=PEAK_HOURS) -> DataFrame:
    """Daily trips, passengers, peak passengers and mean minutes per terminal."""
    by_id = (distinct_trips(trips, ["terminal_id", "passengers", "departed_at", "arrived_at"])
             .withColumn("arrival_date", F.to_date("arrived_at"))
             .withColumn("_sec", duration_seconds("departed_at", "arrived_at"))
             .groupBy("terminal_id", "arrival_date")
             .agg(F.count("*").alias("trips"), F.sum("passengers").alias("passengers"),
                  _peak_passengers(peak_hours).alias("peak_passengers"),
                  F.sum("_sec").alias("_sum_sec")))
    named = lookup(by_id, names(terminals, "terminal_id", "terminal"), "terminal_id")
    out = named.groupBy("terminal", "arrival_date").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("passengers").cast("long").alias("passengers"),
        F.sum("peak_passengers").cast("long").alias("peak_passengers"),
        F.sum("_sum_sec").alias("_sum_sec"))
    return out.select("terminal", "arrival_date", "trips", "passengers", "peak_passengers",
                      mean_minutes("_sum_sec", "trips").alias("avg_minutes"))


def vehicle_class_totals(trips: DataFrame, terminals: DataFrame,
                         vehicle_classes: DataFrame) -> DataFrame:
    """Trips, passengers and mean load per vehicle class at each terminal."""
    by_id = (distinct_trips(trips, ["terminal_id", "vehicle_class_id", "passengers"])
             .groupBy("terminal_id", "vehicle_class_id")
             .agg(F.count("*").alias("trips"), F.sum("passengers").alias("passengers")))
    named = lookup(lookup(by_id, names(terminals, "terminal_id", "terminal"), "terminal_id"),
                   names(vehicle_classes, "vehicle_class_id", "vehicle_class"), "vehicle_class_id")
    out = named.groupBy("terminal", "vehicle_class").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("passengers").cast("long").alias("passengers"))
    return out.withColumn("avg_passengers",
                          F.col("passengers").cast("double") / F.col("trips").cast("double"))


def city_name_collisions(cities: DataFrame, trips: DataFrame) -> DataFrame:
    """City names held in more than one subregion, with their ids and trips."""
    shared = (cities.groupBy("name")
              .agg(F.countDistinct("subregion_id").alias("subregions"),
                   F.array_sort(F.collect_list("city_id")).alias("city_ids"))
              .where(F.col("subregions") >= 2))
    members = small_side(cities.join(shared.select("name"), "name")
                         .select("name", F.col("city_id").alias("origin_city_id")))
    # Only trips from these cities are shuffled to drop copies.
    per_city = (distinct_trips(trips.join(members, "origin_city_id", "left_semi"), ["origin_city_id"])
                .groupBy("origin_city_id").agg(F.count("*").alias("trips")))
    used = (per_city.join(members, "origin_city_id")
            .groupBy("name").agg(F.sum("trips").alias("trips")))
    return (shared.join(used, "name", "left")
            .select("name", F.col("subregions").cast("long"),
                    F.col("city_ids").cast("array<int>"),
                    F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")))
