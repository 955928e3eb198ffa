"""What the recorded trips say about service: fleets in use and interrupted routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terminus.operators.dedupe import distinct_trips
from terminus.operators.lookup import lookup, names
from terminus.operators.stage import tasks_for


def vehicles_on_the_road(trips: DataFrame, companies: DataFrame, vehicle_classes: DataFrame) -> DataFrame:
    """The most vehicles of each company and class on the road at one moment.

    A trip's vehicle is on the road from its departure until just before its
    arrival. Departures and arrivals are counted up within each day, then
    the days' own totals are, so that the busiest company is shared by many tasks.
    """
    t = distinct_trips(trips.where(F.col("arrived_at") > F.col("departed_at")),
                       ["company_id", "vehicle_class_id", "departed_at", "arrived_at", "passengers"])
    t = lookup(lookup(t, names(companies, "company_id", "company"), "company_id"),
               names(vehicle_classes, "vehicle_class_id", "vehicle_class"), "vehicle_class_id")
    by = ["company", "vehicle_class"]
    change = lambda time, sign: F.struct(F.col(time).alias("at"), F.lit(sign).alias("vehicles"),
                                         (sign * F.col("passengers").cast("long")).alias("on_board"))
    changes = (t.select(*by, F.inline(F.array(change("departed_at", 1), change("arrived_at", -1))))
               .withColumn("day", F.to_date("at")))
    # All changes of one moment count at once.
    until = Window.partitionBy(*by, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    standing = changes.repartition(2 * tasks_for(trips), *by, "day").select(
        *by, "day", "at", "vehicles", "on_board", F.sum("vehicles").over(until).alias("now"), F.sum("on_board").over(until).alias("on_board_now"))
    # The smallest of (fewer than others, time) is the earliest moment with the most vehicles.
    days = standing.groupBy(*by, "day").agg(
        F.sum("vehicles").alias("vehicles"), F.sum("on_board").alias("on_board"), F.count_if(F.col("vehicles") > 0).alias("trips"),
        F.min(F.struct((-F.col("now")).alias("fewer"), "at", F.col("on_board_now").alias("on_board"))).alias("peak"))
    earlier = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    plus_before = lambda now, c: F.coalesce(now + F.sum(c).over(earlier), now, F.sum(c).over(earlier))
    peaks = days.select(*by, "trips", F.struct((-plus_before(-F.col("peak.fewer"), "vehicles")).alias("fewer"), F.col("peak.at").alias("at"),
                                               plus_before(F.col("peak.on_board"), "on_board").alias("on_board")).alias("peak"))
    return peaks.groupBy(*by).agg(F.sum("trips").alias("trips"), F.min("peak").alias("peak")).select(
        *by, "trips", (-F.col("peak.fewer")).alias("most_vehicles"), F.col("peak.at").alias("first_at"),
        F.col("peak.on_board").alias("passengers_then"))


def route_service_gaps(trips: DataFrame) -> DataFrame:
    """How steadily each company serves each route, with its longest run of days without an arrival.

    Days count up to the newest arrival day of the whole table, so a route that was given up
    shows a gap that lasts until then.
    """
    route = ["origin_city_id", "terminal_id", "company_id"]
    served = trips.select(*route, F.to_date("arrived_at").alias("day")).distinct()
    newest = F.lit(trips.agg(F.to_date(F.max("arrived_at"))).first()[0]).cast("date")
    following = F.lead("day").over(Window.partitionBy(*route).orderBy("day"))
    gaps = served.withColumn("gap", F.datediff(F.coalesce(following, F.date_add(newest, 1)), "day") - 1)
    # Of equally long gaps the smallest struct is the earliest.
    longest = F.min(F.struct((-F.col("gap")).alias("shorter"), "day")).alias("longest")
    found = gaps.groupBy(*route).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                     F.count("*").cast("int").alias("days_served"), longest)
    length = -F.col("longest.shorter")
    return found.select(
        *route, "first_day", "last_day", "days_served", length.alias("longest_gap"),
        F.when(length > 0, F.date_add("longest.day", 1)).alias("gap_start"), F.datediff(newest, "last_day").alias("days_silent"))
