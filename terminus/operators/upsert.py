"""Keyed upsert of the daily statistics.

For the days being refreshed, stored rows and freshly computed groups are
merged on (arrival_date, terminal_id, company_id):

* a group with a stored row keeps its ``stat_id`` and takes the new measures
  and the refresh time (chosen by the match, so a new null average replaces an
  old value);
* a new group gets a new ``stat_id`` above the stored maximum;
* a stored row whose group has no trips any more is kept unchanged.

New ids are numbered per day: the count of new groups per day gives each day
an offset, and groups are numbered within their day, so no step orders all
groups in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side

STAT_KEY = ["arrival_date", "terminal_id", "company_id"]
MEASURES = ["total_trips", "total_passengers", "avg_minutes"]


def merge_daily_stats(stored: DataFrame, fresh: DataFrame, as_of, base_id: int) -> DataFrame:
    """Rows of the refreshed days after the upsert.

    ``stored``: daily_stats rows of those days. ``fresh``: one row per group
    with trips on those days, with the three measures. ``as_of``: the refresh
    time (a Column, a ``datetime`` or text); None stamps the rows with the
    query's local time, which Spark fixes once per query, so every row of
    one refresh carries the same time. ``base_id``: the largest stored
    ``stat_id`` of the whole table.
    """
    if as_of is None:
        stamp = F.localtimestamp()
    elif isinstance(as_of, Column):
        stamp = as_of
    else:
        stamp = F.lit(as_of).cast("timestamp_ntz")
    keys = stored.select(*STAT_KEY)
    matched = (stored.select("stat_id", *STAT_KEY)
               .join(fresh, STAT_KEY, "inner")
               .withColumn("updated_at", stamp))
    kept = stored.join(fresh.select(*STAT_KEY), STAT_KEY, "left_anti")
    new = fresh.join(keys, STAT_KEY, "left_anti")
    per_day = new.groupBy("arrival_date").agg(F.count("*").alias("_n"))
    before = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("arrival_date").orderBy("terminal_id", "company_id")
    new = (new.withColumn("_rn", F.row_number().over(within))
           .join(small_side(per_day), "arrival_date")
           .withColumn("stat_id", (F.lit(base_id) + F.col("_offset") + F.col("_rn")).cast("int"))
           .withColumn("updated_at", stamp)
           .drop("_rn", "_n", "_offset"))
    cols = ["stat_id", *STAT_KEY, *MEASURES, "updated_at"]
    return (matched.select(*cols).unionByName(new.select(*cols))
            .unionByName(kept.select(*cols)))
