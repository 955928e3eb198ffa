"""One row per trip.

Insert batches of the fact sometimes landed twice, so ``trips`` can hold
identical copies of a row (same ``trip_id``, same values). Every report counts a
trip once. The projected columns are hash-partitioned by ``trip_id`` and
de-duplicated within each partition: one shuffle of just the columns the
report needs. Copies come from separately landed batches and rarely share an
input partition, so a map-side combine before the shuffle would only cost a
hash table over the whole fact. The number of partitions follows the number of
rows, so a task needs as much memory for a long history as for a short one.

A warehouse knows of most rows that they have no copy (``Warehouse.read_trips``).
Those are taken as they are, and only the others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.operators.lookup import BROADCAST_ROW_LIMIT
from terminus.operators.stage import stage, tasks_for

KNOWN_UNIQUE = "known_unique"


def distinct_trips(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``trips`` reduced to one row per ``trip_id``, keeping ``columns``.

    Copies of a trip are identical by the table's definition, so any one of them
    stands for the trip. If ``trips`` has the column ``known_unique``, rows where it
    is true are kept without a comparison.
    """
    keep = [c for c in trips.columns if c != KNOWN_UNIQUE] if columns is None else ["trip_id", *[c for c in columns if c != "trip_id"]]
    single = lambda rows: rows.repartition(tasks_for(rows), "trip_id").dropDuplicates(["trip_id"])
    if KNOWN_UNIQUE not in trips.columns:
        return single(trips.select(*keep))
    return trips.where(KNOWN_UNIQUE).select(*keep).union(single(trips.where(~F.col(KNOWN_UNIQUE)).select(*keep)))


def distinct_rows(trips: DataFrame) -> DataFrame:
    """Whole rows of ``trips``, one per ``trip_id``, of which only the ids and the copies are shuffled.

    Few trips have copies. The others stay where they are stored, which suits
    jobs that need every column. With very many copies all rows are shuffled.
    """
    ids = trips.select("trip_id")
    copied = stage(ids.repartition(tasks_for(ids), "trip_id").groupBy("trip_id").agg(F.count("*").alias("rows"))
                   .where("rows > 1").select(F.col("trip_id").alias("copied_id")), "copied-trips")
    if copied.count() > BROADCAST_ROW_LIMIT:
        return stage(distinct_trips(trips), "distinct-trips")
    joined = lambda how: trips.join(F.broadcast(copied), F.col("trip_id").eqNullSafe(F.col("copied_id")), how)
    return joined("left_anti").unionByName(stage(joined("left_semi").select(*trips.columns).dropDuplicates(["trip_id"]), "distinct-copies"))
