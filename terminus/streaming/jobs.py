"""Streaming jobs over delivered arrival lines.

* :func:`stream_line_validation` appends every problem field of every landing
  line to a quarantine table (a stateless stream into a Parquet sink, which the
  checkpoint makes exactly-once).
* :func:`stream_daily_stats` and :func:`stream_route_band_totals` keep running
  totals of loadable lines: a table of per-key sums that each batch adds its
  own sums to, reading only the days (or parts of the routes) it touches. Late lines
  simply update their own day, and nothing is dropped for lateness.
* :func:`stream_load_arrivals` runs the warehouse load batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terminus.functions.arithmetic import duration_seconds, mean_minutes
from terminus.functions.bands import PEAK_HOURS, band
from terminus.operators.lookup import small_side
from terminus.operators.stage import spread, stage
from terminus.plans import feed, load
from terminus.plans.withdrawal import withdraw
from terminus.sources.tables import Warehouse, try_read
from terminus.streaming.deliveries import DeliveryRegistry, read_deliveries, run_until_drained, split_batch
from terminus.streaming.state import BATCH_ID, StateTable

COUNTS = "_stream_counts"
ROUTE_PARTS = 256


def stream_line_validation(spark: SparkSession, landing: str, out_dir: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Quarantine problem fields continuously; returns the quarantine table."""
    problems = feed.validate_arrival_lines(
        read_deliveries(spark, landing, max_files_per_trigger))
    query = (problems.writeStream.format("parquet")
             .option("path", f"{out_dir}/quarantine")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .outputMode("append"))
    if available_now:
        query = query.trigger(availableNow=True)
    started = query.start()
    if available_now:
        started.awaitTermination()
    return spark.read.schema(problems.schema).parquet(f"{out_dir}/quarantine")


def _running_totals(spark: SparkSession, landing: str, out_dir: str, keys: dict[str, str], measures: list[str],
                    part: str, sums_of, max_files_per_trigger: int | None, available_now: bool) -> DataFrame:
    """Running sums of loadable lines per key, kept current as deliveries land.

    ``sums_of(lines, by)`` gives the sums of the loadable ones among classified lines
    by some columns (counting them with ``feed.is_loadable()`` inside its
    aggregates). ``keys`` names the key columns with their types; ``part``, one of them, parts the table of sums.

    Every batch also keeps the share of each delivery in the sums. It is read only
    if an earlier delivery of the same file lands afterwards, to take it back.
    """
    registry = DeliveryRegistry(spark, f"{out_dir}/_deliveries")
    columns = ", ".join([*[f"{k} {t}" for k, t in keys.items()], *[f"{m} long" for m in measures]])
    sums = StateTable(spark, f"{out_dir}/sums", part, columns)
    shares_path, by_file = f"{out_dir}/_shares", ["file_name", "received_at"]
    added = lambda rows: rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        counted, replaced = registry.settle(batch, batch_id)
        lines = feed.classify_lines(split_batch(batch, counted)[0], first_only=True)
        (sums_of(lines, [*by_file, *keys]).select(*by_file, *keys, *[F.col(m).cast("long") for m in measures])
         .write.mode("overwrite").parquet(f"{shares_path}/{BATCH_ID}={batch_id}"))
        schema = spark.read.parquet(f"{shares_path}/{BATCH_ID}={batch_id}").schema
        new = spark.read.schema(schema).parquet(f"{shares_path}/{BATCH_ID}={batch_id}").drop(*by_file)
        if batches := [r[0] for r in replaced.select(F.explode("batches")).distinct().collect()]:
            back = (spark.read.schema(schema).parquet(*[f"{shares_path}/{BATCH_ID}={b}" for b in batches])
                    .join(small_side(replaced), by_file, "left_semi"))
            new = new.unionByName(back.select(*keys, *[(-F.col(m)).alias(m) for m in measures]))
        new = stage(added(new), "new-sums")
        parts = [r[0] for r in new.select(part).distinct().collect()]
        sums.renew(added(new.unionByName(sums.read(parts, batch_id))), parts, batch_id)
        batch.unpersist()

    stream = read_deliveries(spark, landing, max_files_per_trigger)
    run_until_drained(stream, handle, f"{out_dir}/_checkpoint", available_now)
    return sums.read()


def stream_daily_stats(spark: SparkSession, landing: str, out_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> DataFrame:
    """Per (arrival day, terminal text, company text): trips, passengers and
    mean minutes of loadable lines, kept current as deliveries land."""
    keys = {"arrival_date": "date", "terminal": "string", "company": "string"}

    def sums_of(lines: DataFrame, by: list[str]) -> DataFrame:
        ok = feed.is_loadable()
        return (lines.withColumn("arrival_date", F.to_date("arrived"))
                .withColumn("_sec", duration_seconds("departed", "arrived"))
                .groupBy(*by)
                .agg(F.count_if(ok).alias("total_trips"), F.sum(F.when(ok, F.col("passengers_int"))).alias("total_passengers"),
                     F.sum(F.when(ok, F.col("_sec"))).alias("sum_seconds"))
                .where(F.col("total_trips") > 0))

    sums = _running_totals(spark, landing, out_dir, keys, ["total_trips", "total_passengers", "sum_seconds"], "arrival_date",
                           sums_of, max_files_per_trigger, available_now)
    return sums.where("total_trips > 0").select(
        *keys, "total_trips", "total_passengers", mean_minutes("sum_seconds", "total_trips").alias("avg_minutes"))


def stream_route_band_totals(spark: SparkSession, landing: str, out_dir: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True, peak_hours=PEAK_HOURS) -> DataFrame:
    """Running passengers and trips per (origin city text, terminal text, band)."""
    # Routes are dealt into parts, so a batch renews only those it has lines of.
    keys = {"route_part": "long", "origin_city": "string", "terminal": "string", "band": "string"}

    def sums_of(lines: DataFrame, by: list[str]) -> DataFrame:
        ok = feed.is_loadable()
        return (lines.withColumn("band", band("arrived", peak_hours))
                .withColumn("route_part", F.pmod(F.xxhash64("origin_city", "terminal"), F.lit(ROUTE_PARTS)))
                .groupBy(*by)
                .agg(F.sum(F.when(ok, F.col("passengers_int"))).alias("passengers"), F.count_if(ok).alias("trips"))
                .where(F.col("trips") > 0))

    sums = _running_totals(spark, landing, out_dir, keys, ["passengers", "trips"], "route_part",
                           sums_of, max_files_per_trigger, available_now)
    return sums.where("trips > 0").select("origin_city", "terminal", "band", "passengers", "trips")


def stream_load_arrivals(spark: SparkSession, landing: str, wh: Warehouse, state_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> DataFrame:
    """Load landing deliveries into the warehouse batch by batch.

    Each batch is one load (see ``terminus.plans.load``) of the lines it holds of
    deliveries that count. If an earlier delivery of a loaded file lands, the trips
    of the later one are withdrawn first. The load's number is
    recorded with the batch id before it writes, so a batch replayed after its
    load committed does not load again, and one stopped earlier loads anew. Returns the load counts over all batches.
    """
    registry = DeliveryRegistry(spark, f"{state_dir}/_deliveries")
    lines_path, members_path = f"{state_dir}/{COUNTS}/lines", f"{state_dir}/{COUNTS}/members"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        counted, replaced = registry.settle(batch, batch_id)
        first, other = split_batch(batch, counted)
        if not replaced.isEmpty():
            withdraw(wh, replaced, with_stats=False)
        recorded = _batch_load(spark, members_path, batch_id)
        if recorded is None or not wh.is_committed(recorded):
            plan = load.plan_load(wh, first, first_only=True)
            problems = load.check_plan(plan)
            if problems:
                raise load.LoadCheckFailed("; ".join(problems))
            by = ["file_name", "received_at", "status"]
            (plan.classified.groupBy(*by).count().unionByName(other.withColumn("status", F.lit(feed.REDELIVERED)).groupBy(*by).count())
             .write.mode("overwrite").parquet(f"{lines_path}/{BATCH_ID}={batch_id}"))
            (plan.counts().where(F.endswith("item", F.lit("_added"))).withColumn("load_id", F.lit(plan.load_id))
             .write.mode("overwrite").parquet(f"{members_path}/{BATCH_ID}={batch_id}"))
            load.write_plan(wh, plan)
        batch.unpersist()

    stream = read_deliveries(spark, landing, max_files_per_trigger)
    run_until_drained(stream, handle, f"{state_dir}/_checkpoint", available_now)
    return _load_counts(spark, lines_path, members_path)


def _load_counts(spark: SparkSession, lines_path: str, members_path: str) -> DataFrame:
    """The counts of one load over everything that landed: of each file only the earliest delivery was loaded."""
    lines, members = try_read(spark, lines_path), try_read(spark, members_path)
    found = {}
    if lines is not None:
        earliest = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at")).withColumn("_first", F.lit(True))
        status = F.when(F.col("_first"), F.col("status")).otherwise(feed.REDELIVERED)
        by_status = (lines.join(small_side(earliest), ["file_name", "received_at"], "left")
                     .groupBy(status.alias("status")).agg(F.sum("count").alias("count")).collect())
        found = load.line_counts({r["status"]: r["count"] for r in by_status})
        found |= {r["item"]: r["count"] for r in members.groupBy("item").agg(F.sum("count").alias("count")).collect()}
    return spark.createDataFrame([(item, int(found.get(item, 0))) for item in load.COUNT_ITEMS], "item string, count bigint")


def _batch_load(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The load number a batch recorded before it wrote, or None."""
    done = try_read(spark, f"{path}/{BATCH_ID}={batch_id}")
    row = None if done is None else done.select("load_id").first()
    return int(row[0]) if row else None
