"""Streams of delivered arrival lines.

Deliveries land as Parquet files in a landing folder; a stream reads them with
the feed's declared schema. The jobs here run every micro-batch through
``foreachBatch`` and make each batch's writes idempotent: everything a batch
writes is keyed by its batch id and written with overwrite semantics, and a
batch reads only state from earlier batches. A batch replayed after a stop
therefore rewrites the same rows, and together with the stream checkpoint
every line is counted exactly once.

A file counts only in its first delivery, whatever order deliveries land in. A
registry holds for each file the earliest delivery met so far and the batches that held
lines of it (one row per file, so it grows with the files, not the lines). Lines of
later deliveries are skipped. When an earlier one lands, it takes the place of the one
that counted, whose share each job then takes back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terminus.operators.lookup import small_side
from terminus.operators.stage import stage
from terminus.sources.schema import ARRIVAL_LINES
from terminus.streaming.state import StateTable

FILE_PARTS = 64


def read_deliveries(spark: SparkSession, landing: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of arrival lines from ``landing``, a folder of Parquet files or one file.

    Files are found in sub-folders too, as deliveries are filed by terminal
    and day. A folder that does not exist yet is an empty one.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        files.mkdirs(path)
    reader = spark.readStream.schema(ARRIVAL_LINES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


class DeliveryRegistry:
    """The delivery of every file that counts so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = StateTable(spark, path, "file_part",
                                "file_part long, file_name string, received_at timestamp_ntz, batches array<long>")

    def settle(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Enter a batch's lines; returns the deliveries that count and those that no longer do.

        The first has file_name and received_at of each file in the batch, the second
        (file_name, received_at, batches) the deliveries of these files that earlier batches counted and that an earlier
        delivery now replaces.
        """
        met = stage(batch.groupBy("file_name").agg(F.min("received_at").alias("met"))
                    .withColumn("file_part", F.pmod(F.xxhash64("file_name"), F.lit(FILE_PARTS))), "files-met")
        parts = [r[0] for r in met.select("file_part").distinct().collect()]
        known = self.files.read(parts, batch_id)
        both = stage(met.join(known.select("file_name", "received_at", "batches"), "file_name", "left"), "deliveries")
        counted = both.select("file_part", "file_name", F.least("met", "received_at").alias("received_at"), F.concat(
            F.when(F.col("received_at") <= F.col("met"), F.col("batches")).otherwise(F.array().cast("array<long>")),
            F.array(F.lit(batch_id).cast("long"))).alias("batches"))
        self.files.renew(counted.unionByName(known.join(counted, "file_name", "left_anti")), parts, batch_id)
        return (counted.select("file_name", "received_at"),
                both.where("received_at > met").select("file_name", "received_at", "batches"))


def split_batch(batch: DataFrame, counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of the deliveries that count, and all other lines."""
    side = small_side(counted)
    return tuple(batch.join(side, ["file_name", "received_at"], how) for how in ("left_semi", "left_anti"))


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` per micro-batch; with ``available_now`` wait for the end."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
