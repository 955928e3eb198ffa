"""Tables that a stream keeps up to date batch by batch.

A table is kept in parts, told apart by one column. A batch reads and renews only the parts
it touches, so what it reads doesn't grow with the number of batches before it. It
writes them to a folder of its own and then notes where each part stands; a batch that runs again after a
stop reads what earlier batches left and writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from terminus.sources.notes import Notes

BATCH_ID = "batch_id"


class StateTable:
    """A table in parts, each as the last batch that touched it wrote it."""

    def __init__(self, spark: SparkSession, path: str, part: str, schema: str):
        self.spark, self.path, self.part = spark, path, part
        self.schema = T._parse_datatype_string(schema)
        self.notes = Notes(spark, f"{path}/_parts")

    def _standing(self, batch_id: int | None) -> dict[str, int]:
        """The batch that wrote each part last, before ``batch_id`` or of all."""
        # Batches count from 0, notes from 1.
        earlier = [n for n in self.notes.numbers() if batch_id is None or n <= batch_id]
        return self.notes.get(max(earlier)) if earlier else {}

    def read(self, parts: list | None = None, batch_id: int | None = None) -> DataFrame:
        """Some or all parts, as they stood before a batch or as they stand now."""
        standing = self._standing(batch_id)
        wanted = standing.keys() if parts is None else {str(p) for p in parts} & standing.keys()
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/{BATCH_ID}={standing[p]}/{self.part}={p}" for p in sorted(wanted)]
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH_ID, T.LongType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*self.schema.names)

    def renew(self, rows: DataFrame, parts: list, batch_id: int) -> None:
        """Replace ``parts`` by ``rows``, which must have at least one row of each."""
        (rows.select(*self.schema.names).repartition(self.part).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(self.part).parquet(f"{self.path}/{BATCH_ID}={batch_id}"))
        self.notes.put(batch_id + 1, self._standing(batch_id) | {str(p): batch_id for p in parts})
