"""Export of the warehouse to an external relational database over JDBC.

Writes the seven tables to a relational database in batches with Spark's
JDBC writer, for teams that serve the warehouse from such a database. It needs the database's JDBC driver on
the cluster's class path and a reachable database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from terminus.sources.tables import Warehouse

EXPORT_ORDER = ["terminals", "companies", "subregions", "cities", "vehicle_classes",
                "trips", "daily_stats"]


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 1000,
               max_connections: int = 16) -> None:
    """Write ``df`` to ``table`` in batches of ``batch_size`` rows.

    ``max_connections`` bounds the parallel writers so a large table does not
    open one connection per partition against the database.
    """
    if df.rdd.getNumPartitions() > max_connections:
        df = df.coalesce(max_connections)
    (df.write.mode(mode).option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties))


def export_to_database(wh: Warehouse, url: str, properties: dict[str, str],
                       table_names: dict[str, str] | None = None, mode: str = "append",
                       batch_size: int = 1000) -> None:
    """Write the warehouse tables, parents before children, to a database.

    ``table_names`` maps this package's table names to the database's.
    """
    names = table_names or {}
    for table in EXPORT_ORDER:
        write_jdbc(wh.read(table), url, names.get(table, table), properties, mode, batch_size)
