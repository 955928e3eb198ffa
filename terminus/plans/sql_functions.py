"""SQL access to the warehouse: views and a mean-duration function.

For users who query the warehouse in SQL: the tables are registered as
temporary views under their names, and ``avg_trip_minutes(day, terminal_id,
company_id)`` returns the rounded mean trip minutes of one key (null when it
has no trips), like the daily statistics compute it. Called with columns, as
in ``SELECT avg_trip_minutes(arrival_date, terminal_id, company_id) FROM
daily_stats``, Spark turns the correlated lookup into one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Body of the SQL function: signed seconds per trip (each trip_id once),
# mean in minutes rounded half away from zero in integer arithmetic.
AVG_TRIP_MINUTES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION avg_trip_minutes(day DATE, terminal INT, company INT)
RETURNS INT RETURN (
  SELECT CASE WHEN count(*) > 0 THEN
           CAST(sign(sum(s)) * ((abs(sum(s)) + 30 * count(*)) div (60 * count(*))) AS INT) END
  FROM (SELECT DISTINCT trip_id, CAST(CAST(arrived_at - departed_at AS INTERVAL SECOND) AS BIGINT) AS s
        FROM {trips}
        WHERE arrival_date = day AND to_date(arrived_at) = day
          AND terminal_id = terminal AND company_id = company))
"""


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_functions(spark: SparkSession, trips_view: str = "trips") -> None:
    """Create the ``avg_trip_minutes`` SQL function over the trips view."""
    spark.sql(AVG_TRIP_MINUTES_FUNCTION.format(trips=trips_view))
