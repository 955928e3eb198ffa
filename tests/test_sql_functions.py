"""The SQL function gives the same means as the DataFrame job."""

from __future__ import annotations

from terminus import jobs
from terminus.plans.sql_functions import register_functions, register_views
from terminus.sources.tables import read_table
from tests.conftest import data_dir


def test_sql_function_matches_dataframe_job(spark):
    folder = data_dir("sf0.01")
    register_views(spark, {t: read_table(spark, folder, t) for t in ["trips", "daily_stats"]})
    register_functions(spark)
    got = {(r[0], r[1], r[2]): r[3] for r in spark.sql(
        "SELECT arrival_date, terminal_id, company_id, "
        "avg_trip_minutes(arrival_date, terminal_id, company_id) FROM daily_stats").collect()}
    want = {(r[0], r[1], r[2]): r[3] for r in jobs.avg_trip_minutes(spark, folder).collect()}
    assert got == want
    assert spark.sql("SELECT avg_trip_minutes(DATE'2024-11-25', 999, 999)").first()[0] is None
