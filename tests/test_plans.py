"""Physical plans: dimensions are broadcast, reports stay in the JVM, the
route report takes its top rows without a full sort, and a refresh of chosen
days reads only their partitions."""

from __future__ import annotations

import datetime as dt
import os

from terminus import jobs
from terminus.plans import daily
from terminus.sources.tables import Warehouse
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_broadcast_dimensions_and_use_no_python(spark):
    folder = data_dir("sf0.001")
    for name in ["market_share", "peak_routes", "route_peak_split", "daily_group_stats",
                 "terminal_daily_series", "busiest_arrival_hours", "subregion_band_passengers"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan, name
        assert "SortMergeJoin" not in plan, name
    assert "BroadcastHashJoin" in _plan(jobs.market_share(spark, folder))


def test_peak_routes_takes_top_rows_before_ranking(spark):
    plan = _plan(jobs.peak_routes(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_fact_scans_read_only_needed_columns(spark):
    df = jobs.market_share(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<trip_id:bigint,terminal_id:int,company_id:int,passengers:int>" in plan


def test_refresh_reads_only_chosen_days(spark, scratch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), folder)
    trips = spark.read.parquet(os.path.join(folder, "trips.parquet"))
    wh.replace_table("trips", trips, 1)
    wh.commit(1)
    fresh = daily.daily_group_stats(wh.read("trips"), [dt.date(2024, 11, 25)])
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "arrival_date" in plan.split("PartitionFilters: [")[1][:300]
