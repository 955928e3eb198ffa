"""Every query with a DuckDB statement returns the same rows as that statement.

Runs over the sf0.01 tables and over the small copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from terminus import jobs
from terminus.plans.sql import load_all
from tests.compare import assert_same, duck
from tests.conftest import data_dir

STATEMENTS = load_all()
# Reports whose row order is part of the result.
ORDERED = {"market_share", "market_share_by_month", "market_share_from_stats", "peak_routes",
           "route_ranking", "top_routes_per_terminal", "daily_stats_report", "refresh_and_report"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param) if request.param != "odd" else data_dir("odd")


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), STATEMENTS[name], ordered=name in ORDERED)
