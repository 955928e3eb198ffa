"""Column expressions on hand-picked and generated values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, ROUND_HALF_UP

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terminus.functions.arithmetic import mean_minutes, percent_2dp
from terminus.functions.bands import band
from terminus.functions.parsing import parse_day_first_time, parse_passengers
from terminus.functions.tokens import NULL_TOKENS, is_missing, without_tokens


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


TIMES = {
    "25/12/2024 05:00": dt.datetime(2024, 12, 25, 5, 0),
    "1/12/2024 1:00": dt.datetime(2024, 12, 1, 1, 0),
    "01/02/2024 23:59": dt.datetime(2024, 2, 1, 23, 59),
    "29/2/2024 0:0": dt.datetime(2024, 2, 29, 0, 0),
    "29/2/2023 10:00": None,
    "31/11/2024 05:07": None,
    "3/12/2024 05:07:00": None,
    "2024-12-03 05:07": None,
    "03-12-2024 14:20": None,
    "25/12/24 06:30": None,
    "12/25/2024 06:30": None,
    "25/12/2024 24:00": None,
    "25/12/2024 23:60": None,
    "25/12/2024 5:07 ": None,
    " 25/12/2024 5:07": None,
    "25/12/2024 5:07\n": None,
    "sin dato": None,
    "NaN": None,
    "": None,
    "  ": None,
    None: None,
}


def test_day_first_times(spark):
    rows = spark.createDataFrame([(k,) for k in TIMES], "v string")
    got = {r["v"]: r["t"] for r in rows.select("v", parse_day_first_time("v").alias("t")).collect()}
    assert got == TIMES


PASSENGERS = {"40": 40, " 8": 8, "-2": -2, "007": 7, "0": 0, "2147483647": 2147483647,
              "-2147483648": -2147483648, "2147483648": None, "12.0": None, "3,5": None,
              "1e2": None, "4O": None, "-": None, "+5": None, "  ": None, "nan": None,
              "\t5": None, None: None}


def test_passenger_counts(spark):
    rows = spark.createDataFrame([(k,) for k in PASSENGERS], "v string")
    got = {r["v"]: r["p"] for r in rows.select("v", parse_passengers("v").alias("p")).collect()}
    assert got == PASSENGERS


def test_null_tokens_are_exact(spark):
    values = NULL_TOKENS + [" NA", "na", "Null", " ", None, "Alfa"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["m"], r["c"]) for r in
           rows.select("v", is_missing("v").alias("m"), without_tokens("v").alias("c")).collect()}
    for token in NULL_TOKENS:
        assert got[token] == (True, None)
    for kept in [" NA", "na", "Null", " ", "Alfa"]:
        assert got[kept] == (False, kept)
    assert got[None] == (True, None)


def test_bands_edges(spark):
    hours = list(range(24))
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1, h, 59),) for h in hours], "t timestamp_ntz")
    got = [r["b"] for r in rows.select(band("t").alias("b")).collect()]
    peak = {6, 7, 8, 9, 16, 17, 18, 19}
    assert got == ["peak" if h in peak else "off_peak" for h in hours]


def _half_away(num: int, den: int) -> int:
    q = Decimal(num) / Decimal(den)
    return int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(-600, 3000), min_size=1, max_size=6))
def test_mean_minutes_rounds_half_away_from_zero(spark, minutes):
    seconds = [m * 60 for m in minutes] + [30 * (len(minutes) % 2)]
    n = len(seconds)
    total = sum(seconds)
    df = spark.createDataFrame([(total, n)], "s long, n long")
    got = df.select(mean_minutes("s", "n").alias("m")).first()["m"]
    assert got == _half_away(total, 60 * n)


def test_mean_minutes_halves(spark):
    df = spark.createDataFrame([(3630, 1), (-630, 1), (0, 0)], "s long, n long")
    assert [r[0] for r in df.select(mean_minutes("s", "n")).collect()] == [61, -11, None]


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**7), st.integers(1, 10**7))
def test_percent_is_exact(spark, part, extra):
    total = part + extra
    got = spark.createDataFrame([(part, total)], "p long, t long").select(
        percent_2dp("p", "t").alias("x")).first()["x"]
    want = (Decimal(part) * 100 / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == want


def test_percent_known_values(spark):
    df = spark.createDataFrame([(23, 160), (114, 160), (5, 51), (0, 0)], "p long, t long")
    got = [r[0] for r in df.select(percent_2dp("p", "t")).collect()]
    assert got == [Decimal("14.38"), Decimal("71.25"), Decimal("9.80"), None]
