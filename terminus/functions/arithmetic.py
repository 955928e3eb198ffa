"""Exact durations, means and percentages.

Doubles and Spark's decimal division both round in the middle of a computation
(a quotient is cut to six decimals before the final ``round``), which can move
a value that lies just below a half over it. These expressions stay in integer
arithmetic until the last step, so rounding half away from zero is exact for
any group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(departed: Column | str, arrived: Column | str) -> Column:
    """Signed whole seconds from departure to arrival, wall-clock.

    Subtracting keeps the values without a zone; ``timestamp_diff`` would take
    them in the session's, and lose or gain an hour when its clocks change.
    """
    return (_col(arrived) - _col(departed)).cast("interval second").cast("long")


def div_round_half_away(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded half away from zero, as a long.

    Null when the denominator is zero or either side is null.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, sign * magnitude)


def mean_minutes(total_seconds: Column | str, trips: Column | str) -> Column:
    """Unweighted mean duration in minutes, rounded half away from zero, as int.

    ``total_seconds`` is the sum of signed trip durations of a group and
    ``trips`` its trip count; a group without trips gives null.
    """
    return div_round_half_away(total_seconds, _col(trips).cast("long") * 60).cast("int")


def percent_2dp(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded half away from zero to two decimals.

    Returned as ``decimal(5,2)``; null when the total is zero, and null when the
    value does not fit (possible only with negative passenger counts).
    """
    hundredths = div_round_half_away(_col(part).cast("long") * 10000, total)
    exact = hundredths.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")
    return exact.try_cast("decimal(5,2)")
