"""Peak and off-peak time bands of an arrival.

A trip belongs to the band of the hour it arrives in. The peak hours are
06:00-09:59 and 16:00-19:59, wall-clock; every other hour is off-peak.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PEAK = "peak"
OFF_PEAK = "off_peak"
# Inclusive (first hour, last hour) ranges of the peak band.
PEAK_HOURS = ((6, 9), (16, 19))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_peak(arrived: Column | str, peak_hours=PEAK_HOURS) -> Column:
    """True when the arrival hour falls in one of the peak ranges."""
    hour = F.hour(_col(arrived))
    cond = F.lit(False)
    for first, last in peak_hours:
        cond = cond | hour.between(first, last)
    return cond


def band(arrived: Column | str, peak_hours=PEAK_HOURS) -> Column:
    """'peak' or 'off_peak' by the hour of the arrival time."""
    return F.when(is_peak(arrived, peak_hours), F.lit(PEAK)).otherwise(F.lit(OFF_PEAK))
