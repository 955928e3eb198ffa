"""Strict parsing of the feed's text fields, entirely as built-in expressions.

Times are day-first ``d/M/yyyy H:m`` wall-clock texts: one or two digits for
day, month, hour and minute, four for the year, a real calendar date, hour
0-23, minute 0-59 and nothing else. Anything else (ISO or month-first order,
seconds, two-digit years, words, impossible dates) gives null. Results are
``TIMESTAMP_NTZ`` so the session time zone never shifts them.

Passenger counts are the text with surrounding spaces removed, an optional
minus sign and digits, within the 32-bit int range; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terminus.functions.tokens import without_tokens

# Day/month/year hour:minute, anchored at both ends of the text.
TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"
# Optional minus sign and digits, once surrounding spaces are removed.
INTEGER_PATTERN = r"^-?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_parts(c: Column | str, cleaned: bool = False) -> Column:
    """The five numbers (day, month, year, hour, minute) of a well-shaped
    ``d/M/yyyy H:m`` text as an int array; null when the shape is wrong."""
    text = _col(c) if cleaned else without_tokens(_col(c))
    # Once the shape is checked, the five numbers are what stands between the separators.
    return F.when(text.rlike(TIME_PATTERN), F.split(text, "[/ :]").cast("array<int>"))


def time_from_parts(parts: Column | str) -> Column:
    """TIMESTAMP_NTZ from ``time_parts``, null for an impossible date or time."""
    parts = _col(parts)
    day, month, year, hour, minute = [parts.getItem(i) for i in range(5)]
    # Year 0 is a valid proleptic year for Spark but not for most clients.
    return F.when(year >= 1, F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))


def parse_day_first_time(c: Column | str, cleaned: bool = False) -> Column:
    """Parse a ``d/M/yyyy H:m`` text to TIMESTAMP_NTZ, null when it is not one.

    ``cleaned``: the text already has null tokens turned into nulls.
    """
    return time_from_parts(time_parts(c, cleaned))


def parse_passengers(c: Column | str, cleaned: bool = False) -> Column:
    """Parse a passenger count to int, null unless it is an in-range integer."""
    text = F.trim(_col(c) if cleaned else without_tokens(_col(c)))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def is_bad_time(c: Column | str) -> Column:
    """A present (not null, not a token) time text that does not parse."""
    text = without_tokens(_col(c))
    return text.isNotNull() & parse_day_first_time(c).isNull()


def is_bad_number(c: Column | str) -> Column:
    """A present passenger text that is not an integer within int."""
    text = without_tokens(_col(c))
    return text.isNotNull() & parse_passengers(c).isNull()


def is_out_of_int_range(c: Column | str) -> Column:
    """An integer text (after trimming spaces) whose value does not fit in int."""
    text = F.trim(without_tokens(_col(c)))
    return text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNull()
