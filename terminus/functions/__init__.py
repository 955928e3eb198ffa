"""Column expressions used across the package; all are built-in Spark
expressions except the Unicode variant key."""

from terminus.functions.arithmetic import (div_round_half_away, duration_seconds,
                                           mean_minutes, percent_2dp)
from terminus.functions.bands import OFF_PEAK, PEAK, PEAK_HOURS, band, is_peak
from terminus.functions.parsing import (is_bad_number, is_bad_time, is_out_of_int_range,
                                        parse_day_first_time, parse_passengers)
from terminus.functions.tokens import NULL_TOKENS, is_missing, without_tokens

__all__ = [
    "NULL_TOKENS", "OFF_PEAK", "PEAK", "PEAK_HOURS", "band", "div_round_half_away",
    "duration_seconds", "is_bad_number", "is_bad_time", "is_missing", "is_out_of_int_range",
    "is_peak", "mean_minutes", "parse_day_first_time", "parse_passengers", "percent_2dp",
    "without_tokens",
]
