"""Null tokens of the delivered feed.

The feed was written by a tool that spells missing values in several ways. A
field equal to one of these texts, exactly (case-sensitive, untrimmed), means
"no value"; so does a real null. Text made only of spaces is a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The texts that mean a missing value: the empty text and the default NA
# spellings of the pandas CSV reader, in byte order.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the field is null or exactly a null token; never null itself."""
    c = _col(c)
    return c.isNull() | c.isin(NULL_TOKENS)


def without_tokens(c: Column | str) -> Column:
    """The field with null tokens turned into real nulls, other text unchanged."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)
