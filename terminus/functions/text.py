"""Text helpers that Spark has no built-in for.

Spark has no Unicode normalisation function, so the variant key of a name is a
vectorised pandas UDF: a small per-value helper, applied to dimension names.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _variant(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(T.StringType())
def _variant_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_variant, na_action="ignore")


def variant_key(c: Column | str) -> Column:
    """The name trimmed of surrounding white space, in NFC form, lower-cased.

    Two members whose names share a variant key differ only in letter case,
    surrounding spaces or Unicode composition.
    """
    return _variant_key_udf(F.col(c) if isinstance(c, str) else c)


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points, so a decomposed accent counts two."""
    return F.char_length(F.col(c) if isinstance(c, str) else c)
