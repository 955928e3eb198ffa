"""Dimension lookups with a checked broadcast.

Dimensions are small next to the fact, so joining them by broadcast avoids
shuffling the fact, and it also removes the skew of the busiest company or
terminal from the join. A side is broadcast only after its row count is
checked against a bound; above the bound the join is left to Spark, which
plans a shuffle join that adaptive execution can still split when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every executor. Dimension rows are
# an id and a name of at most 255 characters, so this stays well under 1 GB.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``limit`` rows."""
    return bounded(df, df.count(), limit)


def bounded(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its known row count is within ``limit``.

    For sides whose size was already counted, such as dimensions measured
    together in one pass.
    """
    return F.broadcast(df) if rows <= limit else df


def lookup(df: DataFrame, dim: DataFrame, on, how: str = "inner",
           limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a dimension (or any bounded side) to ``df`` with a checked broadcast."""
    return df.join(small_side(dim, limit), on, how)


def names(dim: DataFrame, id_col: str, alias: str) -> DataFrame:
    """A dimension reduced to its id and its name renamed to ``alias``."""
    return dim.select(id_col, F.col("name").alias(alias))
