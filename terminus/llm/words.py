"""What a word is, shared by the operators that count or compare words.

A word is a maximal run of characters other than the six ASCII white-space
characters; everything else, punctuation and other Unicode spaces included,
belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used.

    Spark evaluates an expression again for every element of a lambda that
    mentions it; a lambda variable holds the finished value instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches cut into slices of a few rows, so what is made of their texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
