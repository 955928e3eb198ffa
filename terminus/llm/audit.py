"""How document filters interact: who removes what, in any order of the filters.

Every document is reduced to the set of filters that it fails. Documents are then
counted by that set, so whatever order the filters are applied in, the counts
after each step follow from at most 32 sums per part of the corpus.

Removing documents is a game that coalitions of filters play: a coalition's worth
is the number of documents that at least one of its filters removes. The game's
potential is computed coalition by coalition from those of one filter less; a
filter's fair share of all removals (its Shapley value) is the potential of all
filters minus the potential without it. What a step removes is the difference
between two coalitions.
"""

from __future__ import annotations

import itertools
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from terminus.operators.stage import stage

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPIED = (1 << i for i in range(len(FILTERS)))
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
SYMBOL = re.compile(r"[#$%&*|]")


def failed_by(text: str) -> int:
    """The filters, as bits, that a text fails on its own: all but the one against copies."""
    data = text.encode("utf-8", "surrogatepass")
    # bytes.split parts words at the six ASCII white-space characters only.
    words = data.split()
    distinct = len(set(words))
    capitals = len(data) - len(data.translate(None, UPPER_CASE))
    return (SHORT * (len(words) < LEAST_WORDS) | REPETITIVE * (100 * distinct < LEAST_DISTINCT * len(words))
            | CAPITALS * (100 * capitals > MOST_CAPITALS * len(text)) | SYMBOLS * bool(SYMBOL.search(text)))


@F.pandas_udf(IntegerType())
def failed_alone(texts: pd.Series) -> pd.Series:
    return pd.Series([failed_by(text) for text in texts], dtype="int32")


def _marked(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (bits), n, good and toxic: documents counted by the filters they fail."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("text_key"),
                       failed_alone(text).alias("failed"))
    labels = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    key = ["text_key", "part", "failed", "good", "toxic"]
    once = rows.join(labels, "doc_id", "left").groupBy("doc_id", *key).agg(F.count("*").alias("n"))
    # Many rows can share a text; they are counted before its first document is looked up.
    numbered = F.col("doc_id").isNotNull()
    counted = once.groupBy(*key).agg(F.sum("n").alias("n"), F.min(F.when(numbered, F.struct("doc_id", "n"))).alias("first"),
                                     F.sum(F.when(numbered, 0).otherwise(F.col("n"))).alias("unnumbered"))
    first = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    originals = F.col("unnumbered") + F.when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    kinds = F.array(F.struct("failed", originals.alias("n")),
                    F.struct((F.col("failed") + COPIED).alias("failed"), (F.col("n") - originals).alias("n")))
    return (counted.withColumn("first_id", first).select("part", "good", "toxic", F.inline(kinds))
            .groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                                           F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic")))


def _coalitions(marked: DataFrame) -> DataFrame:
    """part, total and removed: what every coalition of filters removes, in the order of their bits."""
    hit = lambda name: F.sum(F.when(F.col("failed").bitwiseAND(F.col("coalition")) != 0, F.col(name)).otherwise(0)).alias(name)
    return (marked.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(ALL))))
            .groupBy("part", "coalition").agg(F.sum("n").alias("total"), hit("n"), hit("good"), hit("toxic"))
            .groupBy("part").agg(F.max("total").alias("total"),
                                 F.sort_array(F.collect_list(F.struct("coalition", "n", "good", "toxic"))).alias("removed")))


def _potentials(removed: Column) -> Column:
    """The potential of every coalition, times the number of orders of its filters so that it stays whole."""
    orders = F.array(*[F.lit(math.factorial(max(0, c.bit_count() - 1))) for c in range(ALL + 1)])

    def extended(known: Column, coalition: Column) -> Column:
        smaller = sum((F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition - (1 << i))).otherwise(0)
                       for i in range(len(FILTERS))), F.lit(0))
        return F.concat(known, F.array(F.get(orders, coalition) * F.get(removed, coalition).n + smaller))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), extended)


def _bits(letters: Column) -> Column:
    return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what each filter removes at each step of every order of the filters.

    The filters: A short texts, B repeated words, C capital letters, D symbols, E
    copies of a text with a smaller doc_id. A part is a value of ``lang``, with null
    as the empty text. Returns part, filter_order, step, and the documents kept after the step,
    removed by it, redundant (failing its filter but gone before), unique_fails (failing no other filter),
    good_lost and toxic_lost (removed ones by their label) and shapley (the
    filter's removals summed over all orders). Null texts count as empty, rows
    without an id are never copies, repeated rows count each, and of an id's
    repeated labels one that is set is enough. An empty table gives an empty result.
    """
    parts = stage(_coalitions(_marked(docs.select("doc_id", "lang", "text"), labels)), "filter-coalitions")
    orders = F.array(*[F.lit("".join(p)) for p in itertools.permutations(FILTERS)])
    steps = (parts.withColumn("potentials", _potentials(F.col("removed")))
             .withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("before", _bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
             .withColumn("own", _bits(F.substring("filter_order", F.col("step"), F.lit(1)))))
    at = lambda coalition, name: F.get("removed", coalition)[name]
    after = F.col("before") + F.col("own")
    gained = lambda name: at(after, name) - at(F.col("before"), name)
    others = ALL - F.col("own")
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - at(after, "n")).alias("kept"), gained("n").alias("removed"),
        (at(F.col("own"), "n") - gained("n")).alias("redundant"), (at(F.lit(ALL), "n") - at(others, "n")).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        (F.get("potentials", F.lit(ALL)) - len(FILTERS) * F.get("potentials", others)).alias("shapley"))
