"""Mix sources to target weights by repeating documents.

The words of every source are summed, target sizes are set from weights and
capped at a multiple of what a source has, and each document is then taken
floor(rate) times, plus once more when a hash of its id falls under the rate's
fraction. Only the sums per source leave their partition, so one source holding
most rows needs no special care, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side
from terminus.operators.ordering import positions
from terminus.operators.stage import stage
from terminus.llm.words import word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has one row per source. Sources take the weights in turn, in
    code-point order with null last, and share ``share`` times the size of all.
    A target stops at ``most`` times its source's size; what it leaves is shared
    again by weight among the others, until none is above. Sources without
    words get 0.

    A source is capped when the common level (words per unit of weight) passes
    its own ratio of cap to weight, so the level follows from one running sum
    in the order of those ratios.
    """
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    budget = min(share, most) * total
    ranked = positions(sizes, [F.col("source").asc_nulls_last()], "_place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stage(ranked.select(
        "source", "source_size", F.element_at(turn, ((F.col("_place") - 1) % len(weights) + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * F.lit(float(most))).alias("_cap")), "source-weights")
    level = 0.0
    while True:
        # Every pass caps at least one more source, and mostly many at once.
        open_ = F.col("_cap") > F.col("_weight") * F.lit(level)
        sums = ranked.agg(F.sum(F.when(~open_, F.col("_cap"))), F.sum(F.when(open_, F.col("_weight")))).first()
        if not sums[1]:
            break
        raised = (budget - (sums[0] or 0.0)) / sums[1]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return ranked.select("source", "source_size",
                         F.least("_cap", F.col("_weight") * F.lit(level)).alias("target"))


def _copies(doc_id: Column, text_key: Column, seed: int) -> Column:
    """floor(rate) copies, and one more with the rate's fraction as its probability.

    The chance is a number in [0, 1) that depends on the document and the seed alone.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text_key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach source_size and target; one row per source is broadcast while that is small."""
    named = small_side(targets.withColumnRenamed("source", "_source"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each document is taken: doc_id, source, size, source_size, target, copies, taken.

    ``size`` counts words; ``taken`` is copies times size. A null text has size
    0. Documents without a source form a source of their own. Repeated rows with
    the same id and text are drawn alike. An empty table gives an empty result.
    """
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64("text").alias("text_key")), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    return (_with_targets(sized, targets)
            .withColumn("copies", _copies(F.col("doc_id"), F.col("text_key"), seed))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                     most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated as often as ``mix`` takes it, columns unchanged.

    Texts stay where they are read; only sums per source are shuffled.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    rows = docs.select(F.struct("*").alias("doc"), "source", "doc_id", F.xxhash64("text").alias("text_key"))
    return (_with_targets(rows, source_targets(sizes, weights, share, most))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies(F.col("doc_id"), F.col("text_key"), seed))))
            .select("doc.*"))
