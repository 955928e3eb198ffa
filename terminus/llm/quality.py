"""Quality rules: base counts of a text and its likeness to trusted documents.

The likeness is a log-likelihood ratio. Word n-grams are hashed into buckets,
one multinomial over the buckets is taken from trusted documents and one from
the whole corpus, and a text scores the mean log ratio of its n-grams: above 0
it reads more like the trusted ones, far below 0 it is made of what they never
contain. A document is kept if it passes the base rules and its score reaches a
fixed threshold, so equal texts are always judged alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terminus.llm.words import SPACE, let

BUCKETS = 1 << 16
# Trusted documents used at most, those with the smallest hashed ids. Their ids
# are broadcast (under 1 MB); the corpus side always counts every document.
TRUSTED_LIMIT = 50_000
SMOOTHING = 1.0
THRESHOLD = -0.15
MIN_WORDS = 50
SPACE_CHARS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_keys(words: Column) -> Column:
    """A 64-bit hash of every word, from which windows of words are hashed in turn."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _buckets_at(keys: Column, key: Column, i: Column) -> tuple[Column, Column]:
    """Bucket of one word, and of that word with the next one (the last with none)."""
    return tuple(F.hash(*gram).bitwiseAND(BUCKETS - 1) for gram in ([key], [key, F.get(keys, i + 1)]))


def repeated_words(keys: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, k: (x.h == F.get(o, k - 1).h) | F.coalesce(x.h == F.get(o, k + 1).h, F.lit(False))),
            lambda x: x.i)))
        gaps = let(again, lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(window), F.coalesce(x - F.get(p, k - 1), F.lit(window)))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    hashes = F.transform(F.slice(keys, 1, F.greatest(F.size(keys) - (window - 1), F.lit(0))),
                         lambda key, i: F.xxhash64(key, *[F.get(keys, i + k) for k in range(1, window)]))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def likeness_weights(docs: DataFrame, trusted: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """One row with ``weights``: the log ratio of every bucket, trusted over corpus.

    One pass counts both sides, and only bucket counts are shuffled. Without any
    trusted document every weight is 0.
    """
    chosen = (trusted.select(F.col("doc_id").alias("_trusted")).dropna().distinct()
              .orderBy(F.xxhash64("_trusted"), "_trusted").limit(limit))
    grams = (docs.select("doc_id", word_keys(words_of(F.col("text"))).alias("keys"))
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("_trusted"), "left")
             .select(F.col("_trusted").isNotNull().cast("long").alias("good"),
                     F.explode(F.flatten(F.transform(
                         "keys", lambda key, i: F.array(*_buckets_at(F.col("keys"), key, i))))).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    every = docs.sparkSession.range(0, BUCKETS, 1, 1).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").na.fill(0)
    listed = filled.agg(F.sum("good").alias("all_good"), F.sum("n").alias("all"),
                        F.array_sort(F.collect_list(F.struct("bucket", "good", "n"))).alias("buckets"))
    share = lambda n, total: (n + SMOOTHING) / (total + SMOOTHING * BUCKETS)
    ratio = F.transform("buckets", lambda b: F.log(share(b.good, F.col("all_good")) / share(b.n, F.col("all"))))
    return listed.select(F.when(F.col("all_good") > 0, ratio)
                         .otherwise(F.array_repeat(F.lit(0.0), BUCKETS)).alias("weights"))


def rate_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict of every row of ``docs``.

    Returns doc (the row itself), doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word windows found twice or more), base_failed (fewer than
    50 words, or over half of them repeated), score and kept. ``trusted`` holds
    the doc_ids of trusted documents. A null text has no words and fails.
    """
    # A variable's value becomes a constant of the plan, which no row has to carry along.
    spark, name = docs.sparkSession, f"likeness_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} ARRAY<DOUBLE>")
    spark.sql(f"SET VARIABLE {name} = (SELECT weights FROM {{found}})", found=likeness_weights(docs, trusted))
    weights = F.expr(f"session.{name}")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    likeness = lambda keys: F.aggregate(
        F.transform(keys, lambda key, i: sum(F.get(weights, b) for b in _buckets_at(keys, key, i))),
        F.lit(0.0), lambda total, x: total + x)
    measured = let(word_keys(F.col("words")), lambda keys: F.struct(
        repeated_words(keys).cast("long").alias("n_repeat_words"),
        (likeness(keys) / F.greatest(2 * F.size(keys), F.lit(1))).alias("score")))
    n, repeated = F.col("n_words"), F.col("m.n_repeat_words")
    rated = (docs.select(F.struct("*").alias("doc"), "doc_id", text.alias("text"), words_of(text).alias("words"))
            .select("doc", "doc_id", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    measured.alias("m"))
            .select("doc", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
                    ((n < MIN_WORDS) | (100 * repeated > 50 * n)).alias("base_failed"), "m.score")
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
    spark.sql(f"DROP TEMPORARY VARIABLE {name}")
    return rated
