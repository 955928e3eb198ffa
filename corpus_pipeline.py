"""From raw documents to packed training sequences.

Each stage works on everything its predecessor kept, and its result is written
before the next one reads it. All but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terminus.llm import language, mixing, neardup, packing, quality, queries
from terminus.operators.stage import stage


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id, null or not, and text are among ``kept`` (doc_id and text_key)."""
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.xxhash64("text") == F.col("_kept_text")), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language: those without a letter, or torn between two languages."""
    found = language.identify(F.col("text"), language.train(docs))
    return (docs.withColumn("_found", found).where((F.col("_found.lang") != language.UNKNOWN) & ~F.col("_found.ambiguous"))
            .select(*docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or read unlike the trusted ones."""
    return quality.rate_documents(docs, queries.trusted_documents(spark, sf_dir)).where("kept").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat an id and a text one stays.
    """
    return _only(docs, neardup.near_duplicates(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until every source has its share of the words."""
    return mixing.repeat_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 1,024."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
