"""The operators applied to whole tables of a folder, with production settings.

Every function takes a session and a folder that holds ``<table>.parquet`` and
returns one row per document, page, query vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terminus.llm import archive, audit, extraction, language, merkle, mixing, neardup, packing, quality, simhash, urls, vectors
from terminus.operators.stage import stage
from terminus.session import scratch_path

BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then report what the archive holds for each: digest, record type and reference."""
    path = scratch_path(spark, "archive")
    archive.write_archive(table(spark, folder, "pages"), path)
    return archive.read_records(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = table(spark, folder, "pages")
    return (pages.select("page_id", "url", extraction.extract_text(pages).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document; the one with the smallest id is kept."""
    return neardup.near_duplicates(table(spark, folder, "documents")).drop("text_key")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return vectors.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, likeness to trusted documents and verdict of every document."""
    return quality.rate_documents(table(spark, folder, "documents"), trusted_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, each with a checksum of its ids."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url by fixed rules, else by labels of the documents that urls name.

    The number in a url's path is the id of the document that the page shows.
    """
    pages = stage(table(spark, folder, "pages").select("page_id", "url"), "urls")
    shown = F.regexp_extract(urls.path_of(F.col("url")), r"/(\d{1,18})\b", 1).try_cast("long")
    labels = table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    marked = pages.select("page_id", shown.alias("doc_id")).join(labels, "doc_id").select("page_id", "good")
    return urls.judge_urls(pages, marked, BLOCKED_URLS, ALLOWED_URLS).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the manifest of all documents, after some lengths were tampered with.

    Where seven divides the checksum of a document's id, its length is found one larger.
    """
    def found(n_chars):
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.col("n_chars").isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0)
    longer = F.col("n_chars").cast("decimal(20,0)") + 1
    rows = table(spark, folder, "documents").select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), found(F.col("n_chars")).alias("digest"),
        F.when(tampered, found(longer)).alias("changed"))
    return merkle.verify(rows).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.col("proof").alias("proof_sha256"), "folded_root", "verified", F.coalesce(F.size("copies"), F.lit(0)).alias("copied_nodes"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language, step by step in every order."""
    return audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by fingerprints that differ in at most three bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"))
