"""Pack documents into fixed windows of tokens by concatenating and cutting.

All documents are thought of as one stream of tokens, each closed by an end
token. A first pass writes the tokens with their place inside the partition
that made them; a prefix sum over the partitions' totals then turns those
places into places in the stream, and every window of the stream is one
sequence. A document that crosses a window's end leaves a piece in each
window, so a very long document is cut like any other and only the last
window can be short.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terminus.llm.words import few_rows
from terminus.operators.lookup import small_side
from terminus.operators.stage import stage

END_TOKEN = 0
# How byte-level vocabularies of this kind part a text before merging: contractions, letters, digits, signs, white space.
PIECES = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


def encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file, in a form that encodes several times faster.

    The file writes each byte as a printable character: those that are printable
    in Latin-1 as themselves, the others as the characters from 256 on. A token's id is
    also its rank among the merges.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str | None, by: tiktoken.Encoding) -> bytes:
    """Token ids of a text and the end token, as little-endian 32-bit numbers."""
    return np.array([*by.encode(text or "", allowed_special="all"), END_TOKEN], "<u4").tobytes()


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of every document with their place in its partition.

    Returns doc_id, ids (binary, four bytes a token, end token included),
    doc_tokens, part and part_offset.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Loaded for each task, which is quick, so that a worker doesn't hold it afterwards.
        by, part, offset = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in few_rows(batches):
            ids = [encode(text.as_py(), by) for text in batch["text"]]
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(tokens), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(offset + tokens.cumsum() - tokens)], ["doc_id", "ids", "doc_tokens", "part", "part_offset"])
            offset += int(tokens.sum())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, ids binary, doc_tokens long, part int, part_offset long")


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of ``window`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids (binary, four bytes a token), doc_tokens, sequence_id and offset (the
    piece's place in its sequence). Null and empty texts hold just the end
    token. Repeated rows are packed each on their own. An empty table gives an
    empty result.
    """
    tokens = stage(tokenize(docs, tokenizer_file), "tokens")
    # One row per partition of the first pass, so a single task may add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    first, end = F.col("place"), F.col("place") + F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * window, first)
        length = F.least((sequence + 1) * window, end) - start
        return F.struct(
            (start - first).alias("start"), length.alias("length"),
            F.substring(F.col("ids"), ((start - first) * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (start - sequence * window).alias("offset"))

    windows = F.sequence(F.floor(first / window), F.floor((end - 1) / window))
    return (tokens.join(small_side(bases), "part").withColumn("place", F.col("part_offset") + F.col("base"))
            .select("doc_id", "doc_tokens", F.explode(F.transform(windows, piece)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens",
                    "piece.sequence_id", "piece.offset"))
