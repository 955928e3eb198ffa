"""Near-duplicates by SimHash: fingerprints that differ in at most three bits.

A fingerprint has 64 bits, one per majority vote of its text's shingle hashes.
It is cut into three segments of at most 23 bits, and each is decoded by the
binary Golay code: every word of 23 bits has one codeword within three
errors. All codewords within four errors of a segment (six at most) include the
nearest one of any other segment that differs from it in a single bit, so the
numbers of codewords serve as keys that forgive an error.

Three errors over three segments leave two cases. Either every segment has at most
one; then all three share codewords. Or one segment has two or more; then of
the other two one is equal, and the other has at most one error. Keys made of three
codewords, or of a whole segment and a codeword, therefore find every pair. They are
over 33 bits long, so unlike fingerprints rarely meet.

Copies of a text share one fingerprint, which is compared once. Where few
fingerprints share a key they are joined; a crowd, such as thousands of near copies,
is compared in blocks of bounded size, and only links that connect it leave them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terminus.llm.components import connected_components, spanning_links
from terminus.llm.words import few_rows
from terminus.operators.stage import stage

WORDS, SEED, DISTANCE = 3, 42, 3
# Where the three segments start, and their lengths.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Rows under one key that are still joined pair by pair, and fingerprints in one block of a larger crowd.
FEW, BLOCK = 32, 4096
HASHES_AT_ONCE = 1 << 16

# The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: str | None) -> int:
    """SimHash of a text's shingles of three words, A-Z lower-cased, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(WORDS, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[i:i + HASHES_AT_ONCE]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def _remainders() -> np.ndarray:
    """The eleven check bits of each twelve-bit message."""
    rest = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


CHECKS = _remainders()


def _syndrome(words: np.ndarray) -> np.ndarray:
    return CHECKS[words >> 11] ^ (words & 0x7FF)


def _errors() -> np.ndarray:
    """For each syndrome the errors of up to four bits that cause it, fewest first; repeated where there are under six."""
    weights = [[sum(1 << b for b in bits) for bits in itertools.combinations(range(23), n)] for n in range(5)]
    errors = np.array(sum(weights, []), np.int64)
    order = np.argsort(_syndrome(errors), kind="stable")
    first = np.searchsorted(_syndrome(errors)[order], np.arange(1 << 11))
    count = np.diff(np.append(first, len(errors)))
    return errors[order[first[:, None] + np.minimum(np.arange(6), count[:, None] - 1)]]


ERRORS = _errors()


def codewords(segments: np.ndarray) -> np.ndarray:
    """Numbers of the six codewords nearest to each segment, the nearest first; repeated where fewer are within four errors."""
    return (segments[..., None] ^ ERRORS[_syndrome(segments)]) >> 11


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of (which fingerprint, key, side): fingerprints within three bits share a key on different sides.

    Both orders of a pair are found, so each side alone decides which keys it needs.
    """
    parts = np.stack([(fingerprints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS], 1)
    near = codewords(parts)
    best, rows = near[:, :, 0], len(parts)

    def code(kind: int, *numbers: np.ndarray) -> np.ndarray:
        key = np.int64(kind)
        for number, bits in zip(numbers, (22, 12) if len(numbers) == 2 else (12, 12, 12)):
            key = (key << bits) | number
        return np.broadcast_to(key, np.broadcast_shapes(*[n.shape for n in numbers])).reshape(rows, -1)

    left = [code(0, best[:, :1], best[:, 1:2], near[:, 2])]
    right = [code(0, near[:, 0, :, None], near[:, 1, None, :], best[:, 2, None, None])]
    for kind, (same, other) in enumerate(itertools.permutations(range(len(SEGMENTS)), 2), 1):
        left.append(code(kind, parts[:, same, None], best[:, other, None]))
        right.append(code(kind, parts[:, same, None], near[:, other]))
    sides = [np.concatenate(side, axis=1) for side in (left, right)]
    found = []
    for side, of in enumerate(sides):
        of = np.sort(of, axis=1)
        row, column = np.nonzero(np.diff(of, axis=1, prepend=-1))
        found.append((row, of[row, column], np.full(len(row), side, np.int8)))
    return tuple(np.concatenate(x) for x in zip(*found))


def sign(docs: DataFrame) -> DataFrame:
    """doc_id and bits, the fingerprint as a signed number, of every row."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            bits = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, "doc_id long, bits long")


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bits = batch.bits.to_numpy()
        for i in range(0, len(bits), 2048):
            row, key, side = keys(bits[i:i + 2048].view(np.uint64))
            yield pd.DataFrame({"bits": bits[i:i + 2048][row], "key": key, "side": side})


def _links(block: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all fingerprints of one or two blocks which are within the distance of each other."""
    bits = np.unique(block.bits.to_numpy().view(np.uint64))
    pairs = bits[spanning_links(len(bits), lambda i: np.flatnonzero(np.bitwise_count(bits[i + 1:] ^ bits[i]) <= DISTANCE) + i + 1)]
    return pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])


def links(fingerprints: DataFrame) -> DataFrame:
    """a, b: links that connect all distinct fingerprints (``bits``) within the distance of each other."""
    shared = Window.partitionBy("key")
    # Fingerprints are tiny, so few files hold very many of them; their keys are made by as many tasks as then sort them.
    spread = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = stage(spread.mapInPandas(_keyed, "bits long, key long, side byte")
                .withColumns({"n": F.count("*").over(shared), "low": F.min("bits").over(shared), "high": F.max("bits").over(shared)})
                .where("low < high").select("bits", "key", "side", "n"), "shared-keys")
    few = met.where(F.col("n") <= FEW)
    left, right = (few.where(F.col("side") == side).select("key", F.col("bits").alias(name)) for side, name in enumerate("ab"))
    pairs = (left.join(right, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE))
             .select("a", "b"))

    crowd = met.where(F.col("n") > FEW).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    crowd = crowd.withColumn("block", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    blocks = crowd.select("key", "bits", "block", other).groupBy("key", F.least("block", "other"), F.greatest("block", "other"))
    return pairs.union(blocks.applyInPandas(_links, "a long, b long")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Rows are linked if their fingerprints differ in at most three bits;
    component_id is the smallest doc_id that a row reaches. Null texts and texts
    without words have the fingerprint 0, which is linked like any other.
    Repeated rows are linked with each other. A row without an id links
    others, and its component is null only if none of them has an id.
    """
    signed = stage(sign(docs), "fingerprints")
    classes = stage(signed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = stage(connected_components(links(classes.select("bits"))), "linked-fingerprints")
    classes = (classes.join(found, F.col("bits") == F.col("node"), "left")
               .select("bits", "first", F.coalesce("component", "bits").alias("component")))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return (signed.join(classes.join(least, "component").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
