"""Near-duplicate documents: a multi-index Hamming join over MinHash signatures.

A document's set holds its distinct shingles of five words. Documents with the
same set form a class, and only one member of each class is compared further.

A signature has ``CHUNKS`` chunks of ``CHUNK_SIZE`` minima. If two signatures
differ in at most ``CHUNKS * (ERRORS + 1) - 1`` places, then by the pigeonhole
principle some chunk has at most ``ERRORS`` differences. Enumerating which
places of a chunk may differ turns that into equality of the remaining ones, so
an ordinary join on keys finds every such pair. Beyond that distance pairs are
still found as long as one chunk is close: at a similarity of 0.75 a pair is
missed about once in a thousand.

Texts that merely share a passage also meet under some key. So candidates must have
sets of like size, and twice as many minima, kept in eight bits each, must agree
about as often as similar sets do. What is left are groups of near copies, whose full sets
are compared in blocks of bounded size; a large group is spread over many
tasks, one for each pair of its blocks. Only links that hold on the full sets
connect documents.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terminus.llm.components import connected_components, spanning_links
from terminus.llm.words import few_rows
from terminus.operators.stage import stage

WORDS = 5
CHUNKS, CHUNK_SIZE, ERRORS = 7, 5, 1
# Minima compared between candidates, and how many must agree: at a similarity of 0.75, 52 do on average
# and fewer than 36 about once in 200,000 pairs.
COMPARED, LEAST_ALIKE = 2 * CHUNKS * CHUNK_SIZE, 36
# Documents under one key that are still joined pair by pair, and those in one block of a larger crowd.
FEW, CROWD_BLOCK = 32, 2048
# Shingles in one block of a candidate group.
BLOCK_SHINGLES = 200_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNFACTOR = np.uint64(pow(int(FACTOR), -1, 1 << 64))
MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 63, COMPARED, dtype=np.uint64) * 2 + 1
KEPT_PLACES = list(itertools.combinations(range(CHUNK_SIZE), CHUNK_SIZE - ERRORS))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def shingles(text: str | None, width: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A-Z lower-cased.

    With fewer words than ``width`` the whole sequence is the one shingle; a null
    text and one without words have none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A running polynomial gives any word's hash as a difference of two sums.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(FACTOR, len(data)), out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _powers(UNFACTOR, len(data))[starts])
    width = min(width, len(words))
    count = len(words) - width + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(width):
        hashes = hashes * FACTOR + words[i:i + count]
    return np.unique(_mixed(hashes))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minima of a set under each of the multipliers."""
    return np.array([(hashes * m).min() for m in MULTIPLIERS])


def signature_keys(minima: np.ndarray) -> np.ndarray:
    """The join keys of a signature: one for each chunk and each choice of places that must agree."""
    chunks = minima[:CHUNKS * CHUNK_SIZE].reshape(CHUNKS, CHUNK_SIZE)
    keys = np.arange(CHUNKS * len(KEPT_PLACES), dtype=np.uint64).reshape(CHUNKS, -1)
    for kept in np.array(KEPT_PLACES).T:
        keys = _mixed(keys * FACTOR + chunks[:, kept])
    return keys.ravel()


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, keys and signature of every document; the last three null for empty sets."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = []
            for text in batch["text"]:
                held = shingles(text.as_py())
                minima = signature(held) if len(held) else None
                found.append((len(held), None, None, None) if minima is None else (
                    len(held), hashlib.blake2b(held.tobytes(), digest_size=16).digest(), signature_keys(minima).view(np.int64),
                    (_mixed(minima) >> np.uint64(56)).astype(np.uint8).tobytes()))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], *[pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]],
                ["doc_id", "text_key", "n_shingles", "set_key", "keys", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        signed, "doc_id long, text_key long, n_shingles long, set_key binary, keys array<long>, signature binary")


def _links(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, similarity: int) -> pd.DataFrame:
    """Links that connect all similar pairs, or with two sides all similar pairs across them.

    Every set is looked up at once in all sets of the other side. Documents that
    are connected already need no further link.
    """
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    apart = len(np.unique(sides)) > 1
    held = np.flatnonzero(sides == sides.min()) if apart else np.arange(len(sets))
    pooled, owner = np.concatenate([sets[i] for i in held]), np.repeat(held, sizes[held])
    order = np.argsort(pooled, kind="stable")
    pooled, owner = pooled[order], owner[order]
    found = []
    for i in np.flatnonzero(sides != sides.min()) if apart else range(len(sets)):
        low, high = np.searchsorted(pooled, sets[i], "left"), np.searchsorted(pooled, sets[i], "right")
        counts = high - low
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        near = np.flatnonzero((common > 0) & (100 * common >= similarity * (sizes + sizes[i] - common)))
        for group in np.setdiff1d(label[near], label[i]):
            found.append((ids[i], ids[near[label[near] == group][0]]))
        label[np.isin(label, label[near])] = label[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, COMPARED)


def _like_size(a, b, similarity: int):
    """Whether sets of these sizes can be similar; works on columns and on arrays."""
    return (100 * a >= similarity * b) & (100 * b >= similarity * a)


def _candidates(classes: DataFrame, similarity: int) -> DataFrame:
    """a, b: links that connect all classes which share a key and have alike signatures."""
    met = stage(classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
                .withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"), "shared-keys")
    few = met.where(F.col("n") <= FEW)
    a, b = (few.select("key", F.col("doc_id").alias(x), F.col("n_shingles").alias(f"{x}_size")) for x in "ab")
    pairs = (a.join(b, "key").where((F.col("a") < F.col("b")) & _like_size(F.col("a_size"), F.col("b_size"), similarity))
             .select("a", "b").distinct())
    for x in "ab":
        pairs = pairs.join(classes.select(F.col("doc_id").alias(x), F.col("signature").alias(f"{x}_signature")), x)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            agreeing = (_matrix(batch.a_signature) == _matrix(batch.b_signature)).sum(axis=1)
            yield batch.loc[agreeing >= LEAST_ALIKE, ["a", "b"]]

    def connect(block: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, signatures = block.doc_id.to_numpy(), block.n_shingles.to_numpy(), _matrix(block.signature)

        def near(i: int) -> np.ndarray:
            rows = np.flatnonzero(_like_size(sizes[i + 1:], sizes[i], similarity)) + i + 1
            return rows[(signatures[rows] == signatures[i]).sum(axis=1) >= LEAST_ALIKE]

        return pd.DataFrame(ids[spanning_links(len(ids), near)], columns=["a", "b"])

    crowd = (met.where(F.col("n") > FEW).withColumn("blocks", F.ceil(F.col("n") / CROWD_BLOCK).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    blocks = (crowd.join(classes.select("doc_id", "signature"), "doc_id")
              .select("key", "doc_id", "n_shingles", "signature", "block", other)
              .groupBy("key", F.least("block", "other"), F.greatest("block", "other")))
    return pairs.mapInPandas(alike, "a long, b long").union(blocks.applyInPandas(connect, "a long, b long"))


def _candidate_groups(classes: DataFrame, similarity: int) -> DataFrame:
    """doc_id and group of every class that is a candidate for being near another one."""
    found = stage(connected_components(_candidates(classes, similarity)), "candidates")
    return (found.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
            .union(found.select("component", "component").distinct()))


def near_duplicates(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """doc_id, text_key (a hash of the text), n_shingles, component_id and kept of every row of ``docs``.

    Two documents are linked if their sets' intersection is at least
    ``similarity`` percent of their union; component_id is the smallest doc_id
    that a document reaches, and the document with that id is kept. Documents
    with an empty set are linked with nothing. Repeated rows and different texts
    under one id count as one document when they are linked; rows without an id
    stay alone, without a component, and are kept.
    """
    signed = stage(sign(docs), "signatures")
    whole = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = stage(whole.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "keys", "signature")).alias("c"))
                    .select("set_key", "c.*"), "classes")

    groups = _candidate_groups(classes, similarity)
    members = groups.join(classes.select("doc_id", "text_key", "n_shingles"), "doc_id")
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    texts = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
             .join(members, ["doc_id", "text_key"])
             .select("doc_id", "text", "group", "block", other.alias("other"))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _links(rows.doc_id.to_numpy(), [shingles(t) for t in rows.text], rows.block.to_numpy(), similarity)

    links = texts.groupBy("group", "low", "high").applyInPandas(compare, "a long, b long")
    components = connected_components(links)
    resolved = (classes.select("set_key", "doc_id").join(components, F.col("doc_id") == F.col("node"), "left")
                .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "text_key", "n_shingles", "set_key").join(resolved, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
