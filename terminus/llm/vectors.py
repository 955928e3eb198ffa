"""Nearest neighbours from balanced posting lists.

Vectors are kept in posting lists around centroids. A vector that lies about as
near to several centroids is kept in each of their lists, so a search seldom
misses neighbours just across a boundary. Centroids are few enough to stay in
memory, linked to their near neighbours; vectors and queries find theirs by
walking along these links. A query reads a few lists and all others whose centroids
are at most some ratio farther away than theirs, so one amid a cluster reads few
and one between clusters many. The ratio depends on the data and is measured: a
bounded number of queries is compared with all vectors, and the ratio is the
smallest that would have found the wanted share of their true neighbours.

Lists are balanced by cutting them into blocks of at most ``BLOCK_ROWS`` rows. Of
equal vectors only as many are kept as one query can return, and equal queries
are answered once, so countless copies of a vector are no more work than a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terminus.operators.stage import stage

LIST_ROWS = 500
BLOCK_ROWS = 4_000
# Centroids and their links stay in memory, so there are at most this many; beyond it lists grow longer.
MOST_LISTS = 16_384
# Centroids are learned on about this many vectors for each of them.
SAMPLE_PER_LIST = 8
LINKS = 32
# A vector is kept in at most this many lists, and every query reads at least as many.
REPLICAS = 4
# Queries, in about this number, compared with all vectors to measure how far a search must go.
MEASURED_QUERIES = 256
FOUND = "query_id long, vec_id long, score double"
LISTED = "vec_id long, vector array<double>, list int, place int"


def _nearest(points: np.ndarray, to: np.ndarray, k: int) -> np.ndarray:
    """Row numbers in ``to`` of the ``k`` nearest of each point, nearest first."""
    distances = (to * to).sum(axis=1) - 2 * points @ to.T
    k = min(k, len(to))
    found = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return np.take_along_axis(found, np.argsort(np.take_along_axis(distances, found, 1), axis=1, kind="stable"), 1)


def _reach(distances: np.ndarray) -> np.ndarray:
    """Distance, in each row of sorted ones, of the last list that is read in any case.

    The very nearest would not do: it is zero for a query that is a centroid itself.
    """
    return distances[:, :REPLICAS][:, -1:]


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, the near ones that each is linked with, and where every search starts.

    ``sizes`` counts the vectors whose nearest centroid each one is.
    """

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    sizes: np.ndarray | None = None

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        links = np.concatenate([_nearest(part, centroids, LINKS + 1) for part in
                                np.array_split(centroids, max(1, len(centroids) // 1024))])
        step = max(1, int(len(centroids) ** 0.5))
        return cls(centroids, links, np.arange(0, len(centroids), step))

    def _distances(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.centroids[rows] - points[:, None], axis=2)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point, and their distances, nearest first.

        All points walk at once: each looks at the neighbours of all centroids it
        holds, keeps the nearest and stops when none of them changes. Places for
        which no centroid was found have an infinite distance.
        """
        if width >= len(self.centroids):
            held = _nearest(points, self.centroids, width)
            return held, self._distances(points, held)
        held = self.entries[_nearest(points, self.centroids[self.entries], width)]
        found, distances = np.zeros((len(points), width), dtype=int), np.full((len(points), width), np.inf)
        walking = np.arange(len(points))
        while len(walking):
            seen = np.sort(np.concatenate([held, self.links[held].reshape(len(held), -1)], axis=1), axis=1)
            far = self._distances(points[walking], seen)
            far[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            held, far = np.take_along_axis(seen, order, 1), np.take_along_axis(far, order, 1)
            moved = (far != distances[walking, :far.shape[1]]).any(axis=1)
            found[walking, :far.shape[1]], distances[walking, :far.shape[1]] = held, far
            walking, held = walking[moved], held[moved]
        return found, distances

    def to_read(self, points: np.ndarray, ratio: float, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's number and a list that it reads.

        These are the ``REPLICAS`` nearest lists, all within ``ratio`` of the distance of
        the last of them, and more where these hold fewer than ``rows`` vectors.
        Points whose search was too narrow for all of them search again, twice as wide.
        """
        pairs, left, width = [], np.arange(len(points)), 8 * REPLICAS
        while len(left):
            again = []
            for part in np.array_split(left, len(left) * width // 2048 + 1):
                lists, distances = self.search(points[part], width)
                held = np.cumsum(self.sizes[lists], axis=1) - self.sizes[lists]
                read = (distances <= ratio * _reach(distances)) | (held < rows)
                narrow = read[:, -1] & (width < len(self.centroids))
                row, place = np.nonzero(read & np.isfinite(distances) & ~narrow[:, None])
                pairs.append((part[row], lists[row, place]))
                again.append(part[narrow])
            left, width = np.concatenate(again), 2 * width
        return tuple(np.concatenate(side) for side in zip(*pairs))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _some(vectors: DataFrame, rows: int, wanted: int) -> pd.DataFrame:
    """About ``wanted`` of ``rows`` distinct vectors, those with the smallest hashes, in order of their ids."""
    few = vectors.where(F.xxhash64("vec_id", "vector") / 2.0 ** 64 + 0.5 <= wanted / max(rows, 1))
    return few.select("vec_id", "vector").toPandas().sort_values("vec_id", ignore_index=True)


def learn_centroids(vectors: DataFrame, rows: int, seed: int = 0, rounds: int = 8) -> CentroidGraph:
    """K-means on a bounded sample, with about one centroid for every ``LIST_ROWS`` of ``rows`` vectors."""
    count = int(np.clip(rows // LIST_ROWS, 1, MOST_LISTS))
    sample = _some(vectors, rows, max(SAMPLE_PER_LIST * count, 4_096))
    points = np.unique(np.stack(sample.vector).astype(np.float64), axis=0)
    count = min(count, len(points))
    centroids = np.random.default_rng(seed).permutation(points)[:count]
    for _ in range(rounds):
        own = np.concatenate([_nearest(part, centroids, 1)[:, 0] for part in np.array_split(points, len(points) // 1024 + 1)])
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return CentroidGraph.of(centroids)


def build_index(vectors: DataFrame, rows: int, ratio: float = 1.05) -> tuple[DataFrame, CentroidGraph]:
    """Posting lists (vec_id, vector, list, place) of ``rows`` usable ``vectors``, written out, and their centroids.

    Every vector is in the list of its nearest centroid (place 0) and in those
    within ``ratio`` of that one's distance.
    """
    graph = learn_centroids(vectors, rows)
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.iloc[start:start + 256]
                lists, distances = shared.value.search(np.stack(batch.vector), 2 * REPLICAS)
                lists, distances = lists[:, :REPLICAS], distances[:, :REPLICAS]
                row, place = np.nonzero((distances <= ratio * distances[:, :1]) & np.isfinite(distances))
                yield batch.iloc[row].assign(list=lists[row, place], place=place)

    index = stage(vectors.select("vec_id", "vector").mapInPandas(assign, LISTED), "posting-lists")
    # One row per list; there are at most MOST_LISTS.
    held = index.where("place = 0").groupBy("list").count().toPandas()
    sizes = np.zeros(len(graph.centroids), dtype=int)
    sizes[held["list"]] = held["count"]
    return index, replace(graph, sizes=sizes)


def _compare(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """query_id, vec_id and score of the ``k`` rows of ``held`` nearest to each row of ``asked``."""
    found = []
    if len(asked) and len(held):
        held = held.sort_values("vec_id")
        ids, points = held.vec_id.to_numpy(), np.stack(held.vector)
        squares = (points * points).sum(axis=1)
        for start in range(0, len(asked), 256):
            part = asked.iloc[start:start + 256]
            # A matrix product gives squared distances up to rounding; only the nearest are worked out exactly.
            wanted = np.stack(part.vector)
            own = (wanted * wanted).sum(axis=1)[:, None]
            rough = squares + own - 2 * wanted @ points.T
            last = min(k, len(ids)) - 1
            limit = np.partition(rough, last, axis=1)[:, last:last + 1] + 1e-9 * (squares.max() + own)
            for query, point, close in zip(part.vec_id, wanted, rough <= limit):
                near = np.flatnonzero(close)
                scores = np.sqrt(((points[near] - point) ** 2).sum(axis=1))
                order = np.argsort(scores, kind="stable")[:k]
                found += [(query, i, s) for i, s in zip(ids[near[order]], scores[order])]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows of every query."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def ratio_to_read(vectors: DataFrame, asked: pd.DataFrame, index: DataFrame, graph: CentroidGraph, k: int, recall: float) -> float:
    """How much farther than the always read ones lists must be read to find the share ``recall`` of true neighbours.

    ``asked`` are the queries to measure it on, with all ``vectors``.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _compare(asked, batch, k + 1)

    true = _ranked(vectors.select("vec_id", "vector").mapInPandas(compare, FOUND).where("query_id != vec_id"), k)
    held = index.select("vec_id", "list").join(F.broadcast(true.select("query_id", "vec_id")), "vec_id").toPandas()
    if not len(held):
        return 1.0
    needed = []
    for query, lists in held.groupby("query_id"):
        point = asked.vector[asked.vec_id == query].iloc[0]
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        ratios = np.maximum(distances[lists.list] / _reach(np.sort(distances)[None])[0], 1.0)
        needed.append(pd.Series(ratios).groupby(lists.vec_id.to_numpy()).min().to_numpy())
    needed = np.sort(np.concatenate(needed))
    return float(needed[int(np.ceil(recall * len(needed))) - 1])


def search(vectors: DataFrame, queries: Column, vector: str = "embedding", k: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank, vec_id and score.

    ``queries`` is a condition on vec_id; candidates are all rows but the query's
    own. ``recall`` is the share of true neighbours to find, as measured on some
    of the queries. The score is the Euclidean distance in double precision; equal
    distances are ranked by vec_id. Vectors that are null, all zero or have a null
    or non-finite component take no part, nor do those of another length than
    most; rows that repeat an id and a vector count once.
    """
    clean = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    usual = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("vector") == usual.n).dropDuplicates(["vec_id", "vector"])
    copies = Window.partitionBy("vector").orderBy("vec_id")
    # Nobody needs more copies of a vector than a query returns, besides itself.
    kept = stage(clean.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    wanted = stage(clean.where(queries), "queries")
    # Equal queries are answered under the smallest of their ids.
    asked = stage(wanted.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "distinct-queries")

    index, graph = build_index(kept, kept.count())
    ratio = ratio_to_read(kept, _some(asked, asked.count(), MEASURED_QUERIES), index, graph, k, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, lists = shared.value.to_read(np.stack(batch.vector), ratio, k + 1)
            for part in np.array_split(np.arange(len(row)), len(row) // 10_000 + 1):
                yield batch.iloc[row[part]].assign(list=lists[part])

    sizes = index.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = lambda: F.broadcast(sizes.select(F.col("list").alias("list"), F.col("blocks").alias("blocks")))
    cut = index.join(blocks(), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    reading = (asked.select("vec_id", "vector").mapInPandas(choose, "vec_id long, vector array<double>, list int")
               .join(blocks(), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return _compare(asked, held, k + 1)

    keys = ["list", "block"]
    found = reading.groupBy(*keys).cogroup(cut.groupBy(*keys)).applyInPandas(nearest, FOUND).distinct()
    answers = _ranked(found, k + 1).select(F.col("query_id").alias("twin"), F.struct("vec_id", "score").alias("found"))
    twins = wanted.join(asked.withColumnRenamed("vec_id", "twin"), "vector").select(F.col("vec_id").alias("query_id"), "twin")
    return _ranked(twins.join(answers, "twin").select("query_id", "found.*").where("query_id != vec_id"), k)
