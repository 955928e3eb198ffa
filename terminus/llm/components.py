"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.operators.stage import stage


def _least(edges: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) reaches.

    Returns ``node`` and ``component`` for every node with an edge to another
    node, except for the smallest of each component. Every round links the
    larger neighbours of each node to its smallest one, then the smaller ones,
    which keeps what is connected and needs rounds in the order of the
    logarithm of the nodes. Nodes and edges never pass through the driver, and
    minima are taken before rows are shuffled, so a node with very many edges
    is no burden. Rounds are written to the checkpoint folder.
    """
    current = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    seen = current.agg(mark).first()[0]
    while seen[0]:
        both = current.union(current.select("b", "a"))
        larger = (both.join(_least(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = _least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), "m").union(least)
        current = stage(smaller.where("a > m").select("a", F.col("m").alias("b")).distinct(), "edges")
        now = current.agg(mark).first()[0]
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def spanning_links(count: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """Pairs of row numbers that connect ``count`` rows as ``near`` does, without repeating what is connected.

    ``near(i)`` gives the rows after ``i`` that are linked with it.
    """
    label, found = np.arange(count), []
    for i in range(count - 1):
        rows = near(i)
        other, first = np.unique(label[rows], return_index=True)
        new = other != label[i]
        if new.any():
            found += [(i, j) for j in rows[first[new]]]
            label[np.isin(label, other)] = label[i]
    return np.array(found, np.int64).reshape(-1, 2)
