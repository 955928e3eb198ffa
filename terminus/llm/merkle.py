"""Merkle manifest of a dataset: proves that a row belongs to it, unchanged.

Every row is a leaf. The leaves of a group form a binary tree in the order of
their keys, and the groups' roots form one more tree with a single root. A
node is the hash of its two children's hex digests, of one if the other is
missing.

Trees are grown in aligned blocks of ``BLOCK`` nodes. A block is one row that
holds its nodes and all levels above them, up to its top; the tops are the
nodes of the next round, so a table of any size takes a few rounds, and
no task holds more than a block at once.

Trees are persistent. A changed leaf starts a version that shares every node it
does not touch: only its ancestors are copied, first within the leaf's block,
then along the path from the block's top to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terminus.operators.ordering import positions
from terminus.operators.stage import stage

HEIGHT = 10
BLOCK = 1 << HEIGHT


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each written as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The level above: one digest for every two nodes."""
    pairs = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))), 256))


def _path(levels: Column, index: Column) -> Column:
    """What stands left and right of a node and of its ancestors inside their block; empty text where nothing does."""
    def beside(j: Column) -> Column:
        level, i = F.get(levels, j), F.call_function("shiftright", index, j)
        return F.struct(F.when(i % 2 == 1, F.get(level, i - 1)).otherwise("").alias("left"),
                        F.when(i % 2 == 0, F.coalesce(F.get(level, i + 1), F.lit(""))).otherwise("").alias("right"))

    return F.transform(F.slice(F.array(*[F.lit(j) for j in range(HEIGHT)]), F.lit(1), F.size(levels) - 1), beside)


def _copies(leaf: Column, path: Column) -> Column:
    """A leaf and its ancestors along a path, bottom up: the nodes that a version has of its own."""
    return F.aggregate(path, F.array(leaf), lambda nodes, beside: F.concat(nodes, F.array(
        F.sha2(F.concat(beside.left, F.element_at(nodes, -1), beside.right), 256))))


def _blocks(nodes: DataFrame) -> DataFrame:
    """tree, block, items, levels and top of the aligned blocks of ``nodes`` (tree, place, digest, item)."""
    found = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
    # A short first block is a whole tree and ends at its root; every other block rises to its full height.
    count = F.size("nodes")
    height = (F.when((F.col("block") > 0) | (count == BLOCK), HEIGHT).when(count == 1, 0)
              .otherwise(F.length(F.bin(count - 1))))
    steps = F.slice(F.array(*[F.lit(j) for j in range(HEIGHT)]), F.lit(1), height)
    levels = F.aggregate(steps, F.array(F.col("nodes.digest")),
                         lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    return (found.select("tree", "block", F.col("nodes.item").alias("items"), levels.alias("levels"))
            .withColumn("top", F.get(F.element_at("levels", -1), F.lit(0))))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Rounds of blocks, from the leaves up to one block for each tree."""
    rounds = [stage(_blocks(nodes), "merkle-blocks")]
    while not rounds[-1].where("block > 0").isEmpty():
        tops = rounds[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("digest"),
                                 F.lit(None).cast("int").alias("item"))
        rounds.append(stage(_blocks(tops), "merkle-blocks"))
    return rounds


def _index(i: Column) -> Column:
    return i.cast("int")


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path from every node of the lowest round to the root.

    ``above`` has tree, block (0), path and further columns for the top of each
    tree. Returns tree, block, path and those columns, where ``block`` is the
    node's place: that of the block below it.
    """
    for blocks in reversed(rounds):
        further = [c for c in above.columns if c not in ("tree", "block", "path")]
        nodes = F.transform("items", lambda _, i: F.struct(
            (F.col("block") * BLOCK + i).alias("place"),
            F.concat(_path(F.col("levels"), _index(i)), F.col("path")).alias("path")))
        above = (blocks.join(above, ["tree", "block"]).select("tree", *further, F.explode(nodes).alias("node"))
                 .select("tree", F.col("node.place").alias("block"), "node.path", *further))
    return above


def verify(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check every row against its root.

    ``rows`` has ``group`` (text, null is a group of its own and the first),
    ``key``, ``digest`` and ``changed``: the digest that is found for the row
    now, or null if it is unchanged. Rows that repeat a key are leaves of their own,
    in the order of their digests; a null key comes first. Returns for every row
    key, digest, subroot (its group's root), root, proof (the digest of all siblings
    on its way to the root), copies (the nodes of the version that its change
    starts, null if unchanged), folded_root (what the row as found, together with its
    siblings, gives as root) and verified (whether that is the root). An empty
    table gives an empty result.
    """
    # A text that sorts groups by their bytes behind the null one.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("group")), F.lit(""))
    leaves = stage(rows.select(tree.alias("tree"), "key", "digest", "changed"), "leaves")
    placed = positions(leaves, [F.col("key"), F.col("digest")], "place", groups=["tree"])
    rounds = _grow(placed.select("tree", (F.col("place") - 1).alias("place"), "digest",
                                 F.struct("key", "changed").alias("item")))

    subroots = positions(rounds[-1].select("tree", "top"), [F.col("tree")], "place")
    subroots = stage(subroots.select("tree", (F.col("place") - 1).alias("place"), F.col("top").alias("subroot")), "subroots")
    upper = _grow(subroots.select(F.lit("").alias("tree"), "place", F.col("subroot").alias("digest"),
                                  F.lit(None).cast("int").alias("item")))
    root = upper[-1].select("tree", "block", F.array_compact(F.array(F.lit(None).cast("struct<left string, right string>")))
                            .alias("path"), F.col("top").alias("root"))
    tops = (_paths(upper, root).select(F.col("block").alias("place"), "path", "root").join(subroots, "place")
            .select("tree", F.lit(0).cast("long").alias("block"), "path", "subroot", "root"))

    def checked(item: Column, i: Column) -> Column:
        digest = F.get(F.get("levels", F.lit(0)), _index(i))
        path = F.concat(_path(F.col("levels"), _index(i)), F.col("path"))
        return F.struct(item.key.alias("key"), digest.alias("digest"), "subroot", "root", item.changed.alias("changed"),
                        F.sha2(F.array_join(F.transform(path, lambda b: F.concat(b.left, b.right)), ""), 256).alias("proof"),
                        _copies(F.coalesce(item.changed, digest), path).alias("nodes"))

    above = _paths(rounds[1:], tops)
    return (rounds[0].join(above, ["tree", "block"]).select(F.inline(F.transform("items", checked)))
            .withColumn("folded_root", F.element_at("nodes", -1))
            .select("key", "digest", "subroot", "root", "proof", F.when(F.col("changed").isNotNull(), F.col("nodes")).alias("copies"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
