"""URL filter: explicit rules first, then a tree of path templates judged by labels.

The paths of each host form a tree. Segments that are plainly variable (they
hold a digit or are very long) become wildcards at once, so all urls shrink to
a small table of templates with counts. Down that tree, a branch keeps a node of
its own only while enough of its pages are labelled and their share of good ones
differs from that of its siblings by more than chance; all other branches of a
parent merge into its wildcard branch. A template is rejected if its purity, the
share of good labels smoothed toward that of its host and of the whole web
crawl, is too low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terminus.operators.lookup import small_side
from terminus.operators.stage import stage

WILDCARD = "*"
LONGEST_NAME = 32


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path from its first slash, without query and fragment; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/``) that fits, else null.

    A rule fits its host and all hosts under it if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _template(path: Column) -> Column:
    """Segments of a path with the variable ones as wildcards."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(
        s.rlike(r"\d") | (F.length(s) > LONGEST_NAME), WILDCARD).otherwise(s))


def judge_templates(counts: DataFrame, least: int, strength: float, apart: float) -> DataFrame:
    """Final template and purity of each raw one.

    ``counts`` has host, raw (segments), labelled and good. The tree is built from
    the root down, one grouped pass for each level, but only where a branch has
    ``least`` labelled pages. Below that no segment can get a node of its own, so
    the rest of its paths are wildcards, whose purity is worked out at the end.
    """
    total = counts.agg(F.sum("good"), F.sum("labelled")).first()
    prior = (total[0] or 0) / total[1] if total[1] else 1.0
    smoothed = lambda good, n, toward: (good + strength * toward) / (n + strength)
    hosts = counts.groupBy("host").agg(F.sum("good").alias("g"), F.sum("labelled").alias("n"))
    tree = stage(counts.join(hosts, "host").select(
        "host", "raw", "labelled", "good", F.array().cast("array<string>").alias("template"),
        smoothed(F.col("g"), F.col("n"), F.lit(prior)).alias("purity"), F.col("n").alias("known")), "url-tree")
    splits = (F.col("known") >= least) & (F.size("raw") > F.size("template"))
    settled, moving = tree.where(~splits), tree.where(splits)
    while not moving.isEmpty():
        here = moving.withColumn("segment", F.get("raw", F.size("template")))
        children = here.groupBy("host", "template", "segment").agg(
            F.sum("good").alias("g"), F.sum("labelled").alias("n"), F.first("purity").alias("parent"))
        spread = F.sqrt(F.greatest(F.col("parent") * (1 - F.col("parent")), F.lit(1e-4)) / F.col("n"))
        distinct = (F.col("segment") != WILDCARD) & (F.col("n") >= least) & (
            F.abs(F.col("g") / F.col("n") - F.col("parent")) > apart * spread)
        named = children.withColumn("branch", F.when(distinct, F.col("segment")).otherwise(WILDCARD))
        branches = named.groupBy("host", "template", "branch").agg(
            smoothed(F.sum("g"), F.sum("n"), F.first("parent")).alias("branch_purity"), F.sum("n").alias("branch_known"))
        known = named.select("host", "template", "segment", "branch").join(branches, ["host", "template", "branch"])
        tree = stage(here.join(known, ["host", "template", "segment"]).select(
            "host", "raw", "labelled", "good", F.concat("template", F.array("branch")).alias("template"),
            F.col("branch_purity").alias("purity"), F.col("branch_known").alias("known")), "url-tree")
        settled, moving = settled.unionByName(tree.where(~splits)), tree.where(splits)

    # Fewer than ``least`` labelled pages are listed for a branch.
    reached, length = F.size("template"), F.size("raw")
    marks = settled.where((length > reached) & (F.col("labelled") > 0)).groupBy("host", "template").agg(
        F.collect_list(F.struct(length.alias("length"), "good", "labelled")).alias("marks"))
    last = F.least(length, F.array_max(F.transform("marks", lambda m: m.length)))
    deeper = lambda level, name: F.aggregate(F.filter("marks", lambda m: m.length > level), F.lit(0).cast("long"),
                                             lambda n, m: n + m[name])
    purity = F.aggregate(F.sequence(reached, last - 1), F.col("purity"),
                         lambda p, level: smoothed(deeper(level, "good"), deeper(level, "labelled"), p))
    return settled.join(marks, ["host", "template"], "left").select(
        "host", "raw", F.concat(F.lit("/"), F.array_join(F.concat("template", F.array_repeat(F.lit(WILDCARD), length - reached)), "/"))
        .alias("template"), F.when(F.col("marks").isNotNull() & (length > reached), purity).otherwise(F.col("purity")).alias("purity"))


def judge_urls(pages: DataFrame, labels: DataFrame, block: Sequence[str] = (), allow: Sequence[str] = (),
               threshold: float = 0.5, least: int = 20, strength: float = 10.0, apart: float = 3.0) -> DataFrame:
    """page_id, host, path, rule, template, purity and verdict of every page.

    ``labels`` has page_id and good (boolean) for some pages. Pages that no rule
    fits are judged by their template. Null urls and urls without ``://`` have an
    empty host and path and share one template. Repeated rows are judged alike.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("raw", _template(F.col("path")))
    marks = (labels.select(F.col("page_id").alias("_labelled"), F.col("good").cast("int").alias("good"))
             .dropna().groupBy("_labelled").agg(F.min("good").alias("good")))
    counts = (urls.join(marks, F.col("page_id") == F.col("_labelled"), "left").groupBy("host", "raw")
              .agg(F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")))
    templates = judge_templates(stage(counts, "url-counts"), least, strength, apart)
    rule = rule_for(F.col("host"), F.col("path"), [*block, *allow])
    by_template = F.when(F.col("purity") < threshold, "block").otherwise("allow")
    return (urls.join(small_side(templates), ["host", "raw"], "left").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", "template", "purity",
                    F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
                    .otherwise(by_template).alias("verdict")))
