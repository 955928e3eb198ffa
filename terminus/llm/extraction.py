"""Main text of web pages, found among their flat text blocks.

A page is read once into a flat list of text blocks, each with its number of
words, how many of them are links, and what kind of container it stands in. A
decision tree then decides for every block, from these figures and those of its
two neighbours, whether it belongs to the article. The tree is learned with
Spark ML from a small labelled table and applied as an ordinary column
expression over a page's blocks, so pages are never shuffled.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terminus.llm.words import let

# Container kinds: side matter, one whose names speak for both, none that tells, and article.
ASIDE, MIXED, PLAIN, ARTICLE = -2, -1, 0, 1

SKIPPED = "script style title textarea noscript template svg iframe object select button".split()
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
CONTAINERS = set("""article aside blockquote details dialog div dl fieldset figure footer form header main menu nav
    ol section span table td ul p li""".split())
ASIDE_TAGS = set("aside dialog footer form head menu nav".split())
# Words in class, id and role attributes that mark side matter.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent contentinfo cookie cookies disclaimer disqus dialog footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice notices notification popup promo promoted related replies respond search
    share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
# Names of what holds the article, and words after which a name describes the layout: ``with-sidebar``.
CONTENT_NAMES = set("article body content entry main page post story text wrapper".split())
LAYOUT_WORDS = set("has hide is no show with without".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SKIP_TO = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in SKIPPED}

# Labelled blocks: words, share of linked words, the same of the block before
# and the block after, container kind, and whether the block is main text.
LABELLED_BLOCKS = [
    (6, 0.0, 12, 0.0, 60, 0.0, ARTICLE, 1), (60, 0.0, 6, 0.0, 45, 0.1, ARTICLE, 1),
    (1, 0.0, 80, 0.0, 70, 0.0, ARTICLE, 1), (3, 1.0, 40, 0.0, 35, 0.0, ARTICLE, 1),
    (120, 0.2, 1, 0.0, 9, 0.0, ARTICLE, 1), (2, 0.0, 6, 1.0, 2, 0.0, ARTICLE, 1),
    (15, 0.6, 90, 0.0, 12, 0.0, ARTICLE, 1), (300, 0.0, 0, 0.0, 0, 0.0, ARTICLE, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, ASIDE, 0), (2, 1.0, 0, 0.0, 1, 1.0, ASIDE, 0),
    (40, 0.0, 5, 0.0, 60, 0.0, ASIDE, 0), (90, 0.1, 70, 0.0, 80, 0.0, ASIDE, 0),
    (7, 0.0, 200, 0.0, 0, 0.0, ASIDE, 0), (12, 0.5, 30, 0.0, 3, 0.0, ASIDE, 0),
    (1, 0.0, 50, 0.0, 50, 0.0, ASIDE, 0), (250, 0.0, 0, 0.0, 0, 0.0, ASIDE, 0),
    (50, 0.0, 8, 0.0, 70, 0.0, PLAIN, 1), (25, 0.1, 60, 0.0, 30, 0.0, PLAIN, 1),
    (90, 0.0, 1, 1.0, 2, 1.0, PLAIN, 1), (7, 0.0, 3, 1.0, 65, 0.0, PLAIN, 1),
    (5, 0.0, 55, 0.0, 80, 0.0, PLAIN, 1), (18, 0.0, 40, 0.1, 0, 0.0, PLAIN, 1),
    (14, 0.2, 33, 0.0, 28, 0.0, PLAIN, 1), (200, 0.2, 0, 0.0, 0, 0.0, PLAIN, 1),
    # Names that mislead: containers of an article that are also named for what stands beside it.
    (60, 0.0, 6, 0.0, 45, 0.1, MIXED, 1), (8, 0.0, 3, 1.0, 70, 0.0, MIXED, 1), (35, 0.1, 60, 0.0, 30, 0.0, MIXED, 1),
    (220, 0.0, 0, 0.0, 0, 0.0, MIXED, 1), (6, 0.0, 50, 0.0, 40, 0.0, MIXED, 1), (2, 1.0, 1, 1.0, 3, 1.0, MIXED, 0),
    (9, 0.9, 4, 1.0, 60, 0.0, MIXED, 0), (3, 0.0, 2, 1.0, 2, 1.0, MIXED, 0),
    (2, 1.0, 1, 1.0, 2, 1.0, PLAIN, 0), (1, 1.0, 60, 0.0, 1, 1.0, PLAIN, 0),
    (9, 0.9, 4, 1.0, 80, 0.0, PLAIN, 0), (30, 0.8, 70, 0.0, 6, 1.0, PLAIN, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, PLAIN, 0), (4, 0.0, 1, 1.0, 3, 0.7, PLAIN, 0),
    (6, 0.5, 5, 1.0, 4, 0.0, PLAIN, 0), (12, 1.0, 25, 0.0, 40, 0.0, PLAIN, 0),
]
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "container"]


def _kind(tag: str, attributes: str, outer: int) -> int:
    """Container kind of an element inside one of kind ``outer``."""
    names = [re.findall(r"[a-z]+", name) for found in NAMES.findall(attributes) for name in "".join(found).lower().split()]
    beside = any(ASIDE_NAMES & set(words) and words[0] not in LAYOUT_WORDS for words in names)
    if outer == ASIDE or tag in ASIDE_TAGS or tag == "header" and outer != ARTICLE:
        return ASIDE
    if beside:
        return MIXED if any(words and CONTENT_NAMES.issuperset(words) for words in names) else ASIDE
    return ARTICLE if tag in ("article", "main") else outer


def text_blocks(page: str | None) -> list[tuple[str, int, int, int]]:
    """Text, words, linked words and container kind of every block of a page that has text.

    Character references are decoded once and white space inside a block becomes
    one space. Elements left open end with the page or an enclosing element.
    """
    page = page or ""
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    open_: list[tuple[str, int]] = [("", PLAIN)]
    counts: dict[str, int] = {}

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(html.unescape(text).split()) if in_link else 0

    def close_block() -> None:
        nonlocal linked
        if words := html.unescape("".join(parts)).split():
            blocks.append((" ".join(words), len(words), min(linked, len(words)), open_[-1][1]))
        parts.clear()
        linked = 0

    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not found["end"]
        if found["end"]:
            if counts.get(tag):
                if tag not in BLOCKS and open_[-1][1] == ASIDE:
                    close_block()
                while True:
                    last = open_.pop()[0]
                    counts[last] -= 1
                    if last == tag:
                        break
        elif tag in SKIP_TO:
            close = SKIP_TO[tag].search(page, at)
            at = close.end() if close else len(page) if tag in ("script", "style") else at
        elif tag in CONTAINERS and not found["attributes"].endswith("/"):
            if tag in ("p", "li") and open_[-1][0] == tag:
                counts[open_.pop()[0]] -= 1
            kind = _kind(tag, found["attributes"], open_[-1][1])
            if kind != open_[-1][1]:
                close_block()
            open_.append((tag, kind))
            counts[tag] = counts.get(tag, 0) + 1
    add(page[at:])
    close_block()
    return blocks


@F.pandas_udf(T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()), T.StructField("words", T.IntegerType()),
    T.StructField("linked", T.IntegerType()), T.StructField("container", T.IntegerType())])))
def _blocks(pages: pd.Series) -> pd.Series:
    return pages.map(text_blocks)


def learn_tree(spark: SparkSession, labelled=tuple(LABELLED_BLOCKS)):
    """A function from a block's features (a dict of columns) to whether it is main text."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*FEATURES, "label"]).coalesce(1)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    root = DecisionTreeClassifier(maxDepth=4, seed=1).fit(rows)._call_java("rootNode")

    def column(node, features: dict[str, Column]) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        left = features[FEATURES[split.featureIndex()]] <= split.threshold()
        return F.when(left, column(node.leftChild(), features)).otherwise(column(node.rightChild(), features))

    return lambda features: column(root, features)


def extract_text(pages: DataFrame, page: str = "html") -> Column:
    """Column of ``pages`` with the main text of each page, its blocks joined by an empty line.

    Null and empty pages, and pages without main text, give an empty text.
    """
    is_main = learn_tree(pages.sparkSession)

    def main_blocks(blocks: Column) -> Column:
        def features(block: Column, i: Column) -> dict[str, Column]:
            named = {}
            for suffix, b in (("", block), ("_before", F.get(blocks, i - 1)), ("_after", F.get(blocks, i + 1))):
                named["words" + suffix] = F.coalesce(b.words, F.lit(0))
                named["links" + suffix] = F.coalesce(b.linked / b.words, F.lit(0.0))
            return named | {"container": block.container}

        return F.filter(blocks, lambda block, i: is_main(features(block, i)))

    texts = F.transform(let(_blocks(F.col(page)), main_blocks), lambda block: block.text)
    return F.coalesce(F.array_join(texts, "\n\n"), F.lit(""))
