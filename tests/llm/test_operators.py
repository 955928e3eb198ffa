"""Each operator on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from terminus.llm import (archive, components, extraction, language, mixing, neardup, packing, quality, quotes, urls,
                          vectors)

WORDS = [a + b for a in "ka lo mi nu re so".split() for b in "bar den fil gos hum jat kel".split()]
DOCS = "doc_id long, text string, lang string, source string, size string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, empty and long texts, and a clashing column."""
    base = prose(1, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    far = [w if i % 4 else "other" for i, w in enumerate(base)]
    rows = [(1, " ".join(base), "xx", "a"), (2, " ".join(base).upper(), "xx", "a"), (3, " ".join(near), "xx", "a"),
            (4, " ".join(far), "xx", "b"), (5, None, None, None), (6, "", "xx", "b"), (7, " \n ", None, "b"),
            (8, "one two", "xx", "b"), (9, "ONE\ttwo", "xx", None), (10, prose(2, 6000), "xx", "c"),
            (10, prose(2, 6000), "xx", "c"), (11, "é  ü\n\n " + prose(3, 60), "xx", "c"), (12, "tail  ", "xx", "c")]
    return spark.createDataFrame([(*row, "extra") for row in rows], DOCS)


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/", None), (4, "http://c/", ""),
             (5, "http://d/", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame([(*p, b"x") for p in pages], "page_id long, url string, html string, payload binary")
    archive.write_archive(table, scratch + "/archive", captured_at="2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in archive.read_records(spark, scratch + "/archive").collect()}
    last = {"<p>é</p>": 2, "": 4, "WARC/1.1\r\n\r\n": 5}
    for page_id, url, text in pages:
        row, data = found[page_id], (text or "").encode()
        holder = last[text or ""]
        assert bytes(row.payload) == data and row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if holder == page_id else ("revisit", holder))
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert block[length:] == b"\r\n\r\n" and (url is None) == (b"WARC-Target-URI" not in head)
    assert spark.read.parquet(scratch + "/archive/payloads").count() == 3
    archive.export_warc(spark, scratch + "/archive", scratch + "/warc")
    data = b"".join(gzip.open(os.path.join(scratch, "warc", name)).read()
                    for name in os.listdir(scratch + "/warc") if name.endswith(".gz"))
    assert sorted(data) == sorted(b"".join(bytes(r.record) for r in found.values()))


def test_language_of_unseen_texts(spark):
    # Invented languages that differ in their syllables.
    syllables = {"aa": "ka lo mi nu".split(), "bb": "sch erz ung ein".split(), "cc": "eau ois tion que".split()}

    def text(lang, seed, words=40):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(words))

    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(syllables) * 20)]
    model = language.train(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = [*[(text(lang, 1000 + i), lang) for i, lang in enumerate(list(syllables) * 10)], (None, "und"), ("12 !?", "und"), ("", "und")]
    found = (spark.createDataFrame(asked, "text string, want string")
             .select("want", language.identify(F.col("text"), model).alias("got")).collect())
    assert all(r.got.lang == r.want and 0 <= r.got.score <= 1 for r in found)
    mixed = text("aa", 5) + " " + text("bb", 6)
    frame = spark.createDataFrame([(mixed,), (text("aa", 7),)], "text string")
    scores = [r.got.score for r in frame.select(language.identify(F.col("text"), model).alias("got")).collect()]
    assert scores[0] < scores[1]
    empty = language.train(frame.where("false").withColumn("lang", F.lit("aa")))
    assert {r.got.lang for r in frame.select(language.identify(F.col("text"), empty).alias("got")).collect()} == {"und"}


def test_codewords_are_far_apart():
    for classes in range(2, 12):
        code = language.codewords(classes)
        closest = min((a != b).sum() for a, b in itertools.combinations(code, 2))
        assert closest >= (1 if classes == 2 else 2)


def test_main_text(spark):
    # A made-up page with every kind of side matter.
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies to make this page work well for you.</p></div>
    <article><h1>Title &amp; more</h1><p>First <b>bo</b>ld<br>line.</p><p>No.<script>var a = "</p>";</script>
    <aside>Read this too</aside><form><label>Name</label></form><p>Last &lt;p&gt; &amp;amp;</p></article>
    <div id="comments"><p>I do not agree with this article at all, and here is why.</p></div>
    <div class="ad">Buy now.</div><footer>&copy; us</footer></body></html>"""
    plain = "<div><a href=x>Home</a> <a href=y>News</a></div><p>" + prose(1, 40) + "</p><p>" + prose(2, 30)
    rows = [(1, page), (2, None), (3, ""), (4, "<div class='ad'>x"), (5, plain), (6, "<p " * 2000)]
    table = spark.createDataFrame(rows, "page_id long, html string")
    found = dict(table.select("page_id", extraction.extract_text(table)).collect())
    assert found[1] == "Title & more\n\nFirst bold line.\n\nNo.\n\nLast <p> &amp;"
    assert found[2] == found[3] == found[4] == ""
    assert found[5] == prose(1, 40) + "\n\n" + prose(2, 30)


@pytest.mark.parametrize("names, kept", [
    ("content with-sidebar", True), ("main sidebar", True), ("has-ads", True), ("sidebar", False), ("sidebar-content", False),
    ("post-comments", False), ("related", False)])
def test_names_that_speak_of_what_stands_beside(spark, names, kept):
    page = (f'<ul class="menu"><li><a href="/">Home</a></ul><div class="{names}"><p>{prose(1, 40)}</p><p>{prose(2, 30)}</p>'
            f'<div class="sidebar"><p>{prose(3, 30)}</p></div></div>')
    text = spark.createDataFrame([(page,)], "html string")
    assert text.select(extraction.extract_text(text)).first()[0] == (prose(1, 40) + "\n\n" + prose(2, 30) if kept else "")


def test_near_duplicates_against_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 150)  # several blocks even here
    rows = docs.select("doc_id", "text").collect()
    sets = {}
    for doc_id, text in rows:
        words = word_list((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.product(sets, sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = neardup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


@pytest.mark.parametrize("few", [32, 1])
def test_a_shared_passage_makes_no_candidates(spark, monkeypatch, few):
    monkeypatch.setattr(neardup, "FEW", few)
    monkeypatch.setattr(neardup, "CROWD_BLOCK", 50)
    passage = prose(0, 100)
    rows = [(i, passage + " " + prose(i, 200)) for i in range(1, 400)] + [(1000, passage + " " + prose(7, 200) + " end")]
    signed = neardup.sign(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(sorted(r)) for r in neardup._candidates(signed, 75).collect()} == {(7, 1000)}


@pytest.mark.parametrize("operator", ["neardup", "packing"])
def test_large_ids_stay_exact_beside_a_null_one(spark, operator):
    table = spark.createDataFrame([(None, "a b"), (2**60 + 1, "a b c")], "doc_id long, text string").coalesce(1)
    if operator == "neardup":
        found = neardup.near_duplicates(table)
    else:
        found = packing.pack(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {r.doc_id for r in found.collect()} == {None, 2**60 + 1}


def test_signature_join_finds_every_pair_within_its_distance():
    draw = np.random.default_rng(3)
    size, errors = neardup.CHUNKS * neardup.CHUNK_SIZE, neardup.CHUNKS * (neardup.ERRORS + 1) - 1
    for _ in range(300):
        differ = np.zeros(size, bool)
        differ[draw.choice(size, errors, replace=False)] = True
        chunks = differ.reshape(neardup.CHUNKS, -1)
        assert any(not chunks[c][list(kept)].any() for c in range(neardup.CHUNKS) for kept in neardup.KEPT_PLACES)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)} | {301: 300}


def test_conversations_from_quotes(spark):
    # Invented mail: the third message quotes the second, which quoted the first.
    mail = [("m1", 1, "Shall we meet?\nAt noon."), ("m2", 2, "Yes.\n\n> Shall we  meet?\n> At noon."),
            ("m3", 3, "Fine.\n\n>YES.\n>\n> > Shall we meet? At noon.\n"), ("m4", 4, "> Never written."), ("m5", None, None),
            ("m6", 6, "Me too\n> Shall we meet? At\n> noon."), ("m6", 6, "Me too\n> Shall we meet? At\n> noon.")]
    found = {r.message_id: r for r in quotes.build_conversations(
        spark.createDataFrame(mail, "message_id string, sent int, text string")).collect()}
    assert {k: (r.conversation_id, r.depth, r.parent) for k, r in found.items()} == {
        "m1": ("m1", 0, None), "m2": ("m1", 1, "m1"), "m3": ("m1", 2, "m2"), "m4": ("m4", 0, None),
        "m5": ("m5", 0, None), "m6": ("m1", 1, "m1")}
    assert found["m3"].text == "Fine." and found["m1"].text == "Shall we meet?\nAt noon." and found["m4"].text == ""


def parents_of(spark, mail):
    table = spark.createDataFrame(mail, "message_id string, sent int, text string")
    return {r.message_id: r.parent for r in quotes.link_replies(table).collect()}


def test_common_passages_do_not_tear_threads_apart(spark):
    # Invented mail: greetings and thanks recur in unrelated threads.
    mail = [("a1", 1, "Hello all,\n\nthe roof leaks."), ("b1", 2, "Hello all,\n\nlunch is at one."), ("a2", 3, "Thanks.\n\n> the roof leaks."),
            ("b2", 4, "Good.\n\n> Hello all,\n>\n> lunch is at one."), ("b3", 5, "Thanks.\n\n> Good."),
            ("a3", 6, "Bye.\n\n> Thanks.\n>\n> > the roof leaks."), ("b4", 7, "Thanks.\n\n> Thanks.")]
    assert parents_of(spark, mail) == {"a1": None, "b1": None, "a2": "a1", "b2": "b1", "b3": "b2", "a3": "a2", "b4": "b3"}


def test_last_writer_of_a_passage_that_fills_many_ranges(spark):
    # Invented mail: everybody writes the same line, every third message quotes it.
    mail = [(f"m{i:04}", i, "> Thanks." if i % 3 == 2 else "Thanks.") for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = parents_of(spark, mail)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(found[f"m{i:04}"] == (f"m{i - 1:04}" if i % 3 == 2 else None) for i in range(3000))


def test_reply_to_a_missing_message_joins_the_one_before(spark):
    # Invented mail: the message that said "Yes." is missing.
    mail = [("m1", 1, "Shall we meet?"), ("m3", 3, "Fine.\n\n> Yes.\n>\n> > Shall we meet?"),
            ("m5", 5, "So be it.\n\n> Never seen.\n>\n> > Nor this.\n> >\n> > > Fine.")]
    assert parents_of(spark, mail) == {"m1": None, "m3": "m1", "m5": "m3"}


def test_reply_to_part_of_a_paragraph(spark):
    # Invented mail: replies quote one or two lines of three; the last one's only known line is a common one.
    mail = [("m1", 1, "The roof leaks.\nThe door jams.\nPlease send help."), ("m2", 2, "Other news.\nThe cat is back."),
            ("m3", 3, "Which door?\n\n> the door  jams."), ("m4", 4, "On my way.\n\n> The roof leaks.\n> Please send help."),
            *[(f"s{i:02}", 5, f"Letter {i}.\nKind regards") for i in range(20)],
            ("m5", 6, "Who?\n\n> A lost letter.\n> Kind regards\n>\n> > The cat is back.")]
    found = parents_of(spark, mail)
    assert (found["m3"], found["m4"], found["m5"]) == ("m1", "m1", "m2")


def test_search_against_brute_force(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(1500, 8))
    points[700:900] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(2000, None, ""), (2001, [0.0] * 8, ""), (2002, [float("nan")] * 8, ""), (2003, [None] * 8, ""), (2004, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list string")
    found = collections.defaultdict(list)
    for r in vectors.search(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 100))
    hits = 0
    for query, got in found.items():
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(1500), distance))[:10]
        hits += len(set(want) & {i for i, _ in got})
        assert all(abs(distance[i] - score) < 1e-12 for i, score in got)
    assert hits >= 0.9 * 150
    assert vectors.search(table.where("vec_id > 1999"), F.lit(True)).count() == 0


def test_search_in_over_a_thousand_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_ROWS", 10)
    points = np.random.default_rng(2).normal(size=(12000, 24))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in vectors.search(table, F.col("vec_id") % 100 == 0).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for query in range(0, 12000, 100):
        distance = ((points - points[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len(found[query] & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 1200


def test_queries_read_the_lists_within_their_ratio():
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(2000, 8))
    graph = vectors.CentroidGraph.of(centers)
    graph = vectors.replace(graph, sizes=draw.integers(0, 3, size=2000))
    points = np.concatenate([draw.normal(size=(60, 8)), centers[:4]])
    for ratio in (1.0, 1.4):
        row, lists = graph.to_read(points, ratio, 11)
        got = collections.defaultdict(set)
        for point, centroid in zip(row, lists):
            assert centroid not in got[point]
            got[point].add(centroid)
        missed = total = 0
        for i, point in enumerate(points):
            far = np.linalg.norm(centers - point, axis=1)
            order = np.argsort(far)
            held = np.cumsum(graph.sizes[order]) - graph.sizes[order]
            want = set(order[(far[order] <= ratio * far[order[vectors.REPLICAS - 1]]) | (held < 11)].tolist())
            missed, total = missed + len(want - got[i]), total + len(want)
            assert graph.sizes[list(got[i])].sum() >= 11
        assert missed <= 0.01 * total < 0.2 * len(points) * 2000


def test_search_among_many_copies(spark):
    # A third of all rows are one vector, and so are a third of the queries; one row comes twice.
    points = np.random.default_rng(4).normal(size=(900, 4))
    points[::3] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1, points[1].tolist())]
    found = collections.defaultdict(list)
    for r in vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                            F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 900, 20))
    for query in range(0, 900, 60):
        assert found[query] == [i for i in range(0, 36, 3) if i != query][:10]
    assert all(len(set(ids)) == 10 for ids in found.values())


def test_quality_counts_and_verdicts(spark, docs):
    repeated = " ".join(["a b c d"] * 20)
    more = spark.createDataFrame([(20, repeated, "", "", ""), (21, "x\nx\n \n \nx | y", "", "", ""),
                                  (22, " ".join(f"#{i}$$" for i in range(80)), "", "", "")], DOCS)
    table = docs.union(more)
    found = quality.rate_documents(table, docs.select("doc_id")).collect()
    texts = dict(table.select("doc_id", "text").collect())
    for r in found:
        text = texts[r.doc_id] or ""
        words, seen, repeats = word_list(text), collections.defaultdict(list), 0
        for i in range(len(words) - 2):
            seen[tuple(words[i:i + 3])].append(i)
        repeats = len({i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)})
        lines = [line for line in text.split("\n") if word_list(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeats, len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 50 or 100 * repeats > 50 * len(words))
    kept = {r.doc_id: r.kept for r in found}
    assert kept[1] and not kept[20] and not kept[22] and not kept[5]


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=64).collect()
    stream = {}
    for p in pieces:
        assert 0 < p.length == len(p.ids) // 4 and p.offset + p.length <= 64
        stream[p.sequence_id * 64 + p.offset] = (p.doc_id, np.frombuffer(p.ids, "<u4").tolist())
    got, at = collections.defaultdict(list), 0
    for place in sorted(stream):
        assert place == at
        at += len(stream[place][1])
        got[stream[place][0]] += stream[place][1]
    want = collections.defaultdict(list)
    for doc_id, text in docs.select("doc_id", "text").collect():
        want[doc_id] += tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert got == want


@pytest.mark.parametrize("text", ["a  b", " a", "a ", "a\n b", "a \n b", "a   b\t c", "it's  <|endoftext|> x", "a  b", "\x1c a"])
def test_tokens_are_those_of_the_tokenizer_file(text):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.encode(text, packing.encoder(path)), "<u4").tolist() == [*want, 0]


def test_url_rules_and_templates(spark):
    rows = [(i, f"http://Shop.example/{'spam' if i % 2 else 'news'}/{i}?q=/x") for i in range(100)]
    rows += [(200, None), (201, "no scheme"), (202, "http://a.example.net"), (203, "ftp://x.example.net/en/1#a"), (204, "http://net/"),
             (205, "http://Shop.example/spam/x9/" + "/".join("abcdefghij"))]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(80)], "page_id long, good boolean")
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, host string")
    found = {r.page_id: r for r in urls.judge_urls(table, labels, ["net/"], ["example.net/en/"]).collect()}
    assert all(found[i].verdict == ("block" if i % 2 else "allow") for i in range(100))
    assert found[1].template == "/spam/*" and found[1].host == "shop.example" and found[1].path == "/spam/1"
    assert (found[200].host, found[200].path, found[201].host) == ("", "", "")
    assert (found[202].rule, found[203].rule, found[203].verdict, found[204].rule) == (None, "example.net/en/", "allow", "net/")


def test_deep_branches_are_told_apart(spark):
    deep = "/".join(["deeper"] * 200)
    rows = [(i, f"http://a.example/a/b/c/d/e/{'spam' if i % 2 else 'news'}/x") for i in range(100)] + [(100, f"http://a.example/{deep}")]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(80)], "page_id long, good boolean")
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labels).collect()}
    assert all(found[i].verdict == ("block" if i % 2 else "allow") for i in range(100))
    assert found[1].template == "/*/*/*/*/*/spam/*" and found[100].template.count("*") == 200


def test_stages_keep_documents_without_id_and_judge_each_text(spark, monkeypatch):
    good, other, bad = prose(1, 200), prose(2, 200), "a b c d " * 20
    table = spark.createDataFrame([(1, good), (2, other), (2, bad), (None, prose(3, 200)), (None, bad)], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline.queries, "trusted_documents", lambda spark, folder: table.select("doc_id").where("false"))
    found = corpus_pipeline.good_quality(spark, table, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, good), (2, other), (None, prose(3, 200))}
    table = spark.createDataFrame([(1, good), (2, good), (2, other), (None, prose(3, 200))], "doc_id long, text string")
    found = corpus_pipeline.one_of_each_group(spark, table, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, good), (2, other), (None, prose(3, 200))}


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 3 or i < 300 else None) for i in range(3000)]
    table = spark.createDataFrame([*rows, (9999, None, "a")], "doc_id long, text string, source string").withColumn("target", F.lit("x"))
    found = mixing.mix(table).collect()
    size, taken, target = (collections.Counter() for _ in range(3))
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.1 * target[s] for s in size)
    level = {s: target[s] / w for s, w in zip(sorted(size, key=lambda s: (s is None, s)), (3, 1, 2, 3))}
    assert len({round(level[s], 3) for s in size if target[s] < 2 * size[s] - 1e-6}) <= 1
    repeated = mixing.repeat_documents(table)
    assert repeated.columns == table.columns and repeated.count() == sum(r.copies for r in found)
    assert mixing.mix(table.where("false")).count() == 0


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, scratch):
    good = [(i, prose(i, 300), "xx", "ab"[i % 2]) for i in range(40)]
    rows = [*good, (100, good[3][1] + " end", "xx", "a"), (101, "too short", "xx", "a"), (102, None, None, None), (103, "12 34 " * 50, "xx", "b"),
            (104, " ".join(prose(1, 3).split() * 60), "xx", "b")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(scratch + "/tables/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(scratch + "/tables/labels.parquet")
    seen, current = {}, docs
    for name, apply in corpus_pipeline.STAGES[:-1]:
        current = apply(spark, current, scratch + "/tables")
        assert current.columns == docs.columns
        seen[name] = {r.doc_id for r in current.select("doc_id").collect()}
    assert seen["quality"] == {*range(40), 100} and seen["near duplicates"] == set(range(40))
    pieces = corpus_pipeline.run(spark, scratch + "/tables").orderBy("sequence_id", "offset").collect()
    assert {p.doc_id for p in pieces} == seen["source mix"]
    ends = [p.sequence_id * 1024 + p.offset + p.length for p in pieces]
    assert [p.sequence_id * 1024 + p.offset for p in pieces] == [0, *ends[:-1]]
