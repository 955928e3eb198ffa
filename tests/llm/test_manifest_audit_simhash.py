"""The Merkle manifest, the filter audit and SimHash groups against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from terminus.llm import audit, merkle, simhash

WORDS = [a + b for a in "ka lo mi nu re so".split() for b in "bar den fil gos hum jat kel".split()]
LARGE = 2**60 + 1


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ------------------------------------------------------------------ manifest

def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf what stands left and right on its way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                beside = "".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)
                for leaf in under[i]:
                    paths[leaf].append(beside)
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 2, 10])
def test_manifest_against_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "BLOCK", 1 << height)
    sizes = {None: 1, "": 2, "b": 9, "z": 5, "é": 4}
    rows = [(group, key, digest(f"{group}/{key}"), digest("changed", str(key)) if key % 3 == 1 else None)
            for group, n in sizes.items() for key in range(n)]
    rows += [("b", None, digest("no key"), None), ("b", 3, digest("b/3"), None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "group string, key long, digest string, changed string, root string")
    got = sorted(((r.key, r.digest, r.subroot, r.root, r.proof, r.folded_root, r.verified, r.copies)
                  for r in merkle.verify(table).collect()), key=repr)

    groups = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in sizes}
    trees = {g: plain_tree([r[2] for r in found]) for g, found in groups.items()}
    root, tops = plain_tree([trees[g][0] for g in sizes])
    want = []
    for group, top in zip(sizes, tops):
        for (_, key, leaf, changed), path in zip(groups[group], trees[group][1]):
            nodes = [changed or leaf]
            for left, right in path + top:
                nodes.append(digest(left, nodes[-1], right))
            proof = digest(*[a + b for a, b in path + top])
            want.append((key, leaf, trees[group][0], root, proof, nodes[-1], nodes[-1] == root, nodes if changed else None))
    # Of the two equal rows only one was changed, and which one comes first is open.
    assert [g[:5] for g in got] == [w[:5] for w in sorted(want, key=repr)]
    alike = lambda rows: [r for r in rows if r[0] != 3]
    assert alike(got) == alike(sorted(want, key=repr))
    assert {r[6] for r in got if r[7] is None} == {True} and {r[6] for r in got if r[7]} == {False}


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([("a", 1, digest("x"), None)], "group string, key long, digest string, changed string")
    only = merkle.verify(table).first()
    assert only.subroot == only.root == only.folded_root == digest("x") and only.proof == digest("") and only.verified
    assert merkle.verify(table.where("false")).collect() == []


def test_row_digest_tells_nulls_and_bounds_apart(spark):
    rows = spark.createDataFrame([(None, "a"), ("", "a"), ("-", "a"), ("é", None), ("a1:b", "")], "a string, b string")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest(x) for x in ("-1:a", "0:1:a", "1:-1:a", "2:é-", "4:a1:b0:")]


# --------------------------------------------------------------------- audit

def plain_fails(doc, first) -> set[str]:
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": doc[0] is not None and first[text] is not None and first[text] < doc[0]}.items() if failed}


def test_audit_against_removing_documents_one_filter_at_a_time(spark):
    many = [f"{w}{i}" for i, w in enumerate(prose(1, 220))]
    texts = [" ".join(many), " ".join(many), " ".join(many).upper(), " ".join(prose(2, 250)), "short", None, "", "A | b",
             " ".join([*many, "$"]), "x\x85y z", " ".join(many) + " É"]
    docs = [(i, text, ["xx", "yy", None, ""][i % 4]) for i, text in enumerate(texts)]
    docs += [(20, " ".join(many), "xx"), (20, " ".join(many), "xx"), (None, " ".join(many), "xx"), (LARGE, "short", "yy"), (1, texts[1], "yy")]
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, None), (3, None, 1), (20, 1, 1), (4, 0, 1), (99, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, quality int")
    marks = spark.createDataFrame([(*r, "x") for r in labels], "doc_id long, quality int, toxic int, text string")
    got = sorted(map(tuple, audit.audit_filters(table, marks).collect()))

    first: dict = {}
    for doc_id, text, _ in docs:
        ids = [i for i in (first.get(text or ""), doc_id) if i is not None]
        first[text or ""] = min(ids, default=None)
    good, toxic = {r[0] for r in labels if r[1] == 1} - {None}, {r[0] for r in labels if r[2] == 1} - {None}
    want = []
    for part in {d[2] or "" for d in docs}:
        members = [(plain_fails(d, first), d[0] in good, d[0] in toxic) for d in docs if (d[2] or "") == part]
        rows, share = [], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone, left = [m for m in left if f in m[0]], [m for m in left if f not in m[0]]
                share[f] += len(gone)
                rows.append((f, (part, "".join(order), step, len(left), len(gone), sum(f in m[0] for m in members) - len(gone),
                                 sum(m[0] == {f} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone))))
        want += [(*row, share[f]) for f, row in rows]
    assert got == sorted(want)


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit_filters(docs, labels).collect() == []


# ------------------------------------------------------------------- simhash

def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_golay_code_is_perfect_and_forgives_one_error():
    errors = simhash.ERRORS[:, 0]
    assert (np.bitwise_count(errors) <= 3).all() and len(np.unique(simhash._syndrome(errors))) == 1 << 11
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    near = simhash.codewords(words)
    for bit in range(23):
        assert (near == simhash.codewords(words ^ (1 << bit))[:, :1]).any(axis=1).all()


@pytest.mark.parametrize("within_one_segment", [False, True])
def test_fingerprints_within_three_bits_share_a_key(within_one_segment):
    draw = random.Random(7)
    for _ in range(400):
        a = b = draw.getrandbits(64)
        start, length = draw.choice(simhash.SEGMENTS) if within_one_segment else (0, 64)
        for bit in draw.sample(range(length), draw.randint(1, 3)):
            b ^= 1 << (start + bit)
        row, key, side = simhash.keys(np.array([a, b], np.uint64))
        held = {(r, s): set(key[(row == r) & (side == s)]) for r in (0, 1) for s in (0, 1)}
        assert held[0, 0] & held[1, 1] and held[1, 0] & held[0, 1]


@pytest.mark.parametrize("few, block", [(32, 4096), (1, 7)])
def test_simhash_groups_against_all_pairs(spark, monkeypatch, few, block):
    monkeypatch.setattr(simhash, "FEW", few)
    monkeypatch.setattr(simhash, "BLOCK", block)
    base, rows = prose(1, 300), []
    for i in range(60):  # near copies, some of which are close enough and some only through others
        words = list(base)
        for _ in range(i % 5):
            words[random.Random(i).randrange(300)] = f"new{i}"
        rows.append((i + 10, " ".join(words)))
    rows += [(100 + i, " ".join(prose(i, 40 + i))) for i in range(2, 40)]
    rows += [(LARGE, " ".join(base).upper()), (LARGE + 1, "one\ttwo"), (7, "ONE two"), (5, None), (6, ""), (300, " \n"),
             (None, "É é"), (None, " ".join(base)), (8, " ".join(prose(3, 30_000))), (8, " ".join(prose(3, 30_000)))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bits string")
    got = simhash.near_duplicates(table).collect()

    prints = [plain_fingerprint(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] != label[j]:
            label = [label[i] if x == label[j] else x for x in label]
    least = {x: min((rows[k][0] for k in range(len(rows)) if label[k] == x and rows[k][0] is not None), default=None) for x in label}
    want = [(rows[k][0], f"{prints[k]:016x}", least[label[k]]) for k in range(len(rows))]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert 1 < collections.Counter(label).most_common(1)[0][1] < len(rows)


def test_simhash_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
