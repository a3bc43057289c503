"""Exact and near duplicates, embedding links and components against brute force on small rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from segwise.llm.components import components
from segwise.llm.embeddings import link_vectors
from segwise.llm.exact_dedup import build_directory, exact_duplicates
from segwise.llm import ngram_join
from segwise.llm.ngram_join import join_keys, near_duplicates, near_groups
from segwise.session import stored

DOCS = "doc_id long, text string, source int"


def union_find(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of two bases, copies, short and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", "  \n", "a", "A", "a b c d", "a  b\tc d", "a b c d e", "one word", "x " * 30000]
    for _ in range(2):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
        out += [out[-1], out[-1].upper(), out[-1] + "\n"]
    passage = " ".join(rng.choice(words) for _ in range(40))
    out += [passage + " " + " ".join(rng.choice(words) for _ in range(60)) for _ in range(40)]
    return dict(enumerate(out, start=3))


def shingle_set(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def test_near_duplicates_match_brute_force(spark, texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    ids = sorted(sets)
    links = [
        (a, b)
        for a in ids
        for b in ids
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = union_find(ids, links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], DOCS).repartition(3)
    got = {r.doc_id: r for r in near_duplicates(spark, docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("common_share", [0, 0.3, 0.6, 0.9, 1])
def test_sets_exactly_at_the_threshold_always_have_a_key_in_common(common_share):
    rng = np.random.default_rng(int(common_share * 10))
    for _ in range(1500):
        size = 4 * int(rng.integers(1, 200))  # of the union, three quarters of which both sets have
        union = rng.integers(0, 2**64, size, dtype=np.uint64)
        common = np.sort(rng.permutation(union)[: int(size * common_share)])
        only_one, cut = union[: size // 4], int(rng.integers(0, size // 4 + 1))
        sets = [np.sort(np.concatenate([union[size // 4 :], own])) for own in (only_one[:cut], only_one[cut:])]
        smaller, larger = (join_keys(s, common, 75) for s in sorted(sets, key=len))
        assert np.isin(smaller[0], np.concatenate(larger)).any()


def test_a_quarter_of_a_set_and_one_more_are_its_keys():
    rng = np.random.default_rng(3)
    for size in (1, 3, 4, 97, 500, 1000):
        hashes = np.sort(rng.integers(0, 2**64, size, dtype=np.uint64))
        assert sum(map(len, join_keys(hashes, hashes[:0], 75))) == size // 4 + 1


def test_only_a_few_pairs_of_a_crowd_below_the_threshold_are_looked_at_in_full(spark, monkeypatch):
    # Made-up near copies of one text, each with three other words changed; most pairs are just below the threshold.
    rng, copies = random.Random(5), {}
    for i in range(120):
        words = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(150), 3):
            words[k] = f"x{i}-{k}"
        copies[i] = " ".join(words)
    sets = {i: shingle_set(t) for i, t in copies.items()}
    near = [(a, b) for a in copies for b in copies if a < b and len(sets[a] & sets[b]) >= 0.74 * len(sets[a] | sets[b])]
    links = [(a, b) for a, b in near if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    looked_at, verified = [], ngram_join.verified
    monkeypatch.setattr(ngram_join, "verified", lambda *args: looked_at.append(args[-1].count()) or verified(*args))
    docs = spark.createDataFrame([(i, t, 0) for i, t in copies.items()], DOCS)
    assert {r.doc_id: r.component_id for r in near_duplicates(spark, docs).collect()} == union_find(copies, links)
    assert looked_at[-1] <= len(near)


def test_long_texts_that_share_a_passage_are_not_all_compared_in_pairs(spark, monkeypatch):
    # Made-up texts of 1,500 words, 30 of which are the same passage.
    passage = [f"w{k}" for k in range(30)]
    docs = [(i, " ".join(passage + [f"x{i}-{k}" for k in range(1470)]), 0) for i in range(30)]
    looked_at, verified = [], ngram_join.verified
    monkeypatch.setattr(ngram_join, "verified", lambda *args: looked_at.append(args[-1].count()) or verified(*args))
    found = near_duplicates(spark, spark.createDataFrame(docs, DOCS)).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == len(docs)
    assert sum(looked_at) <= 4 * len(docs)


def test_a_long_sketch_folds_to_the_shorter_ones(spark):
    hashes = np.random.default_rng(8).integers(0, 2**64, 700, dtype=np.uint64)
    sketch = spark.createDataFrame([(ngram_join.long_sketch(hashes).view(np.int64).tolist(),)], "sketch array<long>")
    for words in (8, 32, 128):
        folded = sketch.select(ngram_join.folded(F.col("sketch"), F.lit(words))).first()[0]
        assert folded == ngram_join.parity_bits(hashes, 64 * words).view(np.int64).tolist()


def test_near_duplicates_link_texts_that_share_a_doc_id_or_have_none(spark):
    # Made-up texts; pairs of near copies, one of each pair under the doc_id of another text.
    text = lambda start, end="": " ".join(f"w{i}" for i in range(start, start + 60)) + end
    rows = [(9, text(100 * i), i) for i in range(8)] + [(i, text(100 * i, " end"), i) for i in range(8)]
    rows += [(None, text(1000), 10), (None, text(1000, " end"), 10), (None, text(2000), 11), (8, text(2000, " end"), 11)]
    found = near_groups(spark, spark.createDataFrame(rows, DOCS), keep=("source",)).collect()
    roots = {}
    for r in found:
        roots.setdefault(r.source, set()).add(r.root)
    assert len(found) == len(rows) and all(len(own) == 1 for own in roots.values())
    assert len(set.union(*roots.values())) == len(roots)


def test_texts_of_one_key_are_not_gathered_in_one_task(spark, monkeypatch):
    # Made-up texts: one large group of near copies that meet under the same keys.
    base = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{base} end{i}", 0) for i in range(80)] + [(99, None, 0)], DOCS)
    plans = {}

    def noted(spark, df, name):
        plans.setdefault(name, []).append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(spark, df, name)

    monkeypatch.setattr(ngram_join, "stored", noted)
    roots = {r.doc_id: r.root for r in near_groups(spark, docs).collect()}
    assert roots.pop(99) is None and len(roots) == 80 and len(set(roots.values())) == 1
    assert not any("Window" in plan for plan in plans["key-members"] + plans["key-centres"])
    assert all("RepartitionByExpression [set_id" in plan for plan in plans["key-sketches"])


def test_exact_duplicates_match_brute_force_over_split_buckets(spark, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], DOCS)
    for capacity in (10, 100_000):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, capacity=capacity).collect()}
        assert got == want


def test_directory_covers_every_slot_once_within_capacity(spark):
    keys = spark.range(500).selectExpr("xxhash64(id) as key")
    directory, depth = build_directory(keys, capacity=40)
    rows = directory.collect()
    assert sorted({r.slot for r in rows}) == sorted(r.slot for r in rows) and len(rows) <= 2**depth
    placed = keys.selectExpr(f"shiftrightunsigned(key, {64 - depth}) as slot").join(directory, "slot")
    assert max(r["count"] for r in placed.groupBy("bucket").count().collect()) <= 40
    assert placed.count() == 500


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_duplicates(docs).count() == 0
    assert near_duplicates(spark, docs).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_path_a_star_and_a_circle(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 202), (202, 203), (203, 201), (300, 300)]
    want = union_find({i for link in links for i in link}, links)
    table = spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")
    for few in (0, 20, 1000):
        found = {r.id: r.root for r in components(spark, table, few).collect()}
        for a in found:
            for b in found:
                assert (found[a] == found[b]) == (want[a] == want[b])
        assert set(found) == set(want) - {300}


def test_components_of_few_links_take_no_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr("segwise.llm.components.stored", lambda spark, df, name: written.append(name) or stored(spark, df, name))
    links = spark.range(500).selectExpr("id as a", "id + 1 as b")
    assert components(spark, links).select("root").distinct().count() == 1
    assert written == ["links", "components"]


def test_vector_links_match_brute_force_with_odd_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(120):
        base = rows[rng.randrange(len(rows))][1] if rows and rng.random() < 0.6 else [rng.gauss(0, 1) for _ in range(24)]
        rows.append((i, [x + rng.gauss(0, 0.12) * (rng.random() < 0.7) for x in base], i % 2))
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 24, 0), (204, [None] + rows[0][1][1:], 0)]
    rows += [(205, [math.nan] + rows[0][1][1:], 0), (206, [math.inf] * 24, 0), (207, [], 0), (208, [1.0, 2.0], 0), (209, [2.0, 4.0], 0)]
    schema = "vec_id long, embedding array<double>, label int"
    usable = {i: (v, g) for i, v, g in rows if g is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = [
        (a, b)
        for a, (v, g) in usable.items()
        for b, (w, h) in usable.items()
        if a < b and g == h and len(v) == len(w) and cosine(v, w) >= 0.98
    ]
    want = union_find([r[0] for r in rows], links)
    for tile in (1024, 16):
        got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, schema), tile=tile).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in want}


def test_vectors_without_an_id_link_like_others(spark):
    rows = [(None, [1.0, 0.0], 0), (7, [1.0, 0.01], 0), (7, [0.0, 1.0], 0), (9, [0.0, 2.0], 0), (None, [-1.0, 0.0], 0), (None, None, 0)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = [(None, 0, None, True), (None, 0, None, True), (None, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True), (9, 1, 7, False)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
