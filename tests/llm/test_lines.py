"""Line deduplication against a count over all lines, with deletions and odd rows."""

import re
from collections import Counter

import numpy as np
import pytest

from segwise.llm import line_dedup
from segwise.llm.cuckoo import CuckooFilter, FilterShards

DOCS = "doc_id long, text string, n_lines string, clean int"
TEXTS = ["Menu\nstory {i}\n\n Menu ", "menu\t\nother {i}\nmenu", "only {i}", "Top\n\nmenu", "İ{i}\nTOP\r", None, "", "\n\n", "top"]
ROWS = [(i, t and t.replace("{i}", str(i)), "x", 7) for i in range(60) for t in [TEXTS[i % len(TEXTS)]]] + [(None, "Menu\nlast", None, None), (3, "Top\n\nmenu", "x", 7)]


def by_hand(rows, frequent):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    seen = Counter(k for _, t, *_ in rows for k in {key(line) for line in (t or "").split("\n")} if k)
    out = []
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < frequent]
        out.append((i or 0, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def cleaned(docs, index, **options):
    found = line_dedup.drop_frequent_lines(docs, index, **options)
    assert sorted(found.columns) == ["clean", "doc_id", "n_dropped", "n_lines", "text"]
    return sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in found.collect())


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1}])
def test_frequent_lines_go_and_come_back_when_documents_are_deleted(spark, monkeypatch, options):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    docs = spark.createDataFrame(ROWS, DOCS).repartition(3)
    index = line_dedup.index_lines(docs)
    assert index.bits > 0
    assert cleaned(docs, index, **options) == by_hand(ROWS, 10)
    # Without most documents the rest keeps its lines; with them again all is as before.
    gone, rest = docs.where("doc_id >= 12"), [r for r in ROWS if r[0] is None or r[0] < 12]
    left = docs.where("doc_id is null or doc_id < 12")
    smaller = line_dedup.remove_documents(index, gone)
    assert cleaned(left, smaller, **options) == by_hand(rest, 10) != by_hand(ROWS, 10)[: len(rest)]
    assert cleaned(docs, line_dedup.add_documents(smaller, gone), **options) == by_hand(ROWS, 10)


def test_empty_table_and_longer_lines_only(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    assert line_dedup.drop_frequent_lines(docs.limit(0), line_dedup.index_lines(docs.limit(0))).count() == 0
    found = line_dedup.drop_frequent_lines(docs, line_dedup.index_lines(docs, fewest_chars=4)).collect()
    assert not any("menu" in r.text.lower() for r in found) and any("Top" in r.text for r in found)


def test_filters_hold_what_was_inserted_until_it_is_removed():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2**64, (5000, 2), dtype=np.uint64)
    own = CuckooFilter.for_keys(2500)
    assert all(own.insert(*key) for key in keys[:2500].tolist())
    found = lambda: FilterShards(0, {0: own.to_bytes()}).contains(keys)
    assert found()[:2500].all() and not found()[2500:].any()
    for key in keys[:1000].tolist():
        own.remove(*key)
    assert not found()[:1000].any() and found()[1000:2500].all()
    full = CuckooFilter.for_keys(1)
    assert not all(full.insert(*key) for key in keys[:50].tolist())


def test_lines_that_a_filter_takes_for_frequent_are_listed():
    import pandas as pd

    # The first and the second line have the same bucket and the same fingerprint.
    lines = pd.DataFrame({"shard": 0, "high": [8, 1 << 40 | 8, 9], "low": [5, 1 << 40 | 5, 77], "before": 0, "documents": [12, 3, 1]})
    found = line_dedup.own_shard(lines, pd.DataFrame({"cells": []}), 10)
    keys = lines[["high", "low"]].to_numpy().view(np.uint64)
    assert FilterShards(0, {0: found.cells[0]}).contains(keys).tolist() == [True, True, False]
    assert FilterShards(0, {0: found.cells[0]}, found.mistaken[0]).contains(keys).tolist() == [True, False, False]
