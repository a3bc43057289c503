"""The Merkle manifest against a tree built directly."""

import hashlib
from itertools import groupby

import pytest

from segwise.llm import manifest
from segwise.llm.manifest import F

DOCS = "doc_id long, lang string, text string, n int, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root, and for each leaf the siblings on its way up."""
    if len(digests) == 1:
        return digests[0], [""]
    runs = [digests[i : i + 8] for i in range(0, len(digests), 8)]
    root, above = tree([sha("".join(run)) for run in runs])
    return root, ["".join(run[:k] + run[k + 1 :]) + above[i] for i, run in enumerate(runs) for k in range(len(run))]


def by_hand(rows):
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [(lang or "", lang is not None, i, sha(write(i) + write(lang) + write(text))) for i, lang, text, *_ in rows]
    leaves.sort(key=lambda r: (r[1], r[0].encode(), r[2]))
    groups = [[r for r in g] for _, g in groupby(leaves, key=lambda r: r[:2])]
    parts = [tree([r[3] for r in g]) for g in groups]
    root, above = tree([p[0] for p in parts])
    return root, {r[2]: (r[3], p[0], sha(own + up)) for g, p, up in zip(groups, parts, above) for r, own in zip(g, p[1])}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 600, "de": 65, None: 1, "": 2, "é": 8, "z": 64}, {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_roots_and_proofs_equal_a_tree_built_directly(spark, sizes):
    names = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 7919 % 100003, lang, None if i % 5 == 0 else f"Text é {i}", i, "x") for i, lang in enumerate(names)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3).withColumn("leaf", manifest.leaf_digest("doc_id", "lang", "text"))
    changed = F.when(F.col("n") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = manifest.prove(docs.withColumn("now", changed))
    assert sorted(found.columns) == sorted([*docs.columns, "now", "subroot", "steps"])
    found = found.select("*", manifest.proof_digest(F.col("steps")).alias("proof"), manifest.fold(F.col("now"), F.col("steps")).alias("folded")).collect()
    root, want = by_hand(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.proof) for r in found} == want and len(found) == len(rows)
    assert all(r.root == root and (r.folded == root) == (r.n % 3 != 0) for r in found)


def test_repeated_rows_and_missing_ids_have_proofs_of_their_own(spark):
    rows = [(1, "en", "a", 0, None)] * 20 + [(None, None, None, None, None)] * 10
    docs = spark.createDataFrame(rows, DOCS).withColumn("leaf", manifest.leaf_digest("doc_id", "lang", "text"))
    found = manifest.prove(docs).withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps"))).collect()
    assert len(found) == 30 and all(r.folded == r.root for r in found)
    assert manifest.prove(docs.limit(0)).count() == 0
