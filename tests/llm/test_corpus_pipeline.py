"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline
from segwise.session import stored

DOCS = "doc_id long, source string, text string"


def words(*parts):
    return " ".join(f"w{i}" for part in parts for i in part)


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    lone, near, other = words(range(60)), words(range(100, 200)), words(range(300, 360))
    rows = [
        (1, "a", lone),
        (1, "a", lone),
        (1, "b", lone.replace(" ", "  ")),
        (None, "a", lone),
        (None, "a", other),
        (None, "b", other),
        (5, "a", near),
        (5, "a", words(range(400, 460))),
        (3, "a", near + " end"),
        (None, "a", near + " fin"),
        (None, "a", None),
    ]
    docs = stored(spark, spark.createDataFrame(rows, DOCS).repartition(3), "docs")
    equal = stored(spark, corpus_pipeline.keep_one_of_equal(spark, docs, ""), "equal")
    texts = lambda found: sorted((r[0] or 0, r[1], r[2] or "") for r in found)
    assert texts(equal.collect()) == texts(rows[i] for i in (0, 4, 6, 7, 8, 9, 10))
    similar = corpus_pipeline.keep_one_of_similar(spark, equal, "").collect()
    assert texts(similar) == texts(rows[i] for i in (0, 4, 7, 8, 10))


def test_tokens_carry_the_order_of_the_mix(spark):
    rows = [(i, f"s{i % 3}", f"text number {i} " * 2000) for i in range(60)]
    mixed = stored(spark, corpus_pipeline.interleave_sources(spark, spark.createDataFrame(rows, DOCS), ""), "mixed")
    place = {r.doc_id: (r.mix_slot, r.mix_offset) for r in mixed.collect()}
    tokens = corpus_pipeline.to_tokens(spark, mixed, "").collect()
    assert [r.doc_id for r in tokens] == sorted(place, key=place.get)
    assert all((r.mix_slot, r.mix_offset) == place[r.doc_id] for r in tokens)
    source = {i: s for i, s, _ in rows}
    assert len({source[r.doc_id] for r in tokens[:30]}) == 3
