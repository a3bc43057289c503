"""From raw documents to training tokens, in five stages that are each written before the next reads them.

Every stage takes ``(spark, docs, tables_dir)`` with the documents that its predecessor kept
and returns the documents it keeps, in the same columns.  Mixing adds each document's place in
the mix, and the last stage returns the tokens in that order, with the place beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.llm import bpe, exact_dedup, jobs, mixing, ngram_join, quality
from segwise.session import stored
from segwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = jobs.quality_model(jobs.quality_statistics(docs), read_table(spark, tables_dir, "labels"))
    columns = docs.columns
    return quality.score_quality(docs, model).where("score >= 0.5").select(columns)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group with equal text.

    Documents without a doc_id come after all others.
    """
    groups = exact_dedup.exact_duplicates(docs)
    return _only(docs, groups.select(_identity(F.col("text_sha256"), F.col("keep_id")).alias("_row")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates.

    Documents without a doc_id come after all others, equal doc_ids in the order of a text hash.
    """
    groups = ngram_join.near_groups(spark, docs.withColumn("_row", _row()), keep=("_row",))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy(F.coalesce(F.col("root").cast("string"), F.col("_row")).alias("group")).agg(first.alias("first"))
    return _only(docs, kept.select("first._row"))


def interleave_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their place, ``mix_slot`` and ``mix_offset``, in the order that mixes the sources."""
    return mixing.mix_sources(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, mix_slot, mix_offset`` of every document, written in the order of the mix.

    Readers may take files in any order; sorting by the last two columns restores the mix.
    """
    place = ("mix_slot", "mix_offset")
    mixed = docs.select("doc_id", "text", *place).repartitionByRange(*place).sortWithinPartitions(*place)
    return bpe.encode_texts(mixed, bpe.vocabulary_path(), keep=place)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_equal),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", interleave_sources),
    ("BPE encoding", to_tokens),
]


def _identity(text_sha256: Column, doc_id: Column) -> Column:
    """What tells documents apart: a doc_id may be missing, or stand for several texts."""
    return F.concat_ws(":", text_sha256, doc_id.cast("long").cast("string"))


def _row() -> Column:
    return _identity(F.sha2(exact_dedup.normalised("text"), 256), F.col("doc_id"))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``_row`` in ``kept``; of repeated rows the first by all columns."""
    once = docs.groupBy(_row().alias("_row")).agg(F.min(F.struct(*docs.columns)).alias("_doc"))
    return once.join(kept.distinct(), "_row", "left_semi").select("_doc.*")


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), "corpus-" + name.split()[0].lower())
    return docs
