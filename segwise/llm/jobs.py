"""The operators applied to the tables of a data folder: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.llm import bpe, embeddings, exact_dedup, line_dedup, manifest, mixing, ngram_join, quality, secrets, token_counts
from segwise.llm import token_links as links
from segwise.llm import page_text as pages
from segwise.session import ship_package, stored
from segwise.sources.tables import read_table


def held_out() -> Column:
    """The third of the documents whose labels are never used for training (rows without doc_id are not in it)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every document: a few numbers that stand for its whole text."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", quality.statistics(F.col("text")).alias("statistics"))


def quality_model(measured: DataFrame, labels: DataFrame) -> quality.Discriminant:
    """The quality classifier trained on all labelled documents outside the held-out third.

    Only the statistics of ``measured`` meet the labels, so no text is shuffled.
    """
    train = labels.where(~held_out()).select("doc_id", "quality")
    return quality.fit_discriminant(quality.class_sums(measured.join(train, "doc_id"), "statistics", "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document; each text is read once."""
    measured = stored(spark, quality_statistics(read_table(spark, tables_dir, "documents")), "document-statistics")
    model = quality_model(measured, read_table(spark, tables_dir, "labels"))
    scored = measured.withColumn("score", quality.score_statistics(F.col("statistics"), model))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), bpe.vocabulary_path())


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every possible context limit would keep of the documents."""
    lengths = bpe.token_lengths(read_table(spark, tables_dir, "documents"), bpe.vocabulary_path())
    return token_counts.context_limits(token_counts.length_histogram(lengths))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which one stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return ngram_join.near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the interleaving of all sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials and random-looking strings in every document."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_text(read_table(spark, tables_dir, "pages"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings of the same label."""
    return embeddings.link_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_frequent_lines(docs, line_dedup.index_lines(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The root hash of all documents and every document's proof."""
    leaf = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", "text")
    return manifest.prove(read_table(spark, tables_dir, "documents").select("doc_id", "lang", leaf.alias("leaf")))


def token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece tokenizer correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in (bpe.VOCABULARY_FILE, links.PIECES_FILE))
    return links.link_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), *files)
