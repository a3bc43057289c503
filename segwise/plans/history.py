"""Scoring-log jobs: flattening, latest rows, pages, batches and rescoring stored LRFM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.operators import history, scoring
from segwise.sources import model as model_tables
from segwise.sources.tables import read_table


def scoring_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_log")


def flatten_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with the stored LRFM JSON as numbers."""
    return history.flatten_results(scoring_log(spark, tables_dir))


def latest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest scoring per tenant and customer."""
    return history.latest_results(flatten_results(spark, tables_dir))


def latest_per_batch_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest scoring per tenant, batch and customer."""
    return history.latest_per_batch_customer(flatten_results(spark, tables_dir))


def recent_results(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """Each tenant's newest results."""
    return history.recent_results(flatten_results(spark, tables_dir), limit)


def batch_results_top(spark: SparkSession, tables_dir: str, limit: int = 500, skip: int = 0) -> DataFrame:
    """The first page (500 newest results) of every batch."""
    return history.batch_results(flatten_results(spark, tables_dir), limit, skip)


def batch_history(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """Each tenant's most recent batches with size and start time."""
    return history.batch_history(scoring_log(spark, tables_dir), limit)


def lookup_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored result for every request of the request table."""
    return history.answer_requests(read_table(spark, tables_dir, "result_requests"), scoring_log(spark, tables_dir))


def score_lrfm_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore every stored LRFM record with the deployed model and flag changed clusters."""
    model = model_tables.load_model(spark, tables_dir)
    flat = flatten_results(spark, tables_dir).filter("has_lrfm").withColumnRenamed("cluster", "stored_cluster")
    scored = scoring.score(flat, model)
    changed = F.when(F.col("cluster").isNotNull(), F.col("cluster") != F.col("stored_cluster"))
    return scored.select(
        "result_id",
        "tenant_id",
        "customer_id",
        "length",
        "recency",
        "frequency",
        "monetary",
        "cluster",
        "pattern",
        "segment",
        "recommendation",
        "membership",
        "fuzzy_membership",
        "stored_cluster",
        changed.alias("changed"),
    )


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, how customers moved between segments from their previous to their latest scoring."""
    return history.segment_migration(scoring_log(spark, tables_dir))
