"""Order-line jobs: sold lines, the activity view, price audits, LRFM and training features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segwise.operators import cleaning, lrfm, profiling, scoring
from segwise.sources.tables import read_table


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def billable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines actually sold (quantity and final price above 0), priced."""
    return cleaning.billable_lines(order_lines(spark, tables_dir))


def prepare_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient activity view of the order lines."""
    return cleaning.prepare_lines(order_lines(spark, tables_dir))


def price_audit(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Total lines and lines whose final price disagrees with list price minus discounts."""
    return cleaning.price_audit(order_lines(spark, tables_dir), tolerance)


def price_mismatches(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """The disagreeing lines, for review."""
    return cleaning.price_mismatches(order_lines(spark, tables_dir), tolerance)


def lrfm_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LRFM per shopper from sold lines."""
    return lrfm.lrfm_from_lines(billable_lines(spark, tables_dir))


def log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + v) of each shopper's LRFM."""
    return scoring.log_features(lrfm_from_lines(spark, tables_dir))


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population std of each log feature."""
    return scoring.fit_scaler(log_features(spark, tables_dir))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's standardised [L, R, F, M] features, the clustering input."""
    feats = log_features(spark, tables_dir).cache()
    means, stds = scoring.scaler_values(scoring.fit_scaler(feats))
    return scoring.standardize(feats, means, stds)


def profile_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: type, non-null count and (numbers) mean, std, min, exact quartiles, max."""
    return profiling.profile_table(order_lines(spark, tables_dir), exact=True)


def profile_order_lines_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile with sketch-based quartiles for very large inputs."""
    return profiling.profile_table(order_lines(spark, tables_dir), exact=False)
