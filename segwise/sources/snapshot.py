"""Baseline snapshot export in its full and compact layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FULL_COLUMNS = [
    "customer_id",
    "length",
    "recency",
    "frequency",
    "monetary",
    "cluster",
    "segment",
    "pattern",
    "recommendation",
    "joined_date",
    "last_transaction_date",
]
COMPACT_COLUMNS = ["customer_id", "length", "recency", "frequency", "monetary", "cluster", "segment", "last_transaction_date"]


def full_layout(scored: DataFrame) -> DataFrame:
    """Id, LRFM, cluster, segment, pattern, recommendation, first and last purchase dates."""
    return scored.select(
        "customer_id",
        "length",
        "recency",
        "frequency",
        "monetary",
        "cluster",
        "segment",
        "pattern",
        "recommendation",
        F.col("first_order").alias("joined_date"),
        F.col("last_order").alias("last_transaction_date"),
    )


def compact_layout(scored: DataFrame, places: int = 4) -> DataFrame:
    """Id, LRFM rounded half-up to ``places``, cluster, segment and last purchase date."""
    return scored.select(
        "customer_id",
        *[F.round(F.col(c).cast("double"), places).alias(c) for c in ("length", "recency", "frequency", "monetary")],
        "cluster",
        "segment",
        F.col("last_order").alias("last_transaction_date"),
    )


def write_snapshot(snapshot: DataFrame, base_path: str, version: str | None = None, fmt: str = "parquet") -> str:
    """Write a new version of the snapshot under ``base_path`` and return its folder.

    Versions sort by time, so the newest committed folder replaces the earlier
    ones for readers; Spark's committer publishes a version only when complete.
    """
    from segwise.sources.results import new_run_id

    path = f"{base_path.rstrip('/')}/version={version or new_run_id()}"
    writer = snapshot.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def latest_version(spark, base_path: str) -> str | None:
    """Folder of the newest complete snapshot version under ``base_path`` (None when there is none)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base_path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(status.getPath().toString())
    return max(versions) if versions else None
