"""The append-only scoring log: flattening, latest rows, pages and batch summaries.

"Latest per key" uses a ``max_by`` aggregation rather than a window: partial
aggregation collapses a customer that was rescored millions of times on the
map side, so no task ever holds one key's whole history.  Top-k per group
uses ``row_number() <= k``, which Spark plans with a map-side group limit
(WindowGroupLimit), so only k rows per group and partition are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LRFM_SCHEMA = "L double, R double, F double, M double"

FLAT_COLUMNS = [
    "result_id",
    "tenant_id",
    "batch_id",
    "customer_id",
    "cluster",
    "segment",
    "length",
    "recency",
    "frequency",
    "monetary",
    "has_lrfm",
    "source",
    "created_at",
    "transaction_date",
]


def flatten_results(log: DataFrame) -> DataFrame:
    """Scoring-log rows with the stored LRFM JSON as numbers (missing key 0; unreadable: all 0, has_lrfm false)."""
    parsed = F.from_json("lrfm", LRFM_SCHEMA)
    has = F.coalesce(F.json_object_keys("lrfm").isNotNull(), F.lit(False))
    staged = log.withColumns({"_p": parsed, "has_lrfm": has})
    values = {
        name: F.when(F.col("has_lrfm"), F.coalesce(F.col(f"_p.{key}"), F.lit(0.0))).otherwise(F.lit(0.0))
        for name, key in (("length", "L"), ("recency", "R"), ("frequency", "F"), ("monetary", "M"))
    }
    return staged.withColumns(values).select(*FLAT_COLUMNS)


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls in keys form a group)."""
    rest = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(
        *columns
    )


def latest_results(flat: DataFrame) -> DataFrame:
    """Newest scoring per (tenant, customer); ties on ``created_at`` go to the larger result id."""
    cols = ["tenant_id", "customer_id"] + [c for c in FLAT_COLUMNS if c not in ("tenant_id", "customer_id")]
    return latest_by(flat, ["tenant_id", "customer_id"], ["created_at", "result_id"], cols)


def latest_per_batch_customer(flat: DataFrame) -> DataFrame:
    """Newest scoring per (tenant, batch, customer) over rows that belong to a batch."""
    cols = [
        "tenant_id",
        "batch_id",
        "customer_id",
        "result_id",
        "cluster",
        "segment",
        "length",
        "recency",
        "frequency",
        "monetary",
        "created_at",
    ]
    batched = flat.filter(F.col("batch_id").isNotNull())
    return latest_by(batched, ["tenant_id", "batch_id", "customer_id"], ["created_at", "result_id"], cols)


def lookup_results(flat: DataFrame, keys: DataFrame) -> DataFrame:
    """Latest result of each requested ``(batch_id, customer_id)`` key that exists."""
    found = flat.join(keys.select("batch_id", "customer_id").distinct(), ["batch_id", "customer_id"], "left_semi")
    return latest_per_batch_customer(found)


def answer_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """One row per request with the newest stored result of its tenant, batch and customer.

    Only results whose key was asked for are reduced to their newest row; a request without a
    match, or with a null in its key, has ``found`` false and nulls after it.
    """
    keys = ["tenant_id", "batch_id", "customer_id"]
    given = ["result_id", "cluster", "pattern", "segment", "recommendation", "fuzzy_membership", "lrfm", "source", "created_at"]
    asked = results.join(requests.select(*keys).distinct(), keys, "left_semi")
    newest = asked.groupBy(*keys).agg(F.max_by(F.struct(*given), F.struct("created_at", "result_id")).alias("_r"))
    found = F.col("_r").isNotNull().alias("found")
    return requests.join(newest, keys, "left").select("request_id", *keys, found, *(F.col(f"_r.{c}") for c in given))


def top_per_group(df: DataFrame, groups: list[str], order, limit: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of each group under ``order``, numbered from 1 as ``position``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    kept = ranked.filter((F.col("_rn") > offset) & (F.col("_rn") <= offset + limit))
    return kept.withColumn("position", (F.col("_rn") - F.lit(offset)).cast("int")).drop("_rn")


def recent_results(flat: DataFrame, limit: int = 50) -> DataFrame:
    """Each tenant's ``limit`` newest results, position 1 the newest."""
    top = top_per_group(flat, ["tenant_id"], [F.desc("created_at"), F.desc("result_id")], limit)
    return top.select(
        "tenant_id", "position", "result_id", "batch_id", "customer_id", "cluster", "segment", "source", "created_at"
    )


def batch_results(flat: DataFrame, limit: int = 500, skip: int = 0) -> DataFrame:
    """One page of every batch: newest first, positions ``skip+1 .. skip+limit`` renumbered from 1."""
    batched = flat.filter(F.col("batch_id").isNotNull())
    top = top_per_group(
        batched, ["tenant_id", "batch_id"], [F.desc("created_at"), F.desc("result_id")], limit, skip
    )
    return top.select(
        "tenant_id",
        "batch_id",
        "position",
        "result_id",
        "customer_id",
        "cluster",
        "segment",
        "length",
        "recency",
        "frequency",
        "monetary",
        "created_at",
    )


def batch_history(log: DataFrame, limit: int = 50) -> DataFrame:
    """Each tenant's ``limit`` most recent batches with row count and start time."""
    batches = (
        log.filter(F.col("batch_id").isNotNull())
        .groupBy("tenant_id", "batch_id", "source")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("started_at"))
    )
    top = top_per_group(
        batches, ["tenant_id"], [F.desc("started_at"), F.asc("batch_id"), F.asc("source")], limit
    )
    return top.select("tenant_id", "position", "batch_id", "source", "rows", "started_at")


def segment_migration(log: DataFrame) -> DataFrame:
    """Per tenant, customers moving from the segment of their previous scoring to that of their latest.

    Only customers scored at least twice count.  The two newest scorings per
    customer come from ``row_number() <= 2``, which Spark limits map-side, so a
    customer rescored millions of times ships at most two rows per partition.
    """
    keyed = log.filter(F.col("customer_id").isNotNull())
    last_two = top_per_group(keyed, ["tenant_id", "customer_id"], [F.desc("created_at"), F.desc("result_id")], 2)
    pairs = last_two.groupBy("tenant_id", "customer_id").agg(
        F.max(F.when(F.col("position") == 2, F.col("segment"))).alias("from_segment"),
        F.max(F.when(F.col("position") == 1, F.col("segment"))).alias("to_segment"),
        F.count(F.lit(1)).alias("_n"),
    )
    moved = pairs.filter(F.col("_n") == 2)
    return moved.groupBy("tenant_id", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
