"""Customer populations built from the scoring log and the shared baseline.

Three different populations exist on purpose:

* current customers: one row per customer and tenant, the tenant's newest
  scoring winning over the baseline (dashboards, directory, KPIs);
* the distribution population: every scoring with LRFM plus baseline
  customers the tenant never rescored (distribution and scatter charts);
* segment events: every log row and every dated baseline row, no
  de-duplication (trend charts).

The baseline is shared by every tenant.  The tenants that scored a customer
are found with one join on the customer id; the remaining tenants (a small,
checked list) are attached to each baseline row as an exploded array, a
projection after the shuffle rather than a join of tenants x baseline rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.functions.numbers import parse_lenient_double

# Upper bound on the number of tenants attached to shared rows as a literal list.
MAX_TENANTS = 100_000
UNKNOWN_SEGMENT_NAME = "Unknown"

BASELINE_COLUMNS = [
    "customer_id",
    "length",
    "recency",
    "frequency",
    "monetary",
    "cluster",
    "segment",
    "pattern",
    "recommendation",
    "last_transaction_date",
    "joined_date",
]


def clean_baseline(raw: DataFrame) -> DataFrame:
    """Lenient baseline: bad numbers 0, null cluster 0, null segment 'Unknown', one row per customer.

    Among a customer's rows the kept one has the smallest recency, then the
    largest monetary, then the smallest cluster, then the smallest segment.
    """
    typed = raw.select(
        "customer_id",
        *[parse_lenient_double(c).alias(c) for c in ("length", "recency", "frequency", "monetary")],
        F.coalesce(F.col("cluster"), F.lit(0)).alias("cluster"),
        F.coalesce(F.col("segment"), F.lit(UNKNOWN_SEGMENT_NAME)).alias("segment"),
        "pattern",
        "recommendation",
        "last_transaction_date",
        "joined_date",
    )
    rest = [c for c in BASELINE_COLUMNS if c != "customer_id"]
    best = typed.groupBy("customer_id").agg(
        F.min_by(F.struct(*rest), F.struct(F.col("recency"), -F.col("monetary"), F.col("cluster"), F.col("segment")))
        .alias("_b")
    )
    return best.select("customer_id", *[F.col(f"_b.{c}").alias(c) for c in rest])


def tenant_ids(log: DataFrame) -> list:
    """Distinct tenants of the log (a small, checked list)."""
    rows = log.select("tenant_id").distinct().limit(MAX_TENANTS + 1).collect()
    if len(rows) > MAX_TENANTS:
        raise ValueError(f"more than {MAX_TENANTS} tenants; pair the shared rows with a join instead")
    return sorted(r[0] for r in rows if r[0] is not None) + ([None] if any(r[0] is None for r in rows) else [])


def for_each_tenant(shared: DataFrame, tenants: list) -> DataFrame:
    """One copy of every shared row per tenant, with a ``tenant_id`` column."""
    arr = F.array(*[F.lit(t).cast("int") for t in tenants]) if tenants else F.array().cast("array<int>")
    return shared.withColumn("tenant_id", F.explode(arr))


def for_tenants_except(shared: DataFrame, scored: DataFrame, tenants: list) -> DataFrame:
    """Shared rows copied to every tenant except those listed for the row's customer in ``scored``.

    ``scored`` holds (tenant_id, customer_id) pairs.  It is reduced to the set
    of tenants per customer and joined to the shared rows on the customer id
    only, so the shuffle is the shared rows plus the scored pairs; copying to
    tenants happens after it, as a projection.
    """
    per_customer = (
        scored.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set("tenant_id").alias("_scored_by"))
    )
    every = F.array(*[F.lit(t).cast("int") for t in tenants]) if tenants else F.array().cast("array<int>")
    joined = shared.join(per_customer, "customer_id", "left")
    remaining = F.array_except(every, F.coalesce(F.col("_scored_by"), F.array().cast("array<int>")))
    return joined.withColumn("tenant_id", F.explode(remaining)).drop("_scored_by")


def current_customers(latest: DataFrame, baseline: DataFrame, tenants: list) -> DataFrame:
    """Each tenant's newest scorings plus the baseline customers it has not scored; one row per customer."""
    log_side = latest.select(
        "tenant_id",
        "customer_id",
        "cluster",
        "segment",
        "length",
        "recency",
        "frequency",
        "monetary",
        F.lit(True).alias("from_log"),
    )
    shared = baseline.select("customer_id", "cluster", "segment", "length", "recency", "frequency", "monetary")
    not_scored = for_tenants_except(shared, latest.select("tenant_id", "customer_id"), tenants)
    return log_side.unionByName(not_scored.withColumn("from_log", F.lit(False)))


def baseline_not_rescored(log: DataFrame, baseline: DataFrame, tenants: list) -> DataFrame:
    """Per tenant, baseline customers absent from the tenant's log rows that carry LRFM."""
    scored = log.filter(F.col("lrfm").isNotNull()).select("tenant_id", "customer_id")
    shared = baseline.select("customer_id", "cluster", "segment", "recency", "frequency", "monetary")
    return for_tenants_except(shared, scored, tenants).select(
        "tenant_id", "customer_id", "cluster", "segment", "recency", "frequency", "monetary"
    )


def distribution_population(flat: DataFrame, not_rescored: DataFrame, max_frequency: float = 10) -> DataFrame:
    """Every scoring with LRFM plus unrescored baseline customers, frequency at most ``max_frequency``."""
    blank = F.col("customer_id").isNull() | (F.col("customer_id") == F.lit(""))
    log_side = flat.filter(F.col("has_lrfm")).select(
        "tenant_id",
        F.col("result_id").alias("row_ref"),
        F.when(blank, F.concat(F.lit("db-anon-"), F.col("result_id").cast("string")))
        .otherwise(F.col("customer_id"))
        .alias("customer_id"),
        "cluster",
        "segment",
        "recency",
        "frequency",
        "monetary",
        F.lit(True).alias("from_log"),
    )
    base_side = not_rescored.select(
        "tenant_id",
        F.lit(None).cast("bigint").alias("row_ref"),
        "customer_id",
        "cluster",
        "segment",
        "recency",
        "frequency",
        "monetary",
        F.lit(False).alias("from_log"),
    )
    return log_side.unionByName(base_side).filter(F.col("frequency") <= F.lit(float(max_frequency)))


def log_events(log: DataFrame) -> DataFrame:
    """Dated segment events of the log: transaction date, else the day of ``created_at``."""
    return log.select(
        "tenant_id",
        "segment",
        F.coalesce(F.col("transaction_date"), F.to_date("created_at")).alias("event_date"),
        F.lit(True).alias("from_log"),
    )


def baseline_events(raw_baseline: DataFrame) -> DataFrame:
    """Dated segment events of the shared baseline (every dated row, repeats kept)."""
    return raw_baseline.filter(F.col("last_transaction_date").isNotNull()).select(
        F.coalesce(F.col("segment"), F.lit(UNKNOWN_SEGMENT_NAME)).alias("segment"),
        F.col("last_transaction_date").alias("event_date"),
        F.lit(False).alias("from_log"),
    )


def segment_events(log: DataFrame, raw_baseline: DataFrame, tenants: list) -> DataFrame:
    """Per tenant, all dated segment events from the log and the baseline, without de-duplication."""
    shared = for_each_tenant(baseline_events(raw_baseline), tenants)
    return log_events(log).unionByName(shared.select("tenant_id", "segment", "event_date", "from_log"))
