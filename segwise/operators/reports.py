"""Dashboard reports over the customer populations.

All reports are grouped aggregations with partial aggregation; per-tenant
pages and samples use ``row_number() <= k`` (a map-side group limit), and
per-tenant totals are separate aggregates joined back on the tenant key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.operators.history import top_per_group

# Chart colours of clusters 0-3, of any other cluster, and of the all-customers row.
CLUSTER_COLORS = ["#ef4444", "#06b6d4", "#f97316", "#22c55e"]
OTHER_CLUSTER_COLOR = "#94a3b8"
OVERALL_COLOR = "#18181b"
OVERALL_ID = "all"
OVERALL_NAME = "All Customers"
OVERALL_DESCRIPTION = "Global overview of all segmented customers."
SEGMENT_DESCRIPTION = "Customers in the %s segment."


def tenant_kpis(current: DataFrame) -> DataFrame:
    """Customer count, mean monetary and most common segment (ties: smallest name) per tenant."""
    per_segment = current.groupBy("tenant_id", "segment").agg(F.count(F.lit(1)).alias("n"))
    top = per_segment.groupBy("tenant_id").agg(
        F.min_by("segment", F.struct((-F.col("n")).alias("n"), F.col("segment").alias("s"))).alias("top_segment")
    )
    totals = current.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("total_customers"), F.avg("monetary").alias("avg_monetary")
    )
    return totals.join(top, "tenant_id").select("tenant_id", "total_customers", "avg_monetary", "top_segment")


def _color(cluster: Column) -> Column:
    expr = F.lit(OTHER_CLUSTER_COLOR)
    for i in reversed(range(len(CLUSTER_COLORS))):
        expr = F.when(cluster == F.lit(i), F.lit(CLUSTER_COLORS[i])).otherwise(expr)
    return expr


def _exact(col: str) -> Column:
    """A double as an exact decimal, so sums (and their rounding) do not depend on row order."""
    return F.col(col).cast("decimal(30,8)")


def segment_distribution(population: DataFrame) -> DataFrame:
    """Count and mean R, F, M (2 places) per tenant, cluster and segment, plus one all-customers row per tenant."""
    grouped = population.groupingSets(
        [["tenant_id", "cluster", "segment"], ["tenant_id"]], "tenant_id", "cluster", "segment"
    ).agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(_exact(c)).alias(a) for c, a in (("recency", "r"), ("frequency", "f"), ("monetary", "m"))],
    )
    overall = F.col("_g") != F.lit(0)
    return grouped.select(
        "tenant_id",
        F.when(overall, F.lit(OVERALL_ID)).otherwise(F.col("cluster").cast("string")).alias("segment_id"),
        F.when(overall, F.lit(None).cast("int")).otherwise(F.col("cluster")).alias("cluster"),
        F.when(overall, F.lit(OVERALL_NAME)).otherwise(F.col("segment")).alias("segment_name"),
        "customers",
        F.round("r", 2).cast("double").alias("avg_recency"),
        F.round("f", 2).cast("double").alias("avg_frequency"),
        F.round("m", 2).cast("double").alias("avg_monetary"),
        F.when(overall, F.lit(OVERALL_COLOR)).otherwise(_color(F.col("cluster"))).alias("color"),
        F.when(overall, F.lit(OVERALL_DESCRIPTION))
        .otherwise(F.format_string(SEGMENT_DESCRIPTION, F.col("segment")))
        .alias("description"),
    )


def _unit_uniform(seed: int, salt: str, *cols: Column) -> Column:
    """Seeded uniform number in [0, 1) from a hash of the row's identity."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return h.cast("double") / F.lit(float(1 << 53))


def scatter_sample(population: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Per tenant, a seeded uniform sample of at most ``n`` rows with recency and frequency jitter.

    Each row draws a seeded hash key; the ``n`` smallest keys per tenant form
    a uniform sample without replacement, independent of partitioning.
    """
    ident = [F.col("tenant_id"), F.col("row_ref"), F.col("customer_id")]
    keyed = population.withColumn("_k", _unit_uniform(seed, "pick", *ident))
    picked = top_per_group(keyed, ["tenant_id"], [F.col("_k"), F.col("row_ref"), F.col("customer_id")], n)
    jitter_r = _unit_uniform(seed, "recency", *ident) * F.lit(0.8) - F.lit(0.4)
    jitter_f = _unit_uniform(seed, "frequency", *ident) * F.lit(0.6) - F.lit(0.3)
    return picked.select(
        "tenant_id",
        "customer_id",
        "cluster",
        "segment",
        F.greatest(F.lit(0.1), F.col("recency") + jitter_r).alias("recency"),
        F.greatest(F.lit(0.1), F.col("frequency") + jitter_f).alias("frequency"),
        "monetary",
    )


def segment_names(current: DataFrame) -> DataFrame:
    """Per tenant, the distinct non-null segments in binary order, numbered from 1."""
    names = current.filter(F.col("segment").isNotNull()).select("tenant_id", "segment").distinct()
    w = Window.partitionBy("tenant_id").orderBy("segment")
    return names.select("tenant_id", F.row_number().over(w).cast("int").alias("position"), "segment")


def customer_directory(current: DataFrame, max_date: dt.date) -> DataFrame:
    """Id, segment, order count, amount and join date (max_date + 1 - (trunc L + trunc R) days)."""
    days = F.col("length").cast("bigint") + F.col("recency").cast("bigint")
    joined = F.date_sub(F.lit(max_date + dt.timedelta(days=1)), days.cast("int"))
    return current.select(
        "tenant_id",
        "customer_id",
        "segment",
        F.col("frequency").cast("bigint").alias("orders"),
        F.col("monetary").alias("amount"),
        joined.alias("joined"),
        "from_log",
    )


def _page_size(per_page: int) -> int:
    return max(1, min(100, per_page))


def rows_up_to_page(page: int, per_page: int) -> int:
    """How many of a tenant's first customers the pages up to ``page`` can show."""
    return _page_size(per_page) * max(1, page)


def customer_page(directory: DataFrame, page: int = 1, per_page: int = 10, totals: DataFrame | None = None) -> DataFrame:
    """One page per tenant (log rows first, then id with null first) with total and page count.

    With ``totals`` (``tenant_id``, ``total``) the directory needs to hold only each tenant's first
    ``rows_up_to_page`` customers.
    """
    if totals is None:
        totals = directory.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("total"))
    wanted = rows_up_to_page(page, per_page)
    per_page = _page_size(per_page)
    pages = F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(per_page))).cast("int")
    # The page number is clamped into 1..pages per tenant, so it is applied after the totals are known.
    rows = top_per_group(
        directory,
        ["tenant_id"],
        [F.desc("from_log"), F.asc_nulls_first("customer_id")],
        wanted,
    )
    joined = rows.join(totals, "tenant_id").withColumn("pages", pages)
    current_page = F.least(F.lit(max(1, page)), F.col("pages"))
    lo = (current_page - 1) * per_page
    kept = joined.filter((F.col("position") > lo) & (F.col("position") <= lo + per_page))
    return kept.select(
        "tenant_id",
        (F.col("position") - lo).cast("int").alias("position"),
        "customer_id",
        "segment",
        "orders",
        "amount",
        "joined",
        "total",
        "pages",
    )


def filter_customers(df: DataFrame, search: str | None = None, segment: str | None = None, literal: bool = False):
    """Case-insensitive search inside the id (a regular expression unless ``literal``) and segment equality."""
    out = df
    if search:
        if literal:
            out = out.filter(F.lower(F.col("customer_id")).contains(search.lower()))
        else:
            out = out.filter(F.col("customer_id").rlike("(?i)" + search))
    if segment and segment.lower() != "all":
        out = out.filter(F.lower(F.col("segment")) == F.lit(segment.lower()))
    return out


def tenant_segment_mix(current: DataFrame, clean_base: DataFrame) -> DataFrame:
    """Share of each tenant's current customers per segment next to the segment's share of the baseline."""
    counts = current.groupBy("tenant_id", "segment").agg(F.count(F.lit(1)).alias("customers"))
    totals = current.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_total"))
    base_total = clean_base.count()
    base_share = clean_base.groupBy("segment").agg(
        (F.count(F.lit(1)) / F.lit(float(max(base_total, 1)))).alias("baseline_share")
    )
    out = counts.join(totals, "tenant_id").join(
        base_share, counts["segment"].eqNullSafe(base_share["segment"]), "left"
    )
    return out.select(
        "tenant_id",
        counts["segment"],
        "customers",
        (F.col("customers") / F.col("_total")).alias("share"),
        F.coalesce(F.col("baseline_share"), F.lit(0.0)).alias("baseline_share"),
    )


TREND_GRAINS = {
    "day": ("dd MMM", None),
    "week": ("dd MMM", "week"),
    "month": ("MMM yyyy", "month"),
}


def trend_grain(start: dt.date, end: dt.date) -> str:
    """Bucket size of a trend: days up to 31 days, weeks up to 365, months beyond."""
    span = (end - start).days
    if span <= 31:
        return "day"
    if span <= 365:
        return "week"
    return "month"


def segment_trends(events: DataFrame, start: dt.date, end: dt.date, grain: str | None = None) -> DataFrame:
    """Segment event counts per tenant, period and segment between ``start`` and ``end`` (both included)."""
    grain = grain or trend_grain(start, end)
    label_fmt, trunc = TREND_GRAINS[grain]
    in_range = events.filter(
        (F.col("event_date") >= F.lit(start)) & (F.col("event_date") <= F.lit(end))
    )
    period = F.col("event_date") if trunc is None else F.trunc("event_date", trunc)
    counted = in_range.groupBy("tenant_id", period.alias("period_start"), "segment").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counted.select(
        "tenant_id",
        "period_start",
        F.date_format("period_start", label_fmt).alias("label"),
        "segment",
        "events",
    )
