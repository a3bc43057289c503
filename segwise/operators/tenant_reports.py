"""Per-tenant reports computed without pairing the shared baseline with every tenant.

A tenant's current customers are its newest scorings plus every baseline
customer it has not scored.  Counts and sums over that population split
exactly into three parts:

* the tenant's own log rows, aggregated per tenant;
* the baseline, aggregated once and copied to each tenant (a few rows per
  segment, not one per customer);
* minus the baseline customers the tenant did score, found by joining the
  tenant's scored ids to the baseline on the customer id.

So the work grows with the log and the baseline, not with tenants x baseline.
The same split serves segment events: baseline events are counted once per
period and segment, then copied to each tenant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.operators.population import for_each_tenant
from segwise.operators.reports import (
    OVERALL_COLOR,
    OVERALL_DESCRIPTION,
    OVERALL_ID,
    OVERALL_NAME,
    SEGMENT_DESCRIPTION,
    TREND_GRAINS,
    _color,
)


def _exact(col: str) -> Column:
    return F.col(col).cast("decimal(30,8)")


def segment_totals(latest: DataFrame, clean_base: DataFrame, tenants: list) -> DataFrame:
    """Rows and monetary sum per (tenant, segment) of the tenant's current customers (zero groups dropped)."""
    log_side = latest.groupBy("tenant_id", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_exact("monetary")).alias("m")
    )
    base = clean_base.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.sum(_exact("monetary")).alias("m"))
    scored_ids = latest.filter(F.col("customer_id").isNotNull()).select("tenant_id", "customer_id")
    overlap = (
        scored_ids.join(clean_base.select("customer_id", "segment", "monetary"), "customer_id")
        .groupBy("tenant_id", "segment")
        .agg((-F.count(F.lit(1))).alias("n"), (-F.sum(_exact("monetary"))).alias("m"))
    )
    parts = log_side.unionByName(for_each_tenant(base, tenants).select("tenant_id", "segment", "n", "m")).unionByName(
        overlap
    )
    totals = parts.groupBy("tenant_id", "segment").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    return totals.filter(F.col("n") > 0)


def tenant_kpis(totals: DataFrame) -> DataFrame:
    """Customer count, mean monetary and most common segment (ties: smallest name) per tenant."""
    return totals.groupBy("tenant_id").agg(
        F.sum("n").cast("bigint").alias("total_customers"),
        (F.sum("m") / F.sum("n")).cast("double").alias("avg_monetary"),
        F.min_by("segment", F.struct((-F.col("n")).alias("n"), F.col("segment").alias("s"))).alias("top_segment"),
    )


def tenant_segment_mix(totals: DataFrame, clean_base: DataFrame) -> DataFrame:
    """Each tenant's share per segment next to the segment's share of the baseline."""
    base_total = clean_base.count()
    base_share = clean_base.groupBy("segment").agg(
        (F.count(F.lit(1)) / F.lit(float(max(base_total, 1)))).alias("baseline_share")
    )
    per_tenant = totals.groupBy("tenant_id").agg(F.sum("n").alias("_total"))
    out = totals.join(per_tenant, "tenant_id").join(
        base_share, totals["segment"].eqNullSafe(base_share["segment"]), "left"
    )
    return out.select(
        "tenant_id",
        totals["segment"],
        F.col("n").cast("bigint").alias("customers"),
        (F.col("n") / F.col("_total")).alias("share"),
        F.coalesce(F.col("baseline_share"), F.lit(0.0)).alias("baseline_share"),
    )


def segment_names(totals: DataFrame) -> DataFrame:
    """Per tenant, its non-null segments in binary order, numbered from 1 (a handful per tenant)."""
    names = totals.filter(F.col("segment").isNotNull()).select("tenant_id", "segment")
    w = Window.partitionBy("tenant_id").orderBy("segment")
    return names.select("tenant_id", F.row_number().over(w).cast("int").alias("position"), "segment")


def segment_trends(log_events: DataFrame, base_events: DataFrame, tenants: list, start, end, grain: str) -> DataFrame:
    """Segment event counts per tenant, period and segment; baseline events are counted once, then copied."""
    label_fmt, trunc = TREND_GRAINS[grain]

    def counted(df: DataFrame, keys: list[str]) -> DataFrame:
        in_range = df.filter((F.col("event_date") >= F.lit(start)) & (F.col("event_date") <= F.lit(end)))
        period = F.col("event_date") if trunc is None else F.trunc("event_date", trunc)
        return in_range.groupBy(*keys, period.alias("period_start"), "segment").agg(F.count(F.lit(1)).alias("events"))

    log_side = counted(log_events, ["tenant_id"])
    base_side = for_each_tenant(counted(base_events, []), tenants).select("tenant_id", "period_start", "segment", "events")
    summed = log_side.unionByName(base_side).groupBy("tenant_id", "period_start", "segment").agg(
        F.sum("events").cast("bigint").alias("events")
    )
    return summed.select(
        "tenant_id", "period_start", F.date_format("period_start", label_fmt).alias("label"), "segment", "events"
    )


def trend_ranges(requests: list[tuple[str, dt.date | None, dt.date | None]], today: dt.date) -> list[tuple[str, dt.date, dt.date, str]]:
    """The name, start, end and grain of each request for trends; both ends count.

    A missing end is ``today`` and a missing start gives 30 dates.  Ranges of up to 31 days are
    told by day, up to 365 by week (from Monday), longer ones by month.
    """
    asked = []
    for name, start, end in requests:
        end = end or today
        start = start or end - dt.timedelta(days=29)
        days = (end - start).days
        asked.append((name, start, end, "day" if days <= 31 else "week" if days <= 365 else "month"))
    return asked


def trends_on_request(daily: DataFrame, asked: list[tuple[str, dt.date, dt.date, str]]) -> DataFrame:
    """Answer trend requests (see ``trend_ranges``) from daily event counts per tenant and segment."""
    ranges = daily.sparkSession.createDataFrame(asked, "request string, start date, end date, grain string")
    found = daily.join(F.broadcast(ranges), F.col("period_start").between(F.col("start"), F.col("end")))
    period = F.when(F.col("grain") == "day", F.col("period_start")).otherwise(F.expr("cast(date_trunc(grain, period_start) as date)"))
    counted = found.groupBy("request", "tenant_id", "grain", period.alias("period_start"), "segment").agg(F.sum("events").alias("events"))
    label = F.when(F.col("grain") == "month", F.date_format("period_start", "MMM yyyy")).otherwise(F.date_format("period_start", "dd MMM"))
    return counted.select("request", "tenant_id", "grain", "period_start", label.alias("label"), "segment", "events")


def kpi_changes(flat: DataFrame, clean_base: DataFrame) -> DataFrame:
    """Customer count and mean monetary value of each tenant at its months' ends, with percent changes.

    A customer's newest scoring of a month replaces what the tenant knew of the customer before:
    an earlier scoring or the shared baseline.  Summing these differences over the months gives
    the totals, so no month looks at all customers again.
    """
    dated = flat.where("created_at is not null").withColumn("month", F.trunc("created_at", "month"))
    newest = dated.groupBy("tenant_id", "customer_id", "month").agg(
        F.max_by(_exact("monetary"), F.struct("created_at", "result_id")).alias("m")
    )
    known = F.lag(F.struct("m")).over(Window.partitionBy("tenant_id", "customer_id").orderBy("month"))
    base = clean_base.where("customer_id is not null").select("customer_id", _exact("monetary").alias("base"), F.lit(True).alias("in_base"))
    steps = newest.withColumn("known", known).join(base, "customer_id", "left")
    none = F.lit(0).cast("decimal(30,8)")
    before = F.when(F.col("known").isNotNull(), F.col("known.m")).otherwise(F.col("base"))
    added = F.when(F.col("known").isNull() & F.col("in_base").isNull(), 1).otherwise(0)
    monthly = steps.groupBy("tenant_id", "month").agg(
        F.sum(added).alias("n"), F.sum(F.coalesce("m", none) - F.coalesce(before, none)).alias("m")
    )
    shared = clean_base.agg(F.count("*").alias("base_n"), F.coalesce(F.sum(_exact("monetary")), none).alias("base_m"))
    so_far = Window.partitionBy("tenant_id").orderBy("month")
    n = F.sum("n").over(so_far) + F.col("base_n")
    # One row holds the totals of the baseline.
    totals = monthly.join(F.broadcast(shared)).select("tenant_id", "month", n.alias("total_customers"), (F.sum("m").over(so_far) + F.col("base_m")).alias("m"))
    values = totals.withColumn("avg_monetary", (F.col("m") / F.col("total_customers")).cast("double"))

    def change(name: str) -> Column:
        now, last = F.col(name), F.lag(name).over(so_far)
        grown = F.when(now > 0, 100.0).otherwise(0.0)
        return F.when(last == 0, grown).otherwise(F.round((now - last) / last * 100, 2))

    changes = change("total_customers").alias("customers_change"), change("avg_monetary").alias("monetary_change")
    return values.select("tenant_id", "month", "total_customers", "avg_monetary", *changes)


def segment_distribution(
    flat: DataFrame, log: DataFrame, clean_base: DataFrame, tenants: list, max_frequency: float = 10
) -> DataFrame:
    """Count and exact mean R, F, M per tenant, cluster and segment of the distribution population, plus all.

    The population is every scoring with LRFM plus the baseline customers the
    tenant never scored with LRFM, at most ``max_frequency`` orders.
    """
    cap = F.col("frequency") <= F.lit(float(max_frequency))
    stats = [
        F.count(F.lit(1)).alias("n"),
        F.sum(_exact("recency")).alias("r"),
        F.sum(_exact("frequency")).alias("f"),
        F.sum(_exact("monetary")).alias("m"),
    ]
    keys = ["tenant_id", "cluster", "segment"]
    log_side = flat.filter(F.col("has_lrfm") & cap).groupBy(*keys).agg(*stats)
    base = clean_base.filter(cap)
    base_side = for_each_tenant(base.groupBy("cluster", "segment").agg(*stats), tenants).select(*keys, "n", "r", "f", "m")
    scored_ids = (
        log.filter(F.col("lrfm").isNotNull() & F.col("customer_id").isNotNull())
        .select("tenant_id", "customer_id")
        .distinct()
    )
    overlap = scored_ids.join(base.select("customer_id", "cluster", "segment", "recency", "frequency", "monetary"), "customer_id")
    overlap_side = overlap.groupBy(*keys).agg(
        (-F.count(F.lit(1))).alias("n"),
        (-F.sum(_exact("recency"))).alias("r"),
        (-F.sum(_exact("frequency"))).alias("f"),
        (-F.sum(_exact("monetary"))).alias("m"),
    )
    groups = (
        log_side.unionByName(base_side)
        .unionByName(overlap_side)
        .groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in ("n", "r", "f", "m")])
        .filter(F.col("n") > 0)
    )
    overall = groups.groupBy("tenant_id").agg(*[F.sum(c).alias(c) for c in ("n", "r", "f", "m")])

    def mean(c: str) -> Column:
        return F.round(F.col(c) / F.col("n"), 2).cast("double")

    per_group = groups.select(
        "tenant_id",
        F.col("cluster").cast("string").alias("segment_id"),
        "cluster",
        F.col("segment").alias("segment_name"),
        F.col("n").cast("bigint").alias("customers"),
        mean("r").alias("avg_recency"),
        mean("f").alias("avg_frequency"),
        mean("m").alias("avg_monetary"),
        _color(F.col("cluster")).alias("color"),
        F.format_string(SEGMENT_DESCRIPTION, F.col("segment")).alias("description"),
    )
    all_row = overall.select(
        "tenant_id",
        F.lit(OVERALL_ID).alias("segment_id"),
        F.lit(None).cast("int").alias("cluster"),
        F.lit(OVERALL_NAME).alias("segment_name"),
        F.col("n").cast("bigint").alias("customers"),
        mean("r").alias("avg_recency"),
        mean("f").alias("avg_frequency"),
        mean("m").alias("avg_monetary"),
        F.lit(OVERALL_COLOR).alias("color"),
        F.lit(OVERALL_DESCRIPTION).alias("description"),
    )
    return per_group.unionByName(all_row)
