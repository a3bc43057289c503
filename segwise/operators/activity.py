"""Shopper activity: first purchase, daily actives, new customers and bucketed charts.

Charts count distinct shoppers per time bucket and shoppers whose first ever
purchase falls in the bucket, over a complete run of buckets (gaps are 0).
The bucket run is generated from the parameters (at most a few dozen rows)
and left-joined to the per-bucket aggregates, which are just as small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwise.functions.dates import floor_div, micros_between, ntz_literal

HOUR = 3_600_000_000
DAY = 24 * HOUR

# Chart presets: bucket size and label layout.
CHART_PRESETS = {
    "today": (HOUR, "HH:mm"),
    "this month": (DAY, "dd MMM"),
    "last 7 days": (6 * HOUR, "dd MMM HH:mm"),
}


def timed_lines(prepared: DataFrame) -> DataFrame:
    """Prepared lines that carry an order time (and therefore count for activity)."""
    return prepared.filter(F.col("order_time").isNotNull() & F.col("user_id").isNotNull())


def first_seen(prepared: DataFrame) -> DataFrame:
    """Earliest order time per shopper over all history."""
    return timed_lines(prepared).groupBy("user_id").agg(F.min("order_time").alias("first_seen"))


def daily_active_shoppers(prepared: DataFrame) -> DataFrame:
    """Distinct shoppers, distinct orders and revenue per calendar day."""
    return (
        timed_lines(prepared)
        .groupBy(F.to_date("order_time").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("active_shoppers"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


def active_shoppers_approx(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct shoppers per day, for very large histories."""
    return (
        timed_lines(prepared)
        .groupBy(F.to_date("order_time").alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_active_shoppers"))
    )


def new_customers_daily(seen: DataFrame) -> DataFrame:
    """Shoppers whose first purchase falls on each day."""
    return seen.groupBy(F.to_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_customers"))


def period_change(series: DataFrame, order_col: str, value_col: str, out_col: str = "pct_change") -> DataFrame:
    """Percent change against the previous row (2 places); from 0 it is 100 if positive, else 0.

    ``series`` is already one row per period (days, months), so the single
    ordered window runs over a calendar-sized input.
    """
    prev = F.lag(value_col).over(Window.orderBy(order_col))
    cur = F.col(value_col)
    pct = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(cur > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
        .otherwise(F.round((cur - prev) / prev * F.lit(100.0), 2))
    )
    return series.withColumn(out_col, pct)


def chart_range(preset: str, target_day: dt.date, min_day: dt.date, max_day: dt.date) -> tuple[dt.datetime, int]:
    """Start time and number of buckets of a preset; the target day is clamped into [min_day, max_day]."""
    size, _ = CHART_PRESETS[preset]
    target = min(max(target_day, min_day), max_day)
    if preset == "today":
        start = target
    elif preset == "this month":
        start = max(min_day, target.replace(day=1))
    else:
        start = max(min_day, target - dt.timedelta(days=6))
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(target + dt.timedelta(days=1), dt.time())
    n = int((hi - lo).total_seconds() * 1_000_000) // size
    return lo, n


def activity_chart(
    spark: SparkSession,
    prepared: DataFrame,
    preset: str,
    target_day: dt.date,
    min_day: dt.date,
    max_day: dt.date,
) -> DataFrame:
    """Active and new shoppers per bucket of a preset range, every bucket present.

    No usable input rows at all gives no rows.
    """
    size, label_fmt = CHART_PRESETS[preset]
    lo, n = chart_range(preset, target_day, min_day, max_day)
    lines = timed_lines(prepared)
    if not lines.take(1):
        return spark.createDataFrame(
            [], "bucket_start timestamp_ntz, label string, active_accounts bigint, new_customers bigint"
        )
    start = ntz_literal(lo)
    end = ntz_literal(lo + dt.timedelta(microseconds=n * size))

    def bucket(ts_col: str):
        return floor_div(micros_between(start, F.col(ts_col)), size).alias("_b")

    in_range = lines.filter((F.col("order_time") >= start) & (F.col("order_time") < end))
    active = in_range.groupBy(bucket("order_time")).agg(F.count_distinct("user_id").alias("active_accounts"))
    seen = first_seen(prepared)
    new = (
        seen.filter((F.col("first_seen") >= start) & (F.col("first_seen") < end))
        .groupBy(bucket("first_seen"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    buckets = spark.range(n).select(F.col("id").alias("_b"))
    out = buckets.join(active, "_b", "left").join(new, "_b", "left")
    bucket_start = F.timestamp_add("MICROSECOND", F.col("_b") * F.lit(size), start)
    return out.select(
        bucket_start.alias("bucket_start"),
        F.date_format(bucket_start, label_fmt).alias("label"),
        F.coalesce(F.col("active_accounts"), F.lit(0)).cast("bigint").alias("active_accounts"),
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
    )
