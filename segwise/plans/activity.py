"""Shopper activity jobs over the order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from segwise.operators import activity
from segwise.plans.lines import prepare_lines

# The dashboard's default data window.
WINDOW_START = dt.date(2018, 3, 1)
WINDOW_END = dt.date(2018, 3, 31)


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest purchase time of every shopper over all history."""
    return activity.first_seen(prepare_lines(spark, tables_dir))


def daily_active_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shoppers, orders and revenue per day."""
    return activity.daily_active_shoppers(prepare_lines(spark, tables_dir))


def active_shoppers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct shoppers per day (HyperLogLog++)."""
    return activity.active_shoppers_approx(prepare_lines(spark, tables_dir))


def new_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers whose first purchase falls on each day."""
    return activity.new_customers_daily(first_seen(spark, tables_dir))


def active_shoppers_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day percent change of daily active shoppers."""
    daily = daily_active_shoppers(spark, tables_dir).select("day", "active_shoppers")
    return activity.period_change(daily, "day", "active_shoppers")


def _chart(spark, tables_dir, preset, target_day, min_day, max_day):
    return activity.activity_chart(spark, prepare_lines(spark, tables_dir), preset, target_day, min_day, max_day)


def activity_chart_today(
    spark: SparkSession, tables_dir: str, target_day=WINDOW_END, min_day=WINDOW_START, max_day=WINDOW_END
) -> DataFrame:
    """Hourly active and new shoppers on the target day."""
    return _chart(spark, tables_dir, "today", target_day, min_day, max_day)


def activity_chart_month(
    spark: SparkSession, tables_dir: str, target_day=WINDOW_END, min_day=WINDOW_START, max_day=WINDOW_END
) -> DataFrame:
    """Daily active and new shoppers from the month start to the target day."""
    return _chart(spark, tables_dir, "this month", target_day, min_day, max_day)


def activity_chart_week(
    spark: SparkSession, tables_dir: str, target_day=WINDOW_END, min_day=WINDOW_START, max_day=WINDOW_END
) -> DataFrame:
    """Six-hourly active and new shoppers over the last seven days."""
    return _chart(spark, tables_dir, "last 7 days", target_day, min_day, max_day)
