"""Customer dashboards: populations, KPIs, distribution, scatter, directory, search and trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.functions.dates import ntz_literal
from segwise.operators import population, reports, tenant_reports
from segwise.plans.history import flatten_results, latest_results, scoring_log
from segwise.sources.tables import read_table, table_exists

# Dashboard defaults: the latest data day, the trend ranges of each grain and the sample seed.
MAX_DATE = dt.date(2018, 3, 31)
DAILY_RANGE = (dt.date(2018, 3, 1), dt.date(2018, 3, 31))
WEEKLY_RANGE = (dt.date(2018, 1, 1), dt.date(2018, 6, 30))
MONTHLY_RANGE = (dt.date(2017, 7, 1), dt.date(2018, 12, 31))
SCATTER_SEED = 42
# Trend requests as a dashboard sends them (name, start, end), and the day they are sent on.
TODAY = dt.date(2018, 6, 30)
TREND_REQUESTS = [
    ("a", None, None),
    ("b", None, dt.date(2018, 4, 30)),
    ("c", dt.date(2018, 3, 1), dt.date(2018, 4, 1)),
    ("d", dt.date(2018, 3, 1), dt.date(2018, 4, 2)),
    ("e", dt.date(2017, 7, 1), dt.date(2018, 7, 1)),
    ("f", dt.date(2017, 6, 30), dt.date(2018, 7, 1)),
]


BASELINE_SCHEMA = (
    "customer_id string, length string, recency string, frequency string, monetary string, cluster int, "
    "segment string, pattern string, recommendation string, last_transaction_date date, joined_date date"
)


def raw_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared baseline as stored; an absent baseline is an empty table, not an error."""
    if not table_exists(spark, tables_dir, "baseline_snapshot"):
        return spark.createDataFrame([], BASELINE_SCHEMA)
    return read_table(spark, tables_dir, "baseline_snapshot")


def clean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared baseline read leniently, one row per customer."""
    return population.clean_baseline(raw_baseline(spark, tables_dir))


def _tenants(spark, tables_dir) -> list:
    return population.tenant_ids(scoring_log(spark, tables_dir))


def current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's newest scorings overlaid on the shared baseline."""
    return population.current_customers(
        latest_results(spark, tables_dir), clean_baseline(spark, tables_dir), _tenants(spark, tables_dir)
    )


def baseline_not_rescored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, baseline customers the tenant never rescored."""
    return population.baseline_not_rescored(
        scoring_log(spark, tables_dir), clean_baseline(spark, tables_dir), _tenants(spark, tables_dir)
    )


def distribution_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring with LRFM plus unrescored baseline customers, frequency at most 10."""
    return population.distribution_population(
        flatten_results(spark, tables_dir), baseline_not_rescored(spark, tables_dir)
    )


def segment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated segment events from the log and the baseline, per tenant."""
    return population.segment_events(
        scoring_log(spark, tables_dir), raw_baseline(spark, tables_dir), _tenants(spark, tables_dir)
    )


def _trends(spark, tables_dir, date_range, grain) -> DataFrame:
    start, end = date_range
    # The event date is derived, so its range cannot reach the scan; the same range on the
    # stored columns can, and lets Parquet skip row groups outside it.
    after_end = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    log = scoring_log(spark, tables_dir).filter(
        F.col("transaction_date").between(start, end)
        | (
            F.col("transaction_date").isNull()
            & (F.col("created_at") >= ntz_literal(dt.datetime.combine(start, dt.time())))
            & (F.col("created_at") < ntz_literal(after_end))
        )
    )
    return tenant_reports.segment_trends(
        population.log_events(log),
        population.baseline_events(raw_baseline(spark, tables_dir)),
        _tenants(spark, tables_dir),
        *date_range,
        grain,
    )


def segment_trends_on_request(spark: SparkSession, tables_dir: str, requests=TREND_REQUESTS, today: dt.date = TODAY) -> DataFrame:
    """Segment trends for any date range or none, by day, week or month as its length suggests.

    Events are counted per day once for all requests.
    """
    asked = tenant_reports.trend_ranges(requests, today)
    whole = min(start for _, start, _, _ in asked), max(end for _, _, end, _ in asked)
    return tenant_reports.trends_on_request(_trends(spark, tables_dir, whole, "day"), asked)


def kpi_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each tenant's customer count and mean monetary value."""
    return tenant_reports.kpi_changes(flatten_results(spark, tables_dir), clean_baseline(spark, tables_dir))


def _segment_totals(spark, tables_dir) -> DataFrame:
    return tenant_reports.segment_totals(
        latest_results(spark, tables_dir), clean_baseline(spark, tables_dir), _tenants(spark, tables_dir)
    )


def segment_trends_daily(spark: SparkSession, tables_dir: str, date_range=DAILY_RANGE) -> DataFrame:
    """Segment events per tenant, day and segment."""
    return _trends(spark, tables_dir, date_range, "day")


def segment_trends_weekly(spark: SparkSession, tables_dir: str, date_range=WEEKLY_RANGE) -> DataFrame:
    """Segment events per tenant, Monday-start week and segment."""
    return _trends(spark, tables_dir, date_range, "week")


def segment_trends_monthly(spark: SparkSession, tables_dir: str, date_range=MONTHLY_RANGE) -> DataFrame:
    """Segment events per tenant, calendar month and segment."""
    return _trends(spark, tables_dir, date_range, "month")


def tenant_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer count, mean monetary and top segment per tenant."""
    return tenant_reports.tenant_kpis(_segment_totals(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean R, F, M per tenant, cluster and segment, plus an all-customers row."""
    return tenant_reports.segment_distribution(
        flatten_results(spark, tables_dir),
        scoring_log(spark, tables_dir),
        clean_baseline(spark, tables_dir),
        _tenants(spark, tables_dir),
    )


def scatter_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = SCATTER_SEED) -> DataFrame:
    """Seeded uniform sample of at most n distribution points per tenant, jittered."""
    return reports.scatter_sample(distribution_population(spark, tables_dir), n, seed)


def segment_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted segment names per tenant."""
    return tenant_reports.segment_names(_segment_totals(spark, tables_dir))


def customer_directory(spark: SparkSession, tables_dir: str, max_date: dt.date = MAX_DATE) -> DataFrame:
    """Per tenant customer list with order count, amount and join date."""
    return reports.customer_directory(current_customers(spark, tables_dir), max_date)


def customer_page(spark: SparkSession, tables_dir: str, page: int = 1, per_page: int = 10) -> DataFrame:
    """One page of the customer list per tenant, with totals.

    A tenant's own scorings come first.  Where they do not fill the pages, the tenant has scored
    fewer customers than the pages hold, so twice that many of the baseline's first customers suffice.
    """
    baseline = clean_baseline(spark, tables_dir).orderBy(F.asc_nulls_first("customer_id"))
    first = baseline.limit(2 * reports.rows_up_to_page(page, per_page))
    current = population.current_customers(latest_results(spark, tables_dir), first, _tenants(spark, tables_dir))
    totals = _segment_totals(spark, tables_dir).groupBy("tenant_id").agg(F.sum("n").cast("bigint").alias("total"))
    return reports.customer_page(reports.customer_directory(current, MAX_DATE), page, per_page, totals)


def customer_search(
    spark: SparkSession, tables_dir: str, search: str = "u00000001", segment: str = "platinum customers"
) -> DataFrame:
    """Current customers whose id matches ``search`` (regex, any case) and whose segment equals ``segment``."""
    found = reports.filter_customers(customer_directory(spark, tables_dir), search, segment)
    return found.select("tenant_id", "customer_id", "segment", "orders", "amount", "joined")


def tenant_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's segment shares against the shared baseline's."""
    return tenant_reports.tenant_segment_mix(_segment_totals(spark, tables_dir), clean_baseline(spark, tables_dir))
