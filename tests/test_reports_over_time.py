"""Reports with a history equal the plain report over the rows up to each date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segwise.operators import history, population, reports, tenant_reports
from segwise.operators.lrfm import lrfm_from_lines
from segwise.plans import customers, modeling
from segwise.plans.history import flatten_results, scoring_log
from segwise.plans.lines import billable_lines
from tests.conftest import data_dir


def test_grain_follows_from_the_length_of_the_range():
    day = dt.date(2018, 3, 1)
    ranges = tenant_reports.trend_ranges([("none", None, None), *((str(n), day, day + dt.timedelta(n)) for n in (31, 32, 365, 366))], day)
    assert ranges[0] == ("none", dt.date(2018, 1, 31), day, "day")
    assert [grain for *_, grain in ranges[1:]] == ["day", "week", "week", "month"]


def test_requested_trends_count_all_events_of_their_range(spark):
    got = customers.segment_trends_on_request(spark, data_dir()).where("request = 'f'")
    events = customers.segment_events(spark, data_dir()).where("event_date between '2017-06-30' and '2018-07-01'")
    want = events.groupBy("tenant_id", F.trunc("event_date", "month").alias("period_start"), "segment").agg(F.count("*").alias("events"))
    assert sorted(got.select(want.columns).collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_month_has_the_kpis_of_the_log_up_to_its_end(spark, scale):
    changes = customers.kpi_period_change(spark, data_dir(scale)).collect()
    base = customers.clean_baseline(spark, data_dir(scale))
    for month in {r.month for r in changes}:
        log = flatten_results(spark, data_dir(scale)).where(F.col("created_at") < F.add_months(F.lit(month), 1))
        tenants = [r[0] for r in log.select("tenant_id").distinct().collect()]
        totals = tenant_reports.segment_totals(history.latest_results(log), base, tenants)
        want = {r.tenant_id: (r.total_customers, pytest.approx(r.avg_monetary)) for r in tenant_reports.tenant_kpis(totals).collect()}
        assert all((r.total_customers, r.avg_monetary) == want[r.tenant_id] for r in changes if r.month == month)
    assert {r.tenant_id for r in changes} == {r[0] for r in scoring_log(spark, data_dir(scale)).select("tenant_id").distinct().collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_history_equals_lrfm_over_the_lines_up_to_then(spark, scale):
    shoppers = modeling.monthly_segment_history(spark, data_dir(scale)).collect()
    for day in {r.snapshot_date for r in shoppers}:
        lines = billable_lines(spark, data_dir(scale)).where(F.col("order_date") <= F.lit(day))
        want = {
            r.customer_id: (r.length, (day - r.last_order).days + 1, r.frequency, pytest.approx(r.monetary))
            for r in lrfm_from_lines(lines).collect()
        }
        got = {r.customer_id: (r.length, r.recency, r.frequency, r.monetary) for r in shoppers if r.snapshot_date == day}
        assert got == want


def test_pages_equal_the_full_directory_but_copy_only_the_first_baseline_customers(spark, tmp_path, monkeypatch):
    scored = [(1, ["b00", "b01", "b03", None]), (2, [f"b{i:02d}" for i in range(9)]), (3, ["x", "b39"])]
    rows = [(100 * t + i, t, "batch", c, 0, "s", '{"L": 1, "R": 2, "F": 3, "M": 4}', "file", dt.datetime(2018, 1, 1), None)
            for t, ids in scored for i, c in enumerate(ids)]
    schema = ("result_id long, tenant_id int, batch_id string, customer_id string, cluster int, segment string, lrfm string, "
              "source string, created_at timestamp_ntz, transaction_date date")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/scoring_log.parquet")
    base = [(f"b{i:02d}", "1", "2", "3", "4", 0, "s", "p", "r", None, None) for i in reversed(range(40))]
    spark.createDataFrame(base, customers.BASELINE_SCHEMA).write.parquet(f"{tmp_path}/baseline_snapshot.parquet")

    directory = customers.customer_directory(spark, str(tmp_path))
    pages = [(1, 3), (2, 3), (3, 3), (99, 3), (1, 10)]
    want = [reports.customer_page(directory, *page).collect() for page in pages]
    copied, current_customers = [], population.current_customers
    monkeypatch.setattr(population, "current_customers", lambda log, base, tenants: copied.append(base.count()) or current_customers(log, base, tenants))
    for page, rows in zip(pages, want):
        assert sorted(customers.customer_page(spark, str(tmp_path), *page).collect()) == sorted(rows)
    assert copied == [6, 12, 18, 40, 20]
