"""Plan shape checks: JVM-only scoring, no unpartitioned windows over customers, pruned scans."""

from pyspark.sql import functions as F

from segwise.operators.segmentation import upload_lrfm
from segwise.plans import customers, history, modeling, uploads
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_no_python(spark):
    plan = _plan(modeling.score_baseline(spark, data_dir()))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_customer_level_windows_are_partitioned(spark):
    for df in (
        history.recent_results(spark, data_dir()),
        history.batch_results_top(spark, data_dir()),
        customers.customer_page(spark, data_dir()),
        customers.scatter_sample(spark, data_dir()),
    ):
        plan = _plan(df)
        for line in plan.split("\n"):
            if "Window [" in line or "WindowGroupLimit [" in line:
                assert "tenant_id" in line, line


def test_latest_per_customer_is_an_aggregation(spark):
    plan = _plan(history.latest_results(spark, data_dir()))
    assert "max_by" in plan and "Window" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(history.batch_history(spark, data_dir()))
    scan = [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line][0]
    assert "fuzzy_membership" not in scan and "lrfm" not in scan


def test_lrfm_does_not_depend_on_partitioning(spark):
    raw = uploads.payment_uploads(spark, data_dir())
    cols = ["source_file", "customer_id", "length", "recency", "frequency", "monetary"]
    a = sorted(upload_lrfm(raw).select(*cols).collect())
    b = sorted(upload_lrfm(raw.repartition(11, F.rand(3))).select(*cols).collect())
    assert a == b
