"""Upload scoring reads and parses what was sent once, and compares names, not rows."""

from pyspark.sql import functions as F

from segwise.operators import lrfm, segmentation
from segwise.plans import uploads
from segwise.sources import model as model_tables
from tests.conftest import data_dir

RAW = "source_file string, tenant_id int, uploaded_at timestamp_ntz, customer_id string, transaction_date string, invoice_id string, amount string"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scoring_starts_from_written_totals(spark, tmp_path):
    # Made-up transactions: repeated rows, no customer, no invoice, a refund, a file without a usable row.
    rows = [("a.csv", 1, "c1", "2018-03-01", "i1", "10")] * 2 + [("a.csv", 1, "c2", "2018-03-09", None, "5.5"), ("a.csv", 1, "c2", "2018-03-20", "i2", "-1")]
    rows += [("a.csv", 1, None, "2018-03-30", "i3", "4"), ("a.csv", 1, "", "2018-03-30", "i3", "4"), ("b.csv", 2, "c1", "no date", "i4", "3")]
    rows += [(None, 3, "c1", "2018-03-01", "i5", "3")]
    sent = spark.createDataFrame([(f, t, None, *rest) for f, t, *rest in rows], RAW)
    sent.write.parquet(str(tmp_path / "sent"))
    raw = spark.read.parquet(str(tmp_path / "sent"))

    scored = segmentation.segment_batches(raw, model_tables.load_model(spark, data_dir("odd")), "file")
    assert not set(scored.inputFiles()) & set(raw.inputFiles())
    numbers = ["customer_id", "length", "recency", "frequency", "monetary", "last_transaction_date"]
    want = lrfm.lrfm_from_raw(raw, keys=["source_file"], with_last_date=True).select(F.col("source_file").alias("batch_id"), *numbers)
    got = scored.select("batch_id", *numbers)
    assert got.count() == 2 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_batches_without_results_are_compared_by_name(spark):
    names = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,), (None,)], "source_file string")
    written = spark.createDataFrame([("a",), ("a",), (None,)], "batch_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        missing = uploads._without_results(names, written)
        plan = _plan(missing)
        assert plan.index("LeftAnti") < plan.index("Aggregate") and plan.count("Aggregate") == 2
        assert {tuple(r) for r in missing.collect()} == {("b", "no usable record"), (None, "no usable record")} and missing.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
