"""Small worked cases: cleaning, header mapping, LRFM, charts, KPIs and the distribution."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segwise.functions.headers import header_tokens, resolve_headers
from segwise.operators import activity, cleaning, lrfm, population, reports
from segwise.operators.segmentation import upload_lrfm

RAW = "customer_id string, transaction_date string, invoice_id string, amount string"


def _lrfm(spark, rows, schema=RAW, mapping=None):
    df = spark.createDataFrame(rows, schema)
    if mapping:
        df = cleaning.auto_map_columns(df)
    df = df.withColumn("source_file", F.lit("f.csv")).withColumn("tenant_id", F.lit(1))
    return {r["customer_id"]: r for r in upload_lrfm(df).collect()}


def test_clean_file(spark):
    rows = [
        ("C001", "2024-01-01", "I1", "100000"), ("C001", "2024-02-15", "I2", "200000"), ("C001", "2024-03-20", "I3", "150000"),
        ("C002", "2024-01-10", "I4", "50000"), ("C002", "2024-03-01", "I5", "75000"),
        ("C003", "2024-02-01", "I6", "300000"), ("C003", "2024-02-20", "I7", "250000"), ("C003", "2024-04-10", "I8", "180000"),
    ]
    got = _lrfm(spark, rows)
    want = {"C001": (79, 22, 3, 450000), "C002": (51, 41, 2, 125000), "C003": (69, 1, 3, 730000)}
    assert {k: (r["length"], r["recency"], r["frequency"], int(r["monetary"])) for k, r in got.items()} == want


def test_aliased_headers(spark):
    rows = [("C001", "2024-01-01", "O1", "100000"), ("C001", "2024-02-15", "O2", "200000"), ("C002", "2024-01-10", "O3", "50000")]
    got = _lrfm(spark, rows, "user_id string, order_date string, order_id string, grand_total string", mapping=True)
    assert {k: (r["length"], r["recency"], r["frequency"], int(r["monetary"])) for k, r in got.items()} == {
        "C001": (45, 1, 2, 300000), "C002": (0, 37, 1, 50000),
    }


def test_dirty_rows(spark):
    # Made-up rows with deliberately broken values, for the test only.
    rows = [
        ("C001", "2024-01-01", "I1", "100000"), (None, "2024-01-02", "I2", "50000"), ("C003", "2024-01-03", "I3", "-75000"),
        ("C004", "2024-01-04", "I4", "0"), ("C005", "2024-01-05", "I5", "200000"), ("C005", "2024-01-06", "I6", "abc"),
    ]
    got = _lrfm(spark, rows)
    assert sorted(got) == ["C001", "C005"]
    assert got["C001"]["recency"] == 5 and got["C005"]["recency"] == 1
    df = spark.createDataFrame(rows, RAW).withColumn("source_file", F.lit("f.csv"))
    last = {r["customer_id"]: r["last_transaction_date"] for r in cleaning.last_transaction_dates(df, ["source_file"]).collect()}
    assert last["C005"] == dt.date(2024, 1, 6) and last["C003"] == dt.date(2024, 1, 3)


def test_invoice_repeats_and_single_purchase(spark):
    got = _lrfm(spark, [("A", "2024-01-01", "X", "10"), ("A", "2024-01-02", "X", "5"), ("B", "2024-01-01", None, "7")])
    assert got["A"]["frequency"] == 1 and got["A"]["monetary"] == Decimal("15.0000")
    assert got["B"]["frequency"] == 0 and got["B"]["length"] == 0


def test_whole_days_are_floored(spark):
    rows = [("A", "2024-01-01 23:00:00", "1", "1"), ("A", "2024-01-02 01:00:00", "2", "1")]
    got = _lrfm(spark, rows)
    assert got["A"]["length"] == 0
    cut = dt.datetime(2024, 1, 2, 12)
    df = spark.createDataFrame([("A", dt.datetime(2024, 1, 3, 0), "1", Decimal(1))], "customer_id string, transaction_ts timestamp_ntz, invoice_id string, amount decimal(20,4)")
    assert lrfm.lrfm(df, reference_time=cut).first()["recency"] == -1


def test_date_layouts_and_amounts(spark):
    # Made-up rows with deliberately malformed dates and amounts, for the test only.
    rows = [
        ("A", "2018-03-05", "1", " 10 "), ("A", "3/5/2018", "2", "10.50"), ("A", "13/02/2018", "3", "1"),
        ("A", "20180305", "4", "1"), ("A", "5 mar 2018", "5", "1"), ("A", "2018/3/5", "6", "1"),
        ("A", "2/30/2018", "7", "1"), ("A", "not a date", "8", "1"), ("A", "2018-03-05", "9", "1,000"),
        ("A", "2018-03-05", "10", "NaN"), ("A", "2018-03-05", "11", "Rp 150.000"), ("  A ", "2018-03-05", "", "2"),
    ]
    df = spark.createDataFrame(rows, RAW)
    kept = {r["invoice_id"] or "-": (r["customer_id"], r["transaction_ts"]) for r in cleaning.clean_transactions(df).collect()}
    assert sorted(kept) == ["-", "1", "2", "3", "4", "5", "6"]
    assert kept["2"][1] == dt.datetime(2018, 3, 5) and kept["3"][1] == dt.datetime(2018, 2, 13)
    assert kept["-"][0] == "  A "
    reasons = {r["reason"]: r["rejected_rows"] for r in cleaning.upload_rejects(df.withColumn("source_file", F.lit("f")).withColumn("tenant_id", F.lit(1))).collect()}
    assert reasons == {"bad_date": 2, "bad_amount": 3}


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("A", "2024-01-01", "1")], "customer_id string, transaction_date string, amount string")
    with pytest.raises(ValueError):
        cleaning.clean_transactions(df)
    with pytest.raises(ValueError):
        cleaning.prepare_lines(df)


def test_header_rules():
    assert header_tokens("customerID") == {"customer", "id"}
    assert resolve_headers(["user_id", "order_date", "order_id", "grand_total"]) == {
        "user_id": "customer_id", "order_date": "transaction_date", "order_id": "invoice_id", "grand_total": "amount",
    }
    assert resolve_headers(["id_pelanggan", "tanggal", "no_pesanan", "total_belanja"])["no_pesanan"] == "invoice_id"
    assert "order_total" not in resolve_headers(["order_total"])
    assert resolve_headers(["invoice_amount"]) == {"invoice_amount": "invoice_id"}
    # An exact canonical header claims its target before a lookalike to its left.
    assert resolve_headers(["user_id", "customer_id"]) == {"customer_id": "customer_id"}
    assert resolve_headers([" Customer ID ", "Tgl"]) == {" Customer ID ": "customer_id", "Tgl": "transaction_date"}


def test_today_chart(spark):
    lines = spark.createDataFrame(
        [("o1", "u1", dt.date(2018, 3, 1), dt.datetime(2018, 3, 1, 9), 1, 100.0),
         ("o2", "u2", dt.date(2018, 3, 1), dt.datetime(2018, 3, 1, 10), 2, 50.0),
         ("o3", "u1", dt.date(2018, 2, 28), dt.datetime(2018, 2, 28, 12), 1, 200.0)],
        "order_id string, user_id string, order_date date, order_time timestamp_ntz, quantity int, final_unit_price double",
    )
    chart = activity.activity_chart(spark, cleaning.prepare_lines(lines), "today", dt.date(2018, 3, 1), dt.date(2018, 3, 1), dt.date(2018, 3, 31))
    rows = {r["label"]: (r["active_accounts"], r["new_customers"]) for r in chart.collect()}
    assert len(rows) == 24 and rows["09:00"] == (1, 0) and rows["10:00"] == (1, 1)
    assert sum(a for a, _ in rows.values()) == 2 and sum(n for _, n in rows.values()) == 1
    empty = activity.activity_chart(spark, cleaning.prepare_lines(lines.limit(0)), "today", dt.date(2018, 3, 1), dt.date(2018, 3, 1), dt.date(2018, 3, 31))
    assert empty.count() == 0


def test_kpis_and_directory(spark):
    base = spark.createDataFrame(
        [("u1", "30", "1", "2", "300", 1, "TestSegment"), ("u2", "10", "5", "1", "100", 2, "TestSegmentB")],
        "customer_id string, length string, recency string, frequency string, monetary string, cluster int, segment string",
    ).selectExpr("*", "'p' AS pattern", "'r' AS recommendation", "CAST(NULL AS DATE) AS last_transaction_date", "CAST(NULL AS DATE) AS joined_date")
    clean = population.clean_baseline(base)
    latest = spark.createDataFrame([], "tenant_id int, customer_id string, cluster int, segment string, length double, recency double, frequency double, monetary double")
    current = population.current_customers(latest, clean, [7])
    k = reports.tenant_kpis(current).first()
    assert (k["total_customers"], k["avg_monetary"], k["top_segment"]) == (2, 200.0, "TestSegment")
    joined = {r["customer_id"]: r["joined"] for r in reports.customer_directory(current, dt.date(2018, 3, 31)).collect()}
    assert joined == {"u1": dt.date(2018, 3, 1), "u2": dt.date(2018, 3, 17)}


def test_distribution_with_an_empty_log(spark):
    pop = spark.createDataFrame(
        [(1, None, "a", 0, "S0", 10.0, 5.0, 100000.0, False), (1, None, "b", 1, "S1", 20.0, 3.0, 200000.0, False)],
        "tenant_id int, row_ref bigint, customer_id string, cluster int, segment string, recency double, frequency double, monetary double, from_log boolean",
    )
    rows = {r["segment_id"]: r for r in reports.segment_distribution(pop).collect()}
    assert sorted(rows) == ["0", "1", "all"]
    assert (rows["all"]["customers"], rows["all"]["avg_recency"], rows["all"]["avg_frequency"], rows["all"]["avg_monetary"]) == (2, 15.0, 4.0, 150000.0)
    sample = reports.scatter_sample(pop, n=1000, seed=42).collect()
    assert len(sample) == 2 and all(r["recency"] >= 0.1 and r["frequency"] >= 0.1 for r in sample)
    assert reports.segment_distribution(pop.limit(0)).count() == 0


def test_segment_any_transaction_table(spark):
    from segwise.operators.segmentation import segment_transactions
    from segwise.sources.model import load_model
    from tests.conftest import data_dir

    rows = [("C001", "2024-01-01", "I1", "100000"), ("C001", "2024-02-15", "I2", "200000"), ("C002", "2024-01-10", "I3", "50000"),
            ("C002", "2024-01-11", "I4", "-5")]
    df = spark.createDataFrame(rows, "user_id string, order_date string, order_id string, grand_total string")
    out = {r["customer_id"]: r for r in segment_transactions(df, load_model(spark, data_dir())).collect()}
    assert (out["C001"]["length"], out["C001"]["recency"], out["C002"]["recency"]) == (45, 1, 37)
    assert out["C002"]["last_transaction_date"].isoformat() == "2024-01-11"
    assert all(r["cluster"] is not None for r in out.values())


def test_customer_page_clamps_page_and_size(spark):
    rows = [(1, f"c{i:02d}", "S", 1, 1.0, dt.date(2018, 3, 1), i < 3) for i in range(25)]
    directory = spark.createDataFrame(
        rows, "tenant_id int, customer_id string, segment string, orders bigint, amount double, joined date, from_log boolean"
    )
    first = reports.customer_page(directory, page=1, per_page=10).orderBy("position").collect()
    assert [r["customer_id"] for r in first[:4]] == ["c00", "c01", "c02", "c03"]  # log rows first, then by id
    assert (first[0]["total"], first[0]["pages"], len(first)) == (25, 3, 10)
    last = reports.customer_page(directory, page=9, per_page=10).orderBy("position").collect()
    assert [r["customer_id"] for r in last] == [f"c{i:02d}" for i in range(20, 25)]
    assert len(reports.customer_page(directory, page=1, per_page=500).collect()) == 25
