"""Readers, renames, the model round trip, key lookups and the absent baseline."""

import os

import pytest
from pyspark.sql import functions as F

from segwise.operators import cleaning, history, scoring
from segwise.plans import customers
from segwise.plans.history import flatten_results
from segwise.sources import model as model_tables
from segwise.sources.uploads import NA_TOKENS, accepted_files, read_json_transactions, read_transactions, rejected_files
from tests.conftest import data_dir


def test_csv_uploads_are_read_as_text_with_their_file(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    # Made-up upload files, including missing-value tokens, for the test only.
    (folder / "a.csv").write_text("customer_id,transaction_date,invoice_id,amount\n007,2024-01-01,I1,10\nC2,N/A,I2,NA\n")
    (folder / "b.CSV").write_text("customer_id,transaction_date,invoice_id,amount\nC3,2024-01-02,,5\n")
    (folder / "notes.txt").write_text("not an upload\n")
    df = read_transactions(spark, str(folder), missing=NA_TOKENS)
    rows = {r["customer_id"]: r for r in df.collect()}
    assert sorted(rows) == ["007", "C2", "C3"]  # ids keep their leading zeros
    assert rows["C2"]["transaction_date"] is None and rows["C2"]["amount"] is None
    assert rows["C3"]["source_file"].endswith("b.CSV")


def test_files_are_accepted_by_lower_cased_extension(spark):
    df = spark.createDataFrame([("a.CSV",), ("b.xlsx",), ("c.Xls",), ("d.txt",), ("e",)], "source_file string")
    assert sorted(r[0] for r in accepted_files(df).collect()) == ["a.CSV", "b.xlsx", "c.Xls"]
    assert sorted(r[0] for r in rejected_files(df).collect()) == ["d.txt", "e"]


def test_explicit_rename(spark):
    df = spark.createDataFrame([("x", "y")], "user string, other string")
    assert cleaning.map_columns(df, {"customer_id": "user", "amount": ""}).columns == ["customer_id", "other"]
    clash = spark.createDataFrame([("x", "y")], "user string, customer_id string")
    with pytest.raises(ValueError):
        cleaning.map_columns(clash, {"customer_id": "user"})


def test_saved_model_scores_the_same(spark, tmp_path):
    scaler, centers, catalog = model_tables.read_model_tables(spark, data_dir())
    model = model_tables.model_from_tables(scaler, centers, catalog)
    out = str(tmp_path / "model")
    model_tables.save_model(spark, model, catalog, out)
    again = model_tables.load_model(spark, out)
    assert again == model
    base = customers.clean_baseline(spark, data_dir())
    a = scoring.score(base, model).select("customer_id", "cluster", "membership")
    b = scoring.score(base, again).select("customer_id", "cluster", "membership")
    assert sorted(a.collect()) == sorted(b.collect())


def test_lookup_by_batch_and_customer_keys(spark):
    flat = flatten_results(spark, data_dir())
    keys = flat.filter(F.col("batch_id").isNotNull()).select("batch_id", "customer_id").limit(20)
    found = history.lookup_results(flat, keys)
    assert found.count() == keys.filter(F.col("customer_id").isNotNull()).distinct().count()
    assert found.select("batch_id", "customer_id").distinct().count() == found.count()


def test_absent_baseline_is_empty(spark, tmp_path):
    for name in os.listdir(data_dir()):
        if name != "baseline_snapshot.parquet":
            os.symlink(os.path.join(data_dir(), name), tmp_path / name)
    assert customers.raw_baseline(spark, str(tmp_path)).count() == 0
    assert customers.tenant_kpis(spark, str(tmp_path)).count() > 0


def test_json_records_need_every_key_but_may_hold_nulls(spark, tmp_path):
    folder = tmp_path / "tenant_id=3" / "source_file=s1"
    folder.mkdir(parents=True)
    # Made-up submissions: complete, with a null invoice, without the invoice key, and no JSON.
    lines = [
        '{"customer_id": "A", "transaction_date": "2024-01-01", "invoice_id": "I1", "amount": "5"}',
        '{"customer_id": "B", "transaction_date": "2024-01-01", "invoice_id": null, "amount": "5", "note": "x"}',
        '{"customer_id": "C", "transaction_date": "2024-01-01", "amount": "5"}',
        "not json",
    ]
    (folder / "part.json").write_text("\n".join(lines))
    rows = sorted(read_json_transactions(spark, str(tmp_path)).collect())
    assert [(r.customer_id, r.invoice_id, r.tenant_id, r.source_file) for r in rows] == [("A", "I1", 3, "s1"), ("B", None, 3, "s1")]


def test_each_file_is_read_by_its_own_headers(spark, tmp_path):
    # Made-up uploads: two column orders, one file without an amount, one without records.
    (tmp_path / "a.csv").write_text('customer_id,transaction_date,invoice_id,amount\n" A ",2024-01-01,I1,10\n')
    (tmp_path / "b.csv").write_text("total_belanja,no_pesanan,tanggal,id_pelanggan\n5,,2024-01-02,B\n")
    (tmp_path / "c.csv").write_text("customer_id,transaction_date,invoice_id\nC,2024-01-02,I3\n")
    (tmp_path / "d.csv").write_text("customer_id,transaction_date,invoice_id,amount\n")
    rows = sorted(read_transactions(spark, str(tmp_path)).collect())
    assert [tuple(r)[:6] for r in rows[:2]] == [("a.csv", 1, " A ", "2024-01-01", "I1", "10"), ("b.csv", 1, "B", "2024-01-02", None, "5")]
    assert [(r.source_file, r.problem) for r in rows[2:]] == [("c.csv", "no column for amount"), ("d.csv", "no records")]


def test_a_large_file_is_read_in_splits_and_numbered_throughout(spark, tmp_path):
    # Made-up uploads: two long files with different columns, and one with a line end inside quotes.
    n = 3000
    (tmp_path / "a b+c%.csv").write_text("\ufeffnote,customer_id,transaction_date,invoice_id,amount\n" + "".join(f'"x, ""y""",A{i},2024-01-01,,{i}\n' for i in range(1, n + 1)))
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b.CSV").write_text("\nharga,tgl,invoice,userid\n\n" + "".join(f"{i},2024-01-01,I,B{i}\r\n" for i in range(1, n + 1)))
    (tmp_path / "c.csv").write_text('customer_id,transaction_date,invoice_id,amount,note\nC1,2024-01-01,I,1,"two\nlines"\nC2,2024-01-01,I,2,\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_transactions(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = sorted((r.source_file, r.line_no, r.customer_id, r.invoice_id, r.amount) for r in rows if r.invoice_id)
    assert found == [("c.csv", i, f"C{i}", "I", str(i)) for i in (1, 2)] + [("deep/b.CSV", i, f"B{i}", "I", str(i)) for i in range(1, n + 1)]
    others = sorted((r.line_no, r.source_file, r.customer_id, r.amount) for r in rows if not r.invoice_id)
    assert others == [(i, "a b+c%.csv", f"A{i}", str(i)) for i in range(1, n + 1)]


def test_files_too_large_or_refused_do_not_stop_a_folder(spark, tmp_path):
    # Made-up uploads; the large files are sparse and take no room on disk.
    (tmp_path / "a.csv").write_text("customer_id,transaction_date,invoice_id,amount\nA,2024-01-01,I1,10\n")
    (tmp_path / "b.csv").write_bytes(b"customer_id,transaction_date,invoice_id,amount\n\xff,2024-01-01,I1,10\n")
    (tmp_path / "empty.csv").write_text("\n")
    for name in ("film.mp4", "huge.xlsx"):
        with open(tmp_path / name, "wb") as file:
            file.truncate(3 << 30)
    rows = {r.source_file: (r.line_no, r.customer_id, r.problem) for r in read_transactions(spark, str(tmp_path)).collect()}
    lacking = "no column for customer_id, transaction_date, invoice_id, amount"
    assert rows == {
        "a.csv": (1, "A", None),
        "b.csv": (None, None, "not readable: not UTF-8"),
        "empty.csv": (None, None, lacking),
        "huge.xlsx": (None, None, "too large to be read whole"),
    }
