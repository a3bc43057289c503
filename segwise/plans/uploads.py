"""Upload jobs: cleaning, rejects, per-file and per-tenant LRFM, headers and batch segmentation."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.functions.headers import resolve_headers
from segwise.operators import cleaning, lrfm, scoring, segmentation
from segwise.session import output_dir, stored, stored_rows
from segwise.sources import model as model_tables
from segwise.sources.results import append_results, new_run_id, read_results, read_run, transaction_results
from segwise.sources.model import SegmentationModel
from segwise.sources.tables import read_table
from segwise.sources.uploads import accepted_files, malformed_json, read_json_transactions, read_transactions, read_workbooks, refused_uploads

log = logging.getLogger(__name__)

# Fixed cut-off of the per-tenant LRFM report.
TENANT_CUTOFF = dt.datetime(2018, 4, 1)


def payment_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_uploads")


def clean_uploads(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed transactions that survive the cleaning rules, with their file, line and tenant.

    With ``strict`` the result is written at once, and it is an error if no transaction survives.
    """
    kept = cleaning.clean_transactions(payment_uploads(spark, tables_dir), keep=["source_file", "line_no", "tenant_id"])
    return stored_rows(spark, kept, "clean-uploads", "no upload has a usable transaction") if strict else kept


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per file and reason, with the file's total rows."""
    return cleaning.upload_rejects(payment_uploads(spark, tables_dir))


def upload_lrfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LRFM per file and customer, each file against its own reference date."""
    return segmentation.upload_lrfm(payment_uploads(spark, tables_dir))


def last_transaction_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest readable date per file and customer over uncleaned rows."""
    return cleaning.last_transaction_dates(payment_uploads(spark, tables_dir), ["source_file"])


def tenant_lrfm_at_cutoff(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = TENANT_CUTOFF) -> DataFrame:
    """LRFM per tenant and customer over all the tenant's files, against a fixed cut-off."""
    per = lrfm.lrfm_from_raw(payment_uploads(spark, tables_dir), keys=["tenant_id"], reference_time=cutoff)
    return per.select(
        "tenant_id", "customer_id", "first_ts", "last_ts", "length", "recency", "frequency", "monetary"
    )


def resolve_upload_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical target of every column of the two upload tables (null when none)."""
    rows = []
    for name in ("payment_uploads_local", "payment_uploads"):
        columns = read_table(spark, tables_dir, name).columns
        claimed = resolve_headers(columns)
        rows += [(name, c, i + 1, claimed.get(c)) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, target string")


def _segment_and_append(spark: SparkSession, raw: DataFrame, tables_dir: str, log_path: str | None, strict: bool) -> DataFrame:
    model = model_tables.load_model(spark, tables_dir)
    scored = segmentation.segment_uploads(raw, model)
    path = log_path or output_dir(spark, "result_log")
    if strict:
        scored = stored_rows(spark, scored, "scored-uploads", "no upload has a usable transaction")
    return transaction_results(read_run(spark, path, append_results(scored, path)))


def segment_upload_files(spark: SparkSession, tables_dir: str, log_path: str | None = None, strict: bool = False) -> DataFrame:
    """Score every uploaded file per customer and append the results to the log as one run.

    With ``strict`` it is an error if no file has a usable transaction; the log then stays as it was.
    """
    return _segment_and_append(spark, payment_uploads(spark, tables_dir), tables_dir, log_path, strict)


def segment_local_uploads(spark: SparkSession, tables_dir: str, log_path: str | None = None, strict: bool = False) -> DataFrame:
    """Conform local-language headers by the header rules, then segment like English uploads (``strict`` as there)."""
    raw = cleaning.auto_map_columns(read_table(spark, tables_dir, "payment_uploads_local"), strict=True)
    return _segment_and_append(spark, raw, tables_dir, log_path, strict)


def result_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The result log as it stands (newest run of each batch and source)."""
    return read_results(spark, log_path)


def segment_upload_folder(
    spark: SparkSession, folder: str, files: DataFrame, model: SegmentationModel, log_path: str | None = None
) -> DataFrame:
    """Score every CSV file and workbook below ``folder`` and append the results to the log as one run.

    ``files`` gives ``source_file`` (path below the folder), ``tenant_id`` and ``uploaded_at`` of each.
    Refused files, and files that failed, are listed with the reason in ``<log>/problems``; a file
    that fails keeps the results it had.
    """
    path = log_path or output_dir(spark, "result_log")
    rows = stored(spark, read_transactions(spark, folder), "upload-rows")
    broken = rows.where("problem is not null").select("source_file", "problem")
    # Files are broken as a whole: no part of one is scored.
    sound = rows.where("line_no is not null").join(broken, "source_file", "left_anti").join(files, "source_file")
    run_id = append_results(segmentation.segment_batches(sound, model, "file"), path)
    written = transaction_results(read_run(spark, path, run_id))
    empty = _without_results(sound.select("source_file"), written)
    unknown = rows.select("source_file").join(files, "source_file", "left_anti").distinct()
    refused = refused_uploads(spark, folder)
    problems = broken.union(empty).union(unknown.withColumn("problem", F.lit("tenant not known")))
    _report(problems.union(refused.withColumn("problem", F.lit("neither CSV nor workbook"))), path, run_id)
    return written


def segment_json_submissions(
    spark: SparkSession, json_dir: str, submissions: DataFrame, model: SegmentationModel, log_path: str | None = None
) -> DataFrame:
    """Score JSON transaction records per submission and append them to the log with source 'transactions'.

    ``json_dir`` has a folder ``source_file=<name>`` for each submission and ``submissions`` its
    ``source_file``, ``tenant_id`` and ``uploaded_at``.  Malformed records are written to
    ``<log>/malformed``, and submissions without a usable record are listed in ``<log>/problems``.
    """
    path = log_path or output_dir(spark, "result_log")
    submissions = stored(spark, submissions, "submissions")
    records = read_json_transactions(spark, json_dir, "source_file string").join(submissions, "source_file")
    run_id = append_results(segmentation.segment_batches(records, model, "transactions"), path)
    written = transaction_results(read_run(spark, path, run_id))
    malformed_json(spark, json_dir, "source_file string").write.parquet(f"{path}/malformed/run_id={run_id}")
    _report(_without_results(submissions.select("source_file"), written), path, run_id)
    return written


def _without_results(names: DataFrame, written: DataFrame) -> DataFrame:
    """The named batches that have no scored row, with that as their problem."""
    # Names are compared once each, not once per row, however many rows a batch has.
    scored = written.select(F.col("batch_id").alias("source_file")).distinct()
    return names.distinct().join(scored, "source_file", "left_anti").withColumn("problem", F.lit("no usable record"))


def _report(problems: DataFrame, log_path: str, run_id: str) -> None:
    """Keep the problems of a run beside its results, and log how many there are."""
    report = f"{log_path}/problems/run_id={run_id}"
    problems.distinct().write.parquet(report)
    if count := problems.sparkSession.read.schema("source_file string, problem string").parquet(report).count():
        log.warning("%d uploads have no results; see %s", count, report)


SUBMITTED_COLUMNS = ["submission_id", "tenant_id", "batch_id", "customer_id", *scoring.LRFM_COLUMNS, *scoring.SCORED_COLUMNS, "source", "transaction_date"]


def segment_lrfm_records(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Score ready-made LRFM records, each a batch of its own, and append them to the result log with source 'lrfm'.

    Rejected records are written to ``<log>/rejected`` with the reason.
    """
    path = log_path or output_dir(spark, "result_log")
    sent = read_table(spark, tables_dir, "scoring_log").where("lrfm is not null")
    sent = sent.select(F.col("result_id").alias("submission_id"), "tenant_id", "customer_id", "lrfm", "transaction_date")
    scored = segmentation.score_submitted(sent, model_tables.load_model(spark, tables_dir))
    batch = F.concat(F.lit("lrfm-"), F.col("submission_id").cast("string"))
    scored = stored(spark, scored.withColumns({"batch_id": batch, "source": F.lit("lrfm")}), "scored-lrfm")
    accepted = scored.where("problem is null").withColumnRenamed("transaction_date", "last_transaction_date")
    run_id = append_results(accepted.withColumn("created_at", F.lit(None).cast("timestamp_ntz")), path, folder="lrfm")
    rejected = scored.where("problem is not null").select("submission_id", "tenant_id", "customer_id", "lrfm", "problem")
    rejected.write.parquet(f"{path}/rejected/run_id={run_id}")
    written = read_run(spark, path, run_id).withColumnRenamed("last_transaction_date", "transaction_date")
    submission = F.substring("batch_id", len("lrfm-") + 1, 20).cast("bigint")
    return written.withColumn("submission_id", submission).select(*SUBMITTED_COLUMNS)


def score_all_sources(
    spark: SparkSession, tables_dir: str, json_dir: str, submissions: DataFrame, log_path: str | None = None
) -> DataFrame:
    """Score upload files, JSON submissions and ready-made LRFM records into one log, and report from it.

    ``json_dir`` and ``submissions`` are those of ``segment_json_submissions``.  Returns batches,
    results and customers per tenant, source and segment, over everything the log holds.
    """
    path = log_path or output_dir(spark, "result_log")
    raw = payment_uploads(spark, tables_dir)
    written = segment_upload_files(spark, tables_dir, path)
    _report(_without_results(accepted_files(raw).select("source_file"), written), path, new_run_id())
    segment_json_submissions(spark, json_dir, submissions, model_tables.load_model(spark, tables_dir), path)
    segment_lrfm_records(spark, tables_dir, path)
    return result_summary(result_log(spark, path))


def result_summary(results: DataFrame) -> DataFrame:
    """Distinct batches, results and distinct named customers per tenant, source and segment."""
    return results.groupBy("tenant_id", "source", "segment").agg(
        F.count_distinct("batch_id").alias("batches"), F.count("*").alias("results"), F.count_distinct("customer_id").alias("customers")
    )


def json_submission_lrfm(spark: SparkSession, json_dir: str) -> DataFrame:
    """LRFM per submission and customer from JSON transaction records (one submission per name)."""
    return segmentation.upload_lrfm(read_json_transactions(spark, json_dir))


def workbook_uploads(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Rows of a folder of .xlsx uploads (first sheet, header row) as text transactions."""
    return read_workbooks(spark, workbook_dir, ["customer_id", "transaction_date", "invoice_id", "amount"])
