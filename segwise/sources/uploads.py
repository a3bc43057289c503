"""Uploaded transaction files: CSV folders, JSON records and spreadsheet workbooks.

Uploads are read as text (no schema inference, so an id like ``007`` keeps
its zeros) together with the file each row came from; a file is one batch.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from urllib.parse import urlsplit
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.functions.headers import CANONICAL, resolve_headers
from segwise.session import ship_package, stored
from segwise.sources import csv_files
from segwise.sources.workbooks import sheet_rows

ACCEPTED_EXTENSIONS = ("csv", "xls", "xlsx")
# Text that spreadsheet tools write for a missing value.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "-")
#: The most that one task reads of a file that cannot be split (an Arrow value has room for 2 GB).
WHOLE_FILE_BYTES = 2**31 - 2**20
JSON_SCHEMA = "customer_id string, transaction_date string, invoice_id string, amount string"


def file_extension(path: Column) -> Column:
    """Lower-cased extension of a file path ('' when there is none)."""
    return F.lower(F.regexp_extract(path, r"\.([^./]+)$", 1))


def accepted_files(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Rows of files whose lower-cased extension is csv, xls or xlsx; other files are rejected."""
    return df.filter(file_extension(F.col(path_col)).isin(*ACCEPTED_EXTENSIONS))


def rejected_files(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """The distinct files refused for their extension, to report back."""
    return df.filter(~file_extension(F.col(path_col)).isin(*ACCEPTED_EXTENSIONS)).select(path_col).distinct()


def read_transactions(spark: SparkSession, folder: str, missing: tuple[str, ...] = ("",)) -> DataFrame:
    """Transactions of all CSV files and workbooks below ``folder``, each read by its own headers.

    ``source_file`` is the path below the folder, ``line_no`` counts a file's records from 1, and
    the four transaction fields hold the text as written; cells equal to one of ``missing`` are
    null.  A file that cannot be read, lacks a field or holds no record gives one row without a
    ``line_no`` whose ``problem`` says so.

    CSV files of any size are read in splits.  Workbooks, and CSV files with quoted line ends,
    are parsed whole by one task each; beyond ``WHOLE_FILE_BYTES`` they are a problem of their
    own, not of the folder.  Files with other extensions are never opened, and files without a
    single byte give no row.
    """
    ship_package(spark)
    files = _files(spark, folder).select("source_file", "length", "file")
    surveyed = files.where(file_extension(F.col("source_file")) == "csv").join(csv_files.survey(spark, folder), "file", "left")
    surveyed = stored(spark, csv_files.locate_fields(surveyed, CANONICAL, resolve_headers), "csv-headers")
    spans = F.coalesce(F.array_contains("notes", csv_files.SPANS), F.lit(False))
    problem = (
        F.when(F.array_contains("notes", csv_files.NOT_TEXT), f"not readable: {csv_files.NOT_TEXT}")
        .when(~spans & F.col("lacking").isNotNull(), F.concat(F.lit("no column for "), "lacking"))
    )
    surveyed = surveyed.withColumn("problem", problem)
    sound = surveyed.where("problem is null")

    split = csv_files.read_located(spark, folder, sound.where(~spans), CANONICAL, missing)
    split = stored(spark, split, "csv-records")
    empty = sound.where(~spans).join(split.select("source_file"), "source_file", "left_anti").withColumn("problem", F.lit("no records"))

    spanning = [row.file for row in sound.where(spans).select("file").collect()]
    whole = file_extension(F.col("source_file")).isin("xls", "xlsx") | F.col("file").isin(spanning)
    large = files.where(whole & (F.col("length") > WHOLE_FILE_BYTES)).withColumn("problem", F.lit("too large to be read whole"))

    problems = [df.select("source_file", "problem") for df in (surveyed.where("problem is not null"), empty, large)]
    parts = [csv_files.numbered(split).select("source_file", "line_no", *CANONICAL), _read_whole(spark, folder, spanning, missing), *problems]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def refused_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file`` of the files below ``folder`` that are neither CSV nor workbooks."""
    return rejected_files(_files(spark, folder).select("source_file"))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below a folder with ``source_file``, their path from there, and ``file``, their full address."""
    root = F.lit(urlsplit(folder).path.rstrip("/") + "/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    below = F.substring("path", F.position(root, "path") + F.length(root), F.length("path"))
    return files.select("*", below.alias("source_file"), F.col("_metadata.file_path").alias("file"))


def _read_whole(spark: SparkSession, folder: str, spanning: list[str], missing: tuple[str, ...]) -> DataFrame:
    """Transactions of the workbooks and of the CSV files in ``spanning``, one task per file.

    The conditions use file details only, so Spark leaves out other files before it opens any.
    """
    address = F.col("_metadata.file_path")
    chosen = file_extension(address).isin("xls", "xlsx") | address.isin(spanning)
    files = _files(spark, folder).where(chosen & (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES))
    fields = ", ".join(f"{field} string" for field in CANONICAL)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["source_file"].to_pylist(), batch["content"]):
                yield from _parse_upload(name, content.as_py(), set(missing))

    return files.select("source_file", "content").mapInArrow(parse, f"source_file string, line_no long, {fields}, problem string")


def _parse_upload(name: str, content: bytes, missing: set[str]) -> Iterator[pa.RecordBatch]:
    """One file's transactions in batches, and a row with its problem if it has one."""
    csv.field_size_limit(2**31 - 1)
    try:
        if name.lower().endswith(".csv"):
            rows = csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline=""))
        else:
            rows = sheet_rows(content)
        headers = [header or "" for header in next(rows, [])]
        claimed = {field: headers.index(column) for column, field in resolve_headers(headers).items()}
        if lacking := [field for field in CANONICAL if field not in claimed]:
            yield _upload_batch(name, 0, [], "no column for " + ", ".join(lacking))
            return
        places, done = [claimed[field] for field in CANONICAL], 0
        records = (row for row in rows if row)
        while part := list(islice(records, 20_000)):
            cells = [[row[i] if i < len(row) and row[i] not in missing else None for row in part] for i in places]
            yield _upload_batch(name, done, cells)
            done += len(part)
        if not done:
            yield _upload_batch(name, 0, [], "no records")
    except (csv.Error, zipfile.BadZipFile, ElementTree.ParseError, LookupError, ValueError, OverflowError) as error:
        yield _upload_batch(name, 0, [], f"not readable: {error}")


def _upload_batch(name: str, done: int, cells: list[list[str | None]], problem: str | None = None) -> pa.RecordBatch:
    n = len(cells[0]) if cells else 1
    lines = pa.array(range(done + 1, done + n + 1) if cells else [None], pa.int64())
    texts = [pa.array(column, pa.string()) for column in cells or [[None]] * len(CANONICAL)]
    return pa.record_batch([pa.array([name] * n), lines, *texts, pa.array([problem] * n, pa.string())], ["source_file", "line_no", *CANONICAL, "problem"])


def read_json_transactions(
    spark: SparkSession, path: str, partition_schema: str = "tenant_id int, source_file string"
) -> DataFrame:
    """Read newline-JSON transaction records with the four required text fields.

    Submissions are folders partitioned by ``partition_schema`` (by default the
    tenant and the submission's name); without a name the record's file path
    names the submission.  Lines that are no JSON object or lack one of the four
    keys are left to ``malformed_json``; a key whose value is null stays null.
    """
    records = _json_lines(spark, path, partition_schema).where("_complete")
    others = [c for c in records.columns if c not in ("value", "_complete", "source_file")]
    return records.select(F.from_json("value", JSON_SCHEMA).alias("_r"), *others, "source_file").select("_r.*", *others, "source_file")


def malformed_json(spark: SparkSession, path: str, partition_schema: str = "tenant_id int, source_file string") -> DataFrame:
    """The submitted lines, as ``value``, that ``read_json_transactions`` leaves out."""
    return _json_lines(spark, path, partition_schema).where("not _complete").drop("_complete")


def _json_lines(spark: SparkSession, path: str, partition_schema: str) -> DataFrame:
    """All lines with the name of their submission and whether they hold every required key."""
    lines = spark.read.schema(f"value string, {partition_schema}").text(path)
    required = F.array(*(F.lit(part.split()[0]) for part in JSON_SCHEMA.split(", ")))
    complete = F.size(F.array_except(required, F.json_object_keys("value"))) == 0
    name = F.coalesce(F.col("source_file"), F.col("_metadata.file_path"))
    return lines.select("*", F.coalesce(complete, F.lit(False)).alias("_complete"), name.alias("_name")).drop("source_file").withColumnRenamed("_name", "source_file")


def read_workbooks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder of .xlsx workbooks: first sheet, first row as header, cells as text.

    Files are spread over tasks with ``binaryFile`` and parsed in parallel by
    ``mapInPandas``; each workbook is parsed where it is read.  ``columns``
    lists the header names to keep (missing ones read as null).
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
    out_schema = ", ".join(["source_file string", "line_no bigint"] + [f"`{c}` string" for c in columns])

    def parse(batches):
        for pdf in batches:
            frames = []
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = list(sheet_rows(bytes(content)))
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                body = rows[1:]
                data = {"source_file": [file_path] * len(body), "line_no": list(range(1, len(body) + 1))}
                for c in columns:
                    idx = header.index(c) if c in header else None
                    data[c] = [(r[idx] if idx is not None and idx < len(r) else None) for r in body]
                frames.append(pd.DataFrame(data))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    return files.select("path", "content").mapInPandas(parse, out_schema)
