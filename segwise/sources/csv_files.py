"""Folders of CSV files that each have their own header, read in splits like any large table.

A first pass over the lines finds every file's header and whether a quoted record runs over a
line end.  Files without such records, however large, are then parsed by Spark's CSV reader in
one go: all of them by position, as the header tells where each field is.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CSV_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}
#: Notes that the first pass makes on a file.
SPANS, NOT_TEXT = "records span lines", "not UTF-8"


def _place() -> list[Column]:
    """The file and the block of it that a row was read from."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]


def survey(spark: SparkSession, folder: str) -> DataFrame:
    """``file, header, notes`` of every CSV file below ``folder`` that has a line with text.

    ``header`` is its first such line; ``notes`` lists ``SPANS`` and ``NOT_TEXT`` where they apply.
    """
    odd_quotes = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    note = F.when(~F.is_valid_utf8("value"), NOT_TEXT).when(F.contains("value", F.lit('"')) & odd_quotes, SPANS)
    lines = spark.read.options(**CSV_FILES).text(folder).select(*_place(), F.monotonically_increasing_id().alias("at"), "value")
    place = F.struct("block", "at")
    # Collecting the notes as a set also lets Spark aggregate in a hash table, without sorting all lines.
    return lines.where(F.trim("value") != "").groupBy("file").agg(
        F.min_by("value", place).alias("header"), F.collect_set(note).alias("notes")
    )


def locate_fields(files: DataFrame, fields: list[str], resolve: Callable[[list[str]], dict[str, str]]) -> DataFrame:
    """``files(file, header, ...)`` with ``places``, the position of each field, and ``lacking``, the fields without one."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lacking = [], []
            for line in batch["header"].to_pylist():
                header = next(csv.reader([line or ""]), [])
                claimed = {field: header.index(column) for column, field in resolve(header).items()}
                places.append([claimed.get(field) for field in fields])
                lacking.append(", ".join(f for f in fields if f not in claimed) or None)
            added = [pa.array(places, pa.list_(pa.int32())), pa.array(lacking, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "places", "lacking"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.schema.fields)
    return files.mapInArrow(locate, f"{schema}, places array<int>, lacking string")


def read_located(spark: SparkSession, folder: str, files: DataFrame, fields: list[str], missing: tuple[str, ...]) -> DataFrame:
    """The records of ``files(file, source_file, places)``: ``source_file, file, block, at`` and the fields as text.

    ``at`` grows within a block; ``numbered`` turns it into line numbers once the rows are written.
    """
    width = files.agg(F.max(F.array_max("places"))).first()[0]
    columns = [f"c{i}" for i in range((width or 0) + 1)]
    reader = spark.read.options(**CSV_FILES, header="true", escape='"', maxColumns=str(1 << 18))
    rows = reader.schema(", ".join(f"{c} string" for c in columns)).csv(folder)
    rows = rows.select(*_place(), F.monotonically_increasing_id().alias("at"), F.array(*columns).alias("cells"))

    def cell(i: int) -> Column:
        text = F.coalesce(F.get("cells", F.get("places", F.lit(i))), F.lit(""))
        return F.when(~text.isin(*missing), text) if missing else text

    return rows.join(files.select("file", "source_file", "places"), "file").select(
        "source_file", "file", "block", "at", *(cell(i).alias(field) for i, field in enumerate(fields))
    )


def numbered(rows: DataFrame) -> DataFrame:
    """Written ``rows`` of ``read_located`` with ``line_no``, counting each file's records from 1.

    Only one row per block, not the records, is put in order.
    """
    blocks = rows.groupBy("file", "block").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return rows.join(blocks, ["file", "block"]).withColumn("line_no", F.col("before") + F.col("at") - F.col("start") + 1)
