"""Arriving upload files, each scored alone and appended to the result log.

Every micro-batch scores the files it received (each against its own
reference date, never a global one) and appends them to the log as a new run.
A micro-batch replayed after a restart writes a newer run of the same batches,
which replaces the earlier rows for readers, so no file is lost or counted twice.
An upload whose rows arrive in several parts is scored anew, as a whole, with each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.operators.segmentation import segment_uploads
from segwise.session import stored
from segwise.sources.model import SegmentationModel
from segwise.sources.results import append_results, new_run_id


def start_upload_scoring(
    spark: SparkSession,
    source_dir: str,
    source_schema,
    model: SegmentationModel,
    log_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
):
    """Start the stream over the upload rows that arrive in ``source_dir``."""
    stream = spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        run_id = f"{new_run_id()}-e{epoch_id}"
        fields = [field.name for field in source_schema]
        batch = batch.select(fields)
        split = _seen_before(spark, batch, f"{log_path}/arrived", run_id)
        if not split.isEmpty():
            split = stored(spark, split, "split-uploads")
            whole = spark.read.schema(source_schema).parquet(source_dir).select(fields)
            batch = batch.join(split, "source_file", "left_anti").unionByName(whole.join(split, "source_file", "left_semi"))
        append_results(segment_uploads(batch, model), log_path, run_id)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _seen_before(spark: SparkSession, batch: DataFrame, arrivals: str, run_id: str) -> DataFrame:
    """Note the uploads of this micro-batch and return those that an earlier one had rows of."""
    batch.select("source_file", F.lit(run_id).alias("run_id")).distinct().write.mode("append").parquet(arrivals)
    known = spark.read.schema("source_file string, run_id string").parquet(arrivals)
    before = known.where(F.col("run_id") != run_id).select("source_file").distinct()
    return known.where(F.col("run_id") == run_id).select("source_file").join(before, "source_file", "left_semi")
