"""Campaign change records arriving in any order, kept applied to the campaign table.

Each micro-batch appends its change records to a change log.  Change ids are
unique, so a replayed micro-batch adds nothing new once the log is read with
one row per change id.  The merged table is recomputed from the starting
table and the whole log in application order (changed_at, then change id),
not arrival order, and published as a new version; readers take the newest
complete version, so the table is readable between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segwise.plans.campaigns import publish_merge
from segwise.sources.results import new_run_id
from segwise.sources.snapshot import latest_version


def change_log(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """The change records received so far, once each."""
    raw = spark.read.schema(schema).parquet(log_dir)
    return raw.dropDuplicates(["change_id"])


def start_campaign_changes(
    spark: SparkSession,
    configs: DataFrame,
    source_dir: str,
    source_schema,
    log_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
):
    """Start the stream; every micro-batch logs its changes and publishes the merged table."""
    stream = spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(log_dir)
        publish_merge(configs, change_log(spark, log_dir, source_schema), table_dir, f"{new_run_id()}-e{epoch_id:012d}")

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_campaigns(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of the merged table (None before the first batch)."""
    path = latest_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


__all__ = ["change_log", "current_campaigns", "start_campaign_changes"]
