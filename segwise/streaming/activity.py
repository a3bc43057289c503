"""Hourly active shoppers from order lines that arrive late and out of order.

One stateful aggregation keyed by (hour window of the order time, shopper)
counts lines; the watermark on the order time lets late lines (up to the
allowed lateness) still update hours that were already reported, and lets the
state of older hours be dropped.  Each micro-batch appends the updated pair
counts to a log; counts of a pair only grow, so the newest state of a pair is
its largest count, and a replayed micro-batch changes nothing.  The hourly
result is a batch query over that log, readable at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.functions.dates import micros_between, ntz_literal
from segwise.operators.cleaning import prepare_lines

PAIR_SCHEMA = "hour_start timestamp_ntz, user_id string, lines bigint, epoch bigint"


EPOCH = dt.datetime(1970, 1, 1)


def as_instant(ntz: Column) -> Column:
    """A zone-less time read as UTC, as an instant (watermarks need instants)."""
    return F.timestamp_micros(micros_between(ntz_literal(EPOCH), ntz))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`as_instant`, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz_literal(EPOCH))


def hourly_pairs(stream: DataFrame, lateness: str = "22 days") -> DataFrame:
    """Streaming line counts per (hour, shopper), with a watermark on the order time."""
    lines = prepare_lines(stream).filter(F.col("order_time").isNotNull())
    timed = lines.withColumn("_event", as_instant(F.col("order_time"))).withWatermark("_event", lateness)
    return timed.groupBy(F.window("_event", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("lines"))


def start_hourly_active(
    spark: SparkSession,
    source_dir: str,
    source_schema,
    pairs_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    lateness: str = "22 days",
):
    """Start the stream over Parquet files in ``source_dir``; it runs until the files present are consumed."""
    stream = spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    pairs = hourly_pairs(stream, lateness)

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select(
            as_wall_clock(F.col("w.start")).alias("hour_start"),
            "user_id",
            "lines",
            F.lit(epoch_id).cast("bigint").alias("epoch"),
        )
        out.write.mode("append").parquet(pairs_dir)

    return (
        pairs.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def hourly_active(spark: SparkSession, pairs_dir: str) -> DataFrame:
    """Current hourly result: distinct shoppers and lines per hour from the pair log."""
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(pairs_dir)
    latest = pairs.groupBy("hour_start", "user_id").agg(F.max("lines").alias("lines"))
    return latest.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("active_shoppers"), F.sum("lines").cast("bigint").alias("lines")
    )
