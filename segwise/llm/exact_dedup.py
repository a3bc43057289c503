"""Exact deduplication with an extendible-hash index kept in shared files.

Texts are found by a 64-bit hash of their normalised form.  A directory maps hash prefixes to
buckets: it starts with one bucket, and as long as a bucket holds more texts than its
capacity, the directory doubles and that bucket splits on the next bit while all others stay.
Buckets are therefore hash ranges of similar size.  Owner tasks take one range each, chain the
different texts that share a hash, and write the index to shared files in bucket order.

Copies are folded together before they travel, comparing whole texts byte by byte, so a text
that makes up a third of the corpus reaches its owner as a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segwise.session import stored

#: Distinct texts per bucket before it splits, and the longest prefix that can still split.
CAPACITY, DEEPEST = 100_000, 62
#: White-space runs that are not already one plain space.
SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space (null: empty)."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES, " ")


def prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(keys: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """The directory ``slot, bucket, depth`` over ``keys(key)`` and its global depth.

    A round counts the keys of all open buckets, closes those within capacity and doubles the
    directory for the rest.  There are about (keys / capacity) slots.  Keys that agree in
    every bit cannot be parted: their bucket stays whole, and its texts form one chain.
    """
    spark, depth, levels = keys.sparkSession, 0, []
    while True:
        bucket = prefix(F.col("key"), depth)
        counted = stored(spark, keys.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")), "index-buckets")
        full = counted.where(F.col("n") > capacity).select("bucket") if depth < DEEPEST else counted.select("bucket").limit(0)
        levels.append((depth, counted.join(full, "bucket", "left_anti").select("bucket")))
        if full.isEmpty():
            break
        keys = keys.withColumn("bucket", bucket).join(full, "bucket", "left_semi").select("key")
        depth += 1
    slots = []
    for local, closed in levels:
        width = 1 << (depth - local)
        first = F.col("bucket") * width
        slots.append(closed.select(F.explode(F.sequence(first, first + width - 1)).alias("slot"), first.alias("bucket"), F.lit(local).alias("depth")))
    return stored(spark, reduce(DataFrame.union, slots), "index-directory"), depth


def build_index(texts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The index over ``texts(doc_id, key, body)``: one row per distinct body.

    ``bucket, key, link`` (place in the chain of texts that share the key), ``text_sha256,
    keep_id`` (smallest doc_id) and ``group_size``.
    """
    spark = texts.sparkSession
    folded = texts.groupBy("key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    folded = folded.select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    folded = stored(spark, folded, "distinct-texts")
    directory, depth = build_directory(folded.select("key"), capacity)
    placed = folded.withColumn("slot", prefix(F.col("key"), depth)).join(directory, "slot")
    chain = Window.partitionBy("bucket", "key").orderBy("keep_id")
    owned = placed.repartitionByRange("bucket", "key").withColumn("link", F.row_number().over(chain))
    return stored(spark, owned.select("bucket", "key", "link", "text_sha256", "keep_id", "group_size"), "text-index")


def exact_duplicates(docs: DataFrame, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs(doc_id, <text>, ...)``.

    Texts are equal when they are identical after each run of ASCII white space became one
    space; null counts as empty.  The row with the smallest doc_id of a group is kept.  Rows
    that repeat a doc_id count as separate rows and are all kept or all dropped; other columns
    are ignored.
    """
    body = normalised(text)
    texts = docs.select(F.col("doc_id").cast("long"), body.alias("body")).withColumn("key", F.xxhash64("body"))
    signed = texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    signed = stored(docs.sparkSession, signed, "signed-texts")
    index = build_index(texts, capacity).select("key", "text_sha256", "keep_id", "group_size")
    return signed.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
