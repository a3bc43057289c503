"""Exact token-length histogram and what it answers for every context limit.

Documents are reduced to one row per distinct length, so everything after the first
aggregation is independent of the number of documents.  Suffix sums over that histogram give,
for a context of L tokens, how many documents are longer and how many tokens remain when each
document is cut at L, without another look at the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segwise.session import stored

#: Distinct lengths summed together; the running totals of whole ranges are added afterwards.
RANGE = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens, documents`` from one row per document (null lengths count as 0)."""
    n = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0).cast("long")).alias("n_tokens")
    return lengths.groupBy(n).agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, read as a context limit.

    ``context_limit, documents`` (of exactly this length), ``documents_longer``,
    ``documents_fitting``, ``fitting_share`` (so the length is that quantile of all lengths),
    ``tokens_fitting`` (in documents that fit whole) and ``tokens_truncated`` (in all
    documents after cutting each at the limit).  An empty histogram gives no rows.
    """
    spark = histogram.sparkSession
    cells = histogram.withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    cells = stored(spark, cells.withColumn("tokens", F.col("n_tokens") * F.col("documents")), "length-histogram")
    ranges = cells.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    # One row per 1,024 possible lengths: a few hundred for texts of a million tokens.
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    ranges = ranges.select(
        "range",
        total("d", above).alias("d_above"),
        total("t", above).alias("t_above"),
        total("d", everything).alias("d_all"),
        total("t", everything).alias("t_all"),
    )
    longer = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = cells.join(ranges, "range").select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        "d_all",
        "t_all",
        (F.col("d_above") + total("documents", longer)).alias("documents_longer"),
        (F.col("t_above") + total("tokens", longer)).alias("tokens_longer"),
    )
    fitting = F.col("t_all") - F.col("tokens_longer")
    return sums.select(
        "context_limit",
        "documents",
        "documents_longer",
        (F.col("d_all") - F.col("documents_longer")).alias("documents_fitting"),
        (1 - F.col("documents_longer") / F.col("d_all")).alias("fitting_share"),
        fitting.alias("tokens_fitting"),
        (fitting + F.col("context_limit") * F.col("documents_longer")).alias("tokens_truncated"),
    )
