"""The campaign table as it was at any time, and the campaign that applied to each scoring.

The change log is turned into versions: what each campaign said, from one moment to the next.
A scoring then needs, among the versions of its cluster that were active at its time, the one
with the lowest campaign id.  Time is cut into hours for that.  Of the versions that were active
through a whole hour only the lowest id counts, which one aggregation finds before anything is
shuffled; versions that begin or end within the hour are kept beside it.  Every scoring meets
one short list, that of its cluster and hour, however many campaigns ran at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.operators.campaigns import settle
from segwise.session import stored

HOUR = 3_600_000_000


def campaign_versions(configs: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, promo_type, cluster_id, params, active, valid_from, valid_until`` of every campaign over time.

    Applying all changes up to a moment leaves exactly the versions with ``valid_from`` at or
    before it and ``valid_until`` after it.  Null bounds are open: the campaign was there before
    the first change, or still is.  Versions that changes of the same moment replaced are left out.
    """
    key, before = ["cluster_id", "promo_type"], Window.unboundedPreceding
    upserts, _, inserts, ids, effective = settle(configs, changes)
    rows = ids.join(effective.select("id", F.col("seq").alias("died")), "id", "left")

    # An upsert goes to the lowest live id of its key.  A row has that place from its birth, or
    # from the death of the last smaller id, until its own death; so at most one row has it.
    smaller = Window.partitionBy(*key).orderBy("id").rowsBetween(before, -1)
    free = F.count(F.lit(1)).over(smaller) == F.count("died").over(smaller)
    first = rows.where("keyed").select(*key, "id", "died", free.alias("free"), F.greatest("born", F.max("died").over(smaller)).alias("seq"))
    first = first.where("free and (died is null or seq is null or seq < died)")
    nothing = F.lit(None).cast("bigint")
    updates = upserts.where("keyed").join(inserts, "change_id", "left_anti")
    events = first.select(*key, "seq", "id", nothing.alias("change_id")).unionByName(updates.select(*key, "seq", nothing.alias("id"), "change_id"))
    so_far = Window.partitionBy(*key).orderBy(F.asc_nulls_first("seq"), F.col("change_id").isNotNull()).rowsBetween(before, 0)
    targets = events.withColumn("id", F.last("id", ignorenulls=True).over(so_far)).where("change_id is not null").select("id", "change_id")

    said = upserts.select("change_id", "seq", "params", "active")
    versions = configs.select("id", F.lit(None).cast(upserts.schema["seq"].dataType).alias("seq"), "params", "active")
    for source in (inserts.withColumnRenamed("new_id", "id"), targets):
        versions = versions.unionByName(source.join(said, "change_id").select("id", "seq", "params", "active"))
    following = F.lead("seq").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("seq")))
    versions = versions.withColumn("next", following).join(rows.select("id", *key, "died"), "id")
    until = F.coalesce("next", "died")["t"]
    versions = versions.select("id", "promo_type", "cluster_id", "params", "active", F.col("seq.t").alias("valid_from"), until.alias("valid_until"))
    return versions.where("valid_from is null or valid_until is null or valid_from < valid_until")


def utc_micros(local: Column) -> Column:
    """Microseconds since 1970 of a time without zone that is meant as UTC, whatever the session's zone."""
    return F.unix_micros(F.concat(local.cast("string"), F.lit("+00:00")).cast("timestamp"))


def campaigns_at_scoring(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Every scoring with the active campaign of its cluster at that moment (lowest id; nulls when none)."""
    spark = log.sparkSession
    scored = log.select("result_id", "tenant_id", "customer_id", "cluster", "created_at").withColumn("_at", utc_micros(F.col("created_at")))
    scored = scored.withColumn("_hour", F.floor(F.col("_at") / HOUR))
    earliest, latest = scored.agg(F.min("_hour"), F.max("_hour")).first()
    if earliest is None:
        earliest, latest = 0, 0

    active = versions.where("active and cluster_id is not null").select(
        *("id", "promo_type", "cluster_id", "params"),
        F.coalesce(F.unix_micros("valid_from"), F.lit(earliest * HOUR)).alias("start"),
        F.coalesce(F.unix_micros("valid_until"), F.lit((latest + 1) * HOUR)).alias("end"),
    )
    active = stored(spark, active.where((F.col("start") < (latest + 1) * HOUR) & (F.col("end") > earliest * HOUR)), "active-campaigns")
    first = F.greatest(F.floor(F.col("start") / HOUR), F.lit(earliest))
    last = F.least(F.floor((F.col("end") - 1) / HOUR), F.lit(latest))
    hours = active.where(first <= last).select("cluster_id", "id", "start", "end", F.explode(F.sequence(first, last)).alias("hour"))
    whole = (F.col("start") <= F.col("hour") * HOUR) & (F.col("end") >= (F.col("hour") + 1) * HOUR)
    through = hours.where(whole).groupBy("cluster_id", "hour").agg(F.min(F.struct("id", "start")).alias("v"))
    parts = hours.where(~whole).select("cluster_id", "hour", F.struct("id", "start").alias("v"))
    listed = through.union(parts).select("cluster_id", "hour", "v.id", "v.start").join(active.drop("cluster_id"), ["id", "start"])
    listed = listed.groupBy(F.col("cluster_id").alias("cluster"), F.col("hour").alias("_hour"))
    listed = listed.agg(F.array_sort(F.collect_list(F.struct("id", "start", "end", "promo_type", "params"))).alias("_listed"))

    then = F.filter("_listed", lambda v: (v["start"] <= F.col("_at")) & (F.col("_at") < v["end"]))
    found = scored.join(listed, ["cluster", "_hour"], "left").withColumn("_v", F.get(then, F.lit(0)))
    return found.select(
        *("result_id", "tenant_id", "customer_id", "cluster", "created_at"),
        F.col("_v.id").alias("applied_config_id"),
        F.col("_v.promo_type").alias("promo_type"),
        F.col("_v.params").alias("params"),
    )
