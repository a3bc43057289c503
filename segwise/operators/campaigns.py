"""Campaigns: the active list, assignment to customers, promotion keys and the change-log merge.

Merging change records is defined as applying them one at a time in
``(changed_at, change_id)`` order: an upsert updates the lowest-id live row of
its ``(cluster_id, promo_type)`` key or inserts a row with the next id; a
delete removes the row with its target id.  Instead of folding the log on one
machine, the merge is computed with grouped aggregates and windows per key:

* the number of live rows of a key only falls through effective deletes, and
  an upsert inserts exactly when it finds none, so a running maximum of
  ``1 - (initial rows - deletes so far)`` over the key's upserts counts the
  inserts, and an upsert inserts where that count steps up;
* inserted rows are numbered by their global position in the log;
* a delete may target a freshly inserted id, which can change the inserts, so
  the steps repeat until the set of inserts no longer changes;
* a live row's final values come from the key's last upsert when that upsert
  is later than the moment the row became the lowest live id of its key.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.functions.promotions import promotion_keys_array, promotion_keys_of_text
from segwise.session import stored
from segwise.sources.model import SegmentationModel

log = logging.getLogger(__name__)
CAMPAIGN_COLUMNS = ["id", "promo_type", "cluster_id", "params", "active", "created_by", "created_at", "updated_at"]


def active_campaigns(configs: DataFrame, model: SegmentationModel, catalog_patterns: set[str]) -> DataFrame:
    """Active campaigns with the segment name of their cluster, else 'Cluster <id>'."""
    names = [
        model.segments[i] if model.patterns[i] in catalog_patterns else None for i in range(model.n_clusters)
    ]
    name_arr = F.array(*[F.lit(n).cast("string") for n in names])
    cid = F.col("cluster_id")
    known = cid.isNotNull() & (cid >= 0) & (cid < F.lit(model.n_clusters))
    segment = F.when(known, F.element_at(name_arr, cid + 1))
    fallback = F.concat(F.lit("Cluster "), F.coalesce(cid.cast("string"), F.lit("None")))
    return configs.filter(F.coalesce(F.col("active"), F.lit(False))).select(
        "id", "promo_type", "cluster_id", F.coalesce(segment, fallback).alias("segment_name"), "params", "active"
    )


def assign_campaigns(latest: DataFrame, active: DataFrame) -> DataFrame:
    """Every customer's latest scoring with the lowest-id active campaign of its cluster (nulls when none)."""
    per_cluster = active.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.min_by(F.struct("id", "promo_type", "params"), F.col("id")).alias("_c")
    )
    joined = latest.join(per_cluster, latest["cluster"] == per_cluster["cluster_id"], "left")
    return joined.select(
        "tenant_id",
        "customer_id",
        "result_id",
        "cluster",
        F.col("_c.id").alias("applied_config_id"),
        F.col("_c.promo_type").alias("promo_type"),
        F.col("_c.params").alias("params"),
    )


def promotion_keys(df: DataFrame, id_col: str = "result_id", text_col: str = "recommendation") -> DataFrame:
    """One row per (row, promotion key) named in the text, numbered in rule order from 1."""
    return df.select(id_col, F.posexplode(promotion_keys_array(text_col)).alias("_pos", "promo_key")).select(
        id_col, "promo_key", (F.col("_pos") + 1).cast("int").alias("ordinal")
    )


def rank_promotions(scored: DataFrame, model: SegmentationModel, id_col: str = "customer_id") -> DataFrame:
    """Per customer, promotion keys ranked by the membership mass of clusters recommending them.

    The key set per cluster is fixed by the model, so each key's score is a
    literal sum over the membership array; ranking sorts a short per-row array.
    """
    per_cluster = [promotion_keys_of_text(r) for r in model.recommendations]
    keys = [k for k, _ in _ordered_keys(per_cluster)]
    entries = []
    for key in keys:
        score = None
        for i, ks in enumerate(per_cluster):
            if key in ks:
                term = F.col("membership")[i]
                score = term if score is None else score + term
        entries.append(F.struct((-score).alias("neg"), F.lit(key).alias("key"), score.alias("score")))
    # Unscored rows (null cluster) have null scores; they are dropped after the explode so
    # the filter is not pushed below (and copied into) the scoring projection.
    rows = scored
    if not entries:
        return rows.filter(F.col("cluster").isNotNull()).select(
            id_col,
            F.lit(None).cast("string").alias("promo_key"),
            F.lit(None).cast("double").alias("score"),
            F.lit(None).cast("string").alias("score_text"),
            F.lit(None).cast("int").alias("rank"),
        ).limit(0)
    ranked = rows.select(id_col, F.posexplode(F.sort_array(F.array(*entries))).alias("_pos", "_e"))
    return ranked.filter(F.col("_e.score").isNotNull()).select(
        id_col,
        F.col("_e.key").alias("promo_key"),
        F.col("_e.score").alias("score"),
        F.format_string("%.2f%%", F.round(F.col("_e.score") * F.lit(100.0), 2)).alias("score_text"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def _ordered_keys(per_cluster: list[list[str]]):
    seen: dict[str, None] = {}
    for ks in per_cluster:
        for k in ks:
            seen.setdefault(k, None)
    return [(k, None) for k in seen]


def _normalise_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    seq = F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"))
    upserts = changes.filter(F.col("action") == F.lit("upsert")).select(
        "change_id",
        seq.alias("seq"),
        "changed_at",
        "promo_type",
        "cluster_id",
        F.coalesce(F.col("params"), F.lit("{}")).alias("params"),
        F.coalesce(F.col("active"), F.lit(True)).alias("active"),
        "created_by",
        (F.col("cluster_id").isNotNull() & F.col("promo_type").isNotNull()).alias("keyed"),
    )
    deletes = changes.filter(F.col("action") == F.lit("delete")).select(
        "change_id", seq.alias("seq"), "target_id"
    )
    return upserts, deletes


class Settled(NamedTuple):
    """Which upserts inserted rows, and which deletes removed one."""

    upserts: DataFrame
    deletes: DataFrame
    inserts: DataFrame
    ids: DataFrame
    effective: DataFrame


def settle(configs: DataFrame, changes: DataFrame) -> Settled:
    """Work out the inserts and effective deletes of a change log.

    Which upserts insert a row depends on earlier deletes, and which rows a delete meets on
    earlier inserts.  Every round works out the inserts from what the last round knew and
    settles at least the next such dependency in time order, so the rounds end by themselves:
    after one more than the longest chain of rows created and deleted under one key.  Each
    round is written to the shared folder, so a late round costs no more than the first.
    Only the largest starting id reaches the driver.
    """
    spark = configs.sparkSession
    start_max = configs.agg(F.max("id")).first()[0] or 0
    upserts, deletes = _normalise_changes(changes)
    upserts = stored(spark, upserts, "campaign-upserts")
    deletes = stored(spark, deletes, "campaign-deletes")
    initial = configs.select(
        "id",
        F.lit(None).cast(upserts.schema["seq"].dataType).alias("born"),
        "cluster_id",
        "promo_type",
        (F.col("cluster_id").isNotNull() & F.col("promo_type").isNotNull()).alias("keyed"),
    )
    # Only deletes aimed past the starting ids can hit a row that the log inserts.
    late = deletes.filter(F.col("target_id") > F.lit(start_max)).select(F.col("target_id").alias("new_id"))
    late = stored(spark, late.distinct(), "campaign-late-targets")
    inserts = spark.createDataFrame([], "change_id bigint, new_id bigint")
    reached = None
    while True:
        born = upserts.join(inserts, "change_id").select(
            F.col("new_id").alias("id"), F.col("seq").alias("born"), "cluster_id", "promo_type", "keyed"
        )
        effective = _effective_deletes(initial.unionByName(born), deletes)
        inserts = stored(spark, _find_inserts(configs, upserts, effective, start_max), "campaign-inserts")
        # The next round differs only if deletes now meet other inserted rows than before.
        met = inserts.join(late, "new_id", "left_semi")
        now = tuple(met.agg(F.count("*"), F.sum(F.xxhash64("change_id", "new_id").cast("decimal(38,0)"))).first())
        log.debug("campaign merge: deletes meet %s inserted rows", now[0])
        if now == reached or not now[0] and reached is None:
            break
        reached = now
    born = upserts.join(inserts, "change_id").select(
        F.col("new_id").alias("id"), F.col("seq").alias("born"), "cluster_id", "promo_type", "keyed"
    )
    ids = initial.unionByName(born)
    return Settled(upserts, deletes, inserts, ids, _effective_deletes(ids, deletes))


def merge_campaigns(configs: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply change records to the campaign table; returns (merged table, deletes of unknown ids)."""
    spark = configs.sparkSession
    upserts, deletes, inserts, _, effective = settle(configs, changes)
    merged = stored(spark, _final_rows(configs, upserts, inserts, effective), "campaign-merge")
    unknown = deletes.join(effective.select("change_id"), "change_id", "left_anti").select(
        "change_id", "target_id", F.col("seq.t").alias("changed_at")
    )
    return merged, stored(spark, unknown, "campaign-unknown-deletes")


def _effective_deletes(ids: DataFrame, deletes: DataFrame) -> DataFrame:
    """The first delete of each id after the id exists: (change_id, id, seq, cluster_id, promo_type, keyed)."""
    cand = deletes.join(ids, deletes["target_id"] == ids["id"]).filter(
        F.col("born").isNull() | (F.col("seq") > F.col("born"))
    )
    first = cand.groupBy("id").agg(
        F.min_by(F.struct("change_id", "seq", "cluster_id", "promo_type", "keyed"), F.col("seq")).alias("_d")
    )
    return first.select(
        F.col("_d.change_id").alias("change_id"),
        "id",
        F.col("_d.seq").alias("seq"),
        F.col("_d.cluster_id").alias("cluster_id"),
        F.col("_d.promo_type").alias("promo_type"),
        F.col("_d.keyed").alias("keyed"),
    )


def _find_inserts(configs, upserts, effective, start_max) -> DataFrame:
    """Upserts that insert, numbered by their position among all inserts of the log."""
    key = ["cluster_id", "promo_type"]
    initial_count = (
        configs.filter(F.col("cluster_id").isNotNull() & F.col("promo_type").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_init"))
    )
    # Deletes of inserted rows count on their key only when the row was born from a keyed upsert.
    keyed_deletes = effective.filter("keyed").select(*key, "seq", F.lit(-1).alias("_delta"), F.lit(None).cast("bigint").alias("change_id"))
    keyed_upserts = upserts.filter("keyed").select(*key, "seq", F.lit(0).alias("_delta"), "change_id")
    events = keyed_upserts.unionByName(keyed_deletes).join(initial_count, key, "left")
    w = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    live = F.coalesce(F.col("_init"), F.lit(0)) + F.sum("_delta").over(w)
    staged = events.withColumn("_need", F.when(F.col("change_id").isNotNull(), F.lit(1) - live))
    staged = staged.withColumn("_ins", F.greatest(F.lit(0), F.max("_need").over(w)))
    prev = F.lag("_ins").over(Window.partitionBy(*key).orderBy("seq"))
    steps = staged.filter(F.col("change_id").isNotNull()).withColumn("_prev", F.coalesce(prev, F.lit(0)))
    keyed_ins = steps.filter(F.col("_ins") > F.col("_prev")).select("change_id", "seq")
    # An upsert with a null cluster or type never matches a row, so it always inserts.
    loose_ins = upserts.filter(~F.col("keyed")).select("change_id", "seq")
    all_ins = keyed_ins.unionByName(loose_ins)
    return _number_in_order(all_ins, start_max)


def _number_in_order(rows: DataFrame, start: int) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``seq`` order without one global sort.

    Rows are counted per day; a running total over the days (one row per
    calendar day) gives each day's offset, and rows are numbered within their
    own day.
    """
    day = F.to_date(F.col("seq.t"))
    per_day = rows.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_k"))
    offsets = per_day.select(
        "_day", (F.sum("_k").over(Window.orderBy("_day")) - F.col("_k")).alias("_before")
    )  # one row per calendar day
    within = F.row_number().over(Window.partitionBy("_day").orderBy("seq"))
    numbered = rows.withColumn("_day", day).join(offsets, "_day").withColumn("_n", F.col("_before") + within)
    return numbered.select("change_id", (F.lit(start) + F.col("_n")).cast("bigint").alias("new_id"))


def _final_rows(configs, upserts, inserts, effective) -> DataFrame:
    key = ["cluster_id", "promo_type"]
    dead = effective.select("id", F.col("seq").alias("died"))
    # Initial rows: each becomes the lowest live id of its key once every smaller id has died.
    init = configs.join(dead, "id", "left")
    keyed_init = init.filter(F.col("cluster_id").isNotNull() & F.col("promo_type").isNotNull())
    w = Window.partitionBy(*key).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    never = F.count(F.lit(1)).over(w) > F.count("died").over(w)
    since = F.when(never, F.lit(None)).otherwise(F.max("died").over(w))
    keyed_init = keyed_init.withColumns({"_never": F.coalesce(never, F.lit(False)), "_since": since})
    loose_init = init.filter(F.col("cluster_id").isNull() | F.col("promo_type").isNull()).withColumns(
        {"_never": F.lit(True), "_since": F.lit(None).cast(keyed_init.schema["_since"].dataType)}
    )
    init_live = keyed_init.unionByName(loose_init).filter(F.col("died").isNull())
    last = upserts.filter("keyed").groupBy(*key).agg(
        F.max_by(F.struct("seq", "params", "active", "created_by", "changed_at"), F.col("seq")).alias("_u")
    )
    init_join = init_live.join(last, key, "left")
    applies = (~F.col("_never")) & F.col("_u").isNotNull() & (
        F.col("_since").isNull() | (F.col("_u.seq") > F.col("_since"))
    )
    init_out = init_join.select(
        "id",
        "promo_type",
        "cluster_id",
        F.when(applies, F.col("_u.params")).otherwise(F.col("params")).alias("params"),
        F.when(applies, F.col("_u.active")).otherwise(F.col("active")).alias("active"),
        F.when(applies, F.col("_u.created_by")).otherwise(F.col("created_by")).alias("created_by"),
        "created_at",
        F.when(applies, F.col("_u.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    # Inserted rows: the lowest live id of their key from birth to deletion.
    born = upserts.join(inserts, "change_id").join(dead, F.col("new_id") == dead["id"], "left_anti")
    born_join = born.join(last, key, "left")
    later = F.col("keyed") & F.col("_u").isNotNull() & (F.col("_u.seq") > F.col("seq"))
    born_out = born_join.select(
        F.col("new_id").alias("id"),
        "promo_type",
        "cluster_id",
        F.when(later, F.col("_u.params")).otherwise(F.col("params")).alias("params"),
        F.when(later, F.col("_u.active")).otherwise(F.col("active")).alias("active"),
        F.when(later, F.col("_u.created_by")).otherwise(F.col("created_by")).alias("created_by"),
        F.col("changed_at").alias("created_at"),
        F.when(later, F.col("_u.changed_at")).otherwise(F.lit(None)).alias("updated_at"),
    )
    return init_out.unionByName(born_out).select(*CAMPAIGN_COLUMNS)
