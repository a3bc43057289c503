"""Model jobs: the deployed model's catalogue, scoring, snapshots, fitting, search and training."""

from __future__ import annotations

import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwise.operators import cleaning, fcm, population, profiling, scoring
from segwise.operators.history import flatten_results
from segwise.operators.lrfm import monthly_lrfm
from segwise.plans.lines import billable_lines, lrfm_from_lines, order_lines
from segwise.session import output_dir, shared_dir, stored
from segwise.sources import model as model_tables
from segwise.sources.results import new_run_id
from segwise.sources.snapshot import compact_layout, full_layout, write_snapshot
from segwise.sources.tables import read_table

log = logging.getLogger(__name__)


def deployed_model(spark: SparkSession, tables_dir: str) -> model_tables.SegmentationModel:
    """Load and validate the deployed model tables of a folder."""
    return model_tables.load_model(spark, tables_dir)


def cluster_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster of the deployed model with its pattern, segment and recommendation."""
    scaler, centers, catalog = model_tables.read_model_tables(spark, tables_dir)
    model_tables.model_from_tables(scaler, centers, catalog)  # validates all three tables
    return model_tables.cluster_catalog(centers, catalog)


SCORED_BASELINE_COLUMNS = ["customer_id", "length", "recency", "frequency", "monetary", *scoring.SCORED_COLUMNS]


def score_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore every cleaned baseline customer's LRFM with the deployed model."""
    model = deployed_model(spark, tables_dir)
    base = population.clean_baseline(read_table(spark, tables_dir, "baseline_snapshot"))
    scored = scoring.score(base, model)
    cols = ["customer_id", "length", "recency", "frequency", "monetary", "cluster", "pattern", "segment",
            "recommendation", "membership", "fuzzy_membership"]
    return scored.select(*cols)


def scored_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shopper's LRFM from sold lines, scored with the deployed model."""
    return scoring.score(lrfm_from_lines(spark, tables_dir), deployed_model(spark, tables_dir))


def monthly_segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shopper's segment at each month's end, from the orders up to then, with the one before."""
    scored = scoring.score(monthly_lrfm(billable_lines(spark, tables_dir)), deployed_model(spark, tables_dir))
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("snapshot_date"))
    return scored.select("snapshot_date", "customer_id", *scoring.LRFM_COLUMNS, "cluster", "segment", before.alias("previous_segment"))


def scored_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored shoppers materialised in the shared folder (lineage cut), for the profiles.

    Profiles aggregate the snapshot several ways; reading the written rows keeps
    each aggregation's plan small and stops the scoring from running per profile.
    """
    shared_dir(spark)
    return scored_shoppers(spark, tables_dir).checkpoint(eager=True)


def build_baseline_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every shopper and write the full baseline snapshot as a new version; returns it."""
    snapshot = full_layout(scored_shoppers(spark, tables_dir))
    base = out_dir or output_dir(spark, "baseline_snapshot_full")
    path = write_snapshot(snapshot, base)
    return spark.read.parquet(path)


def export_compact_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the compact snapshot layout (LRFM rounded to 4 places) as a new version; returns it."""
    snapshot = compact_layout(scored_shoppers(spark, tables_dir))
    base = out_dir or output_dir(spark, "baseline_snapshot_compact")
    path = write_snapshot(snapshot, base)
    return spark.read.parquet(path)


def _scaled_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, tuple[float, ...], tuple[float, ...]]:
    """All shoppers' standardised features, with the means and deviations they were scaled by."""
    feats = scoring.log_features(lrfm_from_lines(spark, tables_dir)).cache()
    means, stds = scoring.scaler_values(scoring.fit_scaler(feats))
    return fcm.training_features(scoring.standardize(feats, means, stds)), means, stds


def _shopper_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled_features(spark, tables_dir)[0]


def _refit(spark: SparkSession, tables_dir: str, error: float, maxiter: int) -> tuple[model_tables.SegmentationModel, dict]:
    """The deployed model with scaler and centres fitted anew on all shoppers, and how the fit ended."""
    deployed = deployed_model(spark, tables_dir)
    feats, means, stds = _scaled_features(spark, tables_dir)
    fit = fcm.fcm_fit(feats, [list(c) for c in deployed.centers], m=deployed.m, error=error, maxiter=maxiter)
    centers = tuple(tuple(float(v) for v in c) for c in fit["centers"])
    return replace(deployed, means=means, stds=stds, centers=centers), fit


def fcm_fit(spark: SparkSession, tables_dir: str, error: float = 0.005, maxiter: int = 1000) -> DataFrame:
    """Refit c-means on all shoppers from the deployed centres; centre, objective and iterations per cluster."""
    model, fit = _refit(spark, tables_dir, error, maxiter)
    rows = [(i, list(c), fit["objective"], fit["iterations"]) for i, c in enumerate(model.centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, objective double, iterations int")


def rescore_log_with_trained_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, error: float = 0.005, maxiter: int = 1000
) -> DataFrame:
    """Train on all shoppers, rescore every stored LRFM record and show which records change cluster.

    The fit starts from the deployed centres, so cluster numbers keep their meaning.  The new
    model is saved as a new version that ``load_model`` reads, with the number of records per
    stored and new cluster beside it in ``cluster_moves.parquet``.
    """
    model, _ = _refit(spark, tables_dir, error, maxiter)
    target = out_dir or os.path.join(output_dir(spark, "models"), f"version={new_run_id()}")
    model_tables.save_model(spark, model, read_table(spark, tables_dir, "segment_catalog"), target)

    flat = flatten_results(read_table(spark, tables_dir, "scoring_log")).where("has_lrfm").withColumnRenamed("cluster", "stored_cluster")
    scored = scoring.score(flat, model_tables.load_model(spark, target))
    before = read_table(spark, tables_dir, "scoring_memberships").select("result_id", F.col("membership").alias("stored_membership"))
    shift = scoring.membership_shift(F.col("membership"), F.col("stored_membership"))
    moved = F.when(F.col("cluster").isNotNull(), ~F.col("cluster").eqNullSafe(F.col("stored_cluster")))
    columns = ["result_id", "tenant_id", "customer_id", "stored_cluster", "cluster", moved.alias("moved"), "membership", shift.alias("membership_shift")]
    rescored = stored(spark, scored.join(before, "result_id", "left").select(*columns), "rescored-log")

    moves = os.path.join(target, "cluster_moves.parquet")
    rescored.groupBy("stored_cluster", "cluster").agg(F.count("*").alias("records")).coalesce(1).write.parquet(moves)
    for r in spark.read.parquet(moves).orderBy("stored_cluster", "cluster").limit(model_tables.MAX_MODEL_ROWS).collect():
        log.info("stored cluster %s, new cluster %s: %d records", r.stored_cluster, r.cluster, r.records)
    return rescored


def fcm_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition coefficient and entropy of the deployed model over all scored shoppers."""
    from segwise.functions.fcm import partition_coefficient_term, partition_entropy_term

    scored = scored_snapshot(spark, tables_dir).filter(F.col("cluster").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg(partition_coefficient_term(F.col("membership"))).alias("fpc"),
        F.avg(partition_entropy_term(F.col("membership"))).alias("pe"),
    )


def _grid(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    feats = _shopper_features(spark, tables_dir)
    return fcm.grid_dataframe(spark, fcm.fcm_grid(feats, **kw)).cache()


def fcm_grid(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Fit c = 2..9 and m in 1.5, 2, 2.5, 3 in shared passes; the ten best by FPC."""
    return fcm.top_candidates(_grid(spark, tables_dir, **kw), 10)


def select_model(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The elbow c per m and the selected candidate."""
    return fcm.select_model(_grid(spark, tables_dir, **kw))


def cluster_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster named by its spread of L, R, F, M against the average spread."""
    catalog = read_table(spark, tables_dir, "segment_catalog")
    return profiling.cluster_patterns(scored_snapshot(spark, tables_dir), catalog)


def cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw L, R, F, M per cluster and overall."""
    return profiling.cluster_means(scored_snapshot(spark, tables_dir))


def cluster_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample std of raw L, R, F, M per cluster and their mean."""
    return profiling.cluster_spread(scored_snapshot(spark, tables_dir))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored shoppers per cluster and segment."""
    return profiling.cluster_sizes(scored_snapshot(spark, tables_dir))


def train_segmentation_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, **grid_kw
) -> DataFrame:
    """Whole training job; writes the new model tables and returns its cluster catalogue.

    Audit prices, keep sold lines, LRFM, log, scale, search c and m, select
    the elbow, score the shoppers with the chosen centres, name each cluster
    by its spread pattern, and save scaler, centres and catalogue.
    """
    lines = order_lines(spark, tables_dir)
    audit = cleaning.price_audit(lines).first()
    lrfm = lrfm_from_lines(spark, tables_dir).cache()
    feats = scoring.log_features(lrfm).cache()
    means, stds = scoring.scaler_values(scoring.fit_scaler(feats))
    x = fcm.training_features(scoring.standardize(feats, means, stds))
    grid = fcm.grid_dataframe(spark, fcm.fcm_grid(x, **grid_kw)).cache()
    chosen = fcm.selected_candidate(grid)
    catalog = read_table(spark, tables_dir, "segment_catalog")
    draft = model_tables.SegmentationModel(
        means=means,
        stds=stds,
        centers=tuple(tuple(c) for c in chosen["centers"]),
        m=float(chosen["m"]),
        patterns=tuple([model_tables.UNKNOWN_PATTERN] * chosen["c"]),
        segments=tuple([model_tables.UNKNOWN_SEGMENT] * chosen["c"]),
        recommendations=tuple([model_tables.UNKNOWN_RECOMMENDATION] * chosen["c"]),
    )
    scored = scoring.score(lrfm, draft).checkpoint(eager=True)
    named = {r["cluster"]: r for r in profiling.cluster_patterns(scored, catalog).collect()}
    model = model_tables.SegmentationModel(
        means=means,
        stds=stds,
        centers=draft.centers,
        m=draft.m,
        patterns=tuple(named[i]["pattern"] if i in named else model_tables.UNKNOWN_PATTERN for i in range(chosen["c"])),
        segments=tuple(named[i]["segment"] if i in named else model_tables.UNKNOWN_SEGMENT for i in range(chosen["c"])),
        recommendations=tuple(
            named[i]["recommendation"] if i in named else model_tables.UNKNOWN_RECOMMENDATION for i in range(chosen["c"])
        ),
    )
    target = out_dir or os.path.join(output_dir(spark, "models"), f"version={new_run_id()}")
    model_tables.save_model(spark, model, catalog, target)
    _, centers_df, catalog_df = model_tables.read_model_tables(spark, target)
    out = model_tables.cluster_catalog(centers_df, catalog_df)
    return out.select(
        "cluster",
        "center",
        "m",
        "pattern",
        "segment",
        "recommendation",
        F.lit(audit["total_lines"]).alias("audited_lines"),
        F.lit(audit["mismatched_lines"]).alias("mismatched_lines"),
        F.lit(target).alias("model_path"),
    )
