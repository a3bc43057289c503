"""Campaign jobs: the active list, assignment, promotion keys, ranking and the change-log merge."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from segwise.operators import campaign_history, campaigns
from segwise.plans.history import latest_results, scoring_log
from segwise.plans.modeling import score_baseline
from segwise.session import output_dir
from segwise.sources import model as model_tables
from segwise.sources.results import new_run_id
from segwise.sources.tables import read_table

log = logging.getLogger(__name__)


def _active(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaler, centers, catalog = model_tables.read_model_tables(spark, tables_dir)
    model = model_tables.model_from_tables(scaler, centers, catalog)
    patterns = set(model_tables.catalog_lookup(catalog))
    return campaigns.active_campaigns(read_table(spark, tables_dir, "promo_configs"), model, patterns)


def active_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active campaigns with their cluster's segment name."""
    return _active(spark, tables_dir)


def assign_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's latest scoring with the active campaign of its cluster."""
    return campaigns.assign_campaigns(latest_results(spark, tables_dir), _active(spark, tables_dir))


def promotion_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct promotion keys named in each stored recommendation."""
    return campaigns.promotion_keys(scoring_log(spark, tables_dir))


def rank_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion keys ranked per baseline customer by membership mass."""
    model = model_tables.load_model(spark, tables_dir)
    return campaigns.rank_promotions(score_baseline(spark, tables_dir), model)


def merge_campaigns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change records and write the merged table as a new version; returns it.

    Deletes whose target id was unknown when applied are written in full beside the version,
    in ``<table>_unknown_deletes``, and their number is logged.
    """
    configs = read_table(spark, tables_dir, "promo_configs")
    changes = read_table(spark, tables_dir, "promo_changes")
    base = out_dir or output_dir(spark, "promo_configs")
    return spark.read.parquet(publish_merge(configs, changes, base, new_run_id()))


def campaigns_at_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored scoring with the campaign that applied to it, by the campaign change history."""
    versions = campaign_history.campaign_versions(read_table(spark, tables_dir, "promo_configs"), read_table(spark, tables_dir, "promo_changes"))
    return campaign_history.campaigns_at_scoring(scoring_log(spark, tables_dir), versions)


def publish_merge(configs: DataFrame, changes: DataFrame, base: str, version: str) -> str:
    """Merge, report unknown deletes and write the new version; returns its folder."""
    merged, unknown = campaigns.merge_campaigns(configs, changes)
    report = f"{base.rstrip('/')}_unknown_deletes/version={version}"
    unknown.write.mode("errorifexists").parquet(report)
    if missed := unknown.count():
        log.warning("%d deletes target unknown campaign ids; see %s", missed, report)
    path = f"{base}/version={version}"
    merged.write.mode("errorifexists").parquet(path)
    return path
