"""Campaign versions and the campaign of each scoring against a fold of the changes up to its time."""

import datetime as dt
import random

import pytest

from segwise.operators.campaign_history import campaign_versions, campaigns_at_scoring
from segwise.plans import campaigns
from segwise.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_campaign_merge import CHANGE_SCHEMA, CHANGE_SCHEMA_NAMES, COLS, CONFIG_SCHEMA, fold

LOG = "result_id bigint, tenant_id int, customer_id string, cluster int, created_at timestamp_ntz"


def applied(configs, changes, log):
    """For each scoring, the lowest active campaign of its cluster after all changes up to its time."""
    known, out = {}, {}
    for r in log:
        past = [c for c in changes if c["changed_at"] <= r["created_at"]]
        if len(past) not in known:
            known[len(past)] = [dict(zip(COLS, row)) for row in fold(configs, past)[0]]
        fits = [c for c in known[len(past)] if c["active"] and c["cluster_id"] is not None and c["cluster_id"] == r["cluster"]]
        best = min(fits, key=lambda c: c["id"], default=None)
        out[r["result_id"]] = (best["id"], best["promo_type"], best["params"]) if best else (None, None, None)
    return out


def found(rows):
    return {r.result_id: (r.applied_config_id, r.promo_type, r.params) for r in rows.collect()}


@pytest.mark.parametrize("seed", range(3))
def test_random_change_logs_equal_the_fold_at_every_moment(spark, seed):
    rng, start = random.Random(seed), dt.datetime(2018, 4, 1)
    moment = lambda: start + dt.timedelta(minutes=rng.randrange(600))
    kind = lambda: rng.choice(["kupon", "bogo", None])
    configs = [(i, kind(), rng.choice([0, 1, None]), f"p{i}", rng.choice([True, False, None]), "ops", start, None) for i in range(1, 8)]
    changes = [
        (i, "delete", rng.randrange(1, 40), None, None, None, None, None, moment())
        if rng.random() < 0.45
        else (i, "upsert", None, kind(), rng.choice([0, 1, None]), rng.choice([f"c{i}", None]), rng.choice([True, True, False, None]), "a", moment())
        for i in range(90)
    ]
    log = [(i, 1, None, rng.choice([0, 0, 1, 2, None]), start + dt.timedelta(minutes=i * 2 - 30)) for i in range(330)]
    versions = campaign_versions(spark.createDataFrame(configs, CONFIG_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA))
    got = found(campaigns_at_scoring(spark.createDataFrame(log, LOG), versions))
    names = [f.split()[0] for f in LOG.split(", ")]
    assert got == applied([dict(zip(COLS, c)) for c in configs], [dict(zip(CHANGE_SCHEMA_NAMES, c)) for c in changes], [dict(zip(names, r)) for r in log])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_campaigns_of_the_test_tables_equal_the_fold(spark, scale):
    tables = [[r.asDict() for r in read_table(spark, data_dir(scale), name).collect()] for name in ("promo_configs", "promo_changes", "scoring_log")]
    assert found(campaigns.campaigns_at_scoring(spark, data_dir(scale))) == applied(*tables)


def test_no_scorings_and_no_changes(spark):
    configs = spark.createDataFrame([(1, "kupon", 0, "{}", True, "ops", None, None)], CONFIG_SCHEMA)
    versions = campaign_versions(configs, spark.createDataFrame([], CHANGE_SCHEMA))
    assert campaigns_at_scoring(spark.createDataFrame([], LOG), versions).count() == 0
    log = spark.createDataFrame([(5, 1, "a", 0, dt.datetime(1999, 1, 1, 12))], LOG)
    assert found(campaigns_at_scoring(log, versions)) == {5: (1, "kupon", "{}")}
