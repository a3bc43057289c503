"""Scoring and fuzzy c-means against a small independent NumPy version."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segwise.operators import scoring
from segwise.plans.modeling import score_baseline
from segwise.sources import model as model_tables
from tests.conftest import data_dir

EPS = 2.220446049250313e-16


def np_memberships(z, centers, m):
    d = np.maximum(np.sqrt(((z[:, None, :] - centers[None]) ** 2).sum(-1)), EPS)
    inv = d ** (-2.0 / (m - 1.0))
    return inv / inv.sum(1, keepdims=True), d


def np_fit(x, start, m, error, maxiter):
    """Fuzzy c-means step by step: memberships, centres, then the test on the change in memberships."""
    v, before = np.asarray(start, float), None
    for step in range(1, maxiter + 1):
        u, _ = np_memberships(x, v, m)
        v = ((u**m).T @ x) / (u**m).sum(0)[:, None]
        if before is not None and np.linalg.norm(u - before) < error:
            break
        before = u
    u, d = np_memberships(x, v, m)
    return v, step, float(((u**m) * d * d).sum())


def test_scoring_matches_numpy(spark):
    model = model_tables.load_model(spark, data_dir())
    rows = [
        ("a", 25.0, 3.0, 10.0, 1500000.0),
        ("b", 0.0, 1.0, 1.0, 1.0),
        ("c", 3650.0, 1.0, 500.0, 999999999.0),
        ("d", 30.0, -5.0, 8.0, 750000.0),  # negative recency is floored at 0 for scoring
        ("e", -2.0, 1.0, 1.0, 1.0),  # ln(1 + v) undefined: nothing is scored
        ("f", None, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "customer_id string, length double, recency double, frequency double, monetary double")
    got = {r["customer_id"]: r for r in scoring.score(df, model).collect()}
    for cid, l, r, f, m in rows[:4]:
        x = np.log1p([l, max(r, 0.0), f, m])
        z = (x - np.array(model.means)) / np.array(model.stds)
        u, _ = np_memberships(z[None], np.array(model.centers), model.m)
        assert np.allclose(got[cid]["membership"], u[0], rtol=1e-9, atol=1e-12)
        assert math.isclose(sum(got[cid]["membership"]), 1.0, rel_tol=1e-9)
        k = int(np.argmax(u[0]))
        assert got[cid]["cluster"] == k
        assert got[cid]["pattern"] == model.patterns[k]
        assert got[cid]["segment"] == model.segments[k]
        texts = got[cid]["fuzzy_membership"]
        assert set(texts) == set(model.membership_keys())
        assert all(t.endswith("%") for t in texts.values())
    for cid in ("e", "f"):
        assert got[cid]["cluster"] is None and got[cid]["membership"] is None and got[cid]["fuzzy_membership"] is None


def test_scoring_ignores_partitioning(spark):
    a = score_baseline(spark, data_dir())
    b = score_baseline(spark, data_dir()).repartition(7)
    key = ["customer_id", "cluster", "segment"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


@pytest.mark.parametrize("missing", ["model_scaler", "model_centers", "segment_catalog"])
def test_missing_model_table_is_an_error(spark, tmp_path, missing):
    import shutil

    for name in ("model_scaler", "model_centers", "segment_catalog"):
        if name != missing:
            shutil.copytree(f"{data_dir()}/{name}.parquet", tmp_path / f"{name}.parquet") if (
                __import__("os").path.isdir(f"{data_dir()}/{name}.parquet")
            ) else shutil.copy(f"{data_dir()}/{name}.parquet", tmp_path / f"{name}.parquet")
    with pytest.raises(FileNotFoundError):
        model_tables.load_model(spark, str(tmp_path))


def test_scaler_without_a_feature_is_an_error(spark):
    scaler = spark.createDataFrame([("L", 1.0, 1.0), ("R", 1.0, 1.0), ("F", 1.0, 1.0)], model_tables.SCALER_SCHEMA)
    centers = spark.read.parquet(f"{data_dir()}/model_centers.parquet")
    catalog = spark.read.parquet(f"{data_dir()}/segment_catalog.parquet")
    with pytest.raises(ValueError):
        model_tables.model_from_tables(scaler, centers, catalog)


def test_standardised_std_zero_reads_as_one(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 3.0, 4.0)], "customer_id string, log_length double, log_recency double, log_frequency double, log_monetary double")
    out = scoring.standardize(df, (1.0, 1.0, 1.0, 1.0), (0.0, 1.0, 2.0, 1.0)).first()["features"]
    assert out == [0.0, 1.0, 1.0, 3.0]
    assert F is not None
