"""Rescoring the log with a freshly trained model, against NumPy."""

import json

import numpy as np

from segwise.plans import modeling
from segwise.sources.model import load_model
from segwise.sources.tables import read_table
from tests.conftest import data_dir


def test_every_stored_record_is_rescored_with_the_saved_model(spark, tmp_path):
    tables, out = data_dir("odd"), str(tmp_path / "model")
    rows = {r.result_id: r for r in modeling.rescore_log_with_trained_model(spark, tables, out).collect()}
    model, fitted = load_model(spark, out), modeling.fcm_fit(spark, tables).orderBy("cluster").collect()
    assert np.allclose(model.centers, [r.center for r in fitted])
    before = {r.result_id: r.membership for r in read_table(spark, tables, "scoring_memberships").collect()}

    log, shifts = read_table(spark, tables, "scoring_log").collect(), 0
    for r in log:
        try:
            given = json.loads(r.lrfm or "")
        except ValueError:
            given = None
        if not isinstance(given, dict):
            assert r.result_id not in rows
            continue
        got = rows.pop(r.result_id)
        x = np.array([float(given.get(k) or 0) for k in "LRFM"])
        x[1] = max(x[1], 0)
        if (x <= -1).any():
            assert got.cluster is None and got.moved is None and got.membership_shift is None
            continue
        z = (np.log1p(x) - model.means) / model.stds
        d = np.linalg.norm(z - np.array(model.centers), axis=1) ** (-2 / (model.m - 1))
        u = d / d.sum()
        assert np.allclose(got.membership, u, atol=1e-6) and u[got.cluster] > u.max() - 1e-6
        assert (got.stored_cluster, got.moved) == (r.cluster, got.cluster != r.cluster)
        old = before.get(r.result_id)
        if old is None or len(old) != 4 or None in old:
            assert got.membership_shift is None
        else:
            shifts += 1
            assert abs(got.membership_shift - np.abs(u - old).sum() / 2) < 1e-5
    assert not rows and shifts
    moves = spark.read.parquet(out + "/cluster_moves.parquet").collect()
    assert {(r.stored_cluster, r.cluster) for r in moves} and sum(r.records for r in moves) == spark.read.parquet(f"{tables}/scoring_log.parquet").where("json_object_keys(lrfm) is not null").count()
