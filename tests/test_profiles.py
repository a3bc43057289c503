"""Exact quantiles, cluster profiles on rows with known results, and jobs that must not end empty."""

import math

import numpy as np
import pytest
from segwise.operators.quantiles import exact_quantiles
from segwise.plans import uploads
from segwise.session import EmptyResultError
from tests.conftest import data_dir


def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    n = 5001
    wide = [-1.7e308, 1.7e308, *(rng.choice([-1.0, 1.0], n - 2) * 10.0 ** rng.uniform(-9, 9, n - 2)).tolist()]
    ties = rng.integers(0, 3, n).tolist()
    near = (1.0 + rng.integers(0, 9, n) * 2.0**-52).tolist()
    gaps = [None if i % 7 else float(i) for i in range(n)]
    ends = [[-math.inf, 2.0, math.inf][i % 3] for i in range(n)]
    rows = list(zip(wide, ties, near, gaps, ends, [None] * n))
    df = spark.createDataFrame(rows, "wide double, ties int, near double, gaps double, ends double, none double")
    shares = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    for few in (0, 100_000):  # by selection, and by counts of all values
        got = exact_quantiles(df, df.columns, shares, few)
        for name, values in (("wide", wide), ("ties", ties), ("near", near), ("gaps", [g for g in gaps if g is not None])):
            assert got[name] == pytest.approx(np.quantile(values, shares).tolist(), rel=1e-15), name
        assert got["ends"] == [-math.inf, -math.inf, 2.0, math.inf, math.inf, math.inf]
        assert got["none"] == [None] * 6


def test_strict_cleaning_fails_when_nothing_is_left(spark, tmp_path):
    # Made-up uploads without a single usable amount.
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/payment_uploads.parquet")
    raw.selectExpr("* except (amount)", "'-' as amount").write.parquet(str(tmp_path / "payment_uploads.parquet"))
    assert uploads.clean_uploads(spark, str(tmp_path)).isEmpty()
    with pytest.raises(EmptyResultError):
        uploads.clean_uploads(spark, str(tmp_path), strict=True)
    for name in ("model_scaler", "model_centers", "segment_catalog"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir('sf0.001')}/{name}.parquet")
    with pytest.raises(EmptyResultError):
        uploads.segment_upload_files(spark, str(tmp_path), str(tmp_path / "log"), strict=True)
    assert not (tmp_path / "log").exists()
    usable = uploads.clean_uploads(spark, data_dir("sf0.001"), strict=True)
    assert usable.count() == uploads.clean_uploads(spark, data_dir("sf0.001")).count() > 0
