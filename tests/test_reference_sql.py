"""Every query that has reference SQL beside its code returns what DuckDB computes from that SQL."""

import os

import duckdb
import pytest

from segwise.plans import activity, campaigns, customers, history, lines, modeling, uploads
from tests.conftest import data_dir
from tests.frames import assert_same_rows, rows_of

PLAN_MODULES = [activity, campaigns, customers, history, lines, modeling, uploads]
SQL_DIR = os.path.join(os.path.dirname(activity.__file__))
TABLES = [
    "order_lines",
    "payment_uploads",
    "payment_uploads_local",
    "baseline_snapshot",
    "scoring_log",
    "result_requests",
    "promo_configs",
    "promo_changes",
    "model_scaler",
    "model_centers",
    "segment_catalog",
]


def _queries():
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return names


def _job(name):
    for mod in PLAN_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
        cons[scale] = con
    return cons


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", _queries())
def test_query_matches_reference_sql(spark, duck, name, scale):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    expected_df = duck[scale].execute(sql).fetchdf()
    actual = _job(name)(spark, data_dir(scale))
    columns = actual.columns
    assert sorted(columns) == sorted(expected_df.columns), f"columns {columns} vs {list(expected_df.columns)}"
    exp = rows_of(expected_df.to_dict("records"), columns)
    act = rows_of([r.asDict() for r in actual.collect()], columns)
    assert_same_rows(act, exp, columns, name)
