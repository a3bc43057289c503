"""The change-log merge equals applying the changes one at a time."""

import datetime as dt

import pytest

from segwise.operators.campaigns import merge_campaigns
from segwise.sources.tables import read_table
from tests.conftest import data_dir

CONFIG_SCHEMA = (
    "id bigint, promo_type string, cluster_id int, params string, active boolean, created_by string, "
    "created_at timestamp, updated_at timestamp"
)
CHANGE_SCHEMA = (
    "change_id bigint, action string, target_id bigint, promo_type string, cluster_id int, params string, "
    "active boolean, created_by string, changed_at timestamp"
)
COLS = ["id", "promo_type", "cluster_id", "params", "active", "created_by", "created_at", "updated_at"]


def fold(configs, changes):
    """Apply changes one by one in (changed_at, change_id) order; returns (rows, unknown delete ids)."""
    rows = {r["id"]: dict(r) for r in configs}
    next_id = max(rows) if rows else 0
    unknown = []
    for ch in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if ch["action"] == "delete":
            if ch["target_id"] in rows:
                del rows[ch["target_id"]]
            else:
                unknown.append(ch["change_id"])
            continue
        params = ch["params"] if ch["params"] is not None else "{}"
        active = ch["active"] if ch["active"] is not None else True
        match = None
        if ch["cluster_id"] is not None and ch["promo_type"] is not None:
            hits = [i for i, r in rows.items() if r["cluster_id"] == ch["cluster_id"] and r["promo_type"] == ch["promo_type"]]
            match = min(hits) if hits else None
        if match is not None:
            rows[match].update(params=params, active=active, created_by=ch["created_by"], updated_at=ch["changed_at"])
        else:
            next_id += 1
            rows[next_id] = dict(
                id=next_id, promo_type=ch["promo_type"], cluster_id=ch["cluster_id"], params=params, active=active,
                created_by=ch["created_by"], created_at=ch["changed_at"], updated_at=None,
            )
    return sorted(tuple(r[c] for c in COLS) for r in rows.values()), sorted(unknown)


def _run(spark, configs, changes):
    merged, unknown = merge_campaigns(spark.createDataFrame(configs, CONFIG_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA))
    got = sorted(tuple(r[c] for c in COLS) for r in merged.collect())
    return got, sorted(r["change_id"] for r in unknown.collect())


def t(day, hour=0):
    return dt.datetime(2018, 4, day, hour)


def test_merge_handles_reinserts_deletes_of_new_ids_and_null_keys(spark):
    configs = [
        (1, "kupon", 0, '{"a": 1}', True, "ops", t(1), None),
        (2, "kupon", 0, '{"a": 2}', False, None, t(1), t(2)),  # same key twice: the lower id is the target
        (3, "bogo", 1, "{}", None, "ops", t(1), None),
        (4, None, 2, "{}", True, "ops", t(1), None),  # a null type never matches
    ]
    changes = [
        (10, "upsert", None, "kupon", 0, None, None, "a", t(3)),  # updates id 1, defaults params and active
        (11, "delete", 1, None, None, None, None, "a", t(4)),
        (12, "upsert", None, "kupon", 0, '{"b": 1}', False, "b", t(5)),  # now goes to id 2
        (13, "delete", 2, None, None, None, None, "a", t(6)),
        (14, "upsert", None, "kupon", 0, '{"c": 1}', True, "c", t(7)),  # inserts id 5
        (15, "delete", 5, None, None, None, None, "a", t(8)),  # deletes the new row
        (16, "upsert", None, "kupon", 0, '{"d": 1}', True, "d", t(9)),  # inserts id 6
        (17, "upsert", None, "Kupon", 0, "{}", True, "e", t(9)),  # case matters: inserts id 7
        (18, "delete", 99, None, None, None, None, "a", t(10)),  # unknown id
        (19, "upsert", None, None, 2, "{}", True, "f", t(10)),  # null type: always inserts id 8
        (20, "delete", 3, None, None, None, None, "a", t(10)),
        (21, "delete", 3, None, None, None, None, "a", t(11)),  # already gone
        (9, "upsert", None, "bogo", 1, '{"x": 1}', True, "g", t(10)),  # same time as 18-20, smaller id first
        (22, "upsert", None, "kupon", 0, '{"e": 1}', None, "h", t(12)),  # updates id 6
    ]
    assert _run(spark, configs, changes) == fold(
        [dict(zip(COLS, c)) for c in configs], [dict(zip(CHANGE_SCHEMA_NAMES, c)) for c in changes]
    )


CHANGE_SCHEMA_NAMES = [f.split()[0] for f in CHANGE_SCHEMA.split(", ")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_of_the_test_tables_equals_the_fold(spark, scale):
    configs = read_table(spark, data_dir(scale), "promo_configs")
    changes = read_table(spark, data_dir(scale), "promo_changes")
    merged, unknown = merge_campaigns(configs, changes)
    got = sorted(tuple(r[c] for c in COLS) for r in merged.collect())
    want, want_unknown = fold([r.asDict() for r in configs.collect()], [r.asDict() for r in changes.collect()])
    assert got == want
    assert sorted(r["change_id"] for r in unknown.collect()) == want_unknown


def test_merge_without_changes_keeps_the_table(spark):
    configs = [(1, "kupon", 0, "{}", True, "ops", t(1), None)]
    assert _run(spark, configs, []) == fold([dict(zip(COLS, c)) for c in configs], [])


def test_long_chains_of_rows_created_and_deleted_equal_the_fold(spark):
    configs = [(1, "kupon", 0, "{}", True, "ops", t(1), None)]
    changes = [(1, "delete", 1, None, None, None, None, "a", t(2))]
    for n in range(12):
        at = t(3) + dt.timedelta(minutes=n)
        changes.append((10 + 2 * n, "upsert", None, "kupon", 0, f'{{"n": {n}}}', None, "a", at))
        changes.append((11 + 2 * n, "delete", 2 + n, None, None, None, None, "a", at))
    changes.append((90, "upsert", None, "kupon", 0, None, None, "b", t(9)))
    assert _run(spark, configs, changes) == fold(
        [dict(zip(COLS, c)) for c in configs], [dict(zip(CHANGE_SCHEMA_NAMES, c)) for c in changes]
    )
