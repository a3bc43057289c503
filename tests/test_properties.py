"""Property checks: date layouts against a plain parser, sampling guarantees, promotion ranking."""

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segwise.functions.dates import parse_transaction_date
from segwise.functions.promotions import promotion_keys_of_text
from segwise.operators.campaigns import rank_promotions
from segwise.plans.customers import distribution_population, scatter_sample
from segwise.plans.modeling import score_baseline
from segwise.sources import model as model_tables
from tests.conftest import data_dir

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def plain_parse(text):
    """Independent reading of the accepted layouts, first real date wins."""
    if text is None:
        return None
    s = text.strip(" ")
    import re

    def make(y, m, d, hh=0, mm=0, ss=0):
        try:
            return dt.datetime(int(y), int(m), int(d), int(hh), int(mm), int(ss))
        except ValueError:
            return None

    tries = []
    if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", s):
        tries.append(lambda: make(*s.split("-")))
    if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}", s):
        d, t = s.split(" ")
        tries.append(lambda: make(*d.split("-"), *t.split(":")))
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", s):
        a, b, y = s.split("/")
        tries.append(lambda: make(y, a, b))
        tries.append(lambda: make(y, b, a))
    if re.fullmatch(r"\d{8}", s):
        tries.append(lambda: make(s[:4], s[4:6], s[6:]))
    if re.fullmatch(r"\d{1,2} [A-Za-z]{3} \d{4}", s):
        d, mon, y = s.split(" ")
        if mon.lower() in MONTHS:
            tries.append(lambda: make(y, MONTHS.index(mon.lower()) + 1, d))
    if re.fullmatch(r"\d{4}/\d{1,2}/\d{1,2}", s):
        tries.append(lambda: make(*s.split("/")))
    for attempt in tries:
        value = attempt()
        if value is not None:
            return value
    return None


def _texts():
    num = st.integers(min_value=0, max_value=40)
    year = st.integers(min_value=1990, max_value=2030)
    def two(n):
        return f"{n:02d}"
    layouts = st.one_of(
        st.builds(lambda y, m, d: f"{y}-{m}-{d}", year, num, num),
        st.builds(lambda y, m, d, h: f"{y}-{two(m)}-{two(d)} {two(h)}:05:09", year, num, num, st.integers(0, 30)),
        st.builds(lambda a, b, y: f"{a}/{b}/{y}", num, num, year),
        st.builds(lambda y, m, d: f"{y}{two(m % 100)}{two(d % 100)}", year, num, num),
        st.builds(lambda d, m, y: f"{d} {m} {y}", num, st.sampled_from(MONTHS + ["Mar", "MAY", "xyz"]), year),
        st.builds(lambda y, m, d: f"{y}/{m}/{d}", year, num, num),
        st.text(alphabet="0123456789-/: aZ", max_size=12),
    )
    return st.lists(st.one_of(layouts, st.builds(lambda t: f"  {t} ", layouts)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(_texts())
def test_date_layouts_match_a_plain_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_transaction_date("t")).collect()]
    assert got == [plain_parse(t) for t in texts]


def test_scatter_sample_is_uniform_sized_seeded_and_jittered(spark):
    pop = distribution_population(spark, data_dir())
    sizes = {r["tenant_id"]: r["n"] for r in pop.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    a = scatter_sample(spark, data_dir(), n=1000, seed=42)
    got = {r["tenant_id"]: r["k"] for r in a.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("k")).collect()}
    assert got == {t: min(1000, n) for t, n in sizes.items()}
    b = scatter_sample(spark, data_dir(), n=1000, seed=42)
    cols = ["tenant_id", "customer_id", "recency", "frequency", "monetary"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())
    c = scatter_sample(spark, data_dir(), n=1000, seed=7)
    assert sorted(a.select(*cols).collect()) != sorted(c.select(*cols).collect())
    assert a.filter((F.col("recency") < 0.1) | (F.col("frequency") < 0.1)).count() == 0


def test_promotion_ranking_matches_brute_force(spark):
    model = model_tables.load_model(spark, data_dir())
    scored = score_baseline(spark, data_dir())
    got = {(r["customer_id"], r["promo_key"]): (r["score"], r["rank"], r["score_text"]) for r in rank_promotions(scored, model).collect()}
    per_cluster = [promotion_keys_of_text(t) for t in model.recommendations]
    keys = sorted({k for ks in per_cluster for k in ks})
    want = {}
    for r in scored.filter(F.col("cluster").isNotNull()).collect():
        u = np.array(r["membership"])
        scores = {k: float(sum(u[i] for i, ks in enumerate(per_cluster) if k in ks)) for k in keys}
        order = sorted(keys, key=lambda k: (-scores[k], k))
        for rank, k in enumerate(order, start=1):
            want[(r["customer_id"], k)] = (scores[k], rank)
    assert set(got) == set(want)
    for key, (score, rank) in want.items():
        g_score, g_rank, text = got[key]
        assert math.isclose(g_score, score, rel_tol=1e-9, abs_tol=1e-12)
        assert text.endswith("%")
        if g_rank != rank:  # only an exact tie of two scores may swap places
            assert math.isclose(g_score, want[(key[0], [k for k, v in want.items() if k[0] == key[0] and v[1] == g_rank][0][1])][0], rel_tol=1e-12)


def test_approximate_daily_shoppers_stay_within_five_percent(spark):
    from segwise.plans import activity

    exact = {r["day"]: r["active_shoppers"] for r in activity.daily_active_shoppers(spark, data_dir()).collect()}
    approx = {r["day"]: r["approx_active_shoppers"] for r in activity.active_shoppers_approx(spark, data_dir()).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approximate_quartiles_are_values_of_the_column_near_their_rank(spark):
    from segwise.plans import lines

    exact = {r["column_name"]: r for r in lines.profile_order_lines(spark, data_dir()).collect()}
    approx = {r["column_name"]: r for r in lines.profile_order_lines_approx(spark, data_dir()).collect()}
    table = lines.order_lines(spark, data_dir())
    for name, row in approx.items():
        assert (row["non_null"], row["mean"], row["min"], row["max"]) == (
            exact[name]["non_null"], exact[name]["mean"], exact[name]["min"], exact[name]["max"],
        )
        if row["q50"] is None:
            continue
        values = np.sort(np.array([r[0] for r in table.select(name).dropna().collect()], dtype=float))
        n = len(values)
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            assert q in set(values)
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert lo - 0.01 * n <= p * n + 0.01 * n and hi >= p * n - 0.01 * n
