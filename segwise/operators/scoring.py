"""Features and fuzzy c-means scoring against a fixed model.

Scoring is one projection: log features, standardisation with the model's
scaler, distances to the model's centres, memberships, the arg-max cluster and
its labels, all as literal-parameterised built-in expressions.  No join, no
shuffle and no Python runs per row, so it scales with the number of customers
and keeps row order and partitioning irrelevant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.functions.fcm import argmax_cluster, distance, membership_from_distances
from segwise.sources.model import FEATURES, SegmentationModel

LRFM_COLUMNS = ("length", "recency", "frequency", "monetary")
LOG_COLUMNS = ("log_length", "log_recency", "log_frequency", "log_monetary")


def log_features(lrfm: DataFrame, id_cols: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """ln(1 + v) of each LRFM value, the model's training input."""
    return lrfm.select(
        *id_cols, *[F.log1p(F.col(c).cast("double")).alias(o) for c, o in zip(LRFM_COLUMNS, LOG_COLUMNS)]
    )


def fit_scaler(features: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each log feature: one row per L, R, F, M."""
    aggs = []
    for f, c in zip(FEATURES, LOG_COLUMNS):
        aggs += [F.avg(c).alias(f"{f}_mean"), F.stddev_pop(c).alias(f"{f}_std")]
    wide = features.agg(*aggs)
    stacked = F.expr(
        "stack(4, " + ", ".join(f"'{f}', {f}_mean, {f}_std" for f in FEATURES) + ") as (feature, mean, std)"
    )
    return wide.select(stacked)


def scaler_values(scaler: DataFrame) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Collect a fitted scaler (four rows) as (means, stds) in L, R, F, M order."""
    rows = {r["feature"]: r for r in scaler.limit(len(FEATURES) + 1).collect()}
    missing = [f for f in FEATURES if f not in rows]
    if missing:
        raise ValueError(f"scaler lacks features {missing}")
    return tuple(float(rows[f]["mean"]) for f in FEATURES), tuple(float(rows[f]["std"]) for f in FEATURES)


def _safe_std(std: float) -> float:
    return 1.0 if std == 0 else std


def standardize(
    features: DataFrame, means, stds, id_cols: tuple[str, ...] = ("customer_id",), as_array: bool = True
) -> DataFrame:
    """(x - mean) / std per log feature (a std of 0 is read as 1), as ``features`` array or z columns."""
    zs = [(F.col(c) - F.lit(mu)) / F.lit(_safe_std(sd)) for c, mu, sd in zip(LOG_COLUMNS, means, stds)]
    if as_array:
        return features.select(*id_cols, F.array(*zs).alias("features"))
    return features.select(*id_cols, *[z.alias(f"z{i}") for i, z in enumerate(zs)])


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def score(
    df: DataFrame,
    model: SegmentationModel,
    columns: tuple[str, str, str, str] = LRFM_COLUMNS,
) -> DataFrame:
    """Append ``cluster, pattern, segment, recommendation, membership, fuzzy_membership``.

    Recency is floored at 0 for scoring only.  A value whose ln(1 + v) is
    undefined or not finite leaves every scored column null.
    """
    l_col, r_col, f_col, m_col = columns
    recency = F.col(r_col).cast("double")
    raw = [
        F.col(l_col).cast("double"),
        F.when(recency.isNotNull(), F.greatest(recency, F.lit(0.0))),
        F.col(f_col).cast("double"),
        F.col(m_col).cast("double"),
    ]
    logs = [F.log1p(v) for v in raw]
    zs = {
        f"_z{i}": (x - F.lit(mu)) / F.lit(_safe_std(sd))
        for i, (x, mu, sd) in enumerate(zip(logs, model.means, model.stds))
    }
    valid = None
    for x in logs:
        valid = _finite(x) if valid is None else valid & _finite(x)
    staged = df.withColumns({**zs, "_valid": valid})
    z_cols = [F.col(f"_z{i}") for i in range(len(FEATURES))]
    staged = staged.withColumn("_d", F.array(*[distance(z_cols, c) for c in model.centers]))
    # Ratios to the nearest centre and their normalisation are array functions over the
    # distance array, so every column is referenced a bounded number of times: a filter
    # on ``cluster`` that the optimizer pushes below this projection stays small.
    staged = staged.withColumn("membership", F.when(F.col("_valid"), membership_from_distances(F.col("_d"), model.m)))
    staged = staged.withColumn("cluster", argmax_cluster(F.col("membership")))
    idx = F.col("cluster") + 1
    patterns = F.array(*[F.lit(p) for p in model.patterns])
    segments = F.array(*[F.lit(s) for s in model.segments])
    recs = F.array(*[F.lit(r) for r in model.recommendations])
    texts = [
        F.format_string("%.2f%%", F.round(F.col("membership")[i] * F.lit(100.0), 2))
        for i in range(model.n_clusters)
    ]
    keys = F.array(*[F.lit(k) for k in model.membership_keys()])
    labelled = staged.withColumns(
        {
            "pattern": F.element_at(patterns, idx),
            "segment": F.element_at(segments, idx),
            "recommendation": F.element_at(recs, idx),
            "fuzzy_membership": F.when(F.col("_valid"), F.map_from_arrays(keys, F.array(*texts))),
        }
    )
    return labelled.drop("_valid", "_d", *zs)


def membership_shift(new: Column, stored: Column) -> Column:
    """Half the summed difference of two memberships: 0 for equal ones, 1 when all mass moved.

    Null unless both have the same number of entries, none of them null.
    """
    apart = F.aggregate(F.zip_with(new, stored, lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, d: s + d)
    return F.when(F.size(new) == F.size(stored), apart / 2)


SCORED_COLUMNS = ["cluster", "pattern", "segment", "recommendation", "membership", "fuzzy_membership"]
