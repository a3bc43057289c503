"""The deployed segmentation model as tables: scaler, centres and segment catalogue.

A model is a handful of rows (one per feature, one per cluster, one per
pattern).  Scoring needs it on every row, so it is collected once, checked for
size and shape, and turned into literal column expressions: scoring then needs
no join and no shuffle at all.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.sources.tables import read_table

FEATURES = ["L", "R", "F", "M"]
DEFAULT_M = 1.5
# Upper bound on model table sizes; anything larger is not a model and is refused
# rather than pulled onto the driver.
MAX_MODEL_ROWS = 1000

# Fallback labels used when a cluster has no pattern, or a pattern no catalogue entry.
UNKNOWN_PATTERN = "Tidak diketahui"
UNKNOWN_SEGMENT = "Segmen tidak diketahui"
UNKNOWN_RECOMMENDATION = "Tidak ada rekomendasi"

SCALER_SCHEMA = "feature string, mean double, std double"
CENTERS_SCHEMA = "cluster int, center array<double>, m double, pattern string"
CATALOG_SCHEMA = "pattern string, segment string, recommendation string"


@dataclass(frozen=True)
class SegmentationModel:
    """Scaler, ordered centres, fuzzifier and the per-cluster labels."""

    means: tuple[float, ...]
    stds: tuple[float, ...]
    centers: tuple[tuple[float, ...], ...]
    m: float
    patterns: tuple[str, ...]
    segments: tuple[str, ...]
    recommendations: tuple[str, ...]

    @property
    def n_clusters(self) -> int:
        return len(self.centers)

    def membership_keys(self) -> list[str]:
        """Map keys of the membership text map: segment name, else 'Cluster <i>'; repeats get the cluster id."""
        keys: list[str] = []
        for i, seg in enumerate(self.segments):
            name = seg if seg != UNKNOWN_SEGMENT else f"Cluster {i}"
            if name in keys:
                name = f"{name} (cluster {i})"
            keys.append(name)
        return keys


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"{what} has more than {MAX_MODEL_ROWS} rows; it is not a model table")
    return rows


def catalog_lookup(catalog: DataFrame) -> dict[str, tuple[str, str]]:
    return {r["pattern"]: (r["segment"], r["recommendation"]) for r in _bounded_rows(catalog, "segment catalog")}


def model_from_tables(scaler: DataFrame, centers: DataFrame, catalog: DataFrame) -> SegmentationModel:
    """Validate the three model tables and collect them (they are model-sized)."""
    scale_rows = {r["feature"]: r for r in _bounded_rows(scaler, "scaler")}
    missing = [f for f in FEATURES if f not in scale_rows]
    if missing:
        raise ValueError(f"scaler lacks features {missing}")
    center_rows = sorted(_bounded_rows(centers, "centers"), key=lambda r: r["cluster"])
    if not center_rows:
        raise ValueError("model has no centres")
    if [r["cluster"] for r in center_rows] != list(range(len(center_rows))):
        raise ValueError("cluster numbers must run 0..c-1")
    ms = {r["m"] for r in center_rows if r["m"] is not None}
    if len(ms) > 1:
        raise ValueError(f"centres disagree on the fuzzifier m: {sorted(ms)}")
    m = ms.pop() if ms else DEFAULT_M
    lookup = catalog_lookup(catalog)
    patterns, segments, recs = [], [], []
    for r in center_rows:
        if len(r["center"]) != len(FEATURES):
            raise ValueError(f"centre of cluster {r['cluster']} does not have {len(FEATURES)} values")
        pattern = r["pattern"] if r["pattern"] is not None else UNKNOWN_PATTERN
        seg, rec = lookup.get(pattern, (UNKNOWN_SEGMENT, UNKNOWN_RECOMMENDATION))
        patterns.append(pattern)
        segments.append(seg)
        recs.append(rec)
    return SegmentationModel(
        means=tuple(float(scale_rows[f]["mean"]) for f in FEATURES),
        stds=tuple(float(scale_rows[f]["std"]) for f in FEATURES),
        centers=tuple(tuple(float(v) for v in r["center"]) for r in center_rows),
        m=float(m),
        patterns=tuple(patterns),
        segments=tuple(segments),
        recommendations=tuple(recs),
    )


def read_model_tables(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read scaler, centres and catalogue; a missing table is an error naming it."""
    out = []
    for name in ("model_scaler", "model_centers", "segment_catalog"):
        try:
            out.append(read_table(spark, model_dir, name))
        except Exception as exc:  # AnalysisException: path does not exist
            raise FileNotFoundError(f"model table {name} is missing under {model_dir}") from exc
    return out[0], out[1], out[2]


def load_model(spark: SparkSession, model_dir: str) -> SegmentationModel:
    return model_from_tables(*read_model_tables(spark, model_dir))


def cluster_catalog(centers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each cluster with centre, m, pattern (or fallback), segment and recommendation.

    The catalogue is model-sized (checked) and broadcast.
    """
    _bounded_rows(catalog, "segment catalog")
    c = centers.select(
        "cluster", "center", "m", F.coalesce("pattern", F.lit(UNKNOWN_PATTERN)).alias("pattern")
    )
    joined = c.join(F.broadcast(catalog.select("pattern", "segment", "recommendation")), "pattern", "left")
    return joined.select(
        "cluster",
        "center",
        "m",
        "pattern",
        F.coalesce("segment", F.lit(UNKNOWN_SEGMENT)).alias("segment"),
        F.coalesce("recommendation", F.lit(UNKNOWN_RECOMMENDATION)).alias("recommendation"),
    )


def model_dataframes(spark: SparkSession, model: SegmentationModel) -> tuple[DataFrame, DataFrame]:
    """Scaler and centre tables of a model, ready to write."""
    scaler = spark.createDataFrame(
        [(f, model.means[i], model.stds[i]) for i, f in enumerate(FEATURES)], SCALER_SCHEMA
    )
    centers = spark.createDataFrame(
        [(i, list(c), model.m, model.patterns[i]) for i, c in enumerate(model.centers)], CENTERS_SCHEMA
    )
    return scaler, centers


def save_model(spark: SparkSession, model: SegmentationModel, catalog: DataFrame, out_dir: str) -> str:
    """Write the three model tables into a new folder ``out_dir``."""
    scaler, centers = model_dataframes(spark, model)
    scaler.coalesce(1).write.mode("errorifexists").parquet(os.path.join(out_dir, "model_scaler.parquet"))
    centers.coalesce(1).write.mode("errorifexists").parquet(os.path.join(out_dir, "model_centers.parquet"))
    catalog.coalesce(1).write.mode("errorifexists").parquet(os.path.join(out_dir, "segment_catalog.parquet"))
    return out_dir


__all__ = [
    "FEATURES",
    "SegmentationModel",
    "cluster_catalog",
    "load_model",
    "model_from_tables",
    "read_model_tables",
    "save_model",
]
