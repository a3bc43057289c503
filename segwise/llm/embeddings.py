"""Near-duplicate vectors: exact links at a cosine threshold, compared tile by tile.

Vectors are turned to unit length and into their principal axes, largest variance first.  A
turn keeps all angles, and after it the first few coordinates carry most of what tells vectors
apart.  A pair of tiles is compared on those first; the Cauchy-Schwarz bound on the rest (the
product of the suffix norms) shows which rows can still reach the threshold, and only they go
on to further coordinates.  Two vectors whose first coordinates differ by more than the
threshold's chord cannot link, so tiles are cut along that axis and only neighbours meet.

Equal vectors are compared once and counted as often as they occur.  Tiles have a fixed size,
so a label that holds a third of all rows becomes more tile pairs, not a larger task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.llm.components import components
from segwise.session import ship_package, stored

#: Vectors per tile (about; tiles are dealt by hash) and coordinates added per step.
TILE, STEP = 1024, 16


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes (columns) of the unit vectors ``vectors(unit)`` of one length, by falling variance.

    Tasks add up outer products; the driver receives size * (size + 1) numbers in all.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = _matrix(batch.column(0).to_pylist(), size)
            total[:, :size] += x.T @ x
            total[:, size] += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

    total = np.zeros(size * (size + 1))
    for i, v in vectors.select("unit").mapInArrow(add_up, "i long, v double").groupBy("i").agg(F.sum("v")).collect():
        total[i] = v
    total = total.reshape(size, size + 1)
    n = max(vectors.count(), 1)
    mean = total[:, size] / n
    return np.linalg.eigh(total[:, :size] / n - np.outer(mean, mean))[1][:, ::-1]


def _matrix(rows, size: int) -> np.ndarray:
    return np.array([np.asarray(r, dtype=np.float64) for r in rows], dtype=np.float64).reshape(-1, size)


def reaching(a: np.ndarray, b: np.ndarray, threshold: float, step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` that may link, and which of their pairs reach the threshold.

    Products grow by ``step`` coordinates at a time; rows without a partner that could still
    reach the threshold drop out after each step.
    """
    rest = lambda x: np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1))[:, ::-1]
    rest_a, rest_b = rest(a), rest(b)
    rows, columns, product = np.arange(len(a)), np.arange(len(b)), np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], step):
        product += a[rows, k : k + step] @ b[columns, k : k + step].T
        if k + step < a.shape[1]:
            open_pairs = product + np.outer(rest_a[rows, k + step], rest_b[columns, k + step]) >= threshold - 1e-9
            r, c = open_pairs.any(axis=1), open_pairs.any(axis=0)
            rows, columns, product = rows[r], columns[c], product[np.ix_(r, c)]
    return rows, columns, product >= threshold


def compare_tiles(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``id, n_links, linked``: links of each vector within one tile pair, and one vector of its component there."""
    first, second = tile[tile["side"] == 0], tile[tile["side"] == 1]
    same = not len(second) and bool(tile["alone"].iloc[0])
    second = first if same else second
    if not len(first) or not len(second):
        return pd.DataFrame({"id": [], "n_links": [], "linked": []}).astype("int64")
    size = len(tile["turned"].iloc[0])
    rows, columns, hit = reaching(_matrix(first["turned"], size), _matrix(second["turned"], size), threshold)
    if same:
        hit &= rows[:, None] != columns[None, :]
    a, b = first.iloc[rows], second.iloc[columns]
    # Spread the smallest id along the links until nothing changes.
    none = np.iinfo(np.int64).max
    low_a, low_b = a["id"].to_numpy().copy(), b["id"].to_numpy().copy()
    while hit.any():
        new_b = np.minimum(low_b, np.where(hit, low_a[:, None], none).min(axis=0))
        new_a = np.minimum(low_a, np.where(hit, new_b[None, :], none).min(axis=1))
        if (new_a == low_a).all() and (new_b == low_b).all():
            break
        low_a, low_b = new_a, new_b
    parts = [pd.DataFrame({"id": a["id"].to_numpy(), "n_links": hit @ b["copies"].to_numpy(), "linked": low_a})]
    if not same:
        parts.append(pd.DataFrame({"id": b["id"].to_numpy(), "n_links": a["copies"].to_numpy() @ hit, "linked": low_b}))
    found = pd.concat(parts)
    return found[found["n_links"] > 0].astype("int64")


def link_vectors(vectors: DataFrame, threshold: float = 0.98, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label, ...)``.

    Vectors link when their labels are equal and not null, their lengths agree, and their cosine
    in double precision is at least ``threshold`` (above 0).  A vector that is null, empty or zero,
    or holds a null or non-finite component, links with nothing.  ``component_id`` is the smallest
    vec_id that links lead to, its own included; ``kept`` marks that vector.  Vectors without a
    vec_id link like all others; if a group has no vec_id at all, its ``component_id`` is null and
    all its vectors are kept.  Vectors that share a vec_id stay separate rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    wide = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("x"))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    usable = F.col("label").isNotNull() & (norm > 0) & (norm < math.inf)
    wide = wide.withColumn("norm", F.when(usable, norm))
    unit = F.transform("x", lambda v: v / F.col("norm") + F.lit(0.0))
    good = wide.where("norm is not null").select("vec_id", "label", unit.alias("unit"))
    good = good.withColumn("h", _digest())
    good = stored(spark, good, "unit-vectors")
    alike = good.groupBy("label", "unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # Distinct vectors get numbers of their own, as vec_ids can be missing or repeated; writing fixes them.
    alike = stored(spark, alike.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")

    links = [_links_of_size(alike.where(F.size("unit") == n), n, threshold, tile) for (n,) in alike.select(F.size("unit")).distinct().collect()]
    if not links:
        return vectors.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    found = stored(spark, found, "tile-links")
    part = components(spark, found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    groups = alike.join(counts, "id", "left").join(part, "id", "left")
    n_links = (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    groups = groups.select(_digest().alias("h"), n_links, F.coalesce("root", "id").alias("root"), "first_id")
    groups = stored(spark, groups, "vector-groups")
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("lowest"))
    groups = stored(spark, groups.join(lowest, "root").select("h", "n_links", "lowest"), "vector-components")
    placed = good.select("vec_id", "h").join(groups, "h").select("vec_id", "n_links", F.col("lowest").alias("component_id"))
    alone = wide.where("norm is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _digest() -> Column:
    """128 bits that stand for a label and its unit vector, so that joins need not carry vectors."""
    return F.struct(F.xxhash64("label", "unit").alias("a"), F.xxhash64(F.lit(1), "label", "unit").alias("b"))


def _links_of_size(alike: DataFrame, size: int, threshold: float, tile: int) -> DataFrame:
    """Links among distinct vectors of one length, one row per vector and tile pair that has any."""
    spark = alike.sparkSession
    axes = spark.sparkContext.broadcast(principal_axes(alike, size))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column(3).to_pylist(), size) @ axes.value
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, turned.size + 1, size), pa.int32()), pa.array(turned.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], flat], ["id", "copies", "group", "turned"])

    rows = alike.select("id", "copies", F.col("label").cast("string").alias("group"), "unit")
    rows = rows.mapInArrow(turn, "id long, copies long, group string, turned array<double>")
    chord = math.sqrt(2 - 2 * threshold) * (1 + 1e-9) + 1e-9
    rows = rows.withColumn("strip", F.floor(F.col("turned")[0] / chord))
    rows = stored(spark, rows, "turned-vectors")
    tiles = rows.groupBy("group", "strip").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    following = tiles.select("group", (F.col("strip") - 1).alias("strip"), F.col("tiles").alias("after"))
    preceding = tiles.select("group", (F.col("strip") + 1).alias("strip"), F.col("tiles").alias("before"))
    tiles = tiles.join(following, ["group", "strip"], "left").join(preceding, ["group", "strip"], "left")
    rows = rows.join(tiles, ["group", "strip"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")))

    # A vector goes to every pair its tile is part of: within the strip, and with either neighbour.
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    def pair(strip: Column, step: int, i: Column, j: Column, side: Column) -> Column:
        return F.struct(strip.alias("s"), F.lit(step).alias("step"), i.alias("i"), j.alias("j"), side.alias("side"))

    own, strip = F.col("own"), F.col("strip")
    within = F.transform(upto(F.col("tiles")), lambda k: pair(strip, 0, F.least(own, k), F.greatest(own, k), (own > k).cast("int")))
    above = F.transform(upto(F.coalesce("after", F.lit(0))), lambda k: pair(strip, 1, own, k, F.lit(0)))
    below = F.transform(upto(F.coalesce("before", F.lit(0))), lambda k: pair(strip - 1, 1, k, own, F.lit(1)))
    met = rows.withColumn("p", F.explode(F.concat(within, above, below)))
    alone = (F.col("p.step") == 0) & (F.col("p.i") == F.col("p.j"))
    met = met.select("id", "copies", "turned", "group", "p.s", "p.step", "p.i", "p.j", "p.side", alone.alias("alone"))
    return met.groupBy("group", "s", "step", "i", "j").applyInPandas(
        lambda t: compare_tiles(t, threshold), "id long, n_links long, linked long"
    )
