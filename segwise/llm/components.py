"""Connected components of a link table, as Spark joins over ever smaller graphs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.session import ship_package, stored

#: Up to so many links (about a megabyte) are joined by one task: further rounds would cost more than they divide.
FEW_LINKS = 1 << 16


def components(spark: SparkSession, links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """``id, root`` for every id in ``links(a, b)``: equal roots mean connected.

    Each round gives every vertex the neighbour (or itself) that comes first in an order
    drawn anew for the round, and replaces vertices by that choice.  Connectivity stays the
    same while a constant share of the vertices disappears, so the rounds are few whatever
    the shape of the graph, and no vertex's links are ever gathered in one place until only
    ``few`` links are left in all.  Null ends and links of an id with itself say nothing and
    are ignored; no links give no rows.
    """
    ship_package(spark)
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = stored(spark, edges, "links")
    levels = []
    while edges.count() > few:
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(levels))).alias("rank"), c.alias("id"))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        first = ends.groupBy(F.col("a").alias("id")).agg(F.min(order(F.col("b"))).alias("n"))
        own, other = order(F.col("id")), F.col("n")
        chosen = first.select("id", F.when(own < other, F.col("id")).otherwise(other["id"]).alias("up"))
        levels.append(stored(spark, chosen, "components"))
        up = levels[-1]
        edges = (
            edges.join(up.select(F.col("id").alias("a"), F.col("up").alias("x")), "a")
            .join(up.select(F.col("id").alias("b"), F.col("up").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = stored(spark, edges, "links")
    kind = edges.schema["a"].dataType.simpleString()
    roots = stored(spark, edges.coalesce(1).mapInArrow(joined, f"id {kind}, root {kind}"), "components")
    if not levels:
        return roots
    while levels:
        known = roots.select(F.col("id").alias("up"), "root")
        roots = levels.pop().join(known, "up", "left").select("id", F.coalesce("root", "up").alias("root"))
    return stored(spark, roots, "components")


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, root`` for the links ``a, b`` of one task."""
    above: dict = {}

    def root(vertex):
        while above.setdefault(vertex, vertex) != vertex:
            above[vertex] = vertex = above[above[vertex]]
        return vertex

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            above[root(a)] = root(b)
    if ids := list(above):
        columns = [pa.array(values, batch.schema.field("a").type) for values in (ids, [root(vertex) for vertex in ids])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "root"])
