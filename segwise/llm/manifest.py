"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

Every row is a leaf.  The leaves of each group (a language, say) form a tree in which up to
eight neighbours share a parent, and the roots of the groups form one more tree above them.
Whoever holds the root can check a single row with its proof: the siblings on its way up.

Proofs are found by pointer jumping.  Each node starts with its siblings and a pointer to its
parent.  Joining the nodes with themselves appends to every node's siblings those of the node
it points to and takes over that node's pointer, which doubles the distance; after a few joins
all pointers have reached the root.  Leaves take no part in this: a parent keeps its up to eight
leaves in one row, and they share what it has found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segwise.llm.columns import unused
from segwise.session import stored

FANOUT = 8
_STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    written = (F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)
    return F.sha2(F.concat(*written), 256)


def number_in_order(rows: DataFrame, group: str, order: list[str], number: str, size: str) -> DataFrame:
    """``rows`` with their place (from 0) in their group's order, and the group's size.

    Rows are dealt out by range and counted, so even a group of all rows spreads over many tasks.
    """
    part, before, total = unused(rows, "part", "before", "total")
    spark, ordered = rows.sparkSession, [F.col(f"`{c}`") for c in (group, *order)]
    dealt = stored(spark, rows.repartitionByRange(*ordered).withColumn(part, F.spark_partition_id()), "ranges")
    counts = dealt.groupBy(group, part).agg(F.count("*").alias("n"))
    own = Window.partitionBy(group)
    earlier = F.sum("n").over(own.orderBy(part)) - F.col("n")
    counts = counts.select(group, part, earlier.alias(before), F.sum("n").over(own).alias(total))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(*ordered[1:])) - 1
    numbered = dealt.withColumn(number, within.cast("long")).join(counts, [group, part])
    return numbered.select(*(F.col(f"`{c}`") for c in rows.columns), (F.col(number) + F.col(before)).alias(number), F.col(total).alias(size))


def _siblings(digests: Column, place: Column) -> Column:
    """What stands before and after one of several neighbours."""
    before = F.array_join(F.slice(digests, F.lit(1), place), "")
    after = F.array_join(F.slice(digests, place + 2, F.greatest(F.size(digests) - place - 1, F.lit(0))), "")
    return F.array(F.struct(before.alias("before"), after.alias("after")))


def _grow(nodes: DataFrame, tree: str) -> tuple[list[DataFrame], DataFrame]:
    """Parents above ``nodes(tree, id, at, n, digest)`` until each tree has one node.

    Returns the links ``id, up, steps, subroot`` and the topmost nodes.
    """
    spark, level, links, tops = nodes.sparkSession, 0, [], [nodes.where("n = 1")]
    nodes = nodes.where("n > 1")
    while not nodes.isEmpty():
        level += 1
        run = F.floor(F.col("at") / FANOUT)
        child = F.struct("at", "id", "digest")
        parents = nodes.groupBy("tree", run.alias("at")).agg(F.array_sort(F.collect_list(child)).alias("child"), F.first("n").alias("n"))
        name = F.concat_ws("/", F.lit(tree), F.lit(level), F.col("at"), F.col("tree"))
        digest = F.sha2(F.array_join("child.digest", ""), 256)
        parents = parents.select("tree", name.alias("id"), "at", F.ceil(F.col("n") / FANOUT).alias("n"), digest.alias("digest"), "child")
        parents = stored(spark, parents, "manifest-level")
        each = parents.select(F.col("id").alias("up"), "child", F.posexplode("child.id").alias("place", "id"))
        links.append(each.select("id", "up", _siblings(F.col("child.digest"), F.col("place")).alias("steps")))
        nodes = parents.drop("child")
        tops.append(nodes.where("n = 1"))
        nodes = nodes.where("n > 1")
    return links, reduce(DataFrame.union, tops)


def _jump(links: DataFrame, root: str) -> DataFrame:
    """``links(id, up, steps)`` with all steps from each node to the root."""
    spark, reached = links.sparkSession, []
    links = stored(spark, links, "manifest-links")
    while True:
        reached.append(links.where(F.col("up") == root))
        going = links.where(F.col("up") != root)
        if going.isEmpty():
            return reduce(DataFrame.union, reached).select("id", "steps")
        # A node points further up than it did, to one that is on its way or has just arrived.
        known = reduce(DataFrame.union, reached).union(going)
        further = known.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        links = going.join(further, "up").select("id", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"))
        links = stored(spark, links, "manifest-links")


def prove(leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of its group), ``root`` (of all) and ``steps``, the proof of each row.

    ``leaf`` holds the rows' digests (see ``leaf_digest``).  Leaves ascend by ``order`` (nulls
    first, ties by digest), groups by name (null first).  ``steps`` has the digests of the
    neighbours before and after each node on the way up; the only leaf of a group has none of
    its own.  Columns with the names of these results are replaced; no rows give no rows.
    """
    spark = leaves.sparkSession
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    at, n, tree = unused(leaves, "at", "n", "tree")
    named = leaves.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias(tree))
    placed = number_in_order(stored(spark, named, "manifest-leaves"), tree, [order, leaf], at, n)

    member = F.struct(F.col(at).alias("at"), F.col(leaf).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    runs = placed.groupBy(F.col(tree).alias("tree"), F.floor(F.col(at) / FANOUT).alias("at"))
    runs = runs.agg(F.collect_list(member).alias("leaves"), F.first(n).alias("size"))
    runs = runs.withColumn("leaves", F.array_sort("leaves", lambda a, b: (a["at"] - b["at"]).cast("int")))
    alone = F.col("size") == 1
    digest = F.when(alone, F.col("leaves.digest")[0]).otherwise(F.sha2(F.array_join("leaves.digest", ""), 256))
    runs = runs.select("tree", F.concat_ws("/", F.lit("run"), "at", "tree").alias("id"), "at", F.ceil(F.col("size") / FANOUT).alias("n"), digest.alias("digest"), "leaves", alone.alias("alone"))
    runs = stored(spark, runs, "manifest-runs")

    links, subroots = _grow(runs.drop("leaves", "alone"), "group")
    subroots = stored(spark, subroots, "manifest-subroots")
    tops = subroots.select(F.lit("").alias("all"), "id", "digest", F.col("tree").alias("group"))
    tops = number_in_order(tops, "all", ["group"], "at", "n").select(F.lit("").alias("tree"), "id", "at", "n", "digest")
    above, top = _grow(tops, "all")
    top = top.select("id", "digest").first()
    if top is None:
        return leaves.select(*kept, F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(_STEPS).alias("steps"))
    start = spark.range(1).select(F.lit(top.id).alias("id"), F.lit(top.id).alias("up"), F.array().cast(_STEPS).alias("steps"))
    ways = _jump(reduce(DataFrame.union, [*links, *above], start), top.id)

    found = runs.select("tree", "id", "leaves", "alone").join(ways, "id")
    found = found.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    found = found.select("subroot", "steps", "alone", "leaves.digest", F.posexplode("leaves").alias("place", "leaf"))
    # A group's only leaf is its subroot, so its proof starts above.
    own = F.when(F.col("alone"), F.array().cast(_STEPS)).otherwise(_siblings(F.col("digest"), F.col("place")))
    steps = F.concat(own, "steps")
    return found.select(*(F.col("leaf.row").getField(c).alias(c) for c in kept), "subroot", F.lit(top.digest).alias("root"), steps.alias("steps"))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to with a proof; another one than the dataset's shows a changed row."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
