"""Mixing sources to target weights: a proportionally fair (Pfair) interleaving of blocks.

Each source's documents form blocks of equal size.  With a share of s in p slots, its block
number j may not start before slot floor(j * p / s) and must be placed by ceil((j + 1) * p / s);
placing the released block with the earliest deadline in every slot meets all deadlines, so at
any point each source is less than one block away from its exact share.  Shares are whole
numbers, so the order repeats after their sum and only one period is ever worked out.  When a
source is used up, the others go on in their own proportions: nothing is dropped or repeated.

Of very many sources only the largest are scheduled one by one.  All others share one lane with
their summed weight, in which their blocks also follow each other by deadline.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segwise.session import stored

#: Characters per block.
BLOCK = 250_000
#: Lanes of the plan, which has one phase for each; further sources share the last one.
MOST_LANES = 500


def earliest_deadline_first(shares: dict[str, int], left: dict[str, int] | None = None) -> dict[str, list[int]]:
    """The slots of each source in one period, whose length is the sum of the shares.

    With the number of blocks ``left`` it ends early, when the first source has placed all its own.
    """
    period = sum(shares.values())
    waiting = [(0, source, 0) for source in shares]
    heapq.heapify(waiting)
    released, slots = [], {source: [] for source in shares}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, j = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(j + 1) * period // shares[source]), source, j))
        _, source, j = heapq.heappop(released)
        slots[source].append(slot)
        if left and len(slots[source]) == left[source]:
            break
        if j + 1 < shares[source]:
            heapq.heappush(waiting, ((j + 1) * period // shares[source], source, j + 1))
    return slots


def plan_phases(blocks: dict[str, int], shares: dict[str, int]) -> list[dict]:
    """One row per source and phase: which of its blocks go to which slots.

    A phase ends with the last block of the first source that is used up.
    """
    left, done, base, rows = {s: n for s, n in blocks.items() if n > 0}, dict.fromkeys(blocks, 0), 0, []
    while left:
        active = {s: shares[s] for s in sorted(left)}
        common = math.gcd(*active.values())
        active = {s: n // common for s, n in active.items()}
        period, slots = sum(active.values()), earliest_deadline_first(active, left)
        last = {s: (n - 1) % active[s] for s, n in left.items()}
        end = min((n - 1) // active[s] * period + slots[s][last[s]] + 1 for s, n in left.items() if last[s] < len(slots[s]))
        for s in active:
            used = end // period * active[s] + sum(slot < end % period for slot in slots[s])
            rows.append({"source": s, "first": done[s], "last": done[s] + used - 1, "base": base, "period": period, "slots": slots[s]})
            done[s] += used
            left[s] -= used
        left, base = {s: n for s, n in left.items() if n}, base + end
    return rows


def whole_shares(weights: dict[str, float], total: int = 1000) -> dict[str, int]:
    """Whole numbers of at least 1 in proportion to the weights, with about the given sum."""
    every = sum(weights.values())
    return {s: max(1, round(total * w / every)) for s, w in weights.items()}


def small_sources(totals: DataFrame, weight: Column, block: int) -> DataFrame:
    """Where the blocks of ``totals(s, n)`` start in the lane that these sources share.

    ``_source, _piece, _start``: block number ``_piece`` of the source starts after ``_start``
    characters of the lane.  Blocks follow each other by deadline, equal ones in hashed order.
    """
    pieces = totals.select("s", "n", weight.alias("w"), F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block))).alias("piece"))
    pieces = pieces.select("s", "piece", ((F.col("piece") + 1) / F.col("w")).alias("due"), F.xxhash64("s").alias("mixed"), F.least(F.lit(block), F.col("n") - F.col("piece") * block).alias("size"))
    order = ["due", "mixed", "s", "piece"]
    pieces = stored(totals.sparkSession, pieces.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "small-sources")
    parts = pieces.groupBy("part").agg(F.sum("size").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("part").orderBy(*order)) - F.col("size")
    pieces = pieces.withColumn("within", within).join(F.broadcast(parts), "part")
    return pieces.select(F.col("s").alias("_source"), F.col("piece").alias("_piece"), (F.col("before") + F.col("within")).alias("_start"))


def mix_sources(docs: DataFrame, shares: dict[str, int] | None = None, text: str = "text", block: int = BLOCK) -> DataFrame:
    """All rows and columns of ``docs(doc_id, source, <text>, ...)`` with their place in the mix.

    ``mix_slot`` orders the blocks and ``mix_offset`` the documents in a block (by characters of
    the source before them); sort by both to read the mix.  ``shares`` are positive whole
    numbers per source; sources not named get 1.  Without shares, sources count by the square
    roots of their sizes, so that small ones are heard.
    A null source counts as the source ''.  A document longer than a block takes the place of
    as many blocks.  An empty table stays empty.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    size = F.coalesce(F.char_length(F.col(text).cast("string")), F.lit(0)) + 1
    totals = docs.groupBy(source.alias("s")).agg(F.sum(size).alias("n"), F.count("*").alias("rows"))
    weight = F.sqrt("n")
    if shares is not None:
        weight = F.coalesce(F.try_element_at(F.from_json(F.lit(json.dumps(shares)), "map<string,long>"), F.col("s")), F.lit(1))
    found = totals.withColumn("w", weight).orderBy(F.desc("n"), "s").limit(MOST_LANES + 1).collect()
    rows, small = sum(r.rows for r in found), None
    if len(found) > MOST_LANES:
        found = found[: MOST_LANES - 1]
        small = totals.where(~F.col("s").isin([r.s for r in found]))
        rest = small.agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"), F.sum(weight).alias("w")).first()
        rows = sum(r.rows for r in found) + rest.rows
    sizes, weights = {r.s: r.n for r in found}, {r.s: r.w for r in found}
    if small is not None:
        shared = max(sizes) + "+"  # the name of no source with its own lane
        sizes[shared], weights[shared] = rest.n, rest.w
    wanted = weights if shares is not None else whole_shares(weights)
    plan = _as_table(docs, plan_phases({s: -(-n // block) for s, n in sizes.items()}, wanted))

    # Running sums in two steps of about sqrt(rows) each, so that no task takes a whole source.
    cells = max(1, math.isqrt(rows))
    mixed = F.xxhash64("doc_id", F.col(text))
    place = docs.withColumn("_source", source).withColumn("_size", size.cast("long"))
    place = place.withColumn("_mixed", mixed).withColumn("_cell", F.pmod("_mixed", F.lit(cells)))
    cell = docs.select(source.alias("_source"), F.pmod(mixed, F.lit(cells)).alias("_cell"), size.alias("_n"))
    cell = cell.groupBy("_source", "_cell").agg(F.sum("_n").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_source").orderBy("_cell")) - F.col("_n")
    cell = cell.select("_source", "_cell", before.alias("_before"))
    within = Window.partitionBy("_source", "_cell").orderBy("doc_id", "_mixed").rowsBetween(Window.unboundedPreceding, -1)
    place = place.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    place = place.join(cell, ["_source", "_cell"]).withColumn("mix_offset", F.col("_before") + F.col("_within"))
    number = F.floor(F.col("mix_offset") / block)
    if small is not None:
        place = place.withColumn("_piece", number).join(small_sources(small, weight, block), ["_source", "_piece"], "left")
        moved = F.col("_start") + F.col("mix_offset") - F.col("_piece") * block
        place = place.withColumn("mix_offset", F.coalesce(moved, "mix_offset"))
        place = place.withColumn("_source", F.when(F.col("_start").isNull(), F.col("_source")).otherwise(F.lit(shared)))
    on = (F.col("_source") == F.col("_plan.source")) & number.between(F.col("_plan.first"), F.col("_plan.last"))
    nth, share = number - F.col("_plan.first"), F.size("_plan.slots")
    slot = F.col("_plan.base") + F.floor(nth / share) * F.col("_plan.period") + F.col("_plan.slots")[(nth % share).cast("int")]
    kept = [F.col(c) for c in docs.columns if c not in ("mix_slot", "mix_offset")]
    return place.join(F.broadcast(plan), on).select(*kept, slot.alias("mix_slot"), "mix_offset")


def _as_table(docs: DataFrame, rows: list[dict]) -> DataFrame:
    """The plan as a table with the struct column ``_plan``; its size depends on the sources only."""
    kind = "array<struct<source:string,first:long,last:long,base:long,period:long,slots:array<long>>>"
    parsed: Column = F.from_json(F.lit(json.dumps(rows)), kind)
    return docs.sparkSession.range(1).select(F.explode(parsed).alias("_plan"))
