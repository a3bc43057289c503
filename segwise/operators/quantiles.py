"""Exact quantiles, by distributed selection where a column has many different values.

Spark's own exact percentile keeps a count per distinct value in one place, which is quick for
columns with few of them; their number is estimated first.  For all others, every pass counts the rows of each value range that holds a wanted position, cut into bins,
and goes on with the one bin that the position falls into, so no task ever holds or sorts the
values of a column.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024
#: Distinct values whose counts may meet in one task.
FEW_VALUES = 100_000


def exact_quantiles(
    df: DataFrame, columns: list[str], shares: tuple[float, ...] = (0.25, 0.5, 0.75), few: int = FEW_VALUES
) -> dict[str, list[float | None]]:
    """For each numeric column its quantiles at ``shares``, interpolated linearly at share * (n - 1).

    Nulls are left out; NaN counts as larger than any number.  A column without values has
    None for each share.  A pass returns at most ``BINS`` rows per open position to the driver.
    """
    if not columns:
        return {}
    number = {c: F.col(c).cast("double") for c in columns}
    distinct = df.agg(*(F.approx_count_distinct(v).alias(c) for c, v in number.items())).first().asDict()
    found = {}
    if small := [c for c in columns if distinct[c] <= few]:
        row = df.agg(*(F.percentile(number[c], list(shares)).alias(c) for c in small)).first()
        found = {c: row[c] or [None] * len(shares) for c in small}
    return found | _select(df, [c for c in columns if c not in found], shares)


def _select(df: DataFrame, columns: list[str], shares: tuple[float, ...]) -> dict[str, list[float | None]]:
    """The quantiles of ``exact_quantiles`` by selection."""
    if not columns:
        return {}
    values = df.select(*(F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)))
    totals = values.agg(*(_totals(F.col(f"v{i}")).alias(f"v{i}") for i in range(len(columns)))).first()
    found: dict[tuple[int, int], float] = {}
    searches = []
    for i, t in enumerate(totals):
        ranks = {r for s in shares if t.n for r in (math.floor(s * (t.n - 1)), math.ceil(s * (t.n - 1)))}
        found |= {(i, r): -math.inf for r in ranks if r < t.lowest}
        found |= {(i, r): math.inf if r < t.lowest + t.finite + t.highest else math.nan for r in ranks if r >= t.lowest + t.finite}
        searches.append((i, t.low, t.high, t.lowest, [r for r in ranks if (i, r) not in found]))

    while searches := [s for s in searches if s[4]]:
        bins = defaultdict(list)
        for row in _count_bins(values, searches).collect():
            bins[row.search].append(row)
        narrower = []
        for k, (i, _, _, before, ranks) in enumerate(searches):
            for b in sorted(bins[k], key=lambda b: b.bin):
                here = [r for r in ranks if before <= r < before + b.n]
                if b.low == b.high:
                    found |= {(i, r): b.low for r in here}
                else:
                    narrower.append((i, b.low, b.high, before, here))
                before += b.n
        searches = narrower

    def quantile(i: int, share: float) -> float | None:
        if not totals[i].n:
            return None
        place = share * (totals[i].n - 1)
        a, b = found[i, math.floor(place)], found[i, math.ceil(place)]
        return a if a == b else a + (b - a) * (place - math.floor(place))

    return {c: [quantile(i, s) for s in shares] for i, c in enumerate(columns)}


def _totals(v: Column) -> Column:
    """All values, the infinite ones at both ends, and count and range of the finite ones."""
    finite = F.abs(v) < math.inf
    return F.struct(
        F.count(v).alias("n"),
        F.count_if(v == -math.inf).alias("lowest"),
        F.count_if(v == math.inf).alias("highest"),
        F.count_if(finite).alias("finite"),
        F.min(F.when(finite, v)).alias("low"),
        F.max(F.when(finite, v)).alias("high"),
    )


def _count_bins(values: DataFrame, searches: list[tuple]) -> DataFrame:
    """``search, bin, n, low, high``: rows and value range of every bin of every search that has any."""
    cells = []
    for k, (i, low, high, *_) in enumerate(searches):
        v = F.col(f"v{i}")
        scale = 0.5 if math.isinf(high - low) else 1.0
        span = high * scale - low * scale
        # Lowest and highest value never share a bin, so every pass narrows the range.
        at = F.floor((v * scale - low * scale) / span * BINS) if span else F.lit(0).cast("long")
        cells.append(F.when(v.between(low, high), F.struct(F.lit(k).alias("search"), F.least(at, F.lit(BINS - 1)).alias("bin"), v.alias("value"))))
    met = values.select(F.explode(F.array_compact(F.array(*cells))).alias("met")).select("met.*")
    return met.groupBy("search", "bin").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
