"""Fuzzy c-means as column expressions.

Distances and memberships for a fixed set of centres are plain arithmetic on
the feature columns, so scoring and each training pass run inside whole-stage
codegen with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances are floored at machine epsilon so a point sitting on a centre stays finite.
DISTANCE_FLOOR = 2.220446049250313e-16
# Guard inside the partition entropy's logarithm.
ENTROPY_GUARD = 1e-10


def squared_distance(features: Sequence[Column], center: Sequence[float]) -> Column:
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(features, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def distance(features: Sequence[Column], center: Sequence[float]) -> Column:
    """Euclidean distance to one centre, floored at machine epsilon."""
    return F.greatest(F.sqrt(squared_distance(features, center)), F.lit(DISTANCE_FLOOR))


def memberships(distances: Sequence[Column], m: float) -> list[Column]:
    """u_i = d_i^(-2/(m-1)) / sum_j d_j^(-2/(m-1)), computed as (d_min/d_i)^p / sum_j (d_min/d_j)^p.

    Dividing by the row's smallest distance first keeps every power in [0, 1],
    so nothing overflows however close or far the point is.
    """
    p = 2.0 / (m - 1.0)
    d_min = F.least(*distances) if len(distances) > 1 else distances[0]
    ratios = [F.pow(d_min / d, F.lit(p)) for d in distances]
    total = ratios[0]
    for r in ratios[1:]:
        total = total + r
    return [r / total for r in ratios]


def membership_from_distances(distances: Column, m: float) -> Column:
    """Membership array from a distance array: (d_min/d_i)^p normalised to sum 1, p = 2/(m-1)."""
    p = 2.0 / (m - 1.0)
    ratios = F.transform(distances, lambda d: F.pow(F.array_min(distances) / d, F.lit(p)))
    return F.transform(ratios, lambda r: r / F.aggregate(ratios, F.lit(0.0), lambda acc, t: acc + t))


def argmax_cluster(membership_array: Column) -> Column:
    """Zero-based index of the largest membership; the lowest index wins ties."""
    return (F.array_position(membership_array, F.array_max(membership_array)) - 1).cast("int")


def partition_coefficient_term(membership_array: Column) -> Column:
    """Per-row sum of u^2 (averaged over rows it gives the FPC)."""
    return F.aggregate(membership_array, F.lit(0.0), lambda acc, u: acc + u * u)


def partition_entropy_term(membership_array: Column) -> Column:
    """Per-row -sum u*ln(u + 1e-10) (averaged over rows it gives the PE)."""
    return F.aggregate(
        membership_array, F.lit(0.0), lambda acc, u: acc - u * F.log(u + F.lit(ENTROPY_GUARD))
    )

