"""Promotion keys named in free recommendation text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Promotion keys in rule order, each with the lower-case phrases that name it.
PROMOTION_RULES = [
    ("kupon", ["kupon", "voucher"]),
    ("cashback", ["cashback"]),
    ("bogo", ["buy one get one", "bogo"]),
    ("price_off", ["price off"]),
    ("bonus_packs", ["bonus packs"]),
    ("sampling", ["sampling"]),
]


def promotion_keys_of_text(text: str | None) -> list[str]:
    """Plain-Python version of :func:`promotion_keys_array` for fixed label text."""
    if text is None:
        return []
    low = text.lower()
    return [key for key, phrases in PROMOTION_RULES if any(p in low for p in phrases)]


def promotion_keys_array(col: Column | str) -> Column:
    """Array of distinct promotion keys in rule order; empty for no match or null text."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    hits = []
    for key, phrases in PROMOTION_RULES:
        cond = None
        for p in phrases:
            cond = c.contains(p) if cond is None else (cond | c.contains(p))
        hits.append(F.when(cond, F.lit(key)))
    return F.coalesce(F.array_compact(F.array(*hits)), F.array().cast("array<string>"))
