"""Lenient date parsing and whole-day arithmetic.

Uploaded files carry dates in many layouts.  Each layout is matched by a strict
regular expression and assembled with ``try_make_timestamp_ntz``, which yields
null for impossible calendar dates, so the first layout that gives a real date
wins.  Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# English month abbreviations, January first, for the 'd MMM yyyy' layout.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Accepted layouts in the order they are tried: name, shape, and where year, month, day,
# hour, minute and second sit among the text's parts.  Parts are the pieces between
# '-', '/', ' ' and ':'; "c" marks the compact yyyyMMdd layout, cut by position.
DATE_LAYOUTS = [
    ("yyyy-MM-dd", r"^\d{4}-\d{1,2}-\d{1,2}$", (0, 1, 2, None, None, None)),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}$", (0, 1, 2, 3, 4, 5)),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", (2, 0, 1, None, None, None)),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", (2, 1, 0, None, None, None)),
    ("yyyyMMdd", r"^\d{8}$", "c"),
    ("d MMM yyyy", r"^\d{1,2} [A-Za-z]{3} \d{4}$", (2, 1, 0, None, None, None)),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$", (0, 1, 2, None, None, None)),
]


def _month_number(text: Column) -> Column:
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(names, F.lower(text)).cast("int")


def _make(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """A timestamp from parts, null unless it is a real date and time.

    Parts out of their plain ranges are rejected before the date is built, so
    the common misses (a day-first date tried month-first) cost no exception.
    """
    in_range = (
        month.between(1, 12) & day.between(1, 31) & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    )
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _layout_value(s: Column, parts: Column, name: str, shape: str, where) -> Column:
    if where == "c":
        y, mo, d = (F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
        value = _make(y.cast("int"), mo.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0))
        return F.when(s.rlike(shape), value)

    def part(idx):
        return F.lit(0) if idx is None else F.try_element_at(parts, F.lit(idx + 1)).cast("int")

    year, month, day, hour, minute, second = where
    month_col = _month_number(F.try_element_at(parts, F.lit(month + 1))) if name == "d MMM yyyy" else part(month)
    value = _make(part(year), month_col, part(day), part(hour), part(minute), part(second))
    return F.when(s.rlike(shape), value)


def date_text_parts(col: Column | str) -> tuple[Column, Column]:
    """The trimmed date text and its pieces between '-', '/', ' ' and ':'."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.trim(c)
    return s, F.split(s, "[-/ :]")


def parse_date_parts(text: Column, parts: Column) -> Column:
    """Parse trimmed date text with its pieces (see :func:`date_text_parts`).

    Give both as computed columns of an earlier projection: every layout reads
    them, and computing them once per row more than halves the cost.
    """
    return F.coalesce(*[_layout_value(text, parts, *layout) for layout in DATE_LAYOUTS])


def parse_transaction_date(col: Column | str) -> Column:
    """Parse date text into a zone-less timestamp; null when no layout gives a real date.

    Each layout is a strict shape test; the numbers come from one split of the
    text, so a row costs a few pattern tests and no per-part extraction.
    """
    return parse_date_parts(*date_text_parts(col))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-less timestamps or dates)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division that is exact for negative values too."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, floored (23 hours is 0, -12 hours is -1)."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def ntz_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal that does not depend on the session or machine time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")
