"""Secret scan: known credential forms, and other strings that look random.

Strings of one of the known forms are found by pattern.  Any other long unbroken string is a
candidate: a window slides over it and keeps, by adding the character that enters and taking
away the one that leaves, the Shannon entropy of the window's characters.  Each character
class (hexadecimal, letters, letters with digits) has its own threshold, and an allow list
suppresses what is long but harmless, such as words, numbers, UUIDs and placeholders.  Known
forms and placeholders are cut out of a candidate, and what is left of it is judged by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms, each with the group whose length counts and the fewest characters it needs.
FORMS = {
    "assign": (
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/=_-"
#: Characters per window, and bits per character above which a window counts as random, by class.
WINDOW = 20
RANDOM_BITS = {"hex": 3.0, "letters": 4.0, "mixed": 3.6}
#: Harmless long strings: words and numbers joined by signs, UUIDs, and one short string repeated.
#: Every repeated part takes characters and gives none back, so each test is linear in the string.
_WORD = r"(?:[a-z]++|[0-9]++|[A-Z](?:[A-Z]++|[a-z]*+))"
ALLOWED = (
    rf"^[+/=_-]*+(?:{_WORD}[+/=_-]++)*+{_WORD}?$",
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^(.{1,8})\1++$",
)
#: A part of a path or an assignment that says it is a placeholder, and the sample key of the AWS manuals.
PLACEHOLDER = (
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    r"|(?<![A-Za-z0-9_-])[A-Za-z0-9_-]*?(?i:example|placeholder|changeme|your_)[A-Za-z0-9_-]*"
)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``start, end, value`` of all matches, leftmost first and not overlapping, in code points.

    ``value`` is the group's text; ``start`` and ``end`` bound the whole match.
    """
    between = F.split(text, pattern, -1)
    whole, part = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(between.alias("gap"), whole.alias("hit"), part.alias("value"))
    empty = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,value:string>>))")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["hit"])
        hit = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(end.isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(hit))).alias("found"))

    found = F.aggregate(pieces, empty, add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)"))


def most_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of the string.

    The state holds how often each character occurs in the window and the sum of n * log2(n)
    over those counts, both changed by the entering and the leaving character only.
    """
    part = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    codes = lambda: F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    # Each character beside the one that leaves when it enters (0: none yet).
    leaving = F.concat(F.array_repeat(F.lit(0), width), codes())
    pairs = F.slice(F.arrays_zip(codes().alias("enters"), leaving.alias("leaves")), F.lit(1), F.char_length(value))
    steps = F.transform(pairs, lambda p, i: F.struct(p["enters"].alias("enters"), p["leaves"].alias("leaves"), i.alias("i")))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state["counts"], step["enters"], step["leaves"]
        now = F.element_at(counts, enters)
        added = state["sum"] + part(now + 1) - part(now)
        then = F.when(leaves > 0, F.element_at(counts, F.greatest(leaves, F.lit(1))) + (enters == leaves).cast("int"))
        total = F.coalesce(added - part(then) + part(then - 1), added)
        changed = F.transform(counts, lambda n, k: n + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        bits = F.log2(F.lit(float(width))) - total / width
        best = F.when(step["i"] >= width - 1, F.greatest(state["best"], bits)).otherwise(state["best"])
        return F.struct(changed.alias("counts"), total.alias("sum"), best.alias("best"))

    return F.aggregate(steps, start, slide, lambda s: s["best"])


def looks_random(value: Column) -> Column:
    """Whether a candidate is off the allow list and has a window above its class's threshold."""
    limit = F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), RANDOM_BITS["hex"])
    limit = limit.when(value.rlike("[0-9]"), RANDOM_BITS["mixed"]).otherwise(RANDOM_BITS["letters"])
    allowed = reduce(Column.__or__, (value.rlike(pattern) for pattern in ALLOWED))
    return F.when(allowed, False).otherwise(most_entropy(value) > limit)


def parts_outside(match: Column, spans: Column) -> Column:
    """``start, end, value`` of the parts of a match that none of the spans covers."""
    inside = F.filter(spans, lambda s: (s["start"] < match["end"]) & (match["start"] < s["end"]))
    starts = F.array_distinct(F.concat(F.array(match["start"]), F.transform(inside, lambda s: s["end"])))
    starts = F.filter(starts, lambda at: (at < match["end"]) & ~F.exists(inside, lambda s: (s["start"] <= at) & (at < s["end"])))

    def part(at: Column) -> Column:
        later = F.filter(inside, lambda s: s["start"] > at)
        end = F.least(match["end"], F.array_min(F.transform(later, lambda s: s["start"])))
        return F.struct(at.alias("start"), end.alias("end"), F.substring(match["value"], at - match["start"] + 1, end - at).alias("value"))

    return F.when(F.size(inside) == 0, F.array(match)).otherwise(F.transform(starts, part))


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda match: F.char_length(match["value"]) >= length


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Secrets in the whole text of every row of ``docs(doc_id, <text>, ...)``.

    ``n_assign, n_access, n_hex`` count the known forms.  ``base_sha256`` identifies their spans,
    written kind:start:end (code points, end exclusive) by start and joined by commas, and
    ``spans`` lists those and the ``entropy`` spans, which never overlap a known form.  Null and
    empty texts have none; other columns are ignored.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id"), body.alias("_text"))
    for kind, (pattern, group, least) in FORMS.items():
        found = found.withColumn(kind, F.filter(matches(F.col("_text"), pattern, group), _at_least(least)))
    span = lambda rank, kind: lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    known = F.concat(*(F.transform(F.col(kind), span(rank, kind)) for rank, kind in enumerate(FORMS)))
    found = found.withColumn("known", F.array_sort(known))
    bounds = lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))
    cut = F.concat(F.transform("known", bounds), F.transform(matches(F.col("_text"), PLACEHOLDER), bounds))
    found = found.withColumn("cut", cut).withColumn("candidates", matches(F.col("_text"), CANDIDATE))
    found = found.withColumn("parts", F.flatten(F.transform("candidates", lambda m: parts_outside(m, F.col("cut")))))
    other = F.filter("parts", lambda m: _at_least(WINDOW)(m) & looks_random(m["value"]))
    found = found.withColumn("all", F.array_sort(F.concat("known", F.transform(other, span(len(FORMS), "entropy")))))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(written("known"), 256).alias("base_sha256"), written("all").alias("spans"))
