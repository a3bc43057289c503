"""Conform and clean raw transactions and order lines.

Raw uploads arrive as text.  Cleaning keeps a row only when it has a customer,
a positive plain-decimal amount and a date in one of the accepted layouts;
duplicates and null invoices stay.  Order lines get two views: the strict
billable view used for LRFM and the lenient view used for activity reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.functions.dates import date_text_parts, parse_date_parts
from segwise.functions.headers import CANONICAL, resolve_headers
from segwise.functions.numbers import parse_plain_decimal, strip_space

# Reject reasons, in the order they are checked.
REJECT_REASONS = ["no_customer", "bad_amount", "non_positive_amount", "bad_date"]
PRICE_COLUMNS = [
    "original_unit_price",
    "direct_discount_per_unit",
    "quantity_discount_per_unit",
    "bundle_discount_per_unit",
    "coupon_discount_per_unit",
    "final_unit_price",
]


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; found {df.columns}")


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Explicit rename ``{target: source}``; empty sources are ignored, a collision is an error."""
    pairs = {src: tgt for tgt, src in mapping.items() if src}
    for src, tgt in pairs.items():
        if src not in df.columns:
            raise ValueError(f"mapped column {src!r} is not in the table")
        if tgt in df.columns and tgt not in pairs:
            raise ValueError(f"renaming {src!r} to {tgt!r} collides with an existing column")
    return df.withColumnsRenamed(pairs)


def auto_map_columns(df: DataFrame, strict: bool = True) -> DataFrame:
    """Rename columns to the canonical transaction names by header rules; others are kept.

    With ``strict`` a canonical column that no header claims is an error.
    """
    claimed = resolve_headers(df.columns)
    if strict:
        missing = [t for t in CANONICAL if t not in claimed.values()]
        if missing:
            raise ValueError(f"no column maps to {missing}; headers are {df.columns}")
    renames = {src: tgt for src, tgt in claimed.items() if src != tgt}
    return df.withColumnsRenamed(renames)


def _customer_present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def with_parsed_transactions(df: DataFrame) -> DataFrame:
    """Add ``_amount`` (decimal), ``_ts`` (timestamp) and ``reject_reason`` (null when the row is kept)."""
    require_columns(df, CANONICAL, "transaction cleaning")
    text, parts = date_text_parts("transaction_date")
    staged = df.withColumns({"_dtext": text, "_dparts": parts, "_atext": strip_space(F.col("amount"))})
    amount = parse_plain_decimal(F.col("_atext"), stripped=True)
    ts = parse_date_parts(F.col("_dtext"), F.col("_dparts"))
    out = staged.withColumns({"_amount": amount, "_ts": ts}).drop("_dtext", "_dparts", "_atext")
    reason = (
        F.when(~_customer_present(F.col("customer_id")), F.lit("no_customer"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
        .when(F.col("_amount") <= 0, F.lit("non_positive_amount"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
    )
    return out.withColumn("reject_reason", reason)


def clean_transactions(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed, cleaned transactions: ``customer_id, transaction_ts, invoice_id, amount`` plus ``keep`` columns.

    Rows without a customer, with a non-numeric or non-positive amount, or with
    no readable date are dropped; empty invoices become null; repeats stay.
    """
    keep = [c for c in (keep or []) if c in df.columns]
    parsed = with_parsed_transactions(df)
    kept = F.struct(
        F.col("_ts").alias("transaction_ts"),
        F.when(F.col("invoice_id") != F.lit(""), F.col("invoice_id")).alias("invoice_id"),
        F.col("_amount").alias("amount"),
    )
    # Kept rows are emitted by a generator (one element, or none for a rejected row)
    # rather than filtered: Catalyst pushes a filter on parsed values below the parsing
    # projection and parses every row again inside the filter.
    one_or_none = F.array_compact(F.array(F.when(F.col("reject_reason").isNull(), kept)))
    return parsed.select(*keep, "customer_id", F.inline(one_or_none))


def upload_rejects(df: DataFrame) -> DataFrame:
    """Per file and reject reason: rejected rows and the file's total rows.

    One aggregation per file (partial aggregation first, so a huge file costs
    no more than its row count), then the reason counts are unpivoted.
    """
    parsed = with_parsed_transactions(df)
    counts = [F.count_if(F.col("reject_reason") == F.lit(r)).alias(r) for r in REJECT_REASONS]
    per_file = parsed.groupBy("source_file").agg(
        F.min("tenant_id").alias("tenant_id"), F.count(F.lit(1)).alias("total_rows"), *counts
    )
    long = per_file.unpivot(
        ["source_file", "tenant_id", "total_rows"], REJECT_REASONS, "reason", "rejected_rows"
    )
    return long.filter(F.col("rejected_rows") > 0).select(
        "source_file", "tenant_id", "reason", "rejected_rows", "total_rows"
    )


def last_transaction_dates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Latest readable date per ``keys`` + customer over the uncleaned rows (refunds and zero rows count)."""
    text, parts = date_text_parts("transaction_date")
    named = df.filter(_customer_present(F.col("customer_id")))
    staged = named.select(*keys, "customer_id", text.alias("_dtext"), parts.alias("_dparts"))
    parsed = staged.select(*keys, "customer_id", parse_date_parts(F.col("_dtext"), F.col("_dparts")).alias("_ts"))
    # max ignores unreadable dates; customers with none are dropped after the aggregation,
    # so no filter on the parsed date is pushed below (and repeated inside) the parser.
    latest = parsed.groupBy(*keys, "customer_id").agg(F.max("_ts").alias("_last"))
    return latest.filter(F.col("_last").isNotNull()).select(
        *keys, "customer_id", F.to_date("_last").alias("last_transaction_date")
    )


def billable_lines(lines: DataFrame) -> DataFrame:
    """Order lines that were sold: quantity > 0 and final_unit_price > 0, with ``line_total``."""
    sold = lines.filter((F.col("quantity") > 0) & (F.col("final_unit_price") > 0))
    return sold.select(
        "order_id",
        "user_id",
        "sku_id",
        "order_date",
        "order_time",
        "quantity",
        "final_unit_price",
        (F.col("quantity") * F.col("final_unit_price")).cast("double").alias("line_total"),
    )


PREPARE_REQUIRED = ["order_id", "user_id", "order_date", "order_time", "quantity", "final_unit_price"]


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Lenient activity view: null quantity/price read as 0, ``revenue`` may be zero or negative."""
    require_columns(lines, PREPARE_REQUIRED, "prepare_lines")
    kept = lines.filter(
        F.col("order_date").isNotNull() & F.col("user_id").isNotNull() & F.col("order_id").isNotNull()
    )
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("int")
    price = F.coalesce(F.col("final_unit_price"), F.lit(0.0)).cast("double")
    return kept.select(
        "order_id",
        "user_id",
        "order_date",
        "order_time",
        qty.alias("quantity"),
        price.alias("final_unit_price"),
        (qty * price).alias("revenue"),
    )


def expected_price() -> Column:
    return (
        F.col("original_unit_price")
        - F.col("direct_discount_per_unit")
        - F.col("quantity_discount_per_unit")
        - F.col("bundle_discount_per_unit")
        - F.col("coupon_discount_per_unit")
    )


def _mismatch(tolerance: float) -> Column:
    complete = None
    for c in PRICE_COLUMNS:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    return complete & (F.abs(F.col("final_unit_price") - expected_price()) > F.lit(tolerance))


def price_audit(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row: all lines, and lines whose final price is off list price minus discounts by more than ``tolerance``."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.coalesce(_mismatch(tolerance), F.lit(False))).alias("mismatched_lines"),
    )


def price_mismatches(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """The mismatching lines with their expected price and the difference."""
    bad = lines.filter(_mismatch(tolerance))
    return bad.select(
        "order_id",
        "sku_id",
        "user_id",
        "original_unit_price",
        "final_unit_price",
        expected_price().alias("expected_price"),
        (F.col("final_unit_price") - expected_price()).alias("difference"),
    )
