"""Length, Recency, Frequency and Monetary per customer.

* Length: whole days from the first to the last purchase.
* Recency: whole days from the last purchase to the reference time.
* Frequency: distinct non-null invoices (so it can be 0).
* Monetary: sum of all amounts, repeated rows included.

Whole days are elapsed time floored, not calendar differences.  The reference
time is either explicit or, per reference group, the latest purchase plus one
day.  Frequency uses ``count_distinct``, which Spark plans as a two-level
aggregation keyed by the invoice too, so one customer with millions of
invoices is spread over many tasks instead of being held in one set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.functions.dates import ntz_literal, whole_days
from segwise.session import stored

def _one_day():
    return F.expr("INTERVAL 1 DAY")


def _per_customer(tx: DataFrame, keys: list[str], carry: dict[str, str]) -> DataFrame:
    return tx.groupBy(*keys, "customer_id").agg(
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
        F.count_distinct("invoice_id").alias("frequency"),
        F.sum("amount").alias("monetary"),
        *[F.expr(f"{agg}({c})").alias(c) for c, agg in carry.items()],
    )


def _finish(per_customer: DataFrame, reference, keys: list[str], extra: list[str]) -> DataFrame:
    return per_customer.select(
        *keys,
        *extra,
        "customer_id",
        "first_ts",
        "last_ts",
        whole_days(F.col("first_ts"), F.col("last_ts")).alias("length"),
        whole_days(F.col("last_ts"), reference).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def lrfm(
    tx: DataFrame,
    keys: list[str] | None = None,
    reference_time: dt.datetime | None = None,
    reference_keys: list[str] | None = None,
    carry: dict[str, str] | None = None,
) -> DataFrame:
    """LRFM per ``keys`` + customer over cleaned transactions.

    ``tx`` has ``customer_id, transaction_ts, invoice_id, amount`` and the key
    columns.  With ``reference_time`` every group is measured against it and
    later rows are kept (recency can be negative).  Otherwise each group of
    ``reference_keys`` (default: ``keys``; an empty list means the whole input)
    is measured against its latest purchase plus one day.  ``carry`` names
    columns taken per reference group with an associative aggregate
    (``{"tenant_id": "min"}``): a file's tenant, say.
    """
    keys = list(keys or [])
    carry = dict(carry or {})
    per_customer = _per_customer(tx, keys, carry)
    if reference_time is not None:
        ref = ntz_literal(reference_time)
        return _finish(per_customer, ref, keys, list(carry))
    ref_keys = keys if reference_keys is None else list(reference_keys)
    if not ref_keys:
        latest = tx.agg(F.max("transaction_ts")).first()[0]
        ref = ntz_literal(latest + dt.timedelta(days=1) if latest is not None else None)
        return _finish(per_customer, ref, keys, list(carry))
    # Per reference group: a small aggregate of the per-customer rows joined back
    # on the group key.  AQE broadcasts it at run time when it is small and
    # splits a hot group's partition when it is not.
    per_group = per_customer.groupBy(*ref_keys).agg(
        (F.max("last_ts") + _one_day()).alias("_reference"),
        *[F.expr(f"{agg}({c})").alias(c) for c, agg in carry.items()],
    )
    joined = per_customer.drop(*carry).join(per_group, ref_keys)
    return _finish(joined, F.col("_reference"), keys, list(carry))


def lrfm_from_lines(billable: DataFrame) -> DataFrame:
    """LRFM per shopper from billable order lines, measured on order dates.

    The reference date is the latest order date plus one day (one small scalar
    job); length and recency are date differences in days.
    """
    usable = billable.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    per_shopper = usable.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("line_total").alias("monetary"),
    )
    latest = usable.agg(F.max("order_date")).first()[0]
    reference = F.lit(latest + dt.timedelta(days=1) if latest is not None else None).cast("date")
    return per_shopper.select(
        "customer_id",
        "first_order",
        "last_order",
        F.datediff("last_order", "first_order").cast("bigint").alias("length"),
        F.datediff(reference, "last_order").cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def monthly_lrfm(billable: DataFrame) -> DataFrame:
    """LRFM per shopper at the end of every month that has a line, over the lines up to then.

    Lines are summed per shopper and month, running totals carry them forward, and months
    without a purchase repeat the last totals, so no line is counted once per later month.
    An order counts in the month of its first line.
    """
    usable = billable.filter("user_id is not null and order_date is not null")
    usable = usable.select(F.col("user_id").alias("customer_id"), "order_id", "order_date", "line_total", F.last_day("order_date").alias("month"))
    spent = usable.groupBy("customer_id", "month").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.sum("line_total").alias("spent")
    )
    # A null order id is no order.
    orders = usable.where("order_id is not null").groupBy("customer_id", "order_id").agg(F.min("month").alias("month"))
    orders = orders.groupBy("customer_id", "month").agg(F.count("*").alias("orders"))
    bought = spent.join(orders, ["customer_id", "month"], "left")
    shopper = Window.partitionBy("customer_id").orderBy("month")
    running = bought.select(
        "customer_id",
        "month",
        F.lead("month").over(shopper).alias("until"),
        F.min("first").over(shopper).alias("first"),
        "last",
        F.coalesce(F.sum("orders").over(shopper), F.lit(0)).alias("frequency"),
        F.sum("spent").over(shopper).alias("monetary"),
    )
    # The calendar: one row for each month.
    months = usable.select(F.col("month").alias("snapshot_date")).distinct().agg(F.sort_array(F.collect_list("snapshot_date")).alias("months"))
    valid = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    dated = running.join(F.broadcast(months)).withColumn("snapshot_date", F.explode(valid))
    return dated.select(
        "snapshot_date",
        "customer_id",
        F.datediff("last", "first").cast("long").alias("length"),
        (F.datediff("snapshot_date", "last") + 1).cast("long").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def lrfm_from_raw(
    raw: DataFrame,
    keys: list[str],
    reference_time: dt.datetime | None = None,
    carry: dict[str, str] | None = None,
    with_last_date: bool = False,
    store_totals: bool = False,
) -> DataFrame:
    """LRFM per ``keys`` + customer straight from raw text rows, parsing each row once.

    Rows are parsed and flagged instead of filtered: a filter on the parsed
    values would be pushed below the parsing projection and parse every row a
    second time.  The aggregates only count rows that pass cleaning, and a
    customer without such a row is dropped after aggregation.  With
    ``with_last_date`` the latest readable date over every row of the customer
    (refunds and zero amounts included) comes out of the same aggregation.
    The reference time is explicit or, per ``keys`` group, its latest clean
    transaction plus one day.  Reference times per group come from the customers'
    totals; with ``store_totals`` these are written first, so that the raw rows
    are not read and parsed once for the times and once more for the result.
    """
    from segwise.operators.cleaning import with_parsed_transactions

    carry = dict(carry or {})
    parsed = with_parsed_transactions(raw).filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    clean = F.col("reject_reason").isNull()
    ts = F.when(clean, F.col("_ts"))
    aggs = [
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count_distinct(F.when(clean & (F.col("invoice_id") != F.lit("")), F.col("invoice_id"))).alias("frequency"),
        F.sum(F.when(clean, F.col("_amount"))).alias("monetary"),
        *[F.expr(f"{agg}({c})").alias(c) for c, agg in carry.items()],
    ]
    if with_last_date:
        aggs.append(F.to_date(F.max("_ts")).alias("last_transaction_date"))
    per_customer = parsed.groupBy(*keys, "customer_id").agg(*aggs).filter(F.col("last_ts").isNotNull())
    extra = list(carry) + (["last_transaction_date"] if with_last_date else [])
    if reference_time is not None:
        return _finish(per_customer, ntz_literal(reference_time), keys, extra)
    if not keys:
        latest = per_customer.agg(F.max("last_ts")).first()[0]
        reference = ntz_literal(latest + dt.timedelta(days=1) if latest is not None else None)
        return _finish(per_customer, reference, keys, extra)
    if store_totals:
        per_customer = stored(raw.sparkSession, per_customer, "customer-totals")
    per_group = per_customer.groupBy(*keys).agg(
        (F.max("last_ts") + _one_day()).alias("_reference"),
        *[F.expr(f"{agg}({c})").alias(c) for c, agg in carry.items()],
    )
    joined = per_customer.drop(*carry).join(per_group, keys)
    return _finish(joined, F.col("_reference"), keys, extra)
