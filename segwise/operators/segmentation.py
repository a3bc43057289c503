"""End-to-end segmentation of uploaded transactions: clean, LRFM per file, score, date.

Each uploaded file is one batch scored against its own reference date (its
latest transaction plus one day).  The last transaction date is taken over
the uncleaned rows so refunds and zero rows still date a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.operators.lrfm import lrfm_from_raw
from segwise.operators.scoring import LRFM_COLUMNS, score
from segwise.sources.model import SegmentationModel
from segwise.sources.results import RESULT_COLUMNS
from segwise.sources.uploads import accepted_files


def upload_lrfm(raw: DataFrame) -> DataFrame:
    """LRFM per file and customer, each file against its own reference date, with the file's tenant."""
    per = lrfm_from_raw(raw, keys=["source_file"], carry={"tenant_id": "min"})
    return per.select(
        "source_file", "tenant_id", "customer_id", "first_ts", "last_ts", "length", "recency", "frequency", "monetary"
    )


def segment_uploads(raw: DataFrame, model: SegmentationModel, source: str = "file") -> DataFrame:
    """Score every accepted upload file per customer; rows shaped for the result log.

    Files whose extension is not csv, xls or xlsx are refused.
    """
    return segment_batches(accepted_files(raw), model, source)


def segment_batches(raw: DataFrame, model: SegmentationModel, source: str) -> DataFrame:
    """Score every batch per customer, whatever its name; rows shaped for the result log.

    ``raw`` holds ``source_file, tenant_id, uploaded_at`` and the four canonical
    text columns.  One aggregation gives LRFM and the last transaction date (over
    the uncleaned rows) per file and customer; it runs at once and is written, so
    that ``raw`` is read a single time.
    """
    per = lrfm_from_raw(
        raw,
        keys=["source_file"],
        carry={"tenant_id": "min", "uploaded_at": "min"},
        with_last_date=True,
        store_totals=True,
    )
    scored = score(per, model)
    return scored.select(
        F.col("tenant_id").cast("int").alias("tenant_id"),
        F.col("source_file").alias("batch_id"),
        "customer_id",
        "length",
        "recency",
        "frequency",
        "monetary",
        "cluster",
        "pattern",
        "segment",
        "recommendation",
        "membership",
        "fuzzy_membership",
        F.lit(source).alias("source"),
        F.col("uploaded_at").cast("timestamp_ntz").alias("created_at"),
        "last_transaction_date",
    ).select(*RESULT_COLUMNS)


def score_submitted(records: DataFrame, model: SegmentationModel) -> DataFrame:
    """Score LRFM records given as JSON text ``lrfm`` with the numbers L, R, F and M.

    A record that is no JSON object, lacks one of the numbers or cannot be scored has a ``problem``.
    """
    given = F.from_json("lrfm", "L double, R double, F double, M double").alias("_given")
    names = dict(zip(LRFM_COLUMNS, "LRFM"))
    parsed = records.select("*", given, F.json_object_keys("lrfm").isNotNull().alias("_object"))
    scored = score(parsed.withColumns({name: F.col(f"_given.{key}") for name, key in names.items()}), model)
    complete = F.expr(" and ".join(f"{name} is not null" for name in names))
    problem = (
        F.when(~F.col("_object"), "not a JSON object").when(~complete, "a number is missing").when(F.col("cluster").isNull(), "no cluster fits")
    )
    return scored.withColumn("problem", problem).drop("_given", "_object")


def segment_transactions(
    raw: DataFrame,
    model: SegmentationModel,
    mapping: dict[str, str] | None = None,
    keys: tuple[str, ...] = (),
    reference_time=None,
) -> DataFrame:
    """Segment any transaction table: conform, clean, LRFM per ``keys`` + customer, score, date.

    Headers are renamed by the explicit ``mapping`` ``{target: source}`` or, without
    one, by the header rules.  The reference time is explicit or the latest clean
    transaction (per ``keys`` group, or of the whole input) plus one day.
    """
    from segwise.operators.cleaning import auto_map_columns, map_columns

    conformed = map_columns(raw, mapping) if mapping else auto_map_columns(raw)
    per = lrfm_from_raw(conformed, keys=list(keys), reference_time=reference_time, with_last_date=True)
    return score(per, model)
