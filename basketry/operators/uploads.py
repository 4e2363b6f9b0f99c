"""Uploaded feature sheets: per-upload validation and typing.

Every cell of a sheet arrives as text.  An upload has five columns, or
seven when it carries a purchase date or loyalty flag anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import decimal_or_null, is_decimal_text, present

NUMERIC = ["total_spend", "num_transactions", "frequency", "unique_categories"]
FIVE = ["customer_ref", *NUMERIC]
TIMESTAMP = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"
EXTRA = ["purchase_date", "loyalty_program"]


def _all(conds):
    out = None
    for c in conds:
        out = c if out is None else out & c
    return out


def validate_uploads(up: DataFrame) -> DataFrame:
    """One report row per upload: column count, rows, complete rows, bad
    numeric cells and status (empty, rejected or accepted).

    Completeness depends on the upload's column count, which is itself a
    property of the whole upload, so both readings are counted in the same
    single aggregate and the right one is picked afterwards: no join back.
    """
    complete5 = _all([present(c) for c in FIVE])
    complete7 = complete5 & _all([present(c) for c in EXTRA])
    bad = sum((F.when(~is_decimal_text(c), 1).otherwise(0) for c in NUMERIC), F.lit(0))
    agg = up.groupBy("upload_id").agg(
        F.max(F.col("purchase_date").isNotNull() | F.col("loyalty_program").isNotNull()).alias("_has7"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(complete5).alias("_c5"),
        F.count_if(complete7).alias("_c7"),
        F.sum(F.when(complete5, bad).otherwise(0)).alias("_b5"),
        F.sum(F.when(complete7, bad).otherwise(0)).alias("_b7"),
    )
    rows_complete = F.when(F.col("_has7"), F.col("_c7")).otherwise(F.col("_c5"))
    bad_cells = F.when(F.col("_has7"), F.col("_b7")).otherwise(F.col("_b5")).cast("long")
    return agg.select(
        "upload_id",
        F.when(F.col("_has7"), F.lit(7)).otherwise(F.lit(5)).alias("columns"),
        "rows_in",
        rows_complete.alias("rows_complete"),
        bad_cells.alias("bad_cells"),
    ).withColumn(
        "status",
        F.when(F.col("rows_complete") == 0, F.lit("empty"))
        .when(F.col("bad_cells") > 0, F.lit("rejected"))
        .otherwise(F.lit("accepted")),
    )


def _whole(c):
    d = F.trim(F.col(c)).try_cast("decimal(38,10)")  # exact, unlike a double, for long ids
    return F.when(is_decimal_text(c) & (d == F.floor(d)), d.try_cast("long"))


def typed_upload_rows(up: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Complete rows of accepted uploads, read into typed feature columns."""
    report = validate_uploads(up) if report is None else report
    accepted = report.filter(F.col("status") == "accepted").select("upload_id", "columns")
    rows = up.join(accepted, "upload_id")
    complete = F.when(
        F.col("columns") == 7, _all([present(c) for c in FIVE + EXTRA])
    ).otherwise(_all([present(c) for c in FIVE]))
    ts_text = F.trim(F.col("purchase_date"))
    return rows.filter(complete).select(
        "upload_id",
        "row_no",
        _whole("customer_ref").alias("customer_id"),
        decimal_or_null("total_spend").alias("total_spend"),
        _whole("num_transactions").alias("num_transactions"),
        decimal_or_null("frequency").alias("frequency"),
        _whole("unique_categories").alias("unique_categories"),
        # cast straight to a zone-less time: the session's time zone may lack an hour
        F.when(ts_text.rlike(TIMESTAMP), ts_text.try_cast("timestamp_ntz")).alias("purchase_ts"),
        _whole("loyalty_program").try_cast("int").alias("loyalty_program"),
    )
