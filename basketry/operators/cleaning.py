"""Cleaning of invoice lines: missing keys, repeated lines, filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import is_cancellation, is_service_code
from basketry.schemas import LINE_CONTENT

LINE_COLUMNS = ["line_id", *LINE_CONTENT]
#: What return matching looks at.
EVENT = ["customer_id", "stock_code", "invoice_ts", "quantity"]


def drop_missing_keys(tx: DataFrame, subset=("description", "customer_id")) -> DataFrame:
    """Drop lines lacking a description or a customer."""
    return tx.na.drop(how="any", subset=list(subset))


def digest(columns: Sequence[str]) -> Column:
    """64 bits that stand for the columns where lines alike in the others are told apart."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def dedupe_lines(tx: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Keep the lowest ``line_id`` of lines equal in every content column.

    ``line_id`` and ``export_file`` do not take part: a line sent again in a
    later file is the same line.  A grouping (not a window) lets Spark combine
    partially before the shuffle; nulls group together.  Content outside
    ``columns`` is compared by its digest, so it isn't moved.
    """
    kept, others = [c for c in LINE_CONTENT if c in columns], [c for c in LINE_CONTENT if c not in columns]
    lines = tx.select("line_id", *kept, *([digest(others).alias("_others")] if others else []))
    distinct = lines.groupBy(*lines.columns[1:]).agg(F.min("line_id").alias("line_id"))
    return distinct.select(*[c for c in LINE_COLUMNS if c in columns])


def placed_lines(tx: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """``base_lines`` with ``EVENT`` as one column, ``place``, by which they are dealt to tasks.

    What is joined by it moves no line again.  As one column it also meets where a part of it is null.
    Other content has its own column only if it is among ``columns``; the rest is compared by its digest.
    """
    rest = [c for c in LINE_CONTENT if c not in EVENT]
    kept, others = [c for c in rest if c in columns], [c for c in rest if c not in columns]
    digests = [digest(others).alias("_others")] if others else []
    placed = drop_missing_keys(tx).select("line_id", F.struct(*EVENT).alias("place"), *kept, *digests)
    distinct = placed.repartition("place").groupBy(*placed.columns[1:]).agg(F.min("line_id").alias("line_id"))
    return distinct.select("place", *kept, "line_id")


def base_lines(tx: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Lines with a description and customer, repeats removed; only ``columns`` of them."""
    return dedupe_lines(drop_missing_keys(tx), columns)


def negative_lines(base: DataFrame) -> DataFrame:
    """Lines with quantity < 0; ``is_adjustment`` marks those not on a ``C`` invoice."""
    return base.filter(F.col("quantity") < 0).select(
        *LINE_COLUMNS, (~is_cancellation("invoice_no")).cast("int").alias("is_adjustment")
    )


def keep_purchases(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("quantity") > 0)


def drop_service_codes(tx: DataFrame) -> DataFrame:
    """Drop stock codes beginning with an ASCII letter (a trailing letter is fine)."""
    return tx.filter(~is_service_code("stock_code"))


def drop_zero_price(tx: DataFrame) -> DataFrame:
    """Drop price 0; negative and missing prices stay."""
    return tx.filter(~F.col("unit_price").eqNullSafe(0))


def basket_sizes(base: DataFrame) -> DataFrame:
    """Lines per (customer, invoice) with a cancellation flag."""
    return base.groupBy("customer_id", "invoice_no").agg(
        F.count(F.lit(1)).alias("lines")
    ).select(
        "customer_id", "invoice_no", "lines", is_cancellation("invoice_no").cast("int").alias("cancelled")
    )


def cancellation_rate(base: DataFrame) -> DataFrame:
    """Cancelled baskets as a percentage of all baskets (one row)."""
    baskets = base.select("customer_id", "invoice_no").distinct()
    return baskets.agg(
        F.count(F.lit(1)).alias("baskets"),
        F.count_if(is_cancellation("invoice_no")).alias("cancelled_baskets"),
    ).select(
        "baskets",
        "cancelled_baskets",
        F.try_divide(F.col("cancelled_baskets") * F.lit(100.0), F.col("baskets")).alias("cancellation_pct"),
    )


def service_code_count(base: DataFrame) -> DataFrame:
    """Distinct service/fee stock codes among purchase lines (one row)."""
    return (
        keep_purchases(base)
        .filter(is_service_code("stock_code"))
        .agg(F.count_distinct("stock_code").alias("service_codes"))
    )
