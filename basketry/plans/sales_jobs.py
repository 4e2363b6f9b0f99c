"""Jobs over invoice lines: cleaning, return matching, sales and RFM summaries.

Every job takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, customers, returns, sales
from basketry.sources.tables import invoice_lines


def base_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] = cleaning.LINE_COLUMNS) -> DataFrame:
    return cleaning.base_lines(invoice_lines(spark, data_dir), columns)


def clean_sales(spark: SparkSession, data_dir: str, columns: Sequence[str] = cleaning.LINE_COLUMNS) -> DataFrame:
    """Clean purchase lines with matched cancellations and net amounts."""
    return returns.clean_sales(invoice_lines(spark, data_dir), columns=columns)


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.basket_sizes(base_lines(spark, data_dir, ["customer_id", "invoice_no"]))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cancellation_rate(base_lines(spark, data_dir, ["customer_id", "invoice_no"]))


def negative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.negative_lines(base_lines(spark, data_dir))


def return_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_candidates(invoice_lines(spark, data_dir))


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.unmatched_returns(invoice_lines(spark, data_dir))


def service_code_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.service_code_count(base_lines(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.calendar_parts(clean_sales(spark, data_dir, ["line_id", "invoice_ts"]))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customers_by_country(clean_sales(spark, data_dir, ["country", "customer_id"]))


def orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_country(clean_sales(spark, data_dir, ["country", "invoice_no"]))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_country(clean_sales(spark, data_dir, ["country"]))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_month(clean_sales(spark, data_dir, ["invoice_ts"]))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_weekday(clean_sales(spark, data_dir, ["invoice_ts", "invoice_no"]))


def weekday_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_coverage(spark, clean_sales(spark, data_dir, ["invoice_ts"]))


def orders_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_date_hour(clean_sales(spark, data_dir, ["invoice_ts", "invoice_no"]))


def mean_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.mean_orders_by_hour(clean_sales(spark, data_dir, ["invoice_ts", "invoice_no"]))


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_customers_by_country(invoice_lines(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str, as_of: str = customers.DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer from clean sales."""
    return customers.rfm(clean_sales(spark, data_dir, ["customer_id", "invoice_ts", "invoice_no"]), as_of)


def rfm_by_lines(spark: SparkSession, data_dir: str, as_of: str = customers.DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_by_lines(invoice_lines(spark, data_dir), as_of)


def customer_features_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_features_from_lines(invoice_lines(spark, data_dir))


def rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_quantiles(rfm(spark, data_dir))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_rfm_quantiles(rfm(spark, data_dir))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.trim_outliers(rfm(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return customers.top_customers(rfm(spark, data_dir), n)


def preview_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return customers.preview(invoice_lines(spark, data_dir), ["line_id"], n)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every invoice-line column.

    All columns are counted in one pass: each row is exploded into
    (column, value-as-text) pairs, distinct pairs are grouped, and only
    then counted, so no per-column distinct set is held in one task.
    Decimals are rendered canonically, so they compare by value.
    """
    tx = invoice_lines(spark, data_dir)
    pairs = tx.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in tx.columns])
        ).alias("_p")
    ).select("_p.column_name", "_p.v")
    return (
        pairs.distinct()
        .groupBy("column_name")
        .agg(F.count("v").alias("distinct_values"))  # a column of nulls has a row with 0
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each input table."""
    from basketry.sources.tables import read_table

    parts = []
    for name in ["invoice_lines", "customer_features", "segment_labels", "feature_uploads", "questions"]:
        df = read_table(spark, data_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
