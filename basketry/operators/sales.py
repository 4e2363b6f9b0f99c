"""Sales summaries over clean sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import WEEKDAYS, weekday_name


def calendar_parts(sales: DataFrame) -> DataFrame:
    """Month, full weekday name, hour and date of each sale, as written."""
    ts = F.col("invoice_ts")
    return sales.select(
        "line_id",
        F.month(ts).alias("month"),
        weekday_name(ts).alias("weekday"),
        F.hour(ts).alias("hour"),
        F.to_date(ts).alias("date"),
        "net_amount",
    )


def customers_by_country(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("country")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .orderBy(F.desc("customers"), "country")
    )


def orders_by_country(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("country")
        .agg(F.count_distinct("invoice_no").alias("orders"))
        .orderBy(F.desc("orders"), "country")
    )


def revenue_by_country(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("country")
        .agg(F.sum("net_amount").cast("decimal(38,4)").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), "country")
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Net revenue per month number, years pooled."""
    return (
        sales.groupBy(F.month("invoice_ts").alias("month"))
        .agg(F.sum("net_amount").cast("decimal(38,4)").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), "month")
    )


def orders_by_weekday(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(weekday_name("invoice_ts").alias("weekday"))
        .agg(F.count_distinct("invoice_no").alias("orders"))
        .orderBy(F.desc("orders"), "weekday")
    )


def weekday_coverage(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """All seven weekdays, each marked seen or missing in the sales."""
    days = spark.createDataFrame([(i, d) for i, d in enumerate(WEEKDAYS)], "day_no int, weekday string")
    seen = sales.select(weekday_name("invoice_ts").alias("weekday")).distinct().withColumn("_seen", F.lit(True))
    return (
        days.join(F.broadcast(seen), "weekday", "left")
        .select("day_no", "weekday", F.coalesce("_seen", F.lit(False)).alias("seen"))
        .orderBy("day_no")
        .drop("day_no")
    )


def orders_by_date_hour(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        F.to_date("invoice_ts").alias("date"), F.hour("invoice_ts").alias("hour")
    ).agg(F.count_distinct("invoice_no").alias("orders"))


def mean_orders_by_hour(sales: DataFrame) -> DataFrame:
    """Mean invoices per hour of day over the dates that had orders then."""
    return (
        orders_by_date_hour(sales)
        .groupBy("hour")
        .agg(F.avg("orders").alias("mean_orders"), F.count(F.lit(1)).alias("days"))
        .orderBy("hour")
    )


def approx_customers_by_country(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and invoices per country.

    ``rsd`` is the relative standard deviation of each estimate; the sketch
    is merged map-side, so a country holding most lines costs no more than
    any other.
    """
    return tx.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("invoice_no", rsd).alias("orders"),
    )
