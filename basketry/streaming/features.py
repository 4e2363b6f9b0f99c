"""Keep the four-feature customer table current as export files arrive.

State per customer is mergeable: the exact decimal spend, whether any line
had a price, first and last invoice time, and counts of distinct invoices
and stock codes.  The distinct counts need the (customer, invoice) and
(customer, stock code) pairs seen so far; a batch adds only pairs not
seen before, looked up for the customers it touches.  Each batch writes
new pair rows and the updated rows of touched customers as one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import whole_days
from basketry.streaming.source import invoice_stream, run_available
from basketry.streaming.versioned import read_latest, read_versions, write_version


def _batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    lines = batch.filter(F.col("customer_id").isNotNull())
    touched = lines.select("customer_id").distinct()
    pairs_dir, cust_dir = f"{state_dir}/pairs", f"{state_dir}/customers"
    new_pairs = lines.select("customer_id", F.lit("i").alias("kind"), F.col("invoice_no").alias("value")).unionByName(
        lines.select("customer_id", F.lit("s").alias("kind"), F.col("stock_code").alias("value"))
    ).distinct()
    seen = read_versions(spark, pairs_dir, before=batch_id)
    if seen is not None:
        seen = seen.join(touched, "customer_id", "left_semi").select("customer_id", "kind", "value")
        new_pairs = new_pairs.join(seen, ["customer_id", "kind", "value"], "left_anti")
    new_pairs = new_pairs.cache()
    write_version(new_pairs, pairs_dir, batch_id)
    added = new_pairs.groupBy("customer_id").agg(
        F.count_if(F.col("kind") == "i").alias("d_inv"), F.count_if(F.col("kind") == "s").alias("d_codes")
    )
    delta = lines.groupBy("customer_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("d_spend"),
        F.min("invoice_ts").alias("d_first"),
        F.max("invoice_ts").alias("d_last"),
    ).join(added, "customer_id", "left")
    old = read_latest(spark, cust_dir, ["customer_id"], before=batch_id)
    if old is not None:
        delta = delta.join(old.join(touched, "customer_id", "left_semi").drop("batch_id"), "customer_id", "left")
    else:
        for c, t in [("spend", "decimal(38,4)"), ("first_ts", "timestamp_ntz"), ("last_ts", "timestamp_ntz"),
                     ("invoices", "long"), ("codes", "long")]:
            delta = delta.withColumn(c, F.lit(None).cast(t))
    merged = delta.select(
        "customer_id",
        F.when(F.col("spend").isNull(), F.col("d_spend"))
        .when(F.col("d_spend").isNull(), F.col("spend"))
        .otherwise(F.col("spend") + F.col("d_spend")).cast("decimal(38,4)").alias("spend"),
        F.least(F.coalesce("first_ts", "d_first"), F.col("d_first")).alias("first_ts"),
        F.greatest(F.coalesce("last_ts", "d_last"), F.col("d_last")).alias("last_ts"),
        (F.coalesce("invoices", F.lit(0)) + F.coalesce("d_inv", F.lit(0))).alias("invoices"),
        (F.coalesce("codes", F.lit(0)) + F.coalesce("d_codes", F.lit(0))).alias("codes"),
    )
    write_version(merged, cust_dir, batch_id)
    new_pairs.unpersist()


def refresh_features(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    writer = invoice_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(lambda df, bid: _batch(df, bid, state_dir))
    run_available(writer, checkpoint_dir)


def feature_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current customer feature table, as the segmentation job takes it."""
    cur = read_latest(spark, f"{state_dir}/customers", ["customer_id"])
    return cur.select(
        "customer_id",
        F.col("spend").cast("double").alias("total_spend"),
        F.col("invoices").alias("num_transactions"),
        (whole_days(F.col("first_ts"), F.col("last_ts")) / F.lit(30.0)).alias("frequency"),
        F.col("codes").alias("unique_categories"),
    )
