"""Distinct invoices per one-hour window, counted as lines stream in.

State is the set of (window, invoice) pairs already counted.  A batch
looks up only the windows it touches, adds the pairs not seen before, and
writes the updated count of each touched window as a new version.  Lines
more than ``lateness`` behind the newest invoice time seen in earlier
batches are dropped, which bounds how far back a batch can reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import hour_start
from basketry.streaming.source import invoice_stream, run_available
from basketry.streaming.versioned import read_latest, read_versions, write_version


def _batch(batch: DataFrame, batch_id: int, state_dir: str, lateness: dt.timedelta) -> None:
    spark = batch.sparkSession
    pairs_dir, win_dir = f"{state_dir}/pairs", f"{state_dir}/windows"
    used = batch.filter(
        F.col("customer_id").isNotNull() & F.col("description").isNotNull() & (F.col("quantity") > 0)
    )
    pairs = used.select(hour_start("invoice_ts").alias("window_start"), "invoice_no").distinct()
    old_pairs = read_versions(spark, pairs_dir, before=batch_id)
    if old_pairs is not None:
        horizon = old_pairs.agg(F.max("window_start")).first()[0]
        if horizon is not None:
            floor = horizon - lateness - dt.timedelta(hours=1)
            pairs = pairs.filter(F.col("window_start") >= F.lit(floor))
            # only windows inside the horizon can still change
            old_pairs = old_pairs.filter(F.col("window_start") >= F.lit(floor))
        pairs = pairs.join(old_pairs.select("window_start", "invoice_no"), ["window_start", "invoice_no"], "left_anti")
    pairs = pairs.cache()
    write_version(pairs, pairs_dir, batch_id)
    added = pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("added"))
    old = read_latest(spark, win_dir, ["window_start"], before=batch_id)
    if old is not None:
        added = added.join(old.select("window_start", "orders"), "window_start", "left")
    else:
        added = added.withColumn("orders", F.lit(None).cast("long"))
    write_version(
        added.select("window_start", (F.coalesce("orders", F.lit(0)) + F.col("added")).alias("orders")), win_dir, batch_id
    )
    pairs.unpersist()


def hourly_orders(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
    lateness: dt.timedelta = dt.timedelta(days=21), files_per_batch: int = 1,
) -> None:
    writer = invoice_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(
        lambda df, bid: _batch(df, bid, state_dir, lateness)
    )
    run_available(writer, checkpoint_dir)


def window_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = read_latest(spark, f"{state_dir}/windows", ["window_start"])
    return cur.select("window_start", "orders")
