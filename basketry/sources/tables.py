"""Read the input tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the file's own columns.

    Columns of the declared schema get its types; text that is no number there
    fails.  Columns that the file lacks stay absent, so that jobs can name what
    they miss, and others pass through.
    """
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    declared = {f.name: f.dataType for f in TABLES.get(name, [])}
    changed = {f.name for f in table.schema if declared.get(f.name, f.dataType) != f.dataType}
    return table.select(*[F.col(c).cast(declared[c]).alias(c) if c in changed else F.col(c) for c in table.columns])


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_features")


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_labels")


def feature_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_uploads")


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")
