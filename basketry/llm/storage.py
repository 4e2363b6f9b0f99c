"""Tables that a job writes once and reads again, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive a lost executor, and costly
    columns are computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
