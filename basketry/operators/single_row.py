"""Attach the values of a one-row table (global statistics, limits, ranges) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_single_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``row`` added to each row as constants.

    ``row`` is a global aggregate, one row by construction.  Its values are
    read once and become typed literals, so no join is planned: the rows of
    ``df`` keep their partitioning and filters on the new columns can be
    folded into the scan of ``df``.
    """
    values = row.collect()  # one row by construction
    if len(values) != 1:
        raise ValueError(f"expected a single row, got {len(values)}")
    first = values[0]
    return df.select(
        "*", *[F.lit(first[f.name]).cast(f.dataType).alias(f.name) for f in row.schema.fields]
    )
