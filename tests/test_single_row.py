"""Attaching one-row statistics to every row."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.operators.single_row import with_single_row


def test_values_and_types_are_kept(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    stats = rows.agg(
        F.avg("id").alias("mean"),
        F.sum("id").alias("total"),
        F.lit(Decimal("1.2500")).cast("decimal(38,4)").alias("price"),
        F.lit(None).cast("double").alias("missing"),
    )
    out = with_single_row(rows, stats)
    assert dict(out.dtypes) == {"id": "bigint", "mean": "double", "total": "bigint", "price": "decimal(38,4)", "missing": "double"}
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(i, 2.0, 6, Decimal("1.2500"), None) for i in (1, 2, 3)]


def test_more_than_one_row_is_refused(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    with pytest.raises(ValueError):
        with_single_row(rows, rows)
