"""Segments that are followed over time or carried over to uploads, and exact quantiles."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import customers, returns
from basketry.operators.ordering import exact_quantiles
from basketry.plans import sales_jobs, segment_jobs
from basketry.schemas import FEATURES, INVOICE_LINES
from tests.compare import moves_of


def test_quantiles_of_a_value_that_most_rows_share(spark):
    values = {"a": [1.0] * 900 + list(np.linspace(-3, 5, 100)), "b": [2.0, 4.0], None: [7.0]}
    rows = [(g, float(v)) for g, found in values.items() for v in found] + [("a", None), ("b", float("nan"))]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.0, 0.05, 0.5, 0.97, 1.0]).collect()
    assert len(got) == 15
    for row in got:
        assert row["value"] == pytest.approx(np.quantile(values[row["g"]], row["q"]))


def test_history_measures_equal_rfm_of_the_lines_before_each_date(spark, sf_small, tmp_path):
    out = segment_jobs.segment_history(
        spark, sf_small, save_to=str(tmp_path / "history"), moves_to=str(tmp_path / "moves")
    )
    history = spark.read.parquet(str(tmp_path / "history")).toPandas()
    assert out.columns == list(history.columns) and not history.duplicated(["as_of", "customer_id"]).any()
    lines = sales_jobs.base_lines(spark, sf_small)
    for date in ("2011-06-01", "2011-12-10"):
        known = returns.clean_sales(lines.filter(F.col("invoice_ts") < F.lit(date).cast("timestamp_ntz")))
        expected = customers.rfm(known, f"{date} 00:00:00").filter("monetary is not null").collect()
        got = history[history["as_of"].astype(str) == date][["customer_id", "recency", "frequency", "monetary"]]
        assert sorted(map(tuple, expected)) == sorted(got.itertuples(index=False, name=None))
    assert set(history["segment"]) == {"least profitable", "promising", "most valuable"}
    dates = sorted(history["as_of"].unique())
    segment = history.set_index(["as_of", "customer_id"])["segment"].to_dict()
    for row in history.itertuples():
        at = dates.index(row.as_of)
        assert (row.previous_segment or None) == (segment.get((dates[at - 1], row.customer_id)) if at else None)
    assert spark.read.parquet(str(tmp_path / "moves")).agg(F.sum("customers")).first()[0] == len(history)


def test_measures_at_dates_move_each_line_once(spark):
    day = lambda d: dt.datetime(2011, 1, d, 10)
    lines = [  # one purchase of 9 that two returns cancel in turn, then another purchase
        (1, "100", "1A", "CUP", 9, day(2), Decimal("2.0000"), "7", "France", "f"),
        (2, "C101", "1A", "CUP", -4, day(4), Decimal("2.0000"), "7", "France", "f"),
        (3, "C102", "1A", "CUP", -1, day(6), Decimal("2.0000"), "7", "France", "f"),
        (4, "103", "2B", "JUG", 1, day(8), Decimal("5.0000"), "7", "France", "f"),
    ]
    got = customers.rfm_at_dates(spark.createDataFrame(lines, INVOICE_LINES), [f"2011-01-{d:02}" for d in (1, 3, 5, 7, 9, 11)])
    assert moves_of(got, "description") == 1
    rows = [(r["as_of"].day, r["recency"], r["frequency"], r["monetary"]) for r in got.orderBy("as_of").collect()]
    assert rows == [(3, 0, 1, 18), (5, 2, 1, 10), (7, 4, 1, 16), (9, 0, 2, 21), (11, 2, 2, 21)]


def test_uploads_get_the_nearest_saved_segment(spark, sf_small, tmp_path):
    out = segment_jobs.score_uploads(spark, sf_small, model_to=str(tmp_path / "model"), save_to=str(tmp_path / "scored"))
    got = out.orderBy("upload_id", "row_no").toPandas()
    assert len(got) and spark.read.parquet(str(tmp_path / "scored")).count() == len(got)
    known = segment_jobs.segment_customers(spark, sf_small).toPandas()
    x = known[FEATURES].astype(float)
    means = x.groupby(known["cluster"]).mean().sort_index()
    uploaded = segment_jobs.typed_upload_rows(spark, sf_small).dropna(subset=FEATURES).orderBy("upload_id", "row_no")
    points = uploaded.toPandas()[FEATURES].astype(float)
    apart = (((points.to_numpy()[:, None] - means.to_numpy()) / x.std(ddof=0).to_numpy()) ** 2).sum(-1)
    assert np.allclose(apart[np.arange(len(got)), got["cluster"]], apart.min(1))
    assert np.allclose(got[[f"segment_{c}" for c in FEATURES]], means.loc[got["cluster"]])
