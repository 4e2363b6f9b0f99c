"""Nearest neighbours against all distances, and how well the map keeps them."""

import numpy as np
import pytest
from basketry.operators.features import principal_axes, project
from basketry.plans import segment_jobs


def distances(x):
    apart = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, np.inf)
    return apart


def test_segments_are_nearest_their_own_centre(spark, sf_mid, tmp_path):
    rows = segment_jobs.rfm_tsne_segments(spark, sf_mid, save_to=str(tmp_path)).toPandas()
    centres = np.array([r.centre for r in spark.read.parquet(f"{tmp_path}/centres").orderBy("cluster").collect()])
    apart = ((rows[["axis_1", "axis_2"]].to_numpy()[:, None] - centres) ** 2).sum(axis=2)
    assert sorted(rows["cluster"].unique()) == list(range(7)) and rows["customer_id"].is_unique
    assert (apart[np.arange(len(rows)), rows["cluster"]] <= apart.min(axis=1) + 1e-9).all()
    means = rows.groupby("cluster")[["axis_1", "axis_2"]].mean().to_numpy()
    assert np.allclose(means, centres, atol=1e-6)
