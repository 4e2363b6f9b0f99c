"""Many small, independent k-means fits at once (one per uploaded sheet).

MLlib fits one model per job; thousands of uploads would mean thousands of
jobs.  Instead the rows are grouped by upload and each group, bounded by
the size of one sheet, is standardized and clustered with NumPy inside its
task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def lloyd(x: np.ndarray, k: int, seed: int, max_iter: int = 300) -> np.ndarray:
    """k-means++ seeding then Lloyd iterations until labels stop changing."""
    rng = np.random.default_rng(seed)
    n = len(x)
    centres = [x[rng.integers(n)]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(-1), axis=1)
        total = d2.sum()
        if total <= 0:
            break
        centres.append(x[rng.choice(n, p=d2 / total)])
    c = np.array(centres)
    labels = np.full(n, -1)
    for _ in range(max_iter):
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        new = np.argmin(d2, axis=1)
        if np.array_equal(new, labels):
            break
        labels = new
        c = np.array([x[labels == j].mean(axis=0) if np.any(labels == j) else c[j] for j in range(len(c))])
    # renumber densely so that no label is empty
    _, labels = np.unique(labels, return_inverse=True)
    return labels


def kmeans_per_group(
    df: DataFrame, group: str, row: str, key: str, cols: Sequence[str], k: int = 3, seed: int = 42
) -> DataFrame:
    """Standardize and cluster each group separately with k = min(k, distinct points)."""
    cols = list(cols)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[cols].to_numpy(dtype=float)
        mean, std = x.mean(axis=0), x.std(axis=0)
        z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
        distinct = len(np.unique(z, axis=0))
        labels = lloyd(z, max(1, min(k, distinct)), seed)
        return pd.DataFrame(
            {group: pdf[group].to_numpy(), row: pdf[row].to_numpy(), key: pdf[key].to_numpy(), "cluster": labels.astype("int32")}
        )

    schema = f"{group} long, {row} long, {key} long, cluster int"
    return df.select(group, row, key, *cols).groupBy(group).applyInPandas(fit, schema)
