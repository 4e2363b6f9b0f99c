"""Customer feature tables: validation, standardisation, projection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import is_finite
from basketry.operators.single_row import with_single_row
from basketry.schemas import FEATURES, REQUIRED_FEATURE_COLUMNS


class ValidationError(ValueError):
    """The input table cannot be segmented."""


def check_columns(df: DataFrame, required: Sequence[str] = REQUIRED_FEATURE_COLUMNS) -> None:
    """Raise when a required column is missing (names are case-sensitive)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValidationError(f"missing required columns: {', '.join(missing)}")


def row_reason(df: DataFrame, features: Sequence[str] = FEATURES) -> "F.Column":
    """``null`` when any column is null, ``not_finite`` when a feature is NaN
    or infinite, else ``ok``."""
    any_null = None
    for c in df.columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    finite = None
    for c in features:
        cond = is_finite(c)
        finite = cond if finite is None else finite & cond
    return F.when(any_null, F.lit("null")).when(~finite, F.lit("not_finite")).otherwise(F.lit("ok"))


def validate_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``customer_id`` and the reason each row is usable or not."""
    check_columns(df, ["customer_id", *features])
    return df.select("customer_id", row_reason(df, features).alias("reason"))


def keep_complete(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with no null in any column and finite features."""
    check_columns(df, ["customer_id", *features])
    return df.filter(row_reason(df, features) == "ok")


def require_rows(df: DataFrame, what: str = "feature table") -> DataFrame:
    """Raise when ``df`` has no rows (a one-row probe, not a count)."""
    if not df.limit(1).collect():
        raise ValidationError(f"{what} has no usable rows")
    return df


def scaling_stats(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row: mean and population deviation of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}_mean"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_std")]
    return df.agg(*aggs)


def apply_scaling(df: DataFrame, stats: DataFrame, cols: Sequence[str] = FEATURES, prefix: str = "z_") -> DataFrame:
    """(x - mean) / population deviation, 0 for a constant column.

    ``stats`` is one row, joined as a broadcast.
    """
    joined = with_single_row(df, stats)
    out = joined
    for c in cols:
        mean, std = F.col(f"{c}_mean"), F.col(f"{c}_std")
        out = out.withColumn(
            f"{prefix}{c}", F.when(std == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - mean) / std)
        )
    return out.drop(*stats.columns)


def standardize(df: DataFrame, cols: Sequence[str] = FEATURES, prefix: str = "z_") -> tuple[DataFrame, DataFrame]:
    """Standardised columns added with ``prefix``; returns (rows, stats)."""
    stats = scaling_stats(df, cols)
    return apply_scaling(df, stats, cols, prefix), stats


def feature_array(cols: Sequence[str]) -> "F.Column":
    return F.array(*[F.col(c).cast("double") for c in cols])


def principal_axes(df: DataFrame, cols: Sequence[str], k: int = 2) -> dict:
    """Eigen-decomposition of the population covariance of ``cols``.

    The d x d moment sums come from one distributed aggregate; only the
    small matrix reaches the driver.  Each axis is signed so its
    largest-magnitude loading is positive.
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double")).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).first()
    n = float(row["n"])
    mean = np.array([row[f"s{i}"] for i in range(d)]) / n
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(d):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    total = float(np.sum(vals)) if np.sum(vals) > 0 else 1.0
    return {
        "mean": mean.tolist(),
        "axes": vecs[:, :k].T.tolist(),
        "explained_variance": vals[:k].tolist(),
        "explained_ratio": (vals[:k] / total).tolist(),
    }


def project(df: DataFrame, cols: Sequence[str], model: dict, names=("pc1", "pc2")) -> DataFrame:
    """Scores of each row on the saved axes: (x - mean) . axis."""
    out = df
    for name, axis in zip(names, model["axes"]):
        expr = None
        for c, m, w in zip(cols, model["mean"], axis):
            term = (F.col(c).cast("double") - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        out = out.withColumn(name, expr)
    return out


def axes_table(spark, model: dict, cols: Sequence[str]) -> DataFrame:
    """The fitted axes and explained variance as a small table."""
    rows = []
    for i, (axis, var, ratio) in enumerate(zip(model["axes"], model["explained_variance"], model["explained_ratio"])):
        rows.append((i + 1, [float(x) for x in axis], float(var), float(ratio)))
    return spark.createDataFrame(rows, "component int, loadings array<double>, variance double, ratio double")
