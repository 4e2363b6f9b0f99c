"""k-means with MLlib, plus restarts and elbow sweeps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.evaluation import inertia


def _vectors(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def fit_kmeans(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 3,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-9,
    n_init: int = 1,
):
    """Fit k-means (k-means|| initialisation, Lloyd iterations on the
    executors); with ``n_init`` restarts the lowest-cost model wins."""
    data = _vectors(df, cols)
    best = None
    for i in range(n_init):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol, featuresCol="_vec", predictionCol="_pred").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[1]:
            best = (model, cost)
    return best[0]


def assign(df: DataFrame, cols: Sequence[str], model, label: str = "cluster") -> DataFrame:
    return model.transform(_vectors(df, cols)).withColumn(label, F.col("_pred").cast("int")).drop("_vec", "_pred")


def with_nearest(df: DataFrame, cols: Sequence[str], means: DataFrame) -> DataFrame:
    """``df`` with the columns of the nearest row of ``means`` (its ``centre`` follows ``cols``).

    ``means`` has one row per cluster of a k-means model, so it is read and compared as constants.
    """
    others = [c for c in means.columns if c != "centre"]
    options = []
    for row in means.orderBy("cluster").collect():
        apart = sum((F.col(c) - F.lit(at)) ** 2 for c, at in zip(cols, row["centre"]))
        options.append(F.struct(apart.alias("apart"), *[F.lit(row[c]).alias(c) for c in others]))
    return df.withColumn("_near", F.array_min(F.array(*options))).select("*", *[F.col(f"_near.{c}") for c in others]).drop("_near")


def kmeans(
    df: DataFrame, cols: Sequence[str], k: int = 3, seed: int = 42, n_init: int = 1, label: str = "cluster"
) -> tuple[DataFrame, object]:
    """Rows of ``df`` with a k-means label; returns (rows, model)."""
    model = fit_kmeans(df, cols, k, seed, n_init=n_init)
    return assign(df, cols, model, label), model


def centres_table(spark, model, cols: Sequence[str]) -> DataFrame:
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centre array<double>")


def elbow(df: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 42) -> list[tuple[int, float]]:
    """Inertia of a k-means partition for each k; k = 1 is all rows together.

    The caller persists ``df`` once; every fit reads it.  Inertia is
    recomputed from the final labels, so it describes exactly the partition
    that is returned.
    """
    out = []
    for k in ks:
        if k == 1:
            labelled = df.withColumn("_k", F.lit(0))
        else:
            labelled = assign(df, cols, fit_kmeans(df, cols, k, seed), "_k")
        value = inertia(labelled, cols, "_k").first()["inertia"]
        out.append((int(k), float(value or 0.0)))
    return out
