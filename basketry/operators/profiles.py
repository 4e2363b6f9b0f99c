"""Segment profiles: sizes, means, medians, deviations, tiers, box and grid figures.

All take a labelled table (unscaled features plus ``cluster``); -1 (noise)
is a cluster like any other unless a function says otherwise.  Per-cluster
results have one row per cluster, so joins against them are broadcasts of
a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.numeric import equal_width_bin, percent_text, signed_fixed
from basketry.operators.ordering import exact_quantiles
from basketry.operators.single_row import with_single_row
from basketry.schemas import FEATURES

SEGMENT_NAMES = ["least profitable", "promising", "most valuable"]


def to_long(df: DataFrame, cols: Sequence[str] = FEATURES, keep: Sequence[str] = ("cluster",)) -> DataFrame:
    """One row per (kept columns, feature) with the value as double."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("_f"),
    ).select(*keep, "_f.feature", "_f.v")


def _feature_order(cols: Sequence[str]):
    return F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])


def cluster_sizes(df: DataFrame) -> DataFrame:
    """Customers and percentage share per cluster, in label order."""
    counts = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())  # over the k aggregated rows only
    return counts.select("cluster", "customers", (F.col("customers") * 100.0 / total).alias("pct")).orderBy("cluster")


def largest_cluster(df: DataFrame) -> DataFrame:
    counts = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    return counts.orderBy(F.desc("customers"), "cluster").limit(1).select("cluster", "customers")


def cluster_means(df: DataFrame, cols: Sequence[str] = FEATURES, digits: int | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("customers")]
    for c in cols:
        m = F.avg(F.col(c).cast("double"))
        aggs.append((F.bround(m, digits) if digits is not None else m).alias(f"mean_{c}"))
    return df.groupBy("cluster").agg(*aggs).orderBy("cluster")


def peak_cluster_mean(df: DataFrame, feature: str = "total_spend", digits: int = 2) -> DataFrame:
    means = df.groupBy("cluster").agg(F.bround(F.avg(F.col(feature).cast("double")), digits).alias("peak"))
    return means.orderBy(F.desc("peak"), "cluster").limit(1).select("cluster", "peak")


def cluster_medians_long(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """(cluster, feature, median), exact."""
    return exact_quantiles(to_long(df, cols), ["cluster", "feature"], "v", [0.5]).select(
        "cluster", "feature", F.col("value").alias("median")
    )


def cluster_medians(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    long = cluster_medians_long(df, cols)
    return (
        long.groupBy("cluster")
        .agg(*[F.max(F.when(F.col("feature") == c, F.col("median"))).alias(f"median_{c}") for c in cols])
        .orderBy("cluster")
    )


def global_baseline(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and exact median of each feature over all rows."""
    long = to_long(df, cols, keep=())
    means = long.groupBy("feature").agg(F.avg("v").alias("mean"))
    medians = exact_quantiles(long, ["feature"], "v", [0.5]).select("feature", F.col("value").alias("median"))
    return means.join(medians, "feature").select("feature", "mean", "median")


def _direction(c):
    return F.when(c > 0, F.lit("up")).when(c < 0, F.lit("down")).otherwise(F.lit("flat"))


def deviation_from_median(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    cm = cluster_medians_long(df, cols)
    base = global_baseline(df, cols)
    dev = F.try_divide((F.col("cluster_median") - F.col("global_median")) * 100.0, F.col("global_median"))
    return (
        cm.withColumnRenamed("median", "cluster_median")
        .join(F.broadcast(base.select("feature", F.col("median").alias("global_median"))), "feature")
        .withColumn("deviation_pct", dev)
        .select("cluster", "feature", "cluster_median", "global_median", "deviation_pct",
                _direction(F.col("deviation_pct")).alias("direction"))
    )


def deviation_from_mean(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Cluster median against the global mean, on purpose (the app's baseline)."""
    cm = cluster_medians_long(df, cols).withColumnRenamed("median", "cluster_median")
    means = to_long(df, cols, keep=()).groupBy("feature").agg(F.avg("v").alias("global_mean"))
    dev = F.try_divide((F.col("cluster_median") - F.col("global_mean")) * 100.0, F.col("global_mean"))
    return (
        cm.join(F.broadcast(means), "feature")
        .withColumn("deviation_pct", dev)
        .select("cluster", "feature", "cluster_median", "global_mean", "deviation_pct",
                _direction(F.col("deviation_pct")).alias("direction"))
    )


def describe_clusters(
    df: DataFrame, cols: Sequence[str] = FEATURES, moderate: float = 15.0, strong: float = 30.0
) -> DataFrame:
    """Per feature: above/below the global median and how strongly, plus a
    per-cluster summary sentence."""
    cm = cluster_medians_long(df, cols).withColumnRenamed("median", "cluster_median")
    gm = global_baseline(df, cols).select("feature", F.col("median").alias("global_median"))
    diff = F.col("cluster_median") - F.col("global_median")
    pct = F.try_divide(F.abs(diff) * 100.0, F.abs(F.col("global_median")))
    rows = (
        cm.join(F.broadcast(gm), "feature")
        .withColumn("trend", F.when(diff > 0, F.lit("above")).otherwise(F.lit("below")))
        .withColumn("pct", pct)
        .withColumn(
            "intensity",
            F.when(F.col("pct") > strong, F.lit("strongly"))
            .when(F.col("pct") > moderate, F.lit("moderately"))
            .otherwise(F.lit("slightly")),
        )
        .withColumn(
            "_text",
            F.concat(
                F.col("feature"), F.lit(": "), F.col("trend"), F.lit(" "), F.col("intensity"), F.lit(" ("),
                F.coalesce(F.concat(F.format_string("%.1f", F.bround("pct", 1)), F.lit(")%")), F.lit("n/a)")),
            ),
        )
        .withColumn("_order", _feature_order(cols)[F.col("feature")])
    )
    summaries = rows.groupBy("cluster").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_order", "_text"))), lambda s: s["_text"]), "; "
        ).alias("summary")
    )
    return rows.join(summaries, "cluster").select("cluster", "feature", "trend", "intensity", "pct", "summary")


def tier_clusters(df: DataFrame, cuts: Sequence[float] = (0.33, 0.66)) -> DataFrame:
    """Low/medium/high spend and frequency per cluster, cut at quantiles of
    the cluster medians themselves."""
    cols = ["total_spend", "frequency"]
    med = cluster_medians(df, cols)
    sizes = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    # one row per cluster: the cut points are taken over k values
    cutrow = med.agg(
        *[F.percentile(F.col(f"median_{c}"), float(q)).alias(f"{c}_cut{i}") for c in cols for i, q in enumerate(cuts)]
    )

    def tier(c):
        v = F.col(f"median_{c}")
        return F.when(v < F.col(f"{c}_cut0"), F.lit("low")).when(v < F.col(f"{c}_cut1"), F.lit("medium")).otherwise(F.lit("high"))

    return (
        with_single_row(med, cutrow)
        .join(sizes, "cluster")
        .select(
            "cluster", "median_total_spend", "median_frequency",
            tier("total_spend").alias("spend_tier"), tier("frequency").alias("frequency_tier"), "customers",
        )
        .orderBy("cluster")
    )


def box_stats(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Quartiles, whisker ends (1.5 IQR) and outlier counts per cluster and feature."""
    long = to_long(df, cols)
    qs = exact_quantiles(long, ["cluster", "feature"], "v", [0.25, 0.5, 0.75])
    stats = qs.groupBy("cluster", "feature").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    v = F.col("v")
    return (
        long.filter(v.isNotNull())
        .join(F.broadcast(stats), ["cluster", "feature"])
        .groupBy("cluster", "feature", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("low_whisker"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("high_whisker"),
            F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
        )
        .select("cluster", "feature", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")
    )


def _ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}_min"), F.max(F.col(c).cast("double")).alias(f"{c}_max")]
    return df.agg(*aggs)


def scatter_bins(df: DataFrame, x: str = "total_spend", y: str = "frequency", bins: int = 20) -> DataFrame:
    """Customers per grid cell and cluster on two features."""
    axes = list(dict.fromkeys([x, y]))
    ranged = with_single_row(df, _ranges(df, axes))
    xb = equal_width_bin(x, F.col(f"{x}_min"), F.col(f"{x}_max"), bins)
    yb = equal_width_bin(y, F.col(f"{y}_min"), F.col(f"{y}_max"), bins)
    return ranged.groupBy("cluster", xb.alias("x_bin"), yb.alias("y_bin")).agg(F.count(F.lit(1)).alias("customers"))


def pair_bins(df: DataFrame, cols: Sequence[str] = FEATURES, bins: int = 10) -> DataFrame:
    """Grid counts for every ordered feature pair plus per-cluster histograms."""
    ranged = with_single_row(df, _ranges(df, cols))
    binned = ranged.select(
        "cluster", *[equal_width_bin(c, F.col(f"{c}_min"), F.col(f"{c}_max"), bins).alias(f"_b_{c}") for c in cols]
    )
    pairs = [(a, b) for a in cols for b in cols]
    exploded = binned.select(
        "cluster",
        F.explode(
            F.array(*[
                F.struct(F.lit(a).alias("x_feature"), F.lit(b).alias("y_feature"),
                         F.col(f"_b_{a}").alias("x_bin"), F.col(f"_b_{b}").alias("y_bin"))
                for a, b in pairs
            ])
        ).alias("_p"),
    ).select("_p.x_feature", "_p.y_feature", "cluster", "_p.x_bin", "_p.y_bin")
    return exploded.groupBy("x_feature", "y_feature", "cluster", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("customers")
    )


def name_segments(df: DataFrame, value_col: str = "total_spend", names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Name the three lowest non-negative clusters by ascending mean value."""
    means = (
        df.filter(F.col("cluster") >= 0)
        .groupBy("cluster")
        .agg(F.avg(F.col(value_col).cast("double")).alias("_mean"), F.count(F.lit(1)).alias("customers"))
    )
    first = means.orderBy("cluster").limit(len(names))
    rank = F.row_number().over(Window.orderBy("_mean", "cluster"))  # over at most len(names) rows
    labels = F.array(*[F.lit(n) for n in names])
    return first.select(
        "cluster",
        F.element_at(labels, rank).alias("segment"),
        F.col("_mean").alias(f"mean_{value_col}"),
        "customers",
    ).orderBy("cluster")


def cluster_report(df: DataFrame) -> DataFrame:
    """Cluster sizes and mean spend as the display texts."""
    counts = df.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("total_spend").cast("double")).alias("_spend")
    )
    total = F.sum("customers").over(Window.partitionBy())  # k aggregated rows
    return counts.select(
        "cluster",
        "customers",
        percent_text(F.col("customers") * 100.0 / total, 1).alias("pct_text"),
        signed_fixed(F.col("_spend"), 2).alias("spend_text"),
    ).orderBy("cluster")


def top_per_cluster(df: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-spending customers of each cluster.

    A rank filter on a window lets Spark keep only n rows per cluster in
    each task before the shuffle, so a huge cluster costs no more.
    """
    w = Window.partitionBy("cluster").orderBy(F.desc("total_spend"), F.desc("num_transactions"), F.asc("customer_id"))
    return (
        df.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("cluster", "rank", "customer_id", "total_spend", "num_transactions")
    )


def cluster_members(df: DataFrame, cluster: int, cols: Sequence[str] = FEATURES) -> DataFrame:
    return df.filter(F.col("cluster") == F.lit(cluster)).select("customer_id", *cols)
