"""Jobs over labelled customers: sizes, profiles and quality scores.

Labelled rows are customer feature rows with no null in any column and
finite features, joined with the rule-assigned segment labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import evaluation, profiles
from basketry.operators.features import keep_complete, standardize
from basketry.schemas import FEATURES
from basketry.sources.tables import customer_features, segment_labels

Z = [f"z_{c}" for c in FEATURES]


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = keep_complete(customer_features(spark, data_dir))
    labels = segment_labels(spark, data_dir).select("customer_id", "cluster")
    return feats.join(labels, "customer_id")


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with features standardized over the labelled rows."""
    rows, _ = standardize(labelled_customers(spark, data_dir))
    return rows


def cluster_sizes(spark, data_dir):
    return profiles.cluster_sizes(labelled_customers(spark, data_dir))


def largest_cluster(spark, data_dir):
    return profiles.largest_cluster(labelled_customers(spark, data_dir))


def cluster_means(spark, data_dir, digits=None):
    return profiles.cluster_means(labelled_customers(spark, data_dir), digits=digits)


def peak_cluster_mean(spark, data_dir, feature="total_spend", digits=2):
    return profiles.peak_cluster_mean(labelled_customers(spark, data_dir), feature, digits)


def cluster_medians(spark, data_dir):
    return profiles.cluster_medians(labelled_customers(spark, data_dir))


def global_baseline(spark, data_dir):
    return profiles.global_baseline(labelled_customers(spark, data_dir))


def deviation_from_median(spark, data_dir):
    return profiles.deviation_from_median(labelled_customers(spark, data_dir))


def deviation_from_mean(spark, data_dir):
    return profiles.deviation_from_mean(labelled_customers(spark, data_dir))


def describe_clusters(spark, data_dir, moderate=15.0, strong=30.0):
    return profiles.describe_clusters(labelled_customers(spark, data_dir), moderate=moderate, strong=strong)


def tier_clusters(spark, data_dir):
    return profiles.tier_clusters(labelled_customers(spark, data_dir))


def box_stats(spark, data_dir):
    return profiles.box_stats(labelled_customers(spark, data_dir))


def scatter_bins(spark, data_dir, x="total_spend", y="frequency", bins=20):
    return profiles.scatter_bins(labelled_customers(spark, data_dir), x, y, bins)


def pair_bins(spark, data_dir, bins=10):
    return profiles.pair_bins(labelled_customers(spark, data_dir), bins=bins)


def name_segments(spark, data_dir):
    return profiles.name_segments(labelled_customers(spark, data_dir))


def cluster_report(spark, data_dir):
    return profiles.cluster_report(labelled_customers(spark, data_dir))


def top_per_cluster(spark, data_dir, n=5):
    return profiles.top_per_cluster(labelled_customers(spark, data_dir), n)


def cluster_members(spark, data_dir, cluster=0):
    return profiles.cluster_members(labelled_customers(spark, data_dir), cluster)


def noise_share(spark, data_dir):
    return evaluation.noise_share(labelled_customers(spark, data_dir))


def inertia(spark, data_dir):
    return evaluation.inertia(labelled_points(spark, data_dir), Z)


def calinski_harabasz(spark, data_dir):
    return evaluation.calinski_harabasz(labelled_points(spark, data_dir), Z)


def davies_bouldin(spark, data_dir):
    return evaluation.davies_bouldin(labelled_points(spark, data_dir), Z)


def silhouette_score(spark, data_dir):
    return evaluation.silhouette(labelled_points(spark, data_dir), "customer_id", Z)
