"""Segmentation jobs: validate features, standardize, project, cluster.

Fitted state (scaling statistics, axes, centres) is model-sized and can be
written next to the labelled table with ``save_to``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import customers as cust
from basketry.operators import embedding, evaluation, features, profiles
from basketry.operators.clustering import kmeans as km
from basketry.plans import sales_jobs
from basketry.schemas import FEATURES
from basketry.session import cut_lineage, scratch_path
from basketry.sources.tables import customer_features, feature_uploads, invoice_lines

Z = [f"z_{c}" for c in FEATURES]
RFM_Z = [f"z_{c}" for c in cust.RFM_MEASURES]
LABELLED_COLUMNS = ["customer_id", *FEATURES, "cluster"]
#: The first of each month of 2011 and the day after the last sale.
HISTORY_DATES = [*[f"2011-{month:02}-01" for month in range(1, 13)], "2011-12-10"]


def kept_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer feature rows usable for clustering; fails when none are."""
    df = customer_features(spark, data_dir)
    features.check_columns(df)
    return features.require_rows(features.keep_complete(df), "customer feature table")


def _save(df: DataFrame, save_to: str | None, name: str) -> None:
    if save_to:
        df.write.mode("overwrite").parquet(f"{save_to.rstrip('/')}/{name}")


def validate_customer_features(spark: SparkSession, data_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Reason per row (null, not_finite, ok); non-ok rows can be quarantined."""
    df = customer_features(spark, data_dir)
    reasons = features.validate_features(df)
    features.require_rows(reasons.filter(F.col("reason") == "ok"), "customer feature table")
    if quarantine_to:
        df.join(reasons.filter(F.col("reason") != "ok"), "customer_id").write.mode("overwrite").parquet(quarantine_to)
    return reasons


def standardize_features(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    rows, stats = features.standardize(kept_customers(spark, data_dir))
    _save(stats, save_to, "scaling")
    return rows.select("customer_id", *Z)


def pca_projection(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    rows, stats = features.standardize(kept_customers(spark, data_dir))
    model = features.principal_axes(rows, Z, 2)
    if save_to:
        _save(stats, save_to, "scaling")
        _save(features.axes_table(spark, model, Z), save_to, "axes")
    return features.project(rows, Z, model).select("customer_id", "pc1", "pc2")


def segment_customers(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, save_to: str | None = None) -> DataFrame:
    """Label every usable customer by k-means on the standardized features."""
    rows, stats = features.standardize(kept_customers(spark, data_dir))
    labelled, model = km.kmeans(rows, Z, k, seed)
    if save_to:
        _save(stats, save_to, "scaling")
        _save(km.centres_table(spark, model, Z), save_to, "centres")
    return labelled.select(*LABELLED_COLUMNS)


def elbow_curve(spark: SparkSession, data_dir: str, ks=range(1, 11), seed: int = 42) -> DataFrame:
    """k-means inertia for k = 1..10 on standardized features persisted once."""
    rows, _ = features.standardize(kept_customers(spark, data_dir))
    points = rows.select("customer_id", *Z).persist()
    try:
        curve = km.elbow(points, Z, list(ks), seed)
    finally:
        points.unpersist()
    return spark.createDataFrame(curve, "k int, inertia double")


def sample_customers(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 9008) -> DataFrame:
    return cust.sample_rows(customer_features(spark, data_dir), "customer_id", n, seed)


# --- RFM segmentation -------------------------------------------------------


def trimmed_rfm_points(spark: SparkSession, data_dir: str):
    """Trimmed RFM customers with standardized measures and two principal
    components; returns (rows, scaling stats, projection model)."""
    trimmed = cust.trim_outliers(sales_jobs.rfm(spark, data_dir))
    rows, stats = features.standardize(trimmed, cust.RFM_MEASURES)
    model = features.principal_axes(rows, RFM_Z, 2)
    return features.project(rows, RFM_Z, model), stats, model


def rfm_pca_segments(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, save_to: str | None = None) -> DataFrame:
    points, stats, model = trimmed_rfm_points(spark, data_dir)
    points = points.persist()
    labelled, km_model = km.kmeans(points, ["pc1", "pc2"], k, seed)
    if save_to:
        _save(stats, save_to, "scaling")
        _save(features.axes_table(spark, model, RFM_Z), save_to, "axes")
        _save(km.centres_table(spark, km_model, ["pc1", "pc2"]), save_to, "centres")
    return labelled.select("customer_id", "recency", "frequency", "monetary", "pc1", "pc2", "cluster")


def rfm_segments_auto_k(
    spark: SparkSession, data_dir: str, ks=range(2, 11), seed: int = 42, sweep_to: str | None = None
) -> DataFrame:
    """As rfm_pca_segments, with k chosen by the highest silhouette (smallest k on a tie)."""
    points, _, _ = trimmed_rfm_points(spark, data_dir)
    points = points.select("customer_id", "pc1", "pc2").persist()
    labelled = points
    names = []
    for k in ks:
        model = km.fit_kmeans(points, ["pc1", "pc2"], k, seed)
        labelled = km.assign(labelled, ["pc1", "pc2"], model, f"k{k}")
        names.append(f"k{k}")
    # customer ids are text, so the rows are numbered for the scores
    labelled = cut_lineage(labelled.withColumn("row_no", F.monotonically_increasing_id()))
    points.unpersist()
    scores = evaluation.silhouettes(labelled, "row_no", ["pc1", "pc2"], names)
    sweep = scores.select(
        F.regexp_extract("label", r"(\d+)", 1).cast("int").alias("k"), F.coalesce("silhouette", F.lit(0.0)).alias("silhouette")
    )
    if sweep_to:
        sweep.write.mode("overwrite").parquet(sweep_to)
    best = sweep.orderBy(F.desc("silhouette"), "k").first()["k"]
    return labelled.select("customer_id", "pc1", "pc2", F.col(f"k{best}").alias("cluster"), F.lit(best).alias("k_chosen"))


def tsne_embedding(spark: SparkSession, data_dir: str, perplexity: float = 50, seed: int = 100) -> DataFrame:
    """A map of the trimmed RFM customers, to see groups that no plane through the three measures shows.

    Customers who buy alike lie close together; distances between far groups mean little.
    """
    points, _, _ = trimmed_rfm_points(spark, data_dir)
    return embedding.embed(points, RFM_Z, perplexity, seed).select("customer_id", "axis_1", "axis_2")


def rfm_tsne_segments(
    spark: SparkSession, data_dir: str, k: int = 7, perplexity: float = 50, seed: int = 100, save_to: str | None = None
) -> DataFrame:
    """Segments of trimmed RFM customers by k-means on the map of ``tsne_embedding``."""
    points, _, _ = trimmed_rfm_points(spark, data_dir)
    # written once, so that every k-means pass sees the same places
    placed = cut_lineage(embedding.embed(points, RFM_Z, perplexity, seed))
    labelled, model = km.kmeans(placed, ["axis_1", "axis_2"], k, seed)
    if save_to:
        _save(km.centres_table(spark, model, ["axis_1", "axis_2"]), save_to, "centres")
    return labelled.select("customer_id", "recency", "frequency", "monetary", "axis_1", "axis_2", "cluster")


def value_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-based RFM with standardized measures (customers with a price)."""
    rows = cust.rfm_by_lines(sales_jobs.invoice_lines(spark, data_dir)).filter(F.col("monetary").isNotNull())
    points, _ = features.standardize(rows, cust.RFM_MEASURES)
    return points


def value_labels(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Every line-based RFM customer with a k-means cluster and its segment name."""
    points = value_points(spark, data_dir).persist()
    labelled, _ = km.kmeans(points, RFM_Z, k, seed)
    named = profiles.name_segments(labelled, "monetary").select("cluster", "segment")
    return labelled.join(F.broadcast(named), "cluster")


def rfm_value_segments(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, n: int = 5) -> DataFrame:
    """Top customers of each named value segment."""
    labelled = value_labels(spark, data_dir, k, seed)
    w = Window.partitionBy("segment").orderBy(F.desc("frequency"), F.desc_nulls_last("monetary"), F.asc("customer_id"))
    return (
        labelled.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("segment", "rank", "customer_id", "recency", "frequency", "monetary")
    )


def rfm_value_elbow(spark: SparkSession, data_dir: str, ks=range(1, 10), seed: int = 42) -> DataFrame:
    points = value_points(spark, data_dir).select("customer_id", *RFM_Z).persist()
    try:
        curve = km.elbow(points, RFM_Z, list(ks), seed)
    finally:
        points.unpersist()
    return spark.createDataFrame(curve, "k int, inertia double")


def segment_history(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[str] = HISTORY_DATES,
    seed: int = 42,
    save_to: str | None = None,
    moves_to: str | None = None,
) -> DataFrame:
    """Every customer's value segment at each of ``dates``, and the one before.

    Measures are those known at the date: later lines, returns among them, don't
    count.  One clustering covers all dates, so a segment means the same at each.
    """
    rows = cut_lineage(
        cust.rfm_at_dates(invoice_lines(spark, data_dir), dates).filter(F.col("monetary").isNotNull())
    )
    points, _ = features.standardize(rows, cust.RFM_MEASURES)
    # the best of several starts, since one alone depends on the order of rows
    labelled, _ = km.kmeans(points, RFM_Z, 3, seed, n_init=5)
    labelled = cut_lineage(labelled.select("as_of", "customer_id", *cust.RFM_MEASURES, "cluster"))
    named = labelled.join(profiles.name_segments(labelled, "monetary").select("cluster", "segment"), "cluster")
    followed = F.create_map(*[F.lit(d).cast("date") for pair in zip(dates, dates[1:]) for d in pair])
    before = named.select(followed[F.col("as_of")].alias("as_of"), "customer_id", F.col("segment").alias("previous_segment"))
    out = named.drop("cluster").join(before, ["as_of", "customer_id"], "left").select(
        "as_of", "customer_id", *cust.RFM_MEASURES, "segment", "previous_segment"
    )
    if save_to:
        out.write.mode("overwrite").parquet(save_to)
    if moves_to:
        moves = out.groupBy("as_of", "previous_segment", "segment").agg(F.count(F.lit(1)).alias("customers"))
        moves.write.mode("overwrite").parquet(moves_to)
    return out


def segment_revenue_profile(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Revenue, orders and customers per value segment and country."""
    labels = value_labels(spark, data_dir, k, seed).select("customer_id", "segment")
    sales = sales_jobs.clean_sales(spark, data_dir, ["customer_id", "country", "invoice_no"])
    return (
        sales.join(labels, "customer_id")
        .groupBy("segment", "country")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("invoice_no").alias("orders"),
            F.sum("net_amount").cast("decimal(38,4)").alias("revenue"),
        )
    )


# --- uploads ------------------------------------------------------------------


def validate_uploads(spark: SparkSession, data_dir: str, accepted_to: str | None = None, rejected_to: str | None = None) -> DataFrame:
    from basketry.operators import uploads

    up = feature_uploads(spark, data_dir)
    report = uploads.validate_uploads(up)
    if accepted_to:
        uploads.typed_upload_rows(up, report).write.mode("overwrite").parquet(accepted_to)
    if rejected_to:
        report.filter(F.col("status") != "accepted").write.mode("overwrite").parquet(rejected_to)
    return report


def typed_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketry.operators import uploads

    return uploads.typed_upload_rows(feature_uploads(spark, data_dir))


def segment_uploads(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    from basketry.operators.clustering.per_group import kmeans_per_group

    rows = typed_upload_rows(spark, data_dir).dropna(subset=["customer_id", *FEATURES])
    return kmeans_per_group(rows, "upload_id", "row_no", "customer_id", FEATURES, k, seed)


def score_uploads(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, model_to: str | None = None, save_to: str | None = None
) -> DataFrame:
    """Label uploaded customers with the segments of the customer feature table.

    The segments are fitted once and saved (``scaling`` and ``means`` below
    ``model_to``); every uploaded row is scored from the saved model alone, so
    uploads don't influence each other.  Rows lacking a feature are left out.
    """
    model_to = model_to or scratch_path(spark, "segment-model")
    rows, stats = features.standardize(kept_customers(spark, data_dir))
    labelled, _ = km.kmeans(rows, Z, k, seed)
    _save(stats, model_to, "scaling")
    _save(
        labelled.groupBy("cluster").agg(
            F.array(*[F.avg(z) for z in Z]).alias("centre"), *[F.avg(c).alias(f"segment_{c}") for c in FEATURES]
        ),
        model_to,
        "means",
    )
    uploaded = typed_upload_rows(spark, data_dir).dropna(subset=FEATURES)
    scaled = features.apply_scaling(uploaded, spark.read.parquet(f"{model_to}/scaling"))
    out = km.with_nearest(scaled, Z, spark.read.parquet(f"{model_to}/means")).select(
        "upload_id", "row_no", "customer_id", "cluster", *[f"segment_{c}" for c in FEATURES]
    )
    if save_to:
        out.write.mode("overwrite").parquet(save_to)
    return out


# --- questions ----------------------------------------------------------------


def prepare_questions(spark: SparkSession, data_dir: str, prefix: str = "[CLS]") -> DataFrame:
    from basketry.operators.inference import prepare_questions as prep
    from basketry.sources.tables import questions

    return prep(questions(spark, data_dir), prefix)


def answer_questions(spark: SparkSession, data_dir: str, make_predictor=None) -> DataFrame:
    from basketry.operators.inference import answer_questions as answer
    from basketry.sources.tables import questions

    return answer(questions(spark, data_dir), make_predictor)
