"""What jobs promise where their rows are not fixed: projections, samples, bins, reports and segments."""

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest

from basketry.operators import customers, features
from basketry.plans import profile_jobs, segment_jobs

MEASURES = ["total_spend", "num_transactions", "frequency", "unique_categories"]


def standardized(values):
    return (values - values.mean(axis=0)) / values.std(axis=0)


def test_projection_equals_the_signed_eigenvectors(spark, sf_small):
    kept = segment_jobs.kept_customers(spark, sf_small).select("customer_id", *MEASURES).toPandas().set_index("customer_id")
    z = standardized(kept.to_numpy(float))
    _, axes = np.linalg.eigh(np.cov(z.T, bias=True))
    axes = axes[:, ::-1][:, :2]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    got = segment_jobs.pca_projection(spark, sf_small).toPandas().set_index("customer_id").loc[kept.index]
    assert np.allclose(got[["pc1", "pc2"]], z @ axes, atol=1e-8)


def test_a_sample_is_exact_in_size_and_the_same_for_any_partitioning(spark, odd_dir, sf_small):
    table = spark.range(500).selectExpr("id AS customer_id", "id * 2 AS x")
    chosen = {r.customer_id for r in customers.sample_rows(table, "customer_id", 20, 1).collect()}
    assert len(chosen) == 20
    assert {r.customer_id for r in customers.sample_rows(table.repartition(7), "customer_id", 20, 1).collect()} == chosen
    assert {r.customer_id for r in customers.sample_rows(table, "customer_id", 20, 2).collect()} != chosen
    assert customers.sample_rows(table.limit(5), "customer_id", 20, 1).count() == 5
    assert segment_jobs.sample_customers(spark, sf_small).distinct().count() == 20


def test_pair_bins_hold_every_customer_once_for_each_pair(spark, sf_small):
    labelled = profile_jobs.labelled_customers(spark, sf_small)
    table = labelled.select("cluster", *MEASURES).toPandas()
    low, high = table[MEASURES].min(), table[MEASURES].max()
    bins = np.minimum(np.floor((table[MEASURES] - low) / (high - low) * 10), 9).astype(int) + 1
    counts = defaultdict(int)
    for x in MEASURES:
        for y in MEASURES:
            for key in zip(table["cluster"], bins[x], bins[y]):
                counts[(x, y, *map(int, key))] += 1
    assert {tuple(r)[:5]: r.customers for r in profile_jobs.pair_bins(spark, sf_small).collect()} == counts


def test_report_texts(spark, sf_small):
    table = profile_jobs.labelled_customers(spark, sf_small).select("cluster", "total_spend").toPandas()
    report = profile_jobs.cluster_report(spark, sf_small).collect()
    assert [r.cluster for r in report] == sorted(set(table["cluster"]))
    for r in report:
        spend = table["total_spend"][table["cluster"] == r.cluster]
        share = (Decimal(100 * len(spend)) / len(table)).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
        assert (r.customers, r.pct_text) == (len(spend), f"{share}%")
        assert r.spend_text[0] in "+-" and float(r.spend_text) == pytest.approx(spend.mean(), abs=0.00501)
        assert len(r.spend_text.partition(".")[2]) == 2


def test_rfm_segments_lie_nearest_their_own_centre(spark, sf_small):
    table = segment_jobs.rfm_pca_segments(spark, sf_small).toPandas()
    points, labels = table[["pc1", "pc2"]].to_numpy(), table["cluster"].to_numpy()
    z = standardized(table[["recency", "frequency", "monetary"]].to_numpy(float))
    assert np.allclose(points.var(axis=0), np.linalg.eigvalsh(np.cov(z.T, bias=True))[::-1][:2])
    centres = np.stack([points[labels == c].mean(axis=0) for c in range(3)])
    apart = np.linalg.norm(points[:, None] - centres, axis=2)
    assert table["customer_id"].is_unique and (apart[np.arange(len(labels)), labels] <= apart.min(axis=1) + 1e-3).all()


def test_value_segments_list_their_first_customers(spark, sf_small):
    labelled = segment_jobs.value_labels(spark, sf_small, 3, 42).toPandas()
    means = labelled.groupby("segment")["monetary"].apply(lambda m: m.astype(float).mean()).sort_values()
    assert [name.lower() for name in means.index] == ["least profitable", "promising", "most valuable"]
    listed = segment_jobs.rfm_value_segments(spark, sf_small).toPandas()
    for segment, rows in labelled.groupby("segment"):
        first = sorted(zip(-rows["frequency"], -rows["monetary"], rows["customer_id"]))[:5]
        assert listed[listed["segment"] == segment].sort_values("rank")["customer_id"].tolist() == [c for *_, c in first]


def test_an_empty_table_of_customers_is_refused(spark):
    with pytest.raises(features.ValidationError):
        features.require_rows(spark.createDataFrame([], "x int"))
