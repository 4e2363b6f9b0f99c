"""Each job against its plain SQL statement, run by DuckDB on the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import pytest

from basketry.plans import profile_jobs, profile_sql, sales_jobs, sales_sql, segment_jobs, segment_sql
from tests.compare import assert_same, duck

CASES = [
    (sales_jobs.clean_sales, sales_sql.CLEAN_SALES),
    (sales_jobs.unmatched_returns, sales_sql.UNMATCHED_RETURNS),
    (sales_jobs.return_candidates, sales_sql.RETURN_CANDIDATES),
    (sales_jobs.negative_lines, sales_sql.NEGATIVE_LINES),
    (sales_jobs.basket_sizes, sales_sql.BASKET_SIZES),
    (sales_jobs.cancellation_rate, sales_sql.CANCELLATION_RATE),
    (sales_jobs.service_code_count, sales_sql.SERVICE_CODE_COUNT),
    (sales_jobs.customers_by_country, sales_sql.CUSTOMERS_BY_COUNTRY),
    (sales_jobs.orders_by_country, sales_sql.ORDERS_BY_COUNTRY),
    (sales_jobs.revenue_by_country, sales_sql.REVENUE_BY_COUNTRY),
    (sales_jobs.revenue_by_month, sales_sql.REVENUE_BY_MONTH),
    (sales_jobs.orders_by_weekday, sales_sql.ORDERS_BY_WEEKDAY),
    (sales_jobs.weekday_coverage, sales_sql.WEEKDAY_COVERAGE),
    (sales_jobs.orders_by_date_hour, sales_sql.ORDERS_BY_DATE_HOUR),
    (sales_jobs.mean_orders_by_hour, sales_sql.MEAN_ORDERS_BY_HOUR),
    (sales_jobs.calendar_parts, sales_sql.CALENDAR_PARTS),
    (sales_jobs.rfm, sales_sql.RFM),
    (sales_jobs.rfm_by_lines, sales_sql.RFM_BY_LINES),
    (sales_jobs.customer_features_from_lines, sales_sql.CUSTOMER_FEATURES_FROM_LINES),
    (sales_jobs.rfm_quantiles, sales_sql.RFM_QUANTILES),
    (sales_jobs.trim_outliers, sales_sql.TRIM_OUTLIERS),
    (sales_jobs.top_customers, sales_sql.TOP_CUSTOMERS),
    (sales_jobs.preview_lines, sales_sql.PREVIEW_LINES),
    (sales_jobs.distinct_counts, sales_sql.DISTINCT_COUNTS),
    (sales_jobs.table_shape, sales_sql.TABLE_SHAPE),
    (profile_jobs.cluster_sizes, profile_sql.CLUSTER_SIZES),
    (profile_jobs.largest_cluster, profile_sql.LARGEST_CLUSTER),
    (profile_jobs.cluster_means, profile_sql.CLUSTER_MEANS),
    (profile_jobs.peak_cluster_mean, profile_sql.PEAK_CLUSTER_MEAN),
    (profile_jobs.cluster_medians, profile_sql.CLUSTER_MEDIANS),
    (profile_jobs.global_baseline, profile_sql.GLOBAL_BASELINE),
    (profile_jobs.deviation_from_median, profile_sql.DEVIATION_FROM_MEDIAN),
    (profile_jobs.deviation_from_mean, profile_sql.DEVIATION_FROM_MEAN),
    (profile_jobs.tier_clusters, profile_sql.TIER_CLUSTERS),
    (profile_jobs.box_stats, profile_sql.BOX_STATS),
    (profile_jobs.scatter_bins, profile_sql.SCATTER_BINS),
    (profile_jobs.name_segments, profile_sql.NAME_SEGMENTS),
    (profile_jobs.top_per_cluster, profile_sql.TOP_PER_CLUSTER),
    (profile_jobs.cluster_members, profile_sql.CLUSTER_MEMBERS),
    (profile_jobs.noise_share, profile_sql.NOISE_SHARE),
    (profile_jobs.inertia, profile_sql.INERTIA),
    (profile_jobs.calinski_harabasz, profile_sql.CALINSKI_HARABASZ),
    (profile_jobs.davies_bouldin, profile_sql.DAVIES_BOULDIN),
    (profile_jobs.silhouette_score, profile_sql.SILHOUETTE_SCORE),
    (segment_jobs.validate_customer_features, segment_sql.VALIDATE_CUSTOMER_FEATURES),
    (segment_jobs.standardize_features, segment_sql.STANDARDIZE_FEATURES),
    (segment_jobs.validate_uploads, segment_sql.VALIDATE_UPLOADS),
    (segment_jobs.typed_upload_rows, segment_sql.TYPED_UPLOAD_ROWS),
    (segment_jobs.prepare_questions, segment_sql.PREPARE_QUESTIONS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    if which == "odd_dir" and job.__name__ == "silhouette_score":
        pytest.skip("the quadratic SQL statement is checked at the smallest scale only")
    assert_same(job(spark, data_dir), duck(data_dir), sql)
