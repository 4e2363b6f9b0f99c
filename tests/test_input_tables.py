"""Jobs on tables with missing columns, nulls and unusual text."""

import pytest
from pyspark.sql import functions as F

from basketry.operators.features import ValidationError
from basketry.operators.profiles import describe_clusters
from basketry.operators.uploads import typed_upload_rows, validate_uploads
from basketry.plans import sales_jobs, segment_jobs

FIVE = "customer_id long, total_spend double, num_transactions long, frequency double, unique_categories long"


def features(count):
    return [(i, float(i * i), i % 7 + 1, float(i % 5), i % 3 + 1) for i in range(count)]


def test_a_table_of_the_five_required_columns_is_segmented(spark, tmp_path):
    spark.createDataFrame(features(40), FIVE).write.parquet(f"{tmp_path}/customer_features.parquet")
    assert segment_jobs.segment_customers(spark, str(tmp_path)).count() == 40


def test_a_wrongly_cased_column_is_named(spark, tmp_path):
    wrong = spark.createDataFrame(features(5), FIVE).withColumnRenamed("total_spend", "Total_Spend")
    wrong.write.parquet(f"{tmp_path}/customer_features.parquet")
    with pytest.raises(ValidationError, match="total_spend"):
        segment_jobs.segment_customers(spark, str(tmp_path))


def test_a_column_of_nulls_has_no_distinct_values(spark, tmp_path, sf_small):
    lines = spark.read.parquet(f"{sf_small}/invoice_lines.parquet").withColumn("description", F.lit(None).cast("string"))
    lines.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    counts = {r.column_name: r.distinct_values for r in sales_jobs.distinct_counts(spark, str(tmp_path)).collect()}
    assert counts["description"] == 0 and set(counts) == set(lines.columns)


def test_uploads_keep_long_ids_and_refuse_line_breaks(spark):
    # made-up sheet cells
    schema = "upload_id long, row_no long, customer_ref string, total_spend string, num_transactions string, frequency string, unique_categories string, purchase_date string, loyalty_program string"
    rows = [
        (1, 1, "9007199254740993", "5", "1", "2.0", "3", "2011-01-01 00:00:00", "3000000000"),
        (2, 1, "7", "5\n", "1", "2", "3", None, None),
    ]
    uploads = spark.createDataFrame(rows, schema)
    assert {r.upload_id: r.status for r in validate_uploads(uploads).collect()} == {1: "accepted", 2: "rejected"}
    typed = typed_upload_rows(uploads).collect()
    assert [(r.customer_id, r.loyalty_program) for r in typed] == [(9007199254740993, None)]


def test_cluster_summary_text(spark):
    rows = [(0, 10.0), (0, 10.0), (1, 40.0), (1, 40.0), (1, 40.0)]
    out = describe_clusters(spark.createDataFrame(rows, "cluster int, total_spend double"), ["total_spend"])
    assert {r.cluster: r.summary for r in out.collect()} == {
        0: "total_spend: below strongly (75.0)%", 1: "total_spend: below slightly (0.0)%",
    }


def test_trimming_reads_the_customers_once(spark, sf_small):
    trimmed = sales_jobs.trim_outliers(spark, sf_small)
    assert "invoice_lines" not in trimmed._jdf.queryExecution().toString()


def test_number_of_segments_with_text_ids(spark, sf_small):
    out = segment_jobs.rfm_segments_auto_k(spark, sf_small, ks=(2, 3))
    assert out.select("k_chosen").distinct().count() == 1
    assert dict(out.dtypes)["customer_id"] == "string"
