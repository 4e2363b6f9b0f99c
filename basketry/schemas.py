"""Declared schemas of the input tables; nothing is inferred on read."""

from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("export_file", T.StringType()),
    ]
)

# Columns that make two invoice lines "the same line": everything but the
# row identity and the file the line arrived in.
LINE_CONTENT = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

CUSTOMER_FEATURES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("num_transactions", T.LongType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("unique_categories", T.LongType()),
        T.StructField("purchase_ts", T.TimestampNTZType()),
        T.StructField("loyalty_program", T.IntegerType()),
    ]
)

# The four features every segmentation method clusters on.
FEATURES = ["total_spend", "num_transactions", "frequency", "unique_categories"]
REQUIRED_FEATURE_COLUMNS = ["customer_id"] + FEATURES

SEGMENT_LABELS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("assigned_ts", T.TimestampNTZType()),
    ]
)

FEATURE_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("customer_ref", T.StringType()),
        T.StructField("total_spend", T.StringType()),
        T.StructField("num_transactions", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("unique_categories", T.StringType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("loyalty_program", T.StringType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("qa_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("context", T.StringType()),
    ]
)

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "customer_features": CUSTOMER_FEATURES,
    "segment_labels": SEGMENT_LABELS,
    "feature_uploads": FEATURE_UPLOADS,
    "questions": QUESTIONS,
}
