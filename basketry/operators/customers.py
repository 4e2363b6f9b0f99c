"""Per-customer measures: RFM variants, the four-feature table, rankings."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import ntz_literal, whole_days
from basketry.operators.ordering import exact_quantiles
from basketry.operators.returns import clean_sales_at
from basketry.operators.single_row import with_single_row
from basketry.session import cut_lineage

DEFAULT_AS_OF = "2011-12-10 00:00:00"
RFM_MEASURES = ["recency", "frequency", "monetary"]


def rfm(sales: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency (whole days to ``as_of``), distinct invoices and net revenue."""
    return sales.groupBy("customer_id").agg(
        whole_days(F.max("invoice_ts"), ntz_literal(as_of)).alias("recency"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("net_amount").cast("decimal(38,4)").alias("monetary"),
    )


def rfm_at_dates(lines: DataFrame, dates: Sequence[str]) -> DataFrame:
    """``as_of`` and RFM per customer at midnight of each date, from the lines before it.

    Each sale counts from the first date after it, and once more where a return
    has changed its net quantity by a later date.  Sums of those changes up to a
    date are that date's measures, so the lines are read and matched once.
    """
    dates = sorted(dates)
    nights = F.array(*[ntz_literal(f"{d} 00:00:00") for d in dates])
    first = F.size(F.filter(nights, lambda night: night <= F.col("invoice_ts")))
    sales = clean_sales_at(lines, nights).withColumn("_first", first).filter(F.col("_first") < len(dates))

    def cancelled(at: Column) -> Column:
        return F.coalesce(F.col("quantity_cancelled")[at], F.lit(0))

    def change(at: Column) -> Column:
        before = F.when(at == F.col("_first"), F.col("quantity")).otherwise(cancelled(at - 1))
        return F.struct(at.alias("at"), (before - cancelled(at)).alias("quantity"))

    changes = F.filter(
        F.transform(F.sequence("_first", F.lit(len(dates) - 1)), change),
        lambda c: (c["at"] == F.col("_first")) | (c["quantity"] != 0),
    )
    unchanged = F.array(F.struct(F.col("_first").alias("at"), F.col("quantity").alias("quantity")))
    changes = F.when(F.col("quantity_cancelled").isNull(), unchanged).otherwise(changes)
    net = (F.col("unit_price") * F.col("_change.quantity")).cast("decimal(38,4)")
    invoices = (
        sales.select("customer_id", "invoice_no", "invoice_ts", "unit_price", F.explode(changes).alias("_change"))
        .groupBy("customer_id", "invoice_no", F.col("_change.at").alias("_at"))
        .agg(F.max("invoice_ts").alias("_last"), F.sum(net).alias("_net"))
    )
    begun = F.min("_at").over(Window.partitionBy("customer_id", "invoice_no"))
    new = F.col("invoice_no").isNotNull() & (F.col("_at") == F.col("_begun"))
    changed = invoices.withColumn("_begun", begun).groupBy("customer_id", "_at").agg(
        F.max("_last").alias("_last"), F.sum("_net").alias("_net"), F.count_if(new).alias("_new")
    )
    return (
        changed.withColumn("_date", F.explode(F.sequence("_at", F.lit(len(dates) - 1))))
        .groupBy("customer_id", "_date")
        .agg(
            F.max("_last").alias("_last"),
            F.sum("_new").alias("frequency"),
            F.sum("_net").cast("decimal(38,4)").alias("monetary"),
        )
        .withColumn("_night", nights[F.col("_date")])
        .select(
            F.col("_night").cast("date").alias("as_of"),
            "customer_id",
            whole_days("_last", "_night").alias("recency"),
            "frequency",
            "monetary",
        )
    )


def rfm_by_lines(tx: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, line count and gross revenue from purchase lines, with no
    deduplication or return matching."""
    lines = tx.filter(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
    return lines.groupBy("customer_id").agg(
        whole_days(F.max("invoice_ts"), ntz_literal(as_of)).alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("monetary"),
    )


def customer_features_from_lines(tx: DataFrame) -> DataFrame:
    """The four-feature customer table from uncleaned lines.

    The two distinct counts are computed as two small per-customer
    aggregates and joined, rather than one aggregate that expands every
    line once per distinct column.
    """
    lines = tx.filter(F.col("customer_id").isNotNull())
    spend = lines.groupBy("customer_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("total_spend"),
        (whole_days(F.min("invoice_ts"), F.max("invoice_ts")) / F.lit(30.0)).alias("frequency"),
        F.count_distinct("invoice_no").alias("num_transactions"),
        F.count_distinct("stock_code").alias("unique_categories"),
    )
    return spend.select("customer_id", "total_spend", "num_transactions", "frequency", "unique_categories")


def rfm_quantiles(rfm_rows: DataFrame, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Exact quantiles (linear interpolation) of recency, frequency and monetary."""
    long = rfm_rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in RFM_MEASURES])
        ).alias("_m")
    ).select("_m.measure", "_m.v")
    return exact_quantiles(long, ["measure"], "v", qs)


def approx_rfm_quantiles(
    rfm_rows: DataFrame, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Quantiles from Greenwald-Khanna sketches; rank error about n / accuracy."""
    long = rfm_rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in RFM_MEASURES])
        ).alias("_m")
    ).select("_m.measure", "_m.v")
    qarr = [float(q) for q in qs]
    est = long.groupBy("measure").agg(F.percentile_approx("v", qarr, accuracy).alias("_vals"))
    return est.select(
        "measure",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qarr]).alias("q"), F.col("_vals").alias("value"))).alias("_z"),
    ).select("measure", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


def trim_limits(rfm_rows: DataFrame, q: float = 0.95, cols=("frequency", "monetary")) -> DataFrame:
    """One row holding the ``q`` quantile of each column (``<col>_limit``)."""
    long = rfm_rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_m")
    ).select("_m.measure", "_m.v")
    qs = exact_quantiles(long, ["measure"], "v", [q])
    return qs.groupBy().agg(
        *[F.max(F.when(F.col("measure") == c, F.col("value"))).alias(f"{c}_limit") for c in cols]
    )


def trim_outliers(rfm_rows: DataFrame, q: float = 0.95, cols=("frequency", "monetary")) -> DataFrame:
    """Rows at or under the ``q`` quantile of every listed column.

    Limits come from the untrimmed rows.  They are one row, so joining them
    to every customer is a broadcast of a single row.
    """
    # one row per customer, written once: limits, scaling and clustering all read it
    rows = cut_lineage(rfm_rows.filter(F.col("monetary").isNotNull()))
    limits = trim_limits(rows, q, cols)
    keep = None
    for c in cols:
        cond = F.col(c).cast("double") <= F.col(f"{c}_limit")
        keep = cond if keep is None else keep & cond
    return with_single_row(rows, limits).filter(keep).select(*rfm_rows.columns)


def top_customers(rfm_rows: DataFrame, n: int | None = None) -> DataFrame:
    """Customers by invoices, then revenue (nulls last), then id; with rank."""
    order = [F.desc("frequency"), F.desc_nulls_last("monetary"), F.asc("customer_id")]
    if n is not None:
        top = rfm_rows.orderBy(*order).limit(n)
        w = Window.orderBy(*order)  # at most n rows reach this window
        return top.select(F.row_number().over(w).alias("rank"), "customer_id", "recency", "frequency", "monetary")
    from basketry.operators.ordering import with_position

    ranked = with_position(rfm_rows, order, "_pos")
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"), "customer_id", "recency", "frequency", "monetary"
    )


def preview(df: DataFrame, order: Sequence[str] = ("line_id",), n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, key: str = "customer_id", n: int = 20, seed: int = 9008) -> DataFrame:
    """Exactly min(n, rows) rows, each row equally likely.

    A row's draw is a hash of its key and the seed, so the choice is the
    same whatever the partitioning; taking the n smallest draws is a top-n.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_draw", draw).orderBy("_draw", key).limit(n).drop("_draw")
