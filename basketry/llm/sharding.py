"""Shards that all have the mixture of the whole corpus, by proportional stratified interleaving.

Each source is shuffled by a seeded hash; a row's fractional rank is its place
within its source divided by the source's size.  Ordered by that fraction, all
sources run through the corpus at an even pace, so any consecutive stretch holds
them in proportion.  Equal stretches become the shards.

Ranks come from hash slices: rows are numbered within a slice and shifted by the
rows in earlier slices, so no source and no shard is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored

ROWS_PER_SLICE = 50_000


def with_position(df: DataFrame, groups: Sequence[str], slice_: str, order: Sequence[str]) -> DataFrame:
    """Adds ``position`` (from 0) and ``group_rows`` within each group.

    ``slice_`` cuts a group into stretches and must rise with ``order``.
    """
    counts = df.groupBy(*groups, slice_).agg(F.count("*").alias("slice_rows"))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, slice_,
        F.coalesce(F.sum("slice_rows").over(earlier), F.lit(0)).alias("offset"),
        F.sum("slice_rows").over(group).alias("group_rows"),
    )
    numbered = df.withColumn("place", F.row_number().over(Window.partitionBy(*groups, slice_).orderBy(*order)) - 1)
    return (
        numbered.join(offsets, [*groups, slice_])
        .withColumn("position", F.col("offset") + F.col("place"))
        .drop("offset", "place", slice_)
    )


def stratified_shards(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Deal every document to one of ``shards`` shards with the same mixture of sources.

    ``docs`` has doc_id, source and text; other columns are not read.  Returns
    doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and slot
    (place in the shard, gapless from 0).  Shards differ by one row at most.
    A null text counts as empty, null sources form a source of their own, and
    repeated rows are all dealt.  The result depends on the rows and the seed
    only, not on how the table is partitioned.
    """
    total = docs.count()
    slices = max(1, ceil(total / ROWS_PER_SLICE))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 1).alias("shuffle"),
    ).withColumn("slice", F.floor(F.col("shuffle") / 2.0**63 * slices))
    ranked = with_position(rows, ["stratum"], "slice", ["shuffle", "doc_id", "text_crc32"])
    # each source begins at a place of its own, or all sources of a single row would meet in the middle
    begin = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 1) / 2.0**63
    fraction = F.least((F.col("position") + begin) / F.col("group_rows"), F.lit(1 - 2.0**-53))
    interleaved = stored(
        ranked.select("doc_id", "stratum", "size", "text_crc32", fraction.alias("fraction")), "source-ranks"
    ).withColumn("slice", F.floor(F.col("fraction") * slices)).withColumn("corpus", F.lit(0))
    placed = with_position(interleaved, ["corpus"], "slice", ["fraction", "stratum"])
    shard = F.floor(F.col("position") * shards / F.col("group_rows")).cast("int")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("position") - F.ceil(F.col("shard") * F.col("group_rows") / shards)).alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """In which training shard, and where in it, does each document go?

    ``law`` names what holds for the shards: their row counts differ by one at
    most.  ``grown_shard`` belongs to layouts that follow from the key alone
    and is null here.
    """
    placed = stratified_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
