"""Global positions and exact quantiles without funnelling rows into one task.

A window with no partition key, or an exact ``percentile`` over one big group,
ends up in a single task.  These helpers instead range-partition the rows,
count each partition, and turn the small table of partition counts into
offsets, so that every row learns its global position in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def partitions(df: DataFrame) -> int:
    """Tasks among which rows are dealt, whatever their size."""
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Add a 0-based global position in ``order``.

    Ties get distinct, arbitrary positions.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions(df), *order).sortWithinPartitions(*order)
    # Range boundaries come from a sample seeded by the RDD id, so two
    # evaluations could split differently.  The partition and in-partition
    # position are therefore materialised once, in a reliable checkpoint,
    # and both the count pass and the numbering pass read those values.
    tagged = cut_lineage(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)
        )
    )
    return tagged.withColumn(name, _rows_before(tagged, F.lit(1)) + F.col("_local")).drop("_part", "_local")


def _rows_before(tagged: DataFrame, weight: Column) -> Column:
    """Total ``weight`` in the partitions before a row's own (``_part``)."""
    # one row per partition: small and bounded by the partition count
    totals = sorted(tagged.groupBy("_part").agg(F.sum(weight)).collect())
    offsets, running = [], 0
    for part, total in totals:
        offsets += [F.lit(part), F.lit(running).cast("long")]
        running += int(total)
    return F.create_map(*offsets)[F.col("_part")] if offsets else F.lit(0).cast("long")


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    qs: Sequence[float],
) -> DataFrame:
    """Exact quantiles of ``value`` per group, linear interpolation between
    order statistics (position q * (n - 1), 0-based); nulls are ignored.

    Returns ``groups..., q, value``.  Equal values are counted before anything
    is sorted, so a value that most rows share is one row, not one busy task.
    """
    groups = list(groups)
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    order = [*groups, "_v"]
    counted = values.groupBy(*order).agg(F.count(F.lit(1)).alias("_c"))
    # written once, since range boundaries could differ between two evaluations
    placed = cut_lineage(counted.repartitionByRange(partitions(df), *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn(
        "_at", _rows_before(placed, F.col("_c")) + F.coalesce(F.sum("_c").over(earlier), F.lit(0))
    )
    wanted = (
        placed.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)])
        .agg(F.min("_at").alias("_start"), F.sum("_c").alias("_n"))
        .withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
        .withColumn("_place", F.col("q") * (F.col("_n") - 1))
        .withColumn("_low", F.col("_start") + F.floor("_place"))
        .withColumn("_high", F.col("_start") + F.ceil("_place"))
    )
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    holds = [(F.col(side) >= F.col("_at")) & (F.col(side) < F.col("_at") + F.col("_c")) for side in ("_low", "_high")]
    found = placed.join(wanted, reduce(Column.__and__, same, holds[0] | holds[1]))
    low, high = (F.max(F.when(held, F.col("_v"))) for held in holds)
    share = F.first(F.col("_place") - F.floor("_place"))
    return found.groupBy(*groups, "q").agg((low + share * (high - low)).alias("value"))
