"""Groups of nodes that links join, for graphs larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored

MAX_ROUNDS = 60


def linked_groups(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it is linked with, for every node in ``links`` (src, dst).

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour instead.  Links
    never outnumber those given, and long chains shorten quickly.
    """
    ends = F.struct(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
    edges = stored(links.filter("src != dst").select(ends.alias("e")).select("e.*").distinct(), "links")
    mark = None
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.filter("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(least, "node")
            .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
            .select("e.*")
            .filter("node != root")
            .distinct()
        )
        edges = stored(small, "links")
        before, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == before:
            return edges
    raise RuntimeError(f"groups still changed after {MAX_ROUNDS} rounds")
