"""Bounded samples of labelled documents, to train classifiers on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are scored like all others but not learned from; with the row bound this bounds the driver's memory.
MAX_TRAINING_CHARS = 200_000


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's text modulo ``modulus``: a fixed split into training and held-out rows."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, usable: Column) -> tuple[pd.DataFrame, float]:
    """Texts with their label (columns text and label), and the share of label 1 among usable labels.

    Takes at most ``rows_per_class`` of either label, chosen by a hash of the
    id, from the labels for which ``usable`` holds.  Null labels, ids and texts
    are left out.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}  # two rows
    chosen = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id")).limit(rows_per_class) for c in (0, 1)]
    texts = docs.select("doc_id", "text").filter(F.char_length("text") <= MAX_TRAINING_CHARS)
    # at most twice rows_per_class ids, so they fit any executor
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "label")
    frame = sample.toPandas().sort_values(["doc_id", "text"], ignore_index=True)
    return frame, counts.get(1, 0) / max(1, sum(counts.values()))
