"""Packing documents into training sequences by hierarchical best fit.

Pieces are dealt into lanes and each lane packs its own by best fit, largest
first.  Nearly full sequences are done.  The others go on as items of the next
round, in fewer lanes, until one lane is left or packing again gains nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import stored

SEQUENCE_TOKENS = 2048
#: Pieces that one lane packs; bounds a task's memory.
LANE_PIECES = 100_000
#: Sequences at least this full are not opened again.
NEARLY_FULL = 0.998
#: Ids travel as text, since pandas would turn whole numbers with nulls among them into floats.
PIECE = "doc_id string, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's token ids with ``end_id`` behind them, cut into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from basketry.llm.text_units import shared_encoder  # the worker's own module, kept between tasks

        encoder, end = shared_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the fullest bin that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free space
    free, opened = 0, 0  # bit r of free: some open bin has r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - left
        room[left - length].append(chosen)
        free |= 1 << (left - length)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length and more) so that no sequence exceeds ``capacity``.

    Sequences hold their pieces without gaps.  Repeated pieces are packed each.
    """
    schema = f"{PIECE}, sequence_id long, offset long, filled long, lane int"

    def repack(round_: int):
        def packed(lane: pd.DataFrame) -> pd.DataFrame:
            items, item = np.unique(lane["sequence_id"].to_numpy(), return_inverse=True)
            lengths = np.bincount(item, weights=lane["length"], minlength=len(items)).astype(np.int64)
            bins, offsets = best_fit(lengths, capacity)
            filled = np.bincount(bins, weights=lengths).astype(np.int64)
            number = (np.int64(round_ + 1) << 56) | (np.int64(lane["lane"].iloc[0]) << 28)
            return lane.assign(
                sequence_id=number | bins[item], offset=lane["offset"].to_numpy() + offsets[item], filled=filled[bins[item]]
            )

        return packed

    open_ = pieces.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "filled": F.col("length")}
    )
    full = F.col("filled") >= NEARLY_FULL * capacity
    done = [open_.filter(full)]
    open_ = open_.filter(~full)
    count, round_ = open_.count(), 0
    while count:
        lanes = ceil(count / LANE_PIECES)
        dealt = open_.withColumn("lane", F.pmod(F.xxhash64("sequence_id"), F.lit(lanes)).cast("int"))
        result = stored(dealt.groupBy("lane").applyInPandas(repack(round_), schema), "packed").drop("lane")
        left = result.filter(~full)
        before, count, round_ = count, left.count(), round_ + 1
        if lanes == 1 or count > 0.9 * before:
            done.append(result)
            break
        done.append(result.filter(full))
        open_ = left
    return reduce(DataFrame.unionByName, done).drop("filled")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where does each document stand in training sequences of 2048 tokens?

    Returns a row per piece: doc_id, piece, start (ids of the document before
    it), length, ids_crc32, sequence_id and offset.  A document is its token ids
    and id 0; only longer ones are cut.  A null or empty text is id 0 alone.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed_documents(docs, f"{folder}/word_bpe_49k.json")


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents (doc_id, text; other columns are not read) and pack them into sequences."""
    packed = pack(stored(token_pieces(docs, tokenizer_file, end_id, capacity), "pieces"), capacity)
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
