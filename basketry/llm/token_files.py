"""Token ids of a corpus in compressed files that answer queries without being unpacked.

Documents are sorted by id and each stretch of them becomes one Parquet file.
Its token ids form a wavelet matrix: one plane of bits for each binary digit of
an id, highest first, where every plane orders the ids by the digits before it.
Counts of set bits along the planes let a reader fetch any token, count an id or
list its places by touching a few words of each plane.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.session import scratch_path

#: Text per file, and tokens per wavelet matrix within it; they bound a task's memory.
FILE_BYTES = 48_000_000
BLOCK_TOKENS = 500_000
#: Bits between two stored counts of set bits.
RANK_BITS = 512
BLOCK = (
    "shard int, block int, first_id {id}, tokens long, doc_ids array<{id}>, lengths array<long>, "
    "planes array<binary>, ranks array<binary>, zeros array<long>"
)


@dataclass
class WaveletMatrix:
    """Bit planes (packed, highest digit first), set bits before each stretch of RANK_BITS, and zeros per plane."""

    size: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        planes, ranks, zeros = [], [], []
        for digit in range(digits - 1, -1, -1):
            bits = (ids & ids.dtype.type(1 << digit)) != 0
            packed = np.packbits(bits, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (RANK_BITS // 8)))
            set_bits = np.bitwise_count(packed.view("<u8")).reshape(-1, RANK_BITS // 64).sum(axis=1, dtype=np.uint32)
            planes.append(packed)
            ranks.append(np.concatenate([[0], np.cumsum(set_bits)]).astype("<u4"))
            zeros.append(len(ids) - int(np.count_nonzero(bits)))
            ordered = np.empty_like(ids)
            np.compress(~bits, ids, out=ordered[: zeros[-1]])
            np.compress(bits, ids, out=ordered[zeros[-1] :])
            ids = ordered
        return cls(len(ids), planes, ranks, zeros)

    def _rank(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        stretch, rest = divmod(place, RANK_BITS)
        begin = stretch * RANK_BITS // 8
        tail = int.from_bytes(self.planes[level][begin : begin + (rest + 7) // 8].tobytes(), "little") & ((1 << rest) - 1)
        return int(self.ranks[level][stretch]) + tail.bit_count()

    def token(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place >> 3]) >> (place & 7) & 1
            ones = self._rank(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _span(self, token: int) -> tuple[int, int]:
        """Where all copies of an id stand side by side behind the last plane."""
        low, high = 0, self.size
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, low), self._rank(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = (self.zeros[level] + n for n in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int) -> int:
        """How often an id occurs."""
        low, high = self._span(token)
        return high - low

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Place of the nth set (or unset) bit of a plane, from 0."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            low, high = (middle + 1, high) if (ones if bit else middle + 1 - ones) <= nth else (low, middle)
        return low

    def places(self, token: int) -> list[int]:
        """All places of an id, ascending."""
        found = []
        for place in range(*self._span(token)):
            for level in range(len(self.planes) - 1, -1, -1):
                bit = token >> (len(self.planes) - 1 - level) & 1
                place = self._select(level, bit, place - self.zeros[level] * bit)
            found.append(place)
        return sorted(found)

    def ids(self) -> np.ndarray:
        """All ids in order, as unsigned 32-bit numbers."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:] | values.dtype.type(1 << digit)
            values = above
        return values.astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of all texts, ``end_id`` behind each, in ascending order of doc_id.

    ``docs`` has doc_id and text; other columns are not read.  A null text
    counts as empty, rows with a null id come first, and repeated ids stand
    side by side.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    files = max(1, ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / FILE_BYTES))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        from basketry.llm.text_units import shared_encoder  # the worker's own module, kept between tasks

        encoder, end = shared_encoder(tokenizer_file), np.array([end_id], "<u4")
        narrow = np.uint16 if max(end_id, encoder.largest_id) < 1 << 16 else np.uint32
        doc_ids, tokens, size, block = [], [], 0, 0

        def finished() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(tokens))
            row = {
                "shard": TaskContext.get().partitionId(), "block": block, "first_id": doc_ids[0], "tokens": size,
                "doc_ids": doc_ids, "lengths": [len(t) for t in tokens], "planes": [p.tobytes() for p in matrix.planes],
                "ranks": [r.tobytes() for r in matrix.ranks], "zeros": matrix.zeros,
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                ids = np.frombuffer(ids, "<u4")
                doc_ids.append(doc_id)
                tokens.append(np.concatenate([ids, end]).astype(narrow))
                size += len(ids) + 1
                if size >= BLOCK_TOKENS:
                    yield finished()
                    doc_ids, tokens, size, block = [], [], 0, block + 1
        if doc_ids:
            yield finished()

    id_type = docs.schema["doc_id"].dataType
    schema = docs.sparkSession.createDataFrame([], BLOCK.format(id=id_type.simpleString())).schema
    arrow = to_arrow_schema(schema)
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(build, schema).write.option("compression", "zstd").parquet(path)


def block_offsets(blocks: DataFrame) -> DataFrame:
    """shard, block and offset, the number of ids before the block in all files; summed per file first."""
    files = blocks.groupBy("shard").agg(F.sum("tokens").alias("file_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("shard", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.select("shard", "block", F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("within"))
    return placed.join(files, "shard").select("shard", "block", (F.col("before") + F.col("within")).alias("offset"))


def stored_matrix(batch: pa.RecordBatch, row: int) -> WaveletMatrix:
    """The matrix of one block as it was written, with its counts."""
    planes = [np.frombuffer(p.as_buffer(), np.uint8) for p in batch["planes"][row]]
    ranks = [np.frombuffer(r.as_buffer(), "<u4") for r in batch["ranks"][row]]
    return WaveletMatrix(batch["tokens"][row].as_py(), planes, ranks, batch["zeros"][row].as_py())


def token_places(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """token and place (from 0, over all files) of every occurrence of the given ids, found without unpacking the blocks."""
    blocks = spark.read.parquet(path)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                matrix = stored_matrix(batch, row)
                for token in set(tokens):
                    places = matrix.places(token) if matrix.count(token) else []
                    count = len(places)
                    columns = [[batch["shard"][row].as_py()] * count, [batch["block"][row].as_py()] * count, [token] * count, places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                        names=["shard", "block", "token", "place"],
                    )

    found = blocks.select("shard", "block", "tokens", "planes", "ranks", "zeros").mapInArrow(search, "shard int, block int, token long, place long")
    return found.join(block_offsets(blocks), ["shard", "block"]).select("token", (F.col("offset") + F.col("place")).alias("place"))


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """token and n, how often each of the given ids occurs in all files (ids that never occur are absent)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                matrix = stored_matrix(batch, row)
                counts = {token: matrix.count(token) for token in tokens}
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    parts = spark.read.parquet(path).select("tokens", "planes", "ranks", "zeros").mapInArrow(count, "token long, n long")
    return parts.groupBy("token").agg(F.sum("n").alias("n")).filter("n > 0")


def tokens_at(spark: SparkSession, path: str, places: list[int]) -> DataFrame:
    """place and token for the given places over all files; places beyond the last are absent."""
    blocks = spark.read.parquet(path)
    wanted = np.unique(np.array(places or [-1], np.int64))  # no block holds -1

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                matrix, offset = stored_matrix(batch, row), batch["offset"][row].as_py()
                mine = wanted[np.searchsorted(wanted, offset) : np.searchsorted(wanted, offset + matrix.size)]
                ids = [matrix.token(int(place) - offset) for place in mine]
                yield pa.RecordBatch.from_arrays([pa.array(mine), pa.array(ids, pa.int64())], ["place", "token"])

    # only blocks that hold one of the places are read
    held = F.exists(F.array(*[F.lit(int(p)) for p in wanted]), lambda p: (p >= F.col("offset")) & (p < F.col("offset") + F.col("tokens")))
    rows = blocks.join(block_offsets(blocks), ["shard", "block"]).filter(held)
    return rows.select("offset", "tokens", "planes", "ranks", "zeros").mapInArrow(fetch, "place long, token long")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids_crc32 of every document in the files."""
    blocks = spark.read.parquet(path)
    offsets = block_offsets(blocks)
    id_type = dict(blocks.dtypes)["first_id"]
    schema = f"shard int, block int, doc_id {id_type}, start long, n_tokens long, ids_crc32 long"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, lengths = batch["tokens"][row].as_py(), np.array(batch["lengths"][row].as_py())
                planes = [np.frombuffer(p.as_buffer(), np.uint8) for p in batch["planes"][row]]
                ids = WaveletMatrix(size, planes, [], batch["zeros"][row].as_py()).ids()
                ends = np.cumsum(lengths)
                data = memoryview(ids.tobytes())
                sums = [crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                count = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch["shard"][row].as_py()] * count, pa.int32()),
                        pa.array([batch["block"][row].as_py()] * count, pa.int32()),
                        batch["doc_ids"][row].values,
                        pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()),
                    ],
                    names=["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    decoded = blocks.select("shard", "block", "tokens", "doc_ids", "lengths", "planes", "zeros").mapInArrow(unpack, schema)
    placed = decoded.join(offsets, ["shard", "block"])
    return placed.select("doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read from them where each document starts.

    Returns doc_id, start, n_tokens (with the end id 2) and ids_crc32.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, f"{folder}/byte_bpe_50k.json", end_id=2)
    return read_token_files(spark, path)
