"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``max_bits`` differing bits are linked, and linked ones form
a group.  Fingerprints are cut into more blocks than may differ, so two linked
ones agree in some pair of blocks and meet in that pair's cell.  Within a cell
they are sorted by Gray rank, which puts similar bit patterns side by side, and
indexed by a tree whose nodes hold the bits that all fingerprints below share.
A search adds up the differences from the root down and leaves a whole node
aside as soon as they exceed the limit.

A cell that many fingerprints share is dealt into tiles, and every two tiles
meet in a cell of their own, so no task holds an unbounded group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.links import linked_groups
from basketry.llm.storage import stored

BITS = 64
#: Fingerprints of one cell that a task compares at a time.
TILE = 2048
FANOUT = 16


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit fingerprint over the text's word shingles; zero for a text without words.

    A-Z are lower-cased.  A bit is set if it is set in more than half of the
    shingles' XXH64 hashes (seed 42); repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(w), 42) for w in windows], "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 16):  # long texts in pieces
        part = hashes[begin : begin + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def gray_index(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of the tree over codes in Gray order, leaves first: shared pattern and mask of the bits it fixes.

    A node's mask keeps only bits that no ancestor fixes, so differences add up on the way down.
    """
    pattern, mask = codes, np.full(len(codes), ~np.uint64(0))
    levels = [(pattern, mask)]
    while len(pattern) > 1:
        starts = np.arange(0, len(pattern), FANOUT)
        shared = np.bitwise_and.reduceat(mask, starts)
        all_and, all_or = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
        pattern, mask = all_and, shared & ~(all_and ^ all_or)
        below = levels[-1]
        levels[-1] = (below[0], below[1] & ~np.repeat(mask, FANOUT)[: len(below[1])])
        levels.append((pattern, mask))
    return levels


def close_pairs(queries: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, indexed code) of all pairs at most ``max_bits`` apart."""
    query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    spent = np.zeros(len(queries), np.uint8)
    for depth in range(len(levels) - 1, -1, -1):
        pattern, mask = levels[depth]
        spent = spent + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
        near = spent <= max_bits
        query, node, spent = query[near], node[near], spent[near]
        if depth:
            children = node[:, None] * FANOUT + np.arange(FANOUT)
            there = children < len(levels[depth - 1][0])
            query, spent = (np.repeat(x, FANOUT)[there.ravel()] for x in (query, spent))
            node = children[there]
    return query, node


def cell_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the codes of a cell as all their close pairs would: each code to its group's first one."""
    order = np.argsort(gray_rank(codes))
    levels = gray_index(codes[order])
    group = np.arange(len(codes))  # by place in Gray order
    for begin in range(0, len(codes), 256):
        a, b = close_pairs(codes[order[begin : begin + 256]], levels, max_bits)
        a, b = group[a + begin], group[b]
        while (a != b).any():  # hook the larger group to the smaller, then follow the hooks
            low, high = np.minimum(a, b), np.maximum(a, b)
            hook = np.arange(len(codes))
            np.minimum.at(hook, high, low)
            while (hook[hook] != hook).any():
                hook = hook[hook]
            group, a, b = hook[group], hook[a], hook[b]
    joined = np.flatnonzero(group != np.arange(len(codes)))
    return order[joined], order[group[joined]]


def close_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links between the distinct ``code`` values that are at most ``max_bits`` apart, as src and dst.

    Not every close pair is listed, but all are joined through the links.
    """
    blocks = max_bits + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    cells = codes.select(
        "code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in signed])).alias("pair", "bits")
    )
    sizes = cells.groupBy("pair", "bits").agg(F.count("*").alias("codes")).filter("codes > 1")
    tiles = F.ceil(F.col("codes") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("code"), F.col("tiles")).cast("int")
    # a single tile is its own cell; else each tile meets every other one
    met = cells.join(sizes.withColumn("tiles", tiles), ["pair", "bits"]).withColumn("tile", tile)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("tiles") - 1, F.lit(0)))))
    gathered = met.groupBy(
        "pair", "bits", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    ).agg(F.collect_list("code").alias("codes"))

    def search(frames):
        for frame in frames:
            found = []
            for members in frame["codes"]:
                cell = members.view(np.uint64)
                if len(cell) == 2:
                    if np.bitwise_count(cell[0] ^ cell[1]) <= max_bits:
                        found.append(members.reshape(2, 1))
                else:
                    src, dst = cell_links(cell, max_bits)
                    found.append(np.stack([members[src], members[dst]]))
            src, dst = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            yield pd.DataFrame({"src": src, "dst": dst})

    return gathered.select("codes").mapInPandas(search, "src long, dst long").distinct()


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """doc_id, code, root (a fingerprint that stands for the group) and component_id of each row."""
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("code")), "fingerprints")
    distinct = stored(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = linked_groups(stored(close_links(distinct, max_bits), "fingerprint-links"))
    # smallest id over the group's fingerprints; most fingerprints have no links and keep their own
    root = F.coalesce("root", "code")
    rooted = distinct.join(groups.withColumnRenamed("node", "code"), "code", "left").select("code", "first_id", root.alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("code", "root", "component_id"), "code")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has doc_id and text; other columns are not read.  Returns doc_id,
    code (the fingerprint, signed) and component_id, the smallest doc_id of
    the group; a document without near copies is its own group.  Null and
    empty texts have fingerprint zero and are linked like any other.  Repeated
    rows come back each; an empty table gives no rows.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", "code", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Different texts that share an id, or have none, are told apart by their
    fingerprints.  A row without an id stays only if no row of its group has one.
    """
    groups = stored(_grouped(docs, shingle, max_bits), "near-duplicates")
    columns = [F.col(f"`{c}`") for c in docs.columns]  # quoted, as names may hold dots
    if groups.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(columns)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "code")).alias("first")
    kept = groups.groupBy("root").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.code").alias("kept_code"))
    row = F.struct(*columns).alias("row")
    marked = docs.select(row, F.col("doc_id").alias("own_id"), fingerprint(F.col("text"), shingle).alias("own_code"))
    found = marked.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_code") == F.col("kept_code")), "left_semi")
    return found.dropDuplicates(["own_id", "own_code"]).select("row.*")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other by their fingerprints?

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    grouped = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
