"""Words that differ by one letter, and the usual form that each rare spelling belongs to.

A word is a point whose coordinates count its letters.  One inserted, deleted or
replaced letter moves it by at most one up and one down, so K-d trees over the
points, one for each length, find all words near another by skipping every box
that lies further away; the order of letters decides about what is left.  The
upper levels of the trees, shaped by a sample, spread the words over tasks, and
each task goes on with a tree of its own words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import stored

#: One in so many runs of a document loses a letter, as a typing error would take it.
TYPO_EVERY = 97
MIN_LENGTH = 5
MIN_COUNT = 3
#: Bytes of text looked at together; a longer text is looked at alone.
TEXT_BYTES = 1 << 23
#: Words that a task counts before it passes them on; bounds its memory.
COUNTED_WORDS = 300_000
#: Words that shape the upper levels of the trees.
SAMPLE_WORDS = 100_000
#: Words of a leaf, and of a part of the trees that one task searches, which has not more than so many letters.
LEAF_WORDS = 16
PART_WORDS = 20_000
PART_LETTERS = 1 << 22
#: Pairs whose letters are compared at once.
COMPARED_PAIRS = 1 << 18

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
PLACE = np.zeros(0x100, np.uint8)
PLACE[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS)) + 1
#: What to make of each byte of a text: letters in lower case, blanks of the rest.
LETTER_BYTES = np.full(256, ord(" "), np.uint8)
LETTER_BYTES[ord("a") : ord("z") + 1] = LETTER_BYTES[ord("A") : ord("Z") + 1] = np.frombuffer(LETTERS[:26].encode(), np.uint8)
#: In each of eight letters held by one number: all bits but the highest, and the highest.
LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
HIGH_BITS = ~LOW_BITS


def runs_of(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of letters of all texts, A-Z lowered, and how many each text has; empty runs stand between other characters."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    clean = LETTER_BYTES[data]
    wide = np.flatnonzero(data == 0xC3)  # begins each of the letters from U+00C0 to U+00FF
    clean[wide], clean[wide + 1] = 0xC3, data[wide + 1]
    parts = pc.split_pattern(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(clean)), " ")
    return parts.flatten().dictionary_encode(), pc.list_value_length(parts).to_numpy()


@lru_cache(maxsize=1000)
def checksum_steps(length: int) -> np.ndarray:
    """What ``length`` more bytes make of each byte of an earlier CRC-32, which combine by exclusive or."""
    zeros = bytes(length)
    return np.array([[crc32(zeros, value << 8 * place) ^ crc32(zeros) for value in range(256)] for place in range(4)], np.uint32)


def checksums(begins: np.ndarray, words: np.ndarray, runs: pa.Array) -> np.ndarray:
    """CRC-32 of every occurrence: that of its beginning, continued over its run (``words`` are places in ``runs``)."""
    lengths, length = np.unique(pc.binary_length(runs), return_inverse=True)
    steps = np.array([checksum_steps(int(n)) for n in lengths], np.uint32).reshape(-1, 4, 256)
    own = np.array([crc32(r.as_buffer()) for r in runs.cast(pa.binary())], np.uint32)[words]
    for place in range(4):
        own ^= steps[length[words], place, begins >> (8 * place) & 255]
    return own


def count_words(docs: DataFrame) -> DataFrame:
    """word and n for every word of MIN_LENGTH letters or more that occurs MIN_COUNT times or more.

    Null texts have no words; a null id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def add(begins: np.ndarray, texts: pa.StringArray) -> None:
            coded, sizes = runs_of(texts)
            words, runs = coded.indices.to_numpy(), coded.dictionary
            codes = checksums(np.repeat(begins, sizes), words, runs)
            typo = codes % TYPO_EVERY == 0
            for run, n in zip(runs.to_pylist(), np.bincount(words[~typo], minlength=len(runs)).tolist()):
                if n and len(run) >= MIN_LENGTH:
                    total[run] += n
            for word, code in zip(words[typo], codes[typo].tolist()):
                run = runs[word].as_py()
                if len(run) > MIN_LENGTH:
                    total[run[: code % len(run)] + run[code % len(run) + 1 :]] += 1

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            begins = np.array([crc32(f"{i}:".encode()) for i in batch["id"].to_pylist()], np.uint32)
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + TEXT_BYTES)))
                add(begins[first:last], batch["text"].slice(first, last - first))
                first = last
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    texts = docs.filter(F.col("text").isNotNull()).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def letters_of(words: np.ndarray) -> np.ndarray:
    """The places in LETTERS, from 1, of the letters of words of one length, a row each."""
    return PLACE[np.ascontiguousarray(words).view(np.uint32).reshape(len(words), words.dtype.itemsize // 4)]


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each of LETTERS occurs in words of one length."""
    size, kinds = len(words), len(LETTERS)
    places = letters_of(words) + np.arange(size)[:, None] * kinds - 1
    return np.bincount(places.ravel(), minlength=size * kinds).reshape(size, kinds).astype(np.int32)


def packed(letters: np.ndarray) -> np.ndarray:
    """Eight letters to a number, the first in its lowest byte; a row for each number, a column for each word."""
    padded = np.pad(letters, ((0, 0), (0, -letters.shape[1] % 8)))
    return np.ascontiguousarray(padded.view(np.uint64).T)


@dataclass
class Node:
    """A box of a K-d tree: its halves have less than ``bound`` of a letter, or at least that; or a leaf."""

    leaf: int = -1
    letter: int = 0
    bound: int = 0
    less: Node | None = None
    more: Node | None = None


def grow(points: np.ndarray, leaf_size: int, leaves: list[np.ndarray]) -> Node:
    """A tree over ``points``, split where the halves are most alike; appends the rows of each leaf to ``leaves``."""
    letters = np.flatnonzero(points.any(axis=0))
    points = points[:, letters]

    def split(rows: np.ndarray) -> Node:
        if len(rows) > leaf_size:
            mine = points[rows]
            middle = np.partition(mine, len(mine) // 2, axis=0)[len(mine) // 2]
            above = np.concatenate([(mine >= middle).sum(axis=0), (mine > middle).sum(axis=0)])
            best = int(np.argmin(np.abs(2 * above - len(mine))))
            if 0 < above[best] < len(mine):
                past, column = divmod(best, len(letters))
                bound = int(middle[column]) + past
                more = mine[:, column] >= bound
                return Node(-1, int(letters[column]), bound, split(rows[~more]), split(rows[more]))
        leaves.append(rows)
        return Node(len(leaves) - 1)

    return split(np.arange(len(points)))


def reach(node: Node, points: np.ndarray, gains: int, losses: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves that points reach by at most so many added and removed letters.

    Yields each leaf with the rows that reach it and whether they lie in it.
    """
    columns = np.ascontiguousarray(points.T)
    nothing = np.zeros(len(points), np.int32)
    todo = [(node, np.arange(len(points)), nothing, nothing, {})]
    while todo:
        node, rows, up, down, box = todo.pop()
        if node.leaf >= 0:
            yield node.leaf, rows, (up == 0) & (down == 0)
            continue
        low, high = box.get(node.letter, (0, None))
        have = columns[node.letter][rows]
        missing = up + np.maximum(node.bound - have, 0)
        if low:  # what lacked before is part of it
            missing -= np.maximum(low - have, 0)
        near = missing <= gains
        if near.any():
            todo.append((node.more, rows[near], missing[near], down[near], box | {node.letter: (node.bound, high)}))
        surplus = down + np.maximum(have - (node.bound - 1), 0)
        if high is not None:
            surplus -= np.maximum(have - high, 0)
        near = surplus <= losses
        if near.any():
            todo.append((node.less, rows[near], up[near], surplus[near], box | {node.letter: (low, node.bound - 1)}))


def unequal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The highest bit of every letter in which packed words differ."""
    return ((a ^ b) + LOW_BITS) & HIGH_BITS


def one_replaced(a: np.ndarray, b: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
    """Whether packed words of equal length differ in exactly one letter."""
    return sum(np.bitwise_count(unequal(x[rows_a], y[rows_b])).astype(np.int32) for x, y in zip(a, b)) == 1


def one_inserted(short: np.ndarray, head: np.ndarray, tail: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
    """Whether words become the longer ones by one more letter; these are given without their last and their first letter.

    That is so if, from the first letter on that differs from ``head``, none differs from ``tail``.
    """
    good, begun = np.ones(len(rows_a), bool), np.zeros(len(rows_a), bool)
    for x, first, last in zip(short, head, tail):
        x = x[rows_a]
        left, right = unequal(x, first[rows_b]), unequal(x, last[rows_b])
        good &= ((left | (~left + np.uint64(1))) & right == 0) & ~(begun & (right != 0))
        begun |= left != 0
    return good


def near_pairs(queries: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and ``members`` that are one edit apart; members are as long, or longer by one letter."""
    leaves: list[np.ndarray] = []
    tree = grow(letter_counts(members), LEAF_WORDS, leaves)
    letters = letters_of(members)
    same = queries.dtype == members.dtype
    sides = [packed(letters_of(queries)), *([packed(letters)] if same else [packed(letters[:, :-1]), packed(letters[:, 1:])])]
    pairs, waiting, size = [(np.zeros(0, int), np.zeros(0, int))], [], 0

    def checked() -> None:
        a, b = (np.concatenate(side) for side in zip(*waiting))
        near = (one_replaced if same else one_inserted)(*sides, a, b)
        pairs.append((a[near], b[near]))
        waiting.clear()

    for leaf, rows, _ in reach(tree, letter_counts(queries), 1, int(same)):
        waiting.append((np.repeat(rows, len(leaves[leaf])), np.tile(leaves[leaf], len(rows))))
        size += len(waiting[-1][0])
        if size > COMPARED_PAIRS:
            checked()
            size = 0
    if waiting:
        checked()
    return tuple(np.concatenate(side) for side in zip(*pairs))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near (words one edit apart) and the one of these with the largest n as form and form_n.

    ``words`` has distinct words and their n; words with nothing near are absent.
    """
    lengths = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    every = max(1, ceil(sum(lengths.values()) / SAMPLE_WORDS))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toPandas()["word"]
    trees, parts = {}, 0
    for length in lengths:
        some = np.array([w for w in sample if len(w) == length], f"U{length}")
        leaves: list[np.ndarray] = []
        size = min(PART_WORDS, PART_LETTERS // length) // every
        trees[length] = parts, grow(letter_counts(some), max(1, size), leaves)
        parts += len(leaves)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own part and, as a query, to the others that may hold near words."""
        for batch in batches:
            words = batch["word"].to_numpy(zero_copy_only=False)
            sizes = np.array(list(map(len, words)), int)
            for size in np.unique(sizes):
                mine = np.flatnonzero(sizes == size)
                points = letter_counts(words[mine].astype(f"U{size}"))
                for length, losses in ((size, 1), (size + 1, 0)):
                    first, tree = trees.get(length, (0, None))
                    reached = list(reach(tree, points, 1, losses)) if tree else []
                    own = np.zeros(len(mine), int)
                    for leaf, rows, inside in reached:
                        own[rows[inside]] = leaf
                    for leaf, rows, inside in reached:
                        if length == size:  # the later part of two meets the words of both
                            inside, rows = inside[own[rows] <= leaf], rows[own[rows] <= leaf]
                        table = batch.take(pa.array(mine[rows]))
                        home = pa.array(inside & (length == size))
                        yield pa.RecordBatch.from_arrays([pa.array([first + leaf] * len(rows), pa.int32()), *table.columns, home], ["part", "word", "n", "home"])

    def matched(part: pa.Table) -> pa.Table:
        part = part.sort_by("word")  # so that rows are in the order of words
        words, n = part["word"].to_numpy(), part["n"].to_numpy()
        sizes, home = np.array(list(map(len, words)), int), part["home"].to_numpy()
        members = np.flatnonzero(home)
        found = []
        for size in np.unique(sizes) if len(members) else ():
            mine = np.flatnonzero(sizes == size)
            length = sizes[members[0]]
            a, b = near_pairs(words[mine].astype(f"U{size}"), words[members].astype(f"U{length}"))
            a, b = mine[a], members[b]
            found += [(a, b), (b[~home[a]], a[~home[a]])]  # words that are at home here find each other both ways
        word, near = (np.concatenate([f[side] for f in found] or [np.zeros(0, int)]) for side in (0, 1))
        order = np.lexsort((near, -n[near], word))
        word, near = word[order], near[order]
        word, first, count = np.unique(word, return_index=True, return_counts=True)
        best = near[first]
        return pa.table({"word": pa.array(words[word], pa.string()), "n_near": count, "form": pa.array(words[best], pa.string()), "form_n": n[best]})

    spread = words.select("word", "n").mapInArrow(dealt, "part int, word string, n long, home boolean")
    found = spread.groupBy("part").applyInArrow(matched, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, where following word to form ends.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of ``docs`` (doc_id, text) with the form it is a variant of.

    The form is the most frequent word one edit apart (ties: the first in
    code-point order) if it occurs at least twice as often, else null; root is
    where following forms ends, the word itself without one.  Returns word,
    form, root, n, n_near and form_n.
    """
    words = stored(count_words(docs), "words")
    near = near_words(words)
    usual = F.col("form_n") >= 2 * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    rows = stored(rows, "variants")
    roots = last_forms(rows.filter(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of all documents are variants of a more frequent one?

    See ``spelling_variants``.  Null and empty texts add nothing, repeated rows
    count each, and an empty table has no words.
    """
    return spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"))
