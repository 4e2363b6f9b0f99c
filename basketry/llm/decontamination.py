"""Finding benchmark items in training texts, also slightly edited ones, by pigeonhole edit matching.

An item with an error budget of e edits is cut into e + 1 pieces; whatever the
edits, one piece stands unchanged in the text.  One automaton finds all exact
pieces of all items, and Myers' bit-parallel algorithm measures the edit
distance around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import stored

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Characters of items that one pass over the texts looks for; larger benchmarks take several passes.
BLOCK_CHARS = 8_000_000
LEAK_ROW = "struct<item_id:bigint,distance:int,start:int,end:int>"
LEAK = f"array<{LEAK_ROW}>"
_WORD = re.compile(r"\w+")


def normalized(text: str | None) -> str:
    """Lower-case words with single blanks between them, so case, marks and spacing don't count as edits."""
    return " ".join(_WORD.findall((text or "").lower()))


def best_match(pattern: str, text: str, from_start: bool = False) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    ``from_start`` admits only parts that begin where the text does.
    """
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)  # bit i: the column rises or falls at row i
    best, end = distance, 0
    for place, c in enumerate(text, 1):
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1 | from_start) & full, right_down << 1 & full
        vertical = equal | down
        up, down = (right_down | ~(vertical | right_up)) & full, right_up & vertical
        if distance < best:
            best, end = distance, place
    return best, end


class PieceIndex:
    """All pieces of some items (id and normalized text) in one automaton.

    Items and texts are searched with a blank at either end, so an item begins
    and ends where words do; letters attached to it count as edits.
    """

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int):
        self._items = [(item_id, f" {text} ", len(text) // chars_per_edit) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self._items):
            cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((number, begin))
        self._automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._automaton.add_word(piece, (len(piece), places))
        self._automaton.make_automaton()

    def find(self, text: str | None) -> list[dict[str, int]]:
        """Items in the text with their distance and place in the normalized text, one row per occurrence."""
        text = f" {normalized(text)} "
        starts = sorted(
            {(n, at + 1 - length - begin) for at, (length, places) in self._automaton.iter(text) for n, begin in places}
        )
        found = []
        for number, group in groupby(starts, key=lambda s: s[0]):
            item_id, item, budget = self._items[number]
            covered = 0
            for _, start in group:
                if start + len(item) - budget <= covered:
                    continue  # another piece of the occurrence just found
                low = max(0, start - budget)
                distance, end = best_match(item, text[low : start + len(item) + budget])
                if distance <= budget:
                    covered = low + end
                    _, length = best_match(item[::-1], text[low:covered][::-1], from_start=True)
                    part = text[covered - length : covered]
                    # places don't count the blanks around the item, nor the one before the text
                    first = covered - length + part.startswith(" ") - 1
                    found.append({"item_id": item_id, "distance": distance, "start": first, "end": first + len(part.strip())})
        return found


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items with a word and an id, some ``BLOCK_CHARS`` characters at a time."""
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").dropDuplicates().orderBy("item_id", "text").toLocalIterator():
        text = normalized(row["text"])
        if text and row["item_id"] is not None:
            block.append((row["item_id"], text))
            chars += len(text)
        if chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def occurrences(text: Column, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT) -> Column:
    """Array of the items (id and normalized text) found in each whole text, with edit distance and place.

    Null and empty texts hold none.
    """

    @F.pandas_udf(LEAK)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PieceIndex(items, chars_per_edit)
        for texts in batches:
            yield pd.Series([index.find(t) for t in texts], dtype=object)

    return found(text)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row per benchmark item found in a document: doc_id, item_id, distance, start and end.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are not read.  Items without a word or an id are never found, repeated items
    are found once and repeated documents each.  An empty table on either side
    gives no rows.  Every block of items is one pass over the texts, whose finds
    are written before the next block is read, so only one is held at a time.
    """
    found = docs.select("doc_id", F.lit(None).cast(LEAK_ROW).alias("leak")).limit(0)
    for items in _item_blocks(benchmark):
        found = found.union(stored(docs.select("doc_id", F.explode(occurrences(F.col("text"), items)).alias("leak")), "leaks"))
    return found.select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Documents without a text or an id stay, and so do repeated ones; items
    without a word or an id are passed over.  One-word items count too, so leave
    everyday words out of the benchmark.
    """
    for number, items in enumerate(_item_blocks(benchmark)):
        if number:
            docs = stored(docs, "unleaked")  # lets go of the earlier items
        docs = docs.filter(F.size(occurrences(F.col("text"), items)) == 0)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?

    Returns a row per occurrence: doc_id, item_id, distance (edits) and the
    characters from start to end in the normalized text.  ``leaks`` tells how
    odd rows are taken.
    """
    read = spark.read.parquet
    return leaks(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
