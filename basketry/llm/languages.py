"""The language of texts: first its family, then the language within the family.

Texts are compared by the pairs of neighbouring letters in them.  At either
level, a linear support vector machine for every two classes says how far a text
lies on the side of the one or the other, and the class that wins most clearly
against its rivals is taken.  Related languages so only have to be told from each
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.training_sample import id_remainder

#: Family of each language by its ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indo-aryan": "hi ur bn pa mr gu ne",
    "iranian": "fa ps ku tg",
    "semitic": "ar he am mt",
    "malayic": "id ms jv su",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"

#: Texts learned from, spread evenly over the languages.
TRAINING_TEXTS = 4000
PENALTY = 1e-4
TOLERANCE = 1e-5

#: Kinds of letters that are told apart: 26 from A to Z, 32 more of Latin-1, and one for all others; 0 is no letter.
KINDS = 64
#: Bytes whose letter pairs are counted at once (a longer text is counted alone).
TEXT_BYTES = 1 << 20
TEXTS_AT_ONCE = 512

#: Kind of each UTF-8 byte; bytes that only begin a Latin-1 letter are left out before.
KIND_OF_BYTE = np.zeros(256, np.uint8)
KIND_OF_BYTE[ord("a") : ord("z") + 1] = KIND_OF_BYTE[ord("A") : ord("Z") + 1] = np.arange(1, 27)
KIND_OF_BYTE[0x80:0xC0] = 27 + np.arange(0x40) % 32
KIND_OF_BYTE[0xC4:] = 59
LATIN_LEAD = 0xC3


def letter_pairs(texts: pa.StringArray) -> np.ndarray:
    """A row of length one for each text: roots of the shares of all pairs of letters, in upper or lower case alike."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    kept = data != LATIN_LEAD
    kind, row = KIND_OF_BYTE[data[kept]].astype(np.int32), row[kept]
    before = np.zeros_like(kind)
    before[1:] = np.where(row[1:] == row[:-1], kind[:-1], 0)
    pair = before * KINDS + kind
    cells = row[pair > 0].astype(np.int64) * KINDS**2 + pair[pair > 0]
    counts = np.bincount(cells, minlength=len(texts) * KINDS**2).reshape(len(texts), KINDS**2)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def in_slices(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """The texts in order, few enough at once to bound what their letter pairs take."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + TEXT_BYTES))
        last = min(max(first + 1, last), first + TEXTS_AT_ONCE)
        yield texts.slice(first, last - first)
        first = last


def fit_machine(x: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Weights, with the offset last, of a linear support vector machine with squared hinge loss; ``side`` is 1 or -1.

    Accelerated gradient steps until the weights stand still; rows of ``x`` have length one, which bounds the curvature.
    """
    used = np.flatnonzero(x.any(axis=0))
    x = np.hstack([x[:, used], np.ones((len(x), 1), np.float32)])
    balance = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    pace = 1.0
    while True:
        short = np.maximum(1 - side * (x @ ahead), 0)
        slope = PENALTY * ahead - 2 * ((balance * short * side) @ x)
        following = ahead - slope / (4 + PENALTY)
        if np.vdot(slope, following - weights) > 0:  # past the lowest point: begin anew from here
            pace = 1.0
        faster = (1 + sqrt(1 + 4 * pace * pace)) / 2
        ahead = following + (pace - 1) / faster * (following - weights)
        moved = float(np.abs(following - weights).max())
        weights, pace = following, faster
        if moved < TOLERANCE * max(1.0, float(np.abs(weights).max())):
            full = np.zeros(KINDS**2 + 1, np.float32)
            full[used], full[-1] = weights[:-1], weights[-1]
            return full


@dataclass
class Duels:
    """A support vector machine for every two of the classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray) -> Duels:
        classes = sorted(set(label))
        machines = []
        for a, b in combinations(classes, 2):
            both = (label == a) | (label == b)
            machines.append(fit_machine(x[both], np.where(label[both] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(machines, np.float32).reshape(-1, KINDS**2 + 1))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the winning class of each row, and its mean chance in its duels (1 without a rival)."""
        wins = np.zeros((len(x), len(self.classes)))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins.T):
            chance = 1 / (1 + np.exp(-2 * margin.astype(float)))
            wins[:, a] += chance
            wins[:, b] += 1 - chance
        best = wins.argmax(axis=1)
        rivals = len(self.classes) - 1
        return best, wins[np.arange(len(x)), best] / rivals if rivals else np.ones(len(x))


@dataclass
class LanguageModel:
    """Duels between families, and within each family."""

    families: Duels
    languages: list[Duels]

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row of letter pairs."""
        family, score = self.families.decide(x)
        language = np.empty(len(x), object)
        for place, duels in enumerate(self.languages):
            mine = family == place
            best, chance = duels.decide(x[mine])
            language[mine] = np.array(duels.classes, object)[best]
            score[mine] *= chance
        return language, score

    def predict(self, text: Column) -> Column:
        """language and score (0 to 1) of each whole text; UNDETERMINED and 0 for texts without a letter."""
        model = self

        @F.arrow_udf("language string, score double")
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                parts = [model.decide(letter_pairs(some)) for some in in_slices(texts)]
                language, score = (np.concatenate([p[side] for p in parts] or [[]]) for side in (0, 1))
                yield pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score, pa.float64())], ["language", "score"])

        nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
        if not self.families.classes:
            return nothing
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(F.coalesce(text, F.lit("")))).otherwise(nothing)


def fit_languages(docs: DataFrame, usable: Column, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from about ``texts`` documents (doc_id, text, lang) for which ``usable`` holds, as many of each language.

    Null languages and texts without letters are left out.  Tasks turn the
    texts into letter pairs, so the driver holds one row of bounded length each.
    """
    known = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    if not counts:
        return LanguageModel(Duels([], np.zeros((0, KINDS**2 + 1))), [])
    parts = 1 << 20
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, int(parts * texts / len(counts) / n) + 1)])
    sample = known.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) < share[F.col("lang")]).select("lang", "text").limit(2 * texts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [row.tobytes() for some in in_slices(batch["text"]) for row in letter_pairs(some).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(pairs, pa.binary())], ["lang", "pairs"])

    rows = sorted((r["lang"], bytes(r["pairs"])) for r in sample.mapInArrow(measure, "lang string, pairs binary").toLocalIterator())
    label = np.array([lang for lang, _ in rows], object)
    x = np.zeros((len(rows), KINDS**2), np.float32)
    for place, (_, pairs) in enumerate(rows):
        x[place] = np.frombuffer(pairs, np.float16)
    del rows
    family = np.array([FAMILY_OF.get(lang, lang) for lang in label], object)
    families = Duels.fit(x, family)
    return LanguageModel(families, [Duels.fit(x[family == f], label[family == f]) for f in families.classes])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which language is each document written?

    Returns doc_id, held_out (not learned from), lang_pred and score.  Only the
    text enters a prediction.  Null texts and those without a letter are
    UNDETERMINED with score 0, and so are all if no language is known.  Repeated
    rows are predicted each; an empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = fit_languages(docs, ~held_out)
    rows = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
