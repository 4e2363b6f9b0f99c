"""Toxicity scores by weak supervision.

Many simple voters look for words of a lexicon, for word beginnings that mark
toxic texts in the labelled sample, and for patterns.  The sample's labels choose the
voters and how dense their hits must be for a vote.  A generative label model
then estimates how accurate each voter is and which voters say the same thing
twice, and labels the sample anew from the votes alone, so single wrong labels
don't count.  These posterior labels train a linear classifier over the density
of the voters' hits, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.training_sample import id_remainder, labelled_sample

#: Words of abuse and contempt, as a starting lexicon; the labelled sample adds to it.
LEXICON = (
    "arsehole asshole bastard bitch bullshit clown coward creep cretin crap damn degenerate dickhead disgusting dumb "
    "filth fool freak fuck garbage halfwit hate idiot imbecile kill loser lunatic maggot moron nitwit pathetic pig "
    "prick psycho repulsive scum shit shut slut stupid trash twat ugly vermin whore worthless"
).split()
#: Patterns over the whole text, each a voter of its own.
PATTERNS = {"masked word": r"\b[a-z]+[*@#$]{2,}[a-z]+\b", "insulting address": r"\byou(?: are|'re)? (?:a |an |such )?(?:idiot|moron|loser|clown)"}
#: Bound of the training sample.
TRAINING_ROWS_PER_CLASS = 4000
#: Hits are counted per 1,000 characters; texts shorter than this count as this long.
SHORTEST_CHARS = 200
STEM_CHARS = range(4, 9)
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W\d_]+")
_MAX_WORDS = 1_000_000


def learned_stems(texts: list[str], toxic: np.ndarray, min_texts: int = 5, min_share: float = 0.8) -> list[str]:
    """Word beginnings found almost only in toxic texts, fewest that cover most.

    A stem needs ``min_texts`` toxic texts and ``min_share`` of toxic among
    equally many texts of both kinds.
    """

    def stems(text: str) -> set[str]:
        return {w[:k] for w in set(_WORD.findall(text.lower())) for k in STEM_CHARS if len(w) >= k}

    counts = Counter(s for t, y in zip(texts, toxic) if y for s in stems(t))
    common = {s for s, n in counts.items() if n >= min_texts}
    clean: Counter[str] = Counter()
    for text, y in zip(texts, toxic):
        if not y:
            clean.update(stems(text) & common)
    ratio = max(1, toxic.sum()) / max(1, (~toxic).sum())
    sure = {s for s in common if counts[s] >= min_share * (counts[s] + clean[s] * ratio + 1)}
    left, chosen = [stems(t) & sure for t, y in zip(texts, toxic) if y], []
    while gain := Counter(chain.from_iterable(left)):
        best, texts_hit = min(gain.items(), key=lambda x: (-x[1], len(x[0]), x[0]))
        if texts_hit < min_texts:
            break
        chosen.append(best)
        left = [s for s in left if best not in s]
    return chosen


class Voters(dict):
    """Counts each voter's hits in a text; words looked up once are remembered."""

    def __init__(self, stems: list[str]):
        self.names = [*LEXICON, *(f"{s}-" for s in stems), *PATTERNS]
        self._words = {w: i for i, w in enumerate(LEXICON)}
        self._stems = {s: len(LEXICON) + i for i, s in enumerate(stems)}
        self._patterns = [re.compile(p) for p in PATTERNS.values()]

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = []
        for word in _WORD.findall(token):
            found += [self._words[word]] if word in self._words else []
            found += [self._stems[word[:k]] for k in STEM_CHARS if len(word) >= k and word[:k] in self._stems]
        self[token] = tuple(found)
        return self[token]

    def densities(self, text: str | None) -> dict[int, float]:
        """Logarithm of one plus the hits in 1,000 characters, for the voters with a hit."""
        if len(self) > _MAX_WORDS:
            self.clear()
        lower = (text or "").lower()
        found = Counter(chain.from_iterable(map(self.__getitem__, lower.split())))
        first = len(self.names) - len(self._patterns)
        for i, pattern in enumerate(self._patterns):
            if n := sum(1 for _ in pattern.finditer(lower)):
                found[first + i] = n
        chars = max(len(lower), SHORTEST_CHARS)
        return {voter: log1p(1000 * n / chars) for voter, n in found.items()}

    def features(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.names)))
        for row, text in enumerate(texts):
            for voter, density in self.densities(text).items():
                out[row, voter] = density
        return out


def vote_limits(features: np.ndarray, given: np.ndarray, cost: float = 5.0) -> np.ndarray:
    """From which value on each feature votes for label 1; infinite where it never should.

    Takes the limit with the largest share of label 1 beyond it, less ``cost``
    times the share of label 0.
    """
    limits = np.full(features.shape[1], np.inf)
    worth = np.where(given, 1 / max(1, given.sum()), -cost / max(1, (~given).sum()))
    for voter, values in enumerate(features.T):
        hit = np.flatnonzero(values)
        hit = hit[np.argsort(-values[hit])]
        gain = np.cumsum(worth[hit])
        gain[:-1][values[hit][:-1] == values[hit][1:]] = 0  # equal values are beyond the limit together
        if len(hit) and gain.max() > 0:
            limits[voter] = values[hit[gain.argmax()]]
    return limits


@dataclass
class LabelModel:
    """What the votes say: ``posterior`` is the probability of label 1 for each row.

    ``rates`` holds how often each voter votes on rows of label 0 and of label 1,
    and ``correlations`` what voters share beyond that; both have one more voter
    in front, which votes where no other does.  Wrong given labels blur the rates.
    """

    posterior: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray


def fit_label_model(votes: np.ndarray, given: np.ndarray, belief: float = 1.0, tolerance: float = 1e-5) -> LabelModel:
    """Estimate voters and labels in turn (expectation maximisation) from ``votes``, true where a voter votes for 1.

    The given labels enter through the voters' rates only, as ``belief`` times
    as many rows beside those labelled by the votes; without them a kind of label
    1 that few voters know would drift to the other side.  A row's own label never
    enters its posterior.  Voters should seldom be wrong: silence is no evidence.  Each voter's evidence is
    divided by its correlations with all voters, so copies count once.
    """
    fired = np.column_stack([~votes.any(axis=1), votes]).astype(float)
    weight = np.stack([~given, given]).astype(float)
    known, rows, share = weight @ fired, weight.sum(axis=1, keepdims=True), given.mean()
    step = 1.0
    while True:
        rates = (weight @ fired + belief * known + 0.05) / (weight.sum(axis=1, keepdims=True) + belief * rows + 1)
        residual = fired - weight.T @ rates
        spread = np.sqrt((residual**2).sum(axis=0)) + 1e-9
        correlations = np.clip((residual.T @ residual) / np.outer(spread, spread), 0, 1)
        evidence = np.log(rates[1] / rates[0]) / np.maximum(correlations.sum(axis=1), 1)
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + fired @ evidence, -30, 30)))
        change = step * (posterior - weight[1])
        if np.abs(change).max() < tolerance:
            return LabelModel(posterior, rates, correlations)
        weight = np.stack([weight[0] - change, weight[1] + change])
        step *= 0.98  # shorter steps settle estimates that would swing


def fit_linear(features: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the first coefficient is the constant."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.r_[1e-3, np.full(features.shape[1], ridge)]
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - target)) + penalty * beta
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(penalty), gradient)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return beta


@dataclass
class ToxicityModel:
    """Stems learned besides the lexicon, and the coefficients of constant and voters."""

    stems: list[str]
    coefficients: np.ndarray

    def score(self, text: Column) -> Column:
        """Toxicity of each whole text from 0 to 1; null counts as empty."""
        stems, beta = self.stems, self.coefficients.tolist()

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            voters = Voters(stems)
            for texts in batches:
                odds = [beta[0] + sum(beta[v + 1] * d for v, d in voters.densities(t).items()) for t in texts]
                yield pd.Series(1 / (1 + np.exp(-np.array(odds, float))))

        return scores(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``rows_per_class`` labelled texts of either kind (labels has doc_id and toxic).

    Without labels of both kinds the lexicon alone decides, each voter alike.
    """
    sample, share = labelled_sample(docs, labels, "toxic", rows_per_class, usable)
    toxic = sample["label"].to_numpy(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel([], np.r_[-3.0, np.full(len(LEXICON) + len(PATTERNS), 4.0)])
    texts = sample["text"].tolist()
    stems = learned_stems(texts, toxic)
    features = Voters(stems).features(texts)
    posterior = fit_label_model((features > 0) & (features >= vote_limits(features, toxic)), toxic).posterior
    # the sample holds both kinds alike; weights bring back their share
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    return ToxicityModel(stems, fit_linear(features, posterior, weight, ridge=0.1))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Null and empty texts score as texts without a hit; repeated rows are scored
    each, and no documents give no rows.
    """
    model = fit_toxicity(docs, labels, id_remainder(F.col("doc_id"), 4) != 2)
    return docs.filter(model.score(F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each document?

    Returns doc_id, held_out (not learned from), score and predicted (1 from
    a score of 0.3).  Only the text enters the score.  Null and empty texts get
    the score of a text without any hit; repeated rows are scored each, and no
    documents give no rows.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
