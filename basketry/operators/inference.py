"""Batch extractive question answering with a caller-supplied model.

The model is built once per Python worker by a factory the caller passes,
and applied to Arrow batches of question/context pairs.  Without a factory
a small word-overlap reader is used: it returns the context window that
shares the most words with the question, which keeps the job runnable and
testable where no trained model is installed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER_SCHEMA = "qa_id long, answer string, start int, end int, score double"
_WORD = re.compile(r"\w+", re.UNICODE)
_MODELS: dict = {}


def prepare_questions(df: DataFrame, prefix: str = "[CLS]") -> DataFrame:
    """Accept pairs with a non-empty question and context (blanks count as
    present) and put the model's class token before the question."""
    accepted = (
        F.col("question").isNotNull()
        & (F.length("question") > 0)
        & F.col("context").isNotNull()
        & (F.length("context") > 0)
    )
    return df.select(
        "qa_id",
        accepted.alias("accepted"),
        F.when(accepted, F.concat(F.lit(prefix), F.col("question"))).alias("model_question"),
        "context",
    )


def overlap_reader(window: int = 12) -> Callable[[str, str], tuple[str, int, int, float]]:
    """A reader that picks the ``window``-word span of the context sharing the
    most distinct words with the question.  Whole contexts are scanned."""

    def answer(question: str, context: str):
        q = {w.lower() for w in _WORD.findall(question)}
        spans = [(m.start(), m.end(), m.group().lower()) for m in _WORD.finditer(context)]
        if not spans or not q:
            return "", 0, 0, 0.0
        hits = [1 if s[2] in q else 0 for s in spans]
        best, best_at, run = -1, 0, 0
        for i, h in enumerate(hits):
            run += h
            if i >= window:
                run -= hits[i - window]
            if run > best:
                best, best_at = run, max(0, i - window + 1)
        lo = best_at
        hi = min(len(spans), lo + window) - 1
        start, end = spans[lo][0], spans[hi][1]
        return context[start:end], start, end, best / max(1, len(q))

    return answer


def answer_questions(
    df: DataFrame,
    make_predictor: Callable[[], Callable[[str, str], tuple[str, int, int, float]]] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Answer every accepted pair: ``qa_id, answer, start, end, score``.

    ``make_predictor`` returns a function (question, context) -> (answer,
    start, end, score); it is called once per worker process.
    """
    factory = make_predictor or overlap_reader
    prepared = prepare_questions(df, prefix).filter("accepted").select("qa_id", "model_question", "context")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _MODELS.get(id(factory))
        if model is None:
            model = _MODELS[id(factory)] = factory()
        for pdf in batches:
            res = [model(q, c) for q, c in zip(pdf["model_question"], pdf["context"])]
            yield pd.DataFrame(
                {
                    "qa_id": pdf["qa_id"].astype("int64"),
                    "answer": [r[0] for r in res],
                    "start": [int(r[1]) for r in res],
                    "end": [int(r[2]) for r in res],
                    "score": [float(r[3]) for r in res],
                }
            )

    return prepared.mapInPandas(run, ANSWER_SCHEMA)
