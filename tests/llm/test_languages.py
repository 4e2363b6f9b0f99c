"""Predicted languages of held-out documents, and of texts that have none."""

import random

import numpy as np
import pyarrow as pa

from basketry.llm.languages import Duels, document_languages, fit_machine, letter_pairs
from tests.llm.conftest import ODD


#: Invented syllables, some shared within a family.
SYLLABLES = {"en": "the ing er en th ou", "de": "der ung er en sch ö", "fr": "le que eau en é ai", "es": "el que ción en o ñ", "xx": "zu za zi zo ze wu"}


def test_held_out_documents_get_their_language(spark, folder):
    rng = random.Random(1)
    docs = []
    for i in range(1500):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(8, 80))]
        docs.append((i, rng.choice([str.upper, str.lower, str.title])(" ".join(words)), None if i % 11 == 0 else lang, "a"))
    rows = document_languages(spark, folder(docs)).collect()
    held = [r for r in rows if r.held_out and docs[r.doc_id][2]]
    assert len(rows) == len(docs) and len(held) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == docs[r.doc_id][2] for r in held]) > 0.98


def test_odd_documents(spark, odd, empty, folder):
    rows = document_languages(spark, odd).collect()
    assert sorted(r.doc_id or -1 for r in rows) == sorted(i or -1 for i, *_ in ODD)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3}
    assert {r.lang_pred for r in rows} <= {"en", "fr", "und"}
    assert document_languages(spark, empty).count() == 0
    unknown = document_languages(spark, folder([(1, "a text", None, "a")])).collect()
    assert [(r.lang_pred, r.score) for r in unknown] == [("und", 0.0)]


def test_pairs_do_not_reach_over_texts():
    together = letter_pairs(pa.array(["ab É", "", "é ab", "Ab"]))
    alone = [letter_pairs(pa.array([t]))[0] for t in ("ab é", "", "É AB", "aB")]
    assert np.allclose(together, alone)
    assert np.allclose((together**2).sum(axis=1), [1, 0, 1, 1])


def test_machine_separates_and_the_clearest_winner_is_taken():
    rng = np.random.default_rng(1)
    x = np.zeros((300, 64**2), np.float32)
    label = np.array(["a", "b", "c"], object)[np.arange(300) % 3]
    x[np.arange(300), np.arange(300) % 3] = 1
    x[:, 3:9] = rng.random((300, 6)) / 9
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    weights = fit_machine(x, np.where(label == "a", 1, -1).astype(np.float32))
    assert (np.sign(x @ weights[:-1] + weights[-1]) == np.where(label == "a", 1, -1)).all()
    duels = Duels.fit(x, label)
    assert (np.array(duels.classes, object)[duels.decide(x)[0]] == label).all()
