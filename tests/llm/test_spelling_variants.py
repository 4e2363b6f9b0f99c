"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from basketry.llm import spelling_variants as sv


def near(a, b):
    """Whether b is a with one letter replaced or inserted."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [20_000, 40])
def test_variants_equal_a_comparison_of_all_words(spark, folder, monkeypatch, part_words):
    monkeypatch.setattr(sv, "PART_WORDS", part_words)
    rng = random.Random(1)
    stock = ["".join(rng.choices("abÀé", k=rng.randint(4, 7))) for _ in range(500)] + ["m" * 3000, "m" * 2999, "m" * 1500 + "n" + "m" * 1499]
    docs = [(i, " ".join(rng.choices(stock, weights=range(1, len(stock) + 1), k=200)).title().replace(" ", "-", 9), "en", "a") for i in range(60)]
    docs += [(None, "abeab " * 9, "en", "a"), (5, None, "en", "a"), (6, "", "en", "a"), (7, "日本éabab€ÿabab×ab", "en", "a"), docs[0]]

    counts = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = code % len(run)
            counts[run if code % 97 else run[:at] + run[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    expected, forms = {}, {}
    for word, n in words.items():
        close = [(-m, other) for other, m in words.items() if abs(len(other) - len(word)) < 2 and (near(word, other) or near(other, word) and len(word) != len(other))]
        best = min(close, default=(0, None))
        forms[word] = best[1] if -best[0] >= 2 * n else None
        expected[word] = (n, len(close), forms[word], -best[0] if forms[word] else None)
    rows = sv.document_spelling_variants(spark, folder(docs)).collect()
    assert len(rows) == len(words) > 300 and sum(r.form is not None for r in rows) > 50
    for r in rows:
        assert (r.n, r.n_near, r.form, r.form_n) == expected[r.word]
        root = r.word
        while forms[root]:
            root = forms[root]
        assert r.root == root


def test_odd_and_empty_documents(spark, odd, empty):
    assert [tuple(r) for r in sv.document_spelling_variants(spark, odd).collect()] == [("twice", None, "twice", 3, 0, None)]
    assert sv.document_spelling_variants(spark, empty).count() == 0


def test_boxes_never_hide_a_near_word():
    rng = np.random.default_rng(2)
    words = np.unique(rng.choice(np.array(list("abcd")), (3000, 6)).view("U6").ravel())
    a, b = sv.near_pairs(words, words)
    letters = sv.letters_of(words)
    every = (letters[:, None] != letters[None]).sum(axis=2) == 1
    assert sorted(map(list, zip(a.tolist(), b.tolist()))) == np.argwhere(every).tolist()
