"""Licences, shards, near copies, leaks, classifiers and rules on small documents, against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from basketry.llm.decontamination import CHARS_PER_EDIT, PieceIndex, best_match, document_leaks, normalized, without_leaks
from basketry.llm.license_scan import PHRASES, document_licenses, license_spans
from basketry.llm.quality_classifier import document_quality
from basketry.llm.quality_rules import document_quality_rules
from basketry.llm.sharding import document_shards
from basketry.llm.simhash_index import cell_links, document_fingerprint_groups, simhash, without_near_duplicates
from basketry.llm.toxicity import document_toxicity, fit_label_model, vote_limits
from tests.llm.conftest import ODD, SCHEMA

JOBS = [document_licenses, document_shards, document_fingerprint_groups, document_toxicity, document_quality, document_quality_rules]


@pytest.mark.parametrize("job", JOBS)
def test_every_odd_row_has_a_result(spark, odd, empty, job):
    assert sorted(r.doc_id or -1 for r in job(spark, odd).collect()) == sorted(i or -1 for i, *_ in ODD)
    assert job(spark, empty).count() == 0


def prose(rng, words):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def test_licenses_equal_a_word_by_word_search(spark, folder):
    rng = random.Random(1)
    words = "GNU general public license apache CC by MIT x License".split()
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))), "en", "a") for i in range(200)]
    for r in document_licenses(spark, folder(docs)).collect():
        found = re.findall(r"[0-9a-z]+", docs[r.doc_id][1].lower())
        places = [
            (i, label) for phrase, label in PHRASES.items() for i in range(len(found))
            if found[i : i + len(phrase.split())] == phrase.split()
        ]
        assert (r.n_words, r.n_base) == (len(found), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        if places:
            assert (r.first_word, r.last_word) == (min(places)[0], max(places)[0])


def test_a_changed_notice_is_one_occurrence(spark):
    notice = "Permission is hereby now granted, free of charge, to any person obtaining a copy of this great software and associated documentation files"
    docs = spark.createDataFrame([(1, f"start {notice}. end", "en", "a")], SCHEMA)
    assert [(r.label, r.exact) for r in license_spans(docs).collect() if r.label] == [("mit", False)]


def test_shards_hold_every_source_in_proportion(spark, folder):
    docs = [(i, "t" * (i % 9), "en", "hot" if i % 3 else f"s{i % 4}") for i in range(960)]
    rows = document_shards(spark, folder(docs), shards=24).collect()
    assert sorted(r.doc_id for r in rows) == list(range(960))
    for shard in range(24):
        held = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in held) == list(range(40))
        small = Counter(docs[r.doc_id][3] for r in held if docs[r.doc_id][3] != "hot")  # 80 rows each, so 3.3 a shard
        assert len(small) == 4 and all(2 <= n <= 5 for n in small.values())


def test_many_small_sources_leave_every_shard_its_share_of_a_large_one(spark, folder):
    docs = [(i if i % 3 else 0, f"text {i}", "en", "large" if i % 2 else f"s{i}") for i in range(4800)]
    path = folder(docs)
    source = {text: source for _, text, _, source in docs}
    rows = document_shards(spark, path, shards=12).join(spark.read.parquet(f"{path}/documents.parquet").selectExpr("crc32(text) AS text_crc32", "text"), "text_crc32").collect()
    assert len(rows) == 4800
    large = Counter(r.shard for r in rows if source[r.text] == "large")
    assert len(large) == 12 and all(150 < n < 250 for n in large.values())


def test_cell_links_join_what_all_pairs_join():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**63, 6, dtype=np.uint64)[rng.integers(0, 6, 600)]
    for _ in range(5):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 30, 600, dtype=np.uint64))
    codes = np.unique(codes)

    def groups(links):
        group = np.arange(len(codes))
        for _ in range(len(codes)):
            before = group.copy()
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
            if (group == before).all():
                return group.tolist()

    close = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    assert groups(list(zip(*cell_links(codes, 4)))) == groups(np.argwhere(close).tolist())


def test_near_copies_leave_one_document(spark):
    rng = random.Random(3)
    base = [prose(rng, 300) for _ in range(5)]
    docs = [(10 * i + k + 1, text + " end" * (k == 2), "en", "a") for i, text in enumerate(base) for k in range(3)]
    frame = spark.createDataFrame([*docs, docs[0], (None, base[0], "en", "a")], SCHEMA)
    linked = {d: [e for e, t, *_ in docs if (simhash(t) ^ simhash(text)).bit_count() <= 4] for d, text, *_ in docs}
    assert sorted(r.doc_id or -1 for r in without_near_duplicates(frame).collect()) == sorted({min(v) for v in linked.values()})


def test_columns_with_a_dot_in_their_name_stay(spark):
    docs = spark.createDataFrame([(1, "a text", "x"), (2, "a text", "y")], "doc_id long, text string, `meta.kind` string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "a text", "x")]


def test_different_texts_that_share_an_id_all_stay(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 300) for _ in range(4))
    docs = [(1, a, "en", "a"), (2, a, "en", "a"), (2, b, "en", "a"), (2, c, "en", "a"), (2, c, "en", "a"), (None, d, "en", "a"), (None, d, "en", "a")]
    kept = without_near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == sorted([(1, a), (2, b), (2, c), (-1, d)])


def test_edit_distance_is_the_smallest_over_all_parts():
    rng = random.Random(4)
    for _ in range(500):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(a, 9))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert best_match(pattern, text)[0] == min(row)


def test_leaks_are_found_through_edits_and_clean_texts_stay(spark, folder):
    rng = random.Random(5)
    items = [(i, prose(rng, 40)) for i in range(5)]
    edited = items[2][1].replace("a", "", 2)
    docs = [(1, f"{prose(rng, 90)} {items[0][1].upper()} {prose(rng, 50)} {edited}", "en", "a"), (2, prose(rng, 300), "en", "a")]
    path = folder([*docs, (3, None, "en", "a")], items=[*items, (9, None)])
    assert {(r.doc_id, r.item_id, r.distance) for r in document_leaks(spark, path).collect()} == {(1, 0, 0), (1, 2, 2)}
    read = spark.read.parquet
    assert {r.doc_id for r in without_leaks(read(f"{path}/documents.parquet"), read(f"{path}/benchmark.parquet")).collect()} == {2, 3}


def test_items_are_found_where_a_search_of_all_places_finds_them():
    rng = random.Random(7)
    items = [(i, normalized(prose(rng, 1 + i * i // 20))[: 3 + 7 * i].strip()) for i in range(57)]
    index = PieceIndex(items, CHARS_PER_EDIT)
    hits = 0
    for _ in range(60):
        parts = [prose(rng, 20)]
        for _, item in rng.sample(items, 3):
            letters = list(item)
            for _ in range(rng.randint(0, 1 + len(item) // 15)):  # some within the budget, some beyond it
                letters[rng.randrange(len(letters))] = rng.choice(["", "x", "ab"])
            parts += ["".join(letters), prose(rng, 10)]
        text = normalized(rng.choice([" ", "", ". "]).join(parts))
        expected = {}
        for i, item in items:
            distance, _ = best_match(f" {item} ", f" {text} ")
            if distance <= len(item) // CHARS_PER_EDIT:
                expected[i] = distance
        found = {}
        for leak in index.find(text):
            i, part = leak["item_id"], text[leak["start"] : leak["end"]]
            assert best_match(f" {items[i][1]} ", f" {text} "[leak["start"] : leak["end"] + 2])[0] == leak["distance"]
            assert part == part.strip()
            found[i] = min(found.get(i, 99), leak["distance"])
        assert found == expected
        hits += len(found)
    assert hits > 60


def test_short_items_are_not_found_inside_words(spark, folder):
    docs = [(1, "Her eyes, someone wordy", "en", "a"), (2, "Oh yes: one  word. Yes", "en", "a")]
    found = document_leaks(spark, folder(docs, items=[(1, "yes"), (2, "One word!")])).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 0, 3, 6), (2, 1, 0, 16, 19), (2, 2, 0, 7, 15)]


def test_leaks_of_odd_rows_and_of_several_blocks_of_items(spark, odd, empty, monkeypatch):
    read = spark.read.parquet
    assert [tuple(r) for r in document_leaks(spark, odd).collect()] == [(4, 3, 0, 0, 8)]
    assert document_leaks(spark, empty).count() == 0
    monkeypatch.setattr("basketry.llm.decontamination.BLOCK_CHARS", 5)
    items = spark.createDataFrame([(1, "one word"), (2, "text without an id"), (3, "same"), (3, "same")], "item_id long, text string")
    kept = without_leaks(read(f"{odd}/documents.parquet"), items).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 3, 5, 8]


@pytest.mark.parametrize("items", [[], [(1, None), (2, " .")]])
def test_a_benchmark_without_words_is_never_found(spark, folder, items):
    path = folder([(1, "some text", "en", "a"), (2, None, "en", "a")], items=items)
    assert document_leaks(spark, path).count() == 0
    read = spark.read.parquet
    assert without_leaks(read(f"{path}/documents.parquet"), read(f"{path}/benchmark.parquet")).count() == 2


def test_the_label_model_finds_planted_accuracies_correlations_and_wrong_labels():
    rng = np.random.default_rng(11)
    truth = rng.random(6000) < 0.3
    rates = np.array([[0.004, 0.5], [0.002, 0.4], [0.01, 0.6], [0.005, 0.5], [0.01, 0.5], [0.004, 0.6]])
    votes = rng.random((6000, 6)) < rates[:, truth.astype(int)].T
    votes = np.column_stack([votes, np.where(rng.random(6000) < 0.95, votes[:, 5], rng.random(6000) < 0.01)])  # a near copy
    given = truth ^ (rng.random(6000) < 0.1)
    wrong = (fit_label_model(votes, given).posterior >= 0.5) != truth
    assert wrong.mean() < 0.05 and wrong[given != truth].mean() < 0.1
    model = fit_label_model(votes, truth)
    assert np.abs(model.rates[:, 1:7] - rates.T).max() < 0.05
    pairs = model.correlations[1:, 1:] - np.eye(7)
    assert pairs[5, 6] > 0.7 and np.sort(pairs, axis=None)[-3] < 0.3


def test_vote_limits_equal_a_trial_of_all_values():
    rng = np.random.default_rng(12)
    for _ in range(50):
        values, given = rng.integers(0, 6, (40, 3)) * 1.0, rng.random(40) < 0.5
        for column, limit in zip(values.T, vote_limits(values, given)):
            worth = {v: (column >= v)[given].mean() - 5 * (column >= v)[~given].mean() for v in set(column) - {0.0}}
            assert limit == np.inf and max(worth.values()) < 1e-9 or abs(worth[limit] - max(worth.values())) < 1e-9


def test_classifiers_on_held_out_documents(spark, folder):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(900):
        text, toxic, good = prose(rng, rng.randint(60, 200)), i % 5 == 0, i % 7 != 0
        text = text.replace(" ", " zzork", 1) + " zzorkan" if toxic else text  # an invented insult
        docs.append((i, text if good else text.replace(" ", " $$$ ").upper(), "en", "a"))
        labels.append((i, int(good), int(toxic)))
    path = folder(docs, labels)
    for job, column in ((document_toxicity, 2), (document_quality, 1)):
        held = [r for r in job(spark, path).collect() if r.held_out]
        assert len(held) > 100 and all(0 <= r.score <= 1 for r in held)
        assert np.mean([r.predicted == labels[r.doc_id][column] for r in held]) > 0.97


def test_rule_measures_equal_a_plain_count(spark, folder):
    rng = random.Random(8)
    docs = [(i, "".join(rng.choice(["a ", "b ", "c", "d\n", " ", "# ", "é ", "\t"]) for _ in range(rng.randint(0, 90))), "en", "a") for i in range(300)]
    for r in document_quality_rules(spark, folder(docs)).collect():
        text = docs[r.doc_id][1]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
