"""Token counts, packing and token files against the tokenizers library."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketry.llm import token_files
from basketry.llm.packing import best_fit, document_sequences
from basketry.llm.text_units import WordEncoder
from basketry.llm.token_files import WaveletMatrix, document_token_files
from basketry.llm.token_transducer import TokenCounter, document_token_counts
from tests.llm.conftest import ODD


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count):
    rng = random.Random(7)
    made = ["".join(rng.choice(" '\n sretvlmda1!.,é_²A\t́") for _ in range(rng.randint(0, 14))) for _ in range(count)]
    return made + ["<|endoftext|>a <|endoftext|>", "it's 're 've'll'r e''s 'l", "日本語 テスト 😀", "a" * 300, "a \n\n b"]


def ids(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


def test_transducer_counts_like_the_library():
    path = tokenizer_path("byte_bpe_50k.json")
    counter, tokenizer = TokenCounter(path), Tokenizer.from_file(path)
    for text in odd_texts(4000):
        assert counter.count(text) == len(ids(tokenizer, text)), text


def test_chunk_maps_compose_to_the_whole_text():
    counter = TokenCounter(tokenizer_path("byte_bpe_50k.json"))
    text = "It's a text, with words. " * 40 + "x" * 90 + " and\n\nmore 12 of them's end"
    for size in (7, 30, 200):
        whole = counter.scan([counter.chunk_map(text[i : i + size]) for i in range(0, len(text), size)])
        assert counter.run(whole.head) + whole.tokens + counter.run(whole.tail) == counter.run(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_gives_the_librarys_ids(name):
    encoder, tokenizer = WordEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    texts = odd_texts(4000)
    for text, got in zip(texts, encoder.encode_all(pa.array(texts)), strict=True):
        assert got == ids(tokenizer, text).tobytes(), text


def test_best_fit_fills_without_overflow():
    lengths = np.random.default_rng(3).integers(1, 100, 500)
    bins, offsets = best_fit(lengths, 100)
    assert np.bincount(bins, weights=lengths).max() <= 100
    assert bins.max() + 1 <= 1.05 * lengths.sum() / 100
    for b in range(bins.max() + 1):
        order = np.argsort(offsets[bins == b])
        assert (np.cumsum(lengths[bins == b][order]) - lengths[bins == b][order] == offsets[bins == b][order]).all()


def test_wavelet_matrix_answers_without_unpacking():
    values = np.random.default_rng(5).integers(0, 40, 3000).astype(np.uint16)
    matrix = WaveletMatrix.build(values)
    assert (matrix.ids() == values).all()
    assert [matrix.token(i) for i in range(0, 3000, 97)] == values[::97].tolist()
    for token in (0, 17, 39, 63, 64):
        assert matrix.count(token) == (values == token).sum()
        assert matrix.places(token) == np.flatnonzero(values == token).tolist()


def test_files_answer_lookups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 4000)
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 300)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    docs = [(i, text * 9) for i, text in enumerate(odd_texts(300))]
    path = str(tmp_path / "files")
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    token_files.write_token_files(frame, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    every = np.concatenate([np.append(ids(tokenizer, text), 2) for _, text in docs]).astype(int)
    assert spark.read.parquet(path).select("shard").distinct().count() > 2
    wanted = [2, int(every[0]), int(every[-5]), 50_255]
    places = token_files.token_places(spark, path, wanted).collect()
    assert sorted((r.token, r.place) for r in places) == sorted((t, int(i)) for t in set(wanted) for i in np.flatnonzero(every == t))
    counts = {r.token: r.n for r in token_files.token_counts(spark, path, wanted).collect()}
    assert counts == {t: int((every == t).sum()) for t in wanted if t in every}
    some = [0, 299, 300, 777, len(every) - 1, len(every), -1]
    assert {r.place: r.token for r in token_files.tokens_at(spark, path, some).collect()} == {i: int(every[i]) for i in some[:5]}
    assert token_files.tokens_at(spark, path, []).count() == 0


def test_odd_rows(spark, odd):
    byte, word = (Tokenizer.from_file(tokenizer_path(n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    order = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))
    counts = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, odd).collect())
    texts = [(i or -1, t or "") for i, t, *_ in order]
    assert counts == sorted((i, len(t.encode()), n := len(ids(byte, t)), n > 1024) for i, t in texts)

    start, expected = 0, []
    for doc_id, text in texts:
        tokens = np.append(ids(byte, text), np.uint32(2)).astype("<u4")
        expected.append((doc_id, start, len(tokens), crc32(tokens.tobytes())))
        start += len(tokens)
    files = document_token_files(spark, odd).collect()
    assert sorted((r.doc_id or -1, r.start, r.n_tokens, r.ids_crc32) for r in files) == sorted(expected)

    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in document_sequences(spark, odd).collect():
        pieces[r.doc_id or -1] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    wanted = defaultdict(int)
    for doc_id, text in texts:
        wanted[doc_id] += len(ids(word, text)) + 1
    assert pieces == wanted
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


@pytest.mark.parametrize("job", [document_token_counts, document_sequences, document_token_files])
def test_empty_table(spark, empty, job):
    assert job(spark, empty).count() == 0
