"""Cutting texts where tokenizers always begin a new piece, and encoding them word by word."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Memory for encoded words, of which the first and so mostly frequent ones are kept, and what each takes beside its letters and ids.
CACHE_BYTES = 100_000_000
WORD_BYTES = 220
#: End of the Latin letters that are single characters in every normal form.
LATIN_END = 0x250
#: Bytes of texts whose words are looked up together; a longer text is looked up alone.
BATCH_BYTES = 16_000_000
#: A run of Latin letters with the blank before it, or a run of anything else.
_RUNS = re.compile(r" ?[^\W\d_]+|(?: (?![^\W\d_])|[^ \w]|[\d_])+")
#: Apostrophes may begin contractions, white space runs are split by what follows, other marks may combine.
_UNUSUAL = re.compile(r"['\u0250-\U0010ffff\x80-\xbf\xd7\xf7]|\s\s|\s$|^\s")
_BLANK_AFTER_SPACE = re.compile(r" (?<=\s )")
_BLANK_AFTER_TEXT = re.compile(r"(?<=\S) ")


def split_at_blanks(text: str) -> list[str]:
    """The text cut at blanks that follow a visible character (each cut takes away its blank).

    A piece of a byte-pair tokenizer never reaches over such a border, so the
    parts, each with its blank in front again, are tokenized independently.
    """
    if text[:1] == " " or _BLANK_AFTER_SPACE.search(text):
        return _BLANK_AFTER_TEXT.split(text)
    return text.split(" ")


def slices(texts: pa.StringArray, size: int) -> Iterator[pa.StringArray]:
    """The texts in order, at most ``size`` bytes of them at once but for longer single texts."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size)))
        yield texts.slice(first, last - first)
        first = last


class WordEncoder(dict):
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The tokenizers library encodes every distinct word once; texts join the
    bytes of their words.  Special strings inside texts are taken as the
    library takes them by default, and none are added.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._missed = self._held = 0
        self._marks = lru_cache(1 << 16)(self._ids)
        specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, text: str) -> str | None:
        """What the merges see of the text, if the splitter makes a single piece of it."""
        normal = self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return pieces[0][0] if len(pieces) == 1 else None

    @cached_property
    def _letters(self) -> dict[int, str]:
        """What the merges see of each Latin letter, and of the blank before a word (by its code, 32)."""
        letters = {ord(c): self._piece(c) for c in map(chr, range(LATIN_END)) if c.isalpha()}
        blank = (self._piece(" a") or "")[:-1]
        return {32: blank} | letters

    def _letter_ids(self, run: str) -> bytes:
        return array("I", [t.id for t in self._merge(run.translate(self._letters))]).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of a blank and the word.

        Runs of Latin letters and of ASCII marks are pieces of their own, so
        they go to the merges alone, and the marks are remembered.  Words where
        the splitter may do otherwise are left to the whole tokenizer.
        """
        if word.isalpha() and max(word) < chr(LATIN_END):
            ids = self._letter_ids(" " + word)
        elif _UNUSUAL.search(word) or self._special.search(word):
            ids = self._ids(" " + word)
        else:
            runs = _RUNS.findall(" " + word)
            ids = b"".join(self._letter_ids(r) if r[-1].isalpha() else self._marks(r) for r in runs)
        size = WORD_BYTES + len(word) + len(ids)
        self._missed += size
        if self._held + size <= CACHE_BYTES:
            self._held += size
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = split_at_blanks(text)
        return self._ids(first) + b"".join(map(self.__getitem__, words))

    def encode_all(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Ids of each text, in order; each distinct word of a batch is looked up once."""
        for some in slices(texts, BATCH_BYTES):
            if self._missed > 3 * CACHE_BYTES:  # the texts have changed, so other words are frequent now
                self.clear()
                self._missed = self._held = 0
            yield from self._encode_batch(some)

    def _encode_batch(self, texts: pa.StringArray) -> Iterator[bytes]:
        parts = pc.split_pattern(texts, " ")
        words = parts.flatten().dictionary_encode()
        known = pa.array(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        ids = known.take(words.indices)
        places, data = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2] or b"")
        counts = pc.list_value_length(parts).to_numpy()
        ends = np.cumsum(counts)
        # the first word has no blank before it
        for text, begin, end in zip(texts, places[ends - counts + 1].tolist(), places[ends].tolist()):
            text = text.as_py()
            if text[:1] == " " or _BLANK_AFTER_SPACE.search(text):
                yield self.encode(text)
            else:
                yield self._marks(text.partition(" ")[0]) + data[begin:end]


@lru_cache(maxsize=4)
def shared_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    return WordEncoder(path)
