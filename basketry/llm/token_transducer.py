"""A byte-pair tokenizer compiled to a deterministic transducer that emits token counts.

Reading one character moves the transducer to its next state and emits how
many tokens the text gained by it (the count can also fall, when a merge
joins what had been separate).  The sum over a text is its token count.

A state holds all ways in which the open piece may go on: every suffix that
begins some vocabulary token, with the token that ends before it.  This is the
subset construction over partial tokens; two neighbouring tokens are possible
only if merging their joined bytes gives the same two tokens.  States and
transitions are made when a text first needs them and shared afterwards.

Where white space follows other text a new piece begins whatever stood before,
so a chunk of text maps every incoming state to one outgoing state from there
on.  ``ChunkMap`` keeps the short head before that point; maps compose
associatively, and ``scan`` composes neighbours in a logarithmic number of
levels.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from operator import attrgetter, getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.text_units import split_at_blanks

SPACE, LETTER, NUMBER, OTHER = "space", "letter", "number", "other"
START, QUOTE = "start", "quote"
#: English contractions that the split pattern keeps as pieces of their own.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
#: States and words kept before the compiled tables are dropped and begun anew; they bound a task's memory.
MAX_STATES = 200_000
MAX_WORDS = 500_000
CHUNK_CHARS = 1 << 16
_PIECE_BREAK = re.compile(r"[0-9A-Za-z.,;:!?)] ")


def byte_alphabet() -> list[str]:
    """The printable stand-in of each byte: itself where printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class _State(dict):
    """Transitions by character; ``emit`` is what entering this state adds to the count."""

    __slots__ = ("emit", "kind", "threads", "detail", "machine")

    def __missing__(self, char: str) -> _State:
        self[char] = state = self.machine.follow(self, char)
        return state


class _WordCounts(dict):
    """Tokens of a blank and the word after it, by word; the transducer reads each word once."""

    def __init__(self, machine: TokenCounter):
        self._machine = machine

    def __missing__(self, word: str) -> int:
        self[word] = tokens = self._machine.read(" " + word)
        return tokens


class ChunkMap(NamedTuple):
    """What a chunk does to any incoming state.

    head: text before the first certain piece border, replayed from the incoming state
    tokens: count of what lies between that border and ``tail``
    tail: text from the last certain border on; with what follows it settles the next count
    settled: false if the chunk has no certain border; then all of it is ``head``
    """

    head: str
    tokens: int
    tail: str
    settled: bool


class TokenCounter:
    """Counts tokens as the byte-level byte-pair tokenizer in ``path`` makes them."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._specials = re.compile("|".join(map(re.escape, specials))) if specials else None
        self._letters = byte_alphabet()
        back = {c: b for b, c in enumerate(self._letters)}
        tokens = (t for t in tokenizer.get_vocab(with_added_tokens=False) if all(c in back for c in t))
        self._vocabulary = {t: t for t in (bytes(back[c] for c in token) for token in tokens)}
        self._prefixes = {p: p for t in self._vocabulary for p in (t[:i] for i in range(1, len(t)))}  # one copy of each
        self._kinds: dict[str, str] = {}
        self._follows = lru_cache(1 << 18)(self._follows)
        self._words = _WordCounts(self)
        self._reset()

    def _reset(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state(START, ((b"", None, 0),), None, 0)

    def _state(self, kind: str, threads: tuple, detail: object, emit: int) -> _State:
        key = (kind, threads, detail, emit)
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = _State()
            state.kind, state.threads, state.detail, state.emit, state.machine = *key, self
        return state

    def _tokens(self, data: bytes) -> int:
        return len(self._model.tokenize("".join(self._letters[b] for b in data)))

    def _follows(self, first: bytes, second: bytes) -> bool:
        """Whether merging the joined bytes gives these two tokens back."""
        pieces = self._model.tokenize("".join(self._letters[b] for b in first + second))
        return len(pieces) == 2 and len(pieces[0].value) == len(first)

    def _kind(self, char: str) -> str:
        """The character's class, asked of the tokenizer's own splitter."""
        kind = self._kinds.get(char)
        if kind is None:
            same = (k for k, seed in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self._split(seed + char)) == 1)
            kind = self._kinds[char] = next(same, SPACE)
        return kind

    def _advance(self, threads: tuple, char: str) -> tuple[tuple, int]:
        """Threads after the character's bytes, and the change of the count.

        A thread is (begun part of a token, token that ends before it, count there less the count now).
        """
        total = 0
        for byte in char.encode():
            grown = [(part + bytes((byte,)), last, less) for part, last, less in threads]
            token, gain = next(
                (known, less + 1)
                for part, last, less in grown
                if (known := self._vocabulary.get(part)) and (last is None or self._follows(last, part))
            )
            threads = (*((known, last, less - gain) for part, last, less in grown if (known := self._prefixes.get(part))), (b"", token, 0))
            total += gain
        return threads, total

    def _open(self, char: str, before: int) -> _State:
        """A new piece that begins with the character; ``before`` is what its predecessor still changes."""
        threads, gain = self._advance(self._start.threads, char)
        kind = self._kind(char)
        if kind == SPACE:
            return self._state(SPACE, threads, (char, -gain), before + gain)
        return self._state(QUOTE if char == "'" else kind, threads, char if char == "'" else None, before + gain)

    def follow(self, state: _State, char: str) -> _State:
        """The state after the character: the splitter's rules, then the merges within the piece."""
        kind = self._kind(char)
        if state.kind == SPACE:
            last, less = state.detail
            if kind == SPACE:
                threads, gain = self._advance(state.threads, char)
                return self._state(SPACE, threads, (char, -gain), gain)
            if last == " ":  # the run's last blank belongs to the word that follows
                threads, one = self._advance(self._start.threads, " ")
                threads, gain = self._advance(threads, char)
                return self._state(kind, threads, None, less + one + gain)
            return self._open(char, less + self._tokens(last.encode()))
        if state.kind == QUOTE:
            text = state.detail + char
            if text in CONTRACTIONS:
                return self._state(START, self._start.threads, None, self._tokens(text.encode()) - len(state.detail))
            if len(text) == 2 and any(c.startswith(text) for c in CONTRACTIONS):
                threads, gain = self._advance(self._start.threads, char)
                return self._state(QUOTE, threads, text, gain)
            if kind == (OTHER if len(text) == 2 else LETTER):
                threads, gain = self._advance(state.threads, char)
                return self._state(kind, threads, None, gain)
        elif state.kind == kind:
            threads, gain = self._advance(state.threads, char)
            return self._state(kind, threads, None, gain)
        return self._open(char, 0)

    def read(self, text: str) -> int:
        """The text's transitions from the start state, and the sum of what they emit."""
        if len(self._states) > MAX_STATES:
            self._reset()
        return sum(map(attrgetter("emit"), accumulate(text, getitem, initial=self._start)))

    def run(self, text: str) -> int:
        """Tokens of a text without special strings.

        Every blank after a visible character maps all states to one, so the
        words between such blanks are counted apart and repeated ones once.
        """
        first, *words = split_at_blanks(text)
        if len(self._words) > MAX_WORDS:
            self._words.clear()
        return self.read(first) + sum(map(self._words.__getitem__, words))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _PIECE_BREAK.search(chunk)
        if first is None:
            return ChunkMap(chunk, 0, "", False)
        begin = first.start() + 1
        end = max(chunk.rfind(a + " ", begin) for a in ".,;:!?aeiorstn") + 1 or begin
        return ChunkMap(chunk[:begin], self.run(chunk[begin:end]), chunk[end:], True)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of both chunks read one after the other."""
        if not left.settled:
            return right._replace(head=left.head + right.head)
        if not right.settled:
            return left._replace(tail=left.tail + right.head)
        return ChunkMap(left.head, left.tokens + self.run(left.tail + right.head) + right.tokens, right.tail, True)

    def scan(self, maps: Sequence[ChunkMap]) -> ChunkMap:
        """All maps composed in order, pairs of neighbours first."""
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + ([maps[-1]] if len(maps) % 2 else [])
        return maps[0]

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special string inside it counts as one token."""
        total = 0
        parts = self._specials.split(text) if self._specials else [text]
        for part in parts:
            if len(part) <= CHUNK_CHARS:
                total += self.run(part)
            else:
                whole = self.scan([self.chunk_map(part[i : i + CHUNK_CHARS]) for i in range(0, len(part), CHUNK_CHARS)])
                total += self.run(whole.head) + whole.tokens + self.run(whole.tail)
        return total + len(parts) - 1


@lru_cache(maxsize=4)
def shared_counter(path: str) -> TokenCounter:
    """One compiled counter per worker process and tokenizer file."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text; null counts as empty."""

    @F.pandas_udf("long")
    def tokens(texts):
        from basketry.llm.token_transducer import shared_counter  # the worker's own module, kept between tasks

        return texts.fillna("").map(shared_counter(tokenizer_file).count)

    return tokens(text)


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 1024, tokenizer_dir: str | None = None
) -> DataFrame:
    """How long is each document for a model, and which exceed its context?

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens) for every row of ``documents``.  A null or empty text has no bytes
    and no tokens; repeated rows are counted each; an empty table gives no
    rows; other columns are not read.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), f"{folder}/byte_bpe_50k.json").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
