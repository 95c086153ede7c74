"""Encoding texts to byte-level BPE ids without replaying merges, and back.

A text is split into words, and each different word is encoded once. An automaton
over the vocabulary (bytes read as Latin-1 characters) proposes the longest token at
a position. It is taken if it may stand next to the token before it, that is, if
merging the bytes of the two gives back just these two; otherwise the next shorter
one is tried, and where none fits, the last token taken is given up for a shorter
one. A row of tokens of which all neighbours agree is the row that merging the whole
word would give, and a position that once proved a dead end stays one, so the work
grows with the length of the word only.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightnet.llm.batches import blocks
from flightnet.llm.pieces import joined

# How the vocabulary's texts were split before its merges were learnt.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
# Words and neighbours remembered before the memory is started afresh.
REMEMBERED = 1 << 19
# Words of more characters aren't remembered, and longer texts are split bit by bit.
LONG_WORD, LONG_TEXT = 64, 1 << 22


class ByteVocabulary(dict):
    """The ids of every word asked for so far; asking for a new word encodes it."""

    def __init__(self, ranks: str):
        with open(ranks, "rb") as lines:
            ranked = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ids = {token.decode("latin-1"): rank for token, rank in ranked.items()}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        contents = [b""] * (max(self.tokens) + 1)
        for token, rank in ranked.items():
            contents[rank] = token
        self.contents = pa.array(contents, pa.binary())
        self.reach = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.shorter = {rank: self._prefix(token) for token, rank in self.ids.items()}
        self.fits: dict[tuple[int, int], bool] = {}

    def _prefix(self, token: str) -> int | None:
        """The longest other token that ``token`` starts with."""
        return next((self.ids[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in self.ids), None)

    def merged(self, text: str) -> list[int]:
        """Ids after merging the lowest-ranked neighbours, the first of equals, until none are left."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, len(self.contents)) for a, b in pairwise(parts)]
            lowest = min(ranks)
            if lowest == len(self.contents):
                break
            k = ranks.index(lowest)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [self.ids[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` in an encoded word."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word whose bytes are given as Latin-1 characters."""
        if word in self.ids:
            return [self.ids[word]]
        longest = lambda at: next(self.automaton.iter_long(word[at : at + self.reach]))[1]
        taken: list[int] = []
        at, dead, token = 0, set(), longest(0)
        while True:
            while token is not None and (at + len(self.tokens[token]) in dead or taken and not self.compatible(taken[-1], token)):
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = taken.pop()
                at -= len(self.tokens[token])
                continue
            taken.append(token)
            at += len(self.tokens[token])
            if at == len(word):
                return taken
            token = longest(at)

    def __missing__(self, word: str) -> list[int]:
        ids = self.encode_word(word.encode().decode("latin-1"))
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = SPLIT.findall(text) if len(text) < LONG_TEXT else (m[0] for m in SPLIT.finditer(text))
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32)


@lru_cache(maxsize=2)
def byte_vocabulary(ranks: str) -> ByteVocabulary:
    return ByteVocabulary(ranks)


def encode(texts: pa.Array, vocabulary: ByteVocabulary) -> pa.ListArray:
    ids = [vocabulary.encode(t) if t else np.zeros(0, np.int32) for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encoded(text: Column, ranks: str) -> Column:
    """Ids of ``text`` in the rank file ``ranks``; none for a null or empty text.

    The names of special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [encode(b["text"], byte_vocabulary(ranks)) for b in blocks([pa.RecordBatch.from_arrays([column], ["text"])], "text", 1 << 20)]
            yield pa.concat_arrays([*parts, pa.array([], pa.list_(pa.int32()))])

    return run(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that ``ids`` stand for, as binary; none for null. An id outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for k in range(0, len(column), 500):
                part = column.slice(k, 500)
                offsets = np.append(0, np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
                parts.append(joined(byte_vocabulary(ranks).contents.take(part.flatten()), offsets))
            yield pa.concat_arrays([*parts, pa.array([], pa.binary())])

    return run(ids)
