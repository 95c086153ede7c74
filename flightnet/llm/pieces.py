"""A SentencePiece vocabulary as sorted hashes, and texts split where no piece reaches across.

Texts are read as the model's library reads them with an identity normaliser: a
blank is put in front, blanks become ``▁``, and pieces hold blanks only at their start.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from flightnet.llm.hashing import SpanHashes

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
# How far an unknown character ranks below the lowest piece.
UNKNOWN_PENALTY = 10.0


def code_points(words: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """A model's piece scores; whole numbers are merge ranks and become those of a Zipf law over the ranks."""
    if (scores == np.rint(scores)).all():
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        return (-np.log(ranks * (1 / ranks).sum())).astype(np.float32)
    return scores.astype(np.float32)


class PieceTable:
    """Scores and ids of the pieces by the hash of their characters."""

    def __init__(self, model: str):
        held = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(held.vocab_size())
        special = lambda i: held.is_control(i) or held.is_unknown(i) or held.is_byte(i) or held.is_unused(i)
        plain = [i for i in ids if not special(i)]
        pieces = [held.id_to_piece(i) for i in plain]
        ends = np.cumsum([len(p) for p in pieces])
        keys = SpanHashes(code_points(pieces)).spans(np.append(0, ends[:-1]), ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array(plain, np.int32)[order]
        self.scores = log_probabilities(np.array([held.get_score(i) for i in plain])).astype(np.float64)[order]
        self.longest = max(map(len, pieces))
        self.unknown = self.scores.min() - UNKNOWN_PENALTY
        self.of_byte = np.array([held.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        contents = [b""] * len(ids)
        for i, piece in zip(plain, pieces, strict=True):
            contents[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.of_byte):
            contents[i] = bytes([b])
        self.contents = pa.array(contents, pa.binary())
        # The ids of words met so far, as 32-bit numbers.
        self.segmented: dict[str, bytes] = {}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of the piece with each hash, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


@lru_cache(maxsize=2)
def piece_table(model: str) -> PieceTable:
    return PieceTable(model)


def pretokens(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of a block, the number of each word in turn, and where each text's words end.

    A null or empty text has no words.
    """
    words, ends = [], [0]
    for text in texts.to_pylist():
        if text:
            words += WORD.findall((" " + text).replace(" ", BLANK))
        ends.append(len(words))
    known = pa.array(words, pa.string()).dictionary_encode()
    return known.dictionary.to_pylist(), known.indices.to_numpy(), np.array(ends)


def utf8_sizes(points: np.ndarray) -> np.ndarray:
    return 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)


def joined(contents: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The contents of each list, put together."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), contents), pa.scalar(b"", pa.binary()))
