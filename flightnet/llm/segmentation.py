"""Encoding texts to the best-scoring pieces of a SentencePiece vocabulary, and back.

Each different word is segmented once and remembered for later texts. Words of equal length advance
together: every character step looks up the hashes of all substrings that end there
among the sorted piece keys, takes the best total score and stores where it came
from. With a unigram model this is its library's own encoding. A model trained by
merges only ranks its pieces; it is read as a unigram model whose probabilities fall
with the rank, which may segment differently from replaying the merges. Decoding is
exact for either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightnet.llm.batches import blocks
from flightnet.llm.hashing import SpanHashes
from flightnet.llm.pieces import PieceTable, code_points, joined, piece_table, pretokens

# Words remembered from block to block before the memory is started afresh; longer words aren't.
REMEMBERED, LONG_WORD = 1 << 19, 64


def best_pieces(words: list[str], table: PieceTable) -> list[np.ndarray]:
    """Ids of the best segmentation of each word; unknown characters become byte pieces."""
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    sizes = np.array([len(w) for w in words])
    for length in np.unique(sizes):
        rows = np.flatnonzero(sizes == length)
        points = code_points(words[r] for r in rows)
        spans, base = SpanHashes(points), np.arange(len(rows)) * length
        best = np.zeros((length + 1, len(rows)))
        came = np.zeros((length + 1, len(rows)), np.int64)
        took = np.zeros((length + 1, len(rows)), np.int64)
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - table.longest), end)
            found = table.find(spans.spans(base + starts[:, None], np.broadcast_to(base + end, (len(starts), len(rows)))))
            score = np.where(found >= 0, table.scores[found], -np.inf)
            score[-1] = np.where(found[-1] >= 0, score[-1], table.unknown)
            score += best[starts]
            pick = score.argmax(0)
            best[end], came[end], took[end] = score.max(0), starts[pick], found[pick, np.arange(len(rows))]
        for row, ids in zip(rows, _walked_back(came, took, points, table), strict=True):
            out[row] = ids
    return out


def _walked_back(came: np.ndarray, took: np.ndarray, points: np.ndarray, table: PieceTable) -> list[np.ndarray]:
    """The ids along the best way to the end of each word; all words of ``points`` go back together."""
    length, n = len(came) - 1, came.shape[1]
    words, at, steps = np.arange(n), np.full(n, length), []
    while len(words):
        piece, before = took[at, words], came[at, words]
        ids = np.full(n, -1, np.int64)
        # An unknown character is marked by its number until its bytes take its place.
        ids[words] = np.where(piece >= 0, table.ids[piece], -2 - points[words * length + before].astype(np.int64))
        steps.append(ids)
        words, at = words[before > 0], before[before > 0]
    ways = np.array(steps[::-1]).T
    held = ways != -1
    out = np.split(ways[held].astype(np.int32), np.cumsum(held.sum(1))[:-1])
    for k in np.flatnonzero((ways < -1).any(1)):
        out[k] = np.concatenate([table.of_byte[list(chr(-2 - i).encode())] if i < 0 else [i] for i in out[k].tolist()]).astype(np.int32)
    return out


def encode(texts: pa.Array, table: PieceTable) -> pa.ListArray:
    words, used, ends = pretokens(texts)
    known = table.segmented
    if len(known) > REMEMBERED:
        known.clear()
    new = [w for w in words if w not in known]
    found = dict(zip(new, map(np.ndarray.tobytes, best_pieces(new, table)), strict=True))
    ids = [known[w] if w in known else found[w] for w in words]
    known.update((w, i) for w, i in found.items() if len(w) <= LONG_WORD)
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))).take(pa.array(used))
    sizes = np.append(0, np.cumsum(pieces.value_lengths().to_numpy(zero_copy_only=False)))
    return pa.ListArray.from_arrays(pa.array(sizes[ends], pa.int32()), pieces.flatten())


def decode(ids: pa.ListArray, table: PieceTable) -> pa.Array:
    """The text of each list of ids; bytes that form no character are replaced."""
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    whole = joined(table.contents.take(ids.flatten()), offsets).to_pylist()
    return pa.array([t.decode(errors="replace").removeprefix(" ") for t in whole], pa.string())


def encoded(text: Column, model: str) -> Column:
    """Ids of ``text`` in the vocabulary file ``model``; none for a null or empty text."""

    @F.arrow_udf("array<int>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [encode(b["text"], piece_table(model)) for b in blocks([pa.RecordBatch.from_arrays([column], ["text"])], "text", 1 << 20)]
            yield pa.concat_arrays([*parts, pa.array([], pa.list_(pa.int32()))])

    return run(text)


def decoded(ids: Column, model: str) -> Column:
    """The text that ``ids`` stand for; a ``▁`` of the original comes back as a blank."""

    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [decode(column.slice(k, 500), piece_table(model)) for k in range(0, len(column), 500)]
            yield pa.concat_arrays([*parts, pa.array([], pa.string())])

    return run(ids)
