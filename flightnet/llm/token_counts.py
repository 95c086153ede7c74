"""Token counts under a SentencePiece vocabulary, without writing the tokens.

The different words of a block form a trie. Its nodes are visited by depth, all of
one depth together; a node's best score follows from those of the nodes up to one
piece above it, so words that begin alike share the work for their common prefix.
Counts at the nodes where words end are then summed for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightnet.llm.batches import blocks
from flightnet.llm.hashing import SpanHashes
from flightnet.llm.pieces import PieceTable, code_points, piece_table, pretokens, utf8_sizes


def word_counts(words: list[str], table: PieceTable) -> np.ndarray:
    """Number of tokens in the best segmentation of each word."""
    order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
    points = code_points(words[k] for k in order)
    sizes = np.array([len(words[k]) for k in order], np.int64)
    base = np.cumsum(sizes) - sizes
    spans, counts = SpanHashes(points), np.zeros(len(words), np.int64)
    # Of each node on the current level: best scores and token counts of the nodes above it, nearest first.
    scores = np.full((1, table.longest), -np.inf)
    tokens = np.zeros((1, table.longest), np.int64)
    scores[:, 0] = 0
    alive, node, depth = np.arange(len(words)), np.zeros(len(words), np.int64), 0
    while len(alive := alive[sizes[alive] > depth]):
        depth += 1
        # Sorted words with a common prefix stand together.
        prefix = spans.spans(base[alive], base[alive] + depth)
        fresh = np.append(True, prefix[1:] != prefix[:-1])
        word, parent = alive[fresh], node[alive[fresh]]
        reach = np.arange(1, min(depth, table.longest) + 1)[:, None]
        end = np.broadcast_to(base[word] + depth, (len(reach), len(word)))
        found = table.find(spans.spans(end - reach, end))
        score = np.where(found >= 0, table.scores[found], -np.inf)
        score[0] = np.where(found[0] >= 0, score[0], table.unknown)
        score += scores[parent, : len(reach)].T
        # Of equal totals the one with the longest last piece counts.
        pick = len(reach) - 1 - score[::-1].argmax(0)
        own = np.where((pick == 0) & (found[0] < 0), utf8_sizes(points[base[word] + depth - 1]), 1)
        best, total = score.max(0), tokens[parent, pick] + own
        scores = np.column_stack([best, scores[parent, :-1]])
        tokens = np.column_stack([total, tokens[parent, :-1]])
        node[alive] = np.cumsum(fresh) - 1
        ended = alive[sizes[alive] == depth]
        counts[order[ended]] = total[node[ended]]
    return counts


def count_tokens(texts: pa.Array, table: PieceTable) -> np.ndarray:
    words, used, ends = pretokens(texts)
    sums = np.append(0, np.cumsum(word_counts(words, table)[used]))
    return sums[ends[1:]] - sums[ends[:-1]]


def token_count(text: Column, model: str) -> Column:
    """Tokens of ``text`` in the vocabulary file ``model``; 0 for a null or empty text."""

    @F.arrow_udf("long")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [count_tokens(b["text"], piece_table(model)) for b in blocks([pa.RecordBatch.from_arrays([column], ["text"])], "text", 1 << 20)]
            yield pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]))

    return run(text)
