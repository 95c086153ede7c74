"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightnet.llm.batches import flat_bytes
from flightnet.llm.hashing import SpanHashes, mix


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The white-space separated, lower-cased words of all texts, and where each text's words start and end.

    A null text counts as empty. A text without words has one empty word.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts.fill_null(""))))
    return words.flatten(), np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that ``split_words`` gives, and the same ends."""
    words, ends = split_words(texts)
    data, offsets = flat_bytes(words)
    return SpanHashes(data).spans(offsets[:-1], offsets[1:]), ends


def shingles(hashes: np.ndarray, ends: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words is one run.
    """
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = mix(runs + hashes[k : k + len(runs)])
    out = []
    for start, end in zip(ends, ends[1:], strict=False):
        if end - start >= size:
            out.append(np.unique(runs[start : end - size + 1]))
        else:
            whole = np.zeros(1, np.uint64)
            for h in hashes[start:end]:
                whole = mix(whole + h)
            out.append(whole)
    return out
