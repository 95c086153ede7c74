"""Packing: ids against the tokenizer's own, and no gap, overlap or lost piece."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from flightnet.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    for capacity in (7, 64, 1024):
        counts = {n: rng.randint(1, 400) for n in rng.sample(range(1, capacity + 1), min(capacity, 60))}
        rows, filled, sequences = packing.plan(counts, capacity), {}, set()
        ranks = {n: [] for n in counts}
        for length, first_rank, n, first, each, offset in rows:
            for k in range(n):
                ranks[length].append(first_rank + k)
                filled.setdefault(first + k // each, []).append((offset + k % each * length, length))
        assert all(sorted(ranks[n]) == list(range(counts[n])) for n in counts)
        for parts in filled.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= capacity
        total = sum(n * c for n, c in counts.items())
        assert len(filled) <= 1.25 * -(-total // capacity) + 1
        assert len(rows) <= 4 * capacity


def test_pieces_and_slots(spark):
    # Texts made up for the test; one spells the special token, one is very long.
    texts = ["the cat", None, "", "a <|endoftext|> b", "l'été\n\n  déjà vu  ", "word " * 5000, "the cat", "x" * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    want = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]
    rows = packing.pack(packing.token_pieces(docs, RANKS, capacity=100, with_ids=True), 100).collect()
    for i, ids in enumerate(want):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in mine for x in r.ids] == ids.tolist()
        assert [r.piece for r in mine] == list(range(len(mine)))
        assert all(r.length == 100 for r in mine[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in mine)
    for s in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 100


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, RANKS)).count() == 0
