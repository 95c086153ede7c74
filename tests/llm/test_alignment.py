from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from .plain_texts import TEXTS
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flightnet.llm import alignment, queries

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    assert set(letters) == set(ByteLevel.alphabet())
    return letters


def expected(texts: list[str | None]) -> list[tuple]:
    """Counts and written groups of each text, one token after another."""
    a_side = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side, letters = sentencepiece.SentencePieceProcessor(model_file=MODEL), byte_of_letter()
    piece = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    all_groups = []
    for text in texts:
        groups = []
        if text:
            whole = f" {text}".encode()
            a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids]
            b = [(i, piece(i)) for i in b_side.encode(text)]
            if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
                a, b = a[::-1], b[::-1]
                while a:
                    ids_a, ids_b, ahead = [], [], 0
                    while not ids_a or ahead:
                        side, ids, sign = (a, ids_a, 1) if ahead <= 0 else (b, ids_b, -1)
                        i, covered = side.pop()
                        ids.append(i)
                        ahead += sign * len(covered)
                    groups.append((ids_a, ids_b))
        all_groups.append(groups)
    links = [Counter((x, y) for ga, gb in groups for x in ga for y in gb) for groups in all_groups]
    held = Counter(pair for counts in links for pair in counts)
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [
        (
            sum(len(ga) for ga, _ in groups),
            sum(len(gb) for _, gb in groups),
            len(groups),
            counts.total(),
            sum(n for pair, n in counts.items() if held[pair] == highest[pair[0]]),
            sum(n * held[pair] for pair, n in counts.items()),
            ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in groups),
        )
        for groups, counts in zip(all_groups, links, strict=True)
    ]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def test_odd_texts_are_aligned_as_token_by_token(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(3)
    found = alignment.with_link_counts(alignment.align(rows, RANKS, MODEL)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in COLUMNS) for r in found] == expected(TEXTS)
    assert alignment.with_link_counts(alignment.align(rows.limit(0), RANKS, MODEL)).count() == 0


def test_wide_groups_are_linked_in_full():
    """Sides whose tokens of 3 and 2 bytes rarely end together, made up to give groups of many equal tokens."""
    import numpy as np
    import pyarrow as pa

    contents = pa.array([b"abc", b"ab", b"c" * 61, b"d" * 2, b"d" * 3], pa.binary())
    a = alignment.Side([np.array([3] * 60 + [4])], contents)
    b = alignment.Side([np.array([4] * 41)], contents)
    # 123 equal bytes; the sides end together after every sixth byte.
    ends = alignment.close_groups(a, b)
    assert ends[0].sum() == ends[1].sum() == 21
    before = alignment.WIDE
    try:
        found = []
        for alignment.WIDE in (0, 1 << 30):
            doc, pair, times = alignment.links(a, b, *ends)
            sums = Counter()
            for p, t in zip(pair.tolist(), times.tolist(), strict=True):
                sums[p] += t
            found.append(sums)
    finally:
        alignment.WIDE = before
    assert found[0] == found[1] and found[0].total() == 20 * 3 * 2 + 1


def test_whole_documents(spark, sf001):
    docs = queries.read(spark, sf001, "documents").orderBy("doc_id").collect()
    found = queries.aligned_tokenizers(spark, sf001).orderBy("doc_id").collect()
    digests = [(*e[:6], hashlib.sha256(e[6].encode()).hexdigest() if e[6] else "") for e in expected([d["text"] for d in docs])]
    assert [tuple(r[c] for c in [*COLUMNS[:6], "groups_sha256"]) for r in found] == digests
