"""Encoding, decoding and counting against the vocabulary's own library."""

from __future__ import annotations

import os
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from flightnet.llm import segmentation, token_counts
from flightnet.llm.pieces import piece_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    letters = "etaoinshrdlu éüñ\n日𝄞  .,$7"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(300)]
    return [None, "", " ", "  leading", "trailing  ", "the cat sat on the mat", " " * 40, "x" * 3000, "日本語 text\twith\x00odd", *made]


def fields(message: bytes):
    """Number, kind, value and raw bytes of each field of a serialised message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value

    while at < len(message):
        start, tag = at, number()
        kind = tag & 7
        size = number() if kind in (0, 2) else {1: 8, 5: 4}[kind]
        value = size if kind == 0 else message[at : at + size]
        at += 0 if kind == 0 else size
        yield tag >> 3, value, message[start:at]


def sized(tag: int, value: bytes) -> bytes:
    size, out = len(value), bytearray([tag])
    while size > 127:
        out.append(size & 127 | 128)
        size >>= 7
    return bytes(out) + bytes([size]) + value


def unigram_library() -> sentencepiece.SentencePieceProcessor:
    """The library with the same pieces and scores, as a unigram model."""
    table, merges, out, index = piece_table(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL), b"", 0
    scores = dict(zip(table.ids.tolist(), table.scores.tolist(), strict=True))
    for name, value, raw in fields(open(MODEL, "rb").read()):
        if name == 1:  # a piece, whose field 2 is the score
            parts = [r for n, _, r in fields(value) if n != 2]
            raw = sized(10, b"".join(parts) + b"\x15" + struct.pack("<f", scores.get(index, 0.0)))
            index += 1
        elif name == 2:  # trainer settings, whose field 3 is the kind of model
            raw = sized(18, b"".join(r for n, _, r in fields(value) if n != 3) + b"\x18\x01")
        out += raw
    assert index == merges.vocab_size()
    return sentencepiece.SentencePieceProcessor(model_proto=out)


def test_equals_the_unigram_library(texts):
    library, table = unigram_library(), piece_table(MODEL)
    # A long run of one character has several best segmentations, which rounding orders.
    texts = [t for t in texts if len(set(t or "ab")) > 1]
    got = segmentation.encode(pa.array(texts), table).to_pylist()
    assert got == [library.encode(t or "") for t in texts]
    assert token_counts.count_tokens(pa.array(texts), table).tolist() == [len(ids) for ids in got]


def test_round_trip_on_spark(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    rows = docs.select("text", segmentation.encoded(F.col("text"), MODEL).alias("ids"), token_counts.token_count(F.col("text"), MODEL).alias("n"))
    for r in rows.select("*", segmentation.decoded(F.col("ids"), MODEL).alias("back")).collect():
        assert r.back == (r.text or "") and r.n == len(r.ids)
    assert rows.limit(0).count() == 0
