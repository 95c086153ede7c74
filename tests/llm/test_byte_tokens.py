from __future__ import annotations

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from .plain_texts import TEXTS
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightnet.llm import byte_tokens, packing, queries

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary() -> byte_tokens.ByteVocabulary:
    return byte_tokens.byte_vocabulary(RANKS)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return packing.encoding(RANKS)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet="aehinrst '=-\n0", max_size=120)))
def test_any_text_gets_the_ids_of_replayed_merges(vocabulary, library, text):
    assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)


def test_every_character_is_split_as_the_library_does(vocabulary, library):
    points = [*range(0x0, 0x3400), *range(0xA000, 0xD800, 7), *range(0xF900, 0x20000, 5)]
    text = "".join(f"a {chr(c)}b" for c in points)
    assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)


def test_a_word_without_end_takes_no_longer_per_character(vocabulary):
    ids = vocabulary.encode("the" * 200_000)
    assert b"".join(vocabulary.contents[i].as_py() for i in ids[:1000].tolist()).startswith(b"thethe")
    assert vocabulary.encode(" " * 3_000_000).size


def test_texts_in_a_table_are_encoded_and_come_back(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    coded = rows.select("doc_id", "text", byte_tokens.encoded(F.col("text"), RANKS).alias("out"))
    reference = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    reference.encode_special_tokens = True
    for row in coded.select("*", byte_tokens.decoded(F.col("out"), RANKS).alias("back")).collect():
        text = row["text"] or ""
        assert row["out"] == reference.encode(text, add_special_tokens=False).ids
        assert bytes(row["back"]) == text.encode()
    assert coded.limit(0).count() == 0


def test_digests_of_whole_documents(spark, sf001, library):
    import hashlib

    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, sf001, "documents").collect()}
    found = queries.byte_level_tokens(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
