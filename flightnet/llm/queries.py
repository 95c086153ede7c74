"""The corpus operators applied to whole tables of a folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns one DataFrame over all their rows. Vocabulary
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightnet.llm import alignment, byte_tokens, licences, packing, quality, repeats, segmentation, similar, spots, token_counts, toxicity, warc, whitening
from flightnet.session import scratch_path


# A text with this score or more is taken as toxic.
TOXIC = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    removed = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0))
    return repeats.without_repeats(read(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 1024."""
    docs = read(spark, folder, "documents")
    placed = packing.pack(packing.token_pieces(docs, vocabulary("byte_bpe_50k.tiktoken")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the fixed rules and the outlier test."""
    return quality.judged(read(spark, folder, "documents")).select(
        "row.doc_id",
        *[f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
        "distance",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate class and its number of links."""
    return similar.similar_texts(read(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Trained on two thirds of the labels; the rest are held out to measure it."""
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train_on(read(spark, folder, "documents"), labels)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    model = toxicity_model(spark, folder)
    scored = read(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third comes from the next document."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    docs = spots.with_next(read(spark, folder, "documents").select("doc_id", text.alias("text")), ranges)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - third), F.substring(F.col("next_text"), F.lit(1), third))
    signed = docs.withColumn("edited", edited).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *[spots.signatures(F.col(c)).alias(name) for c, name in (("text", "own"), ("edited", "changed"), ("next_text", "next"))],
    )
    return signed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        spots.fingerprint(F.col("own")).alias("fingerprint"),
        spots.fingerprint(F.col("changed")).alias("edited_fingerprint"),
        spots.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        spots.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def alike_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of alike fingerprints and its number of links."""
    return spots.alike_texts(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back; equal payloads are stored once."""
    archives = scratch_path(spark, "archives")
    warc.write(warc.records(read(spark, folder, "pages")), archives)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    # What a response holds is measured again; a revisit has only its headers.
    return warc.read(spark, archives).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(F.col("payload")), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    docs = read(spark, folder, "documents")
    return licences.licence_notices(docs, *licences.train(docs))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    model = vocabulary("piece_bpe_32k.model")
    coded = read(spark, folder, "documents").select("doc_id", "text", segmentation.encoded(F.col("text"), model).alias("ids"))
    back = segmentation.decoded(F.col("ids"), model)
    return coded.select("doc_id", "ids", (back == F.coalesce("text", F.lit(""))).alias("exact"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many pieces every document takes."""
    model = vocabulary("piece_bpe_32k.model")
    return read(spark, folder, "documents").select("doc_id", token_counts.token_count(F.col("text"), model).alias("n_tokens"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut every document, and how common its pairs of tokens are."""
    aligned = alignment.align(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.with_link_counts(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 strongest components of all different ones, scaled to unit variance."""
    return whitening.whitened(read(spark, folder, "embeddings"))


def byte_level_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    coded = read(spark, folder, "documents").select("doc_id", byte_tokens.encoded(F.col("text"), ranks).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_tokens.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
