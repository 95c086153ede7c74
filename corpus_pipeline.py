"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, as ``(spark, docs, folder)``, and returns
a DataFrame; every stage but the last keeps the columns of ``documents``. The result of
each is written as Parquet in the shared folder of ``spark.checkpoint.dir`` and read
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightnet.llm import packing, quality, queries, repeats, similar
from flightnet.session import scratch_path

# Passages that repeat from this many bytes on are removed: just under 50 words of prose.
PASSAGE_BYTES = 250


def with_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed rules and are no outliers."""
    whole = docs.withColumn("_text", F.col("text"))
    return quality.judged(whole, "_text").where("kept").select([f"row.{c}" for c in docs.columns])


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores below its limit."""
    score = queries.toxicity_model(spark, folder).score(F.col("text"))
    return docs.where(score < queries.TOXIC)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near copies, the document with the smallest id; one without an id only if none has one.

    Rows are told apart by all their columns, so different documents may share an id.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.unhex(F.md5(F.to_json(row).cast("binary"))).alias("row"))
    keyed = docs.withColumn("_key", key)
    first = similar.similar_texts(keyed, id="_key").where("_key = class_id").select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that occur elsewhere; documents with nothing left go."""
    cut = repeats.without_repeats(docs, width=PASSAGE_BYTES)
    # Where a removed passage splits a character, its stray bytes go too.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    rest = cut.where(F.octet_length("kept") > 0).select("row.*", text.alias("text"))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, placed in sequences of 1024."""
    return packing.pack(packing.token_pieces(docs, queries.vocabulary("byte_bpe_50k.tiktoken"), with_ids=True))


STAGES = [
    ("quality rules", with_quality),
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``folder``."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
