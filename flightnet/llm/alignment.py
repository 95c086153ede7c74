"""Alignment of two tokenizers: which tokens of one cover the same text as those of the other.

Both tokenizers cut the same bytes. Each token's start finds the token of the other
side that covers it; taken both ways this gives every overlap, and where overlapping
tokens end together, a group ends. All tokens of a group are linked with all tokens
of the other side in it. How many documents hold a link is counted over the whole
corpus: documents are aligned in blocks, each block keeps a dictionary of its
different links, and only these dictionaries are summed up and looked up again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightnet.llm.batches import blocks
from flightnet.llm.byte_tokens import byte_vocabulary
from flightnet.llm.packing import encoding
from flightnet.llm.pieces import joined, piece_table
from flightnet.session import scratch_path

BLOCK_BYTES = 1 << 20
# What may follow an id when groups are written out.
INSIDE, OTHER_SIDE, NEXT_GROUP, LAST = range(4)
# The fast byte-level library gives up on blank runs of about a million characters; longer texts take the other encoder.
LONG_TEXT = 1 << 16
# Of a group with more links than this, equal tokens are put together before linking.
WIDE = 256


@lru_cache(maxsize=2)
def _pieces(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


@lru_cache(maxsize=2)
def _byte_contents(ranks: str) -> pa.Array:
    held = encoding(ranks)
    return pa.array([held.decode_single_token_bytes(i) for i in range(held.n_vocab)], pa.binary())


@lru_cache(maxsize=2)
def _spelled(ids: int) -> pa.Array:
    """Every id in decimal with each separator."""
    return pa.array([f"{i}{mark}".encode() for i in range(ids) for mark in (",", "|", ";", "")], pa.binary())


def _byte_level(text: str, ranks: str) -> np.ndarray:
    if len(text) < LONG_TEXT:
        return encoding(ranks).encode_to_numpy(text, disallowed_special=())
    return byte_vocabulary(ranks).encode(text)


class Side:
    """The tokens that one tokenizer makes of a block's texts, in a row."""

    def __init__(self, ids: list[np.ndarray], contents: pa.Array):
        self.ids = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
        self.docs = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
        self.offsets = np.cumsum([0, *map(len, ids)])
        taken = contents.take(pa.array(self.ids))
        self.texts = joined(taken, self.offsets)
        self.ends = np.cumsum(pc.binary_length(taken).to_numpy(zero_copy_only=False), dtype=np.int64)
        self.starts = np.append(0, self.ends)[:-1]

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"start": self.starts, "doc": self.docs, name: np.arange(len(self.ids))})


def close_groups(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token ends a group, for both sides. The sides must cover equal bytes."""
    left, right = a.frame("a"), b.frame("b")
    overlaps = pd.concat([pd.merge_asof(left, right, on="start", by="doc"), pd.merge_asof(right, left, on="start", by="doc")])
    ends_a, ends_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    at_a, at_b = overlaps["a"].to_numpy(np.int64), overlaps["b"].to_numpy(np.int64)
    together = a.ends[at_a] == b.ends[at_b]
    ends_a[at_a[together]] = True
    ends_b[at_b[together]] = True
    return ends_a, ends_b


def spelled_groups(a: Side, b: Side, ends_a: np.ndarray, ends_b: np.ndarray) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.flatnonzero(ends_a), np.flatnonzero(ends_b)
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    codes = np.zeros(len(a.ids) + len(b.ids), np.int64)
    # A token stands behind all tokens of earlier groups; of its own group, side a comes first.
    codes[np.arange(len(a.ids)) + np.append(0, last_b + 1)[group_a]] = a.ids * 4 + np.where(ends_a, OTHER_SIDE, INSIDE)
    closing = np.where(ends_b, NEXT_GROUP, INSIDE)
    closing[b.offsets[1:][np.diff(b.offsets) > 0] - 1] = LAST
    codes[np.arange(len(b.ids)) + last_a[group_b] + 1] = b.ids * 4 + closing
    return joined(_spelled(int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1 | 0xFFFF).take(pa.array(codes)), a.offsets + b.offsets)


def _entries(ids: np.ndarray, group: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, groups and numbers of tokens; equal tokens of a wide group are one entry."""
    many = wide[group]
    if not many.any():
        return ids, group, np.ones(len(ids), np.int64)
    keys, times = np.unique(group[many] << 32 | ids[many], return_counts=True)
    groups = np.append(group[~many], keys >> 32)
    order = np.argsort(groups, kind="stable")
    return np.append(ids[~many], keys & 0xFFFFFFFF)[order], groups[order], np.append(np.ones((~many).sum(), np.int64), times)[order]


def links(a: Side, b: Side, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, id pair (``a << 32 | b``) and number of all links; a pair may come up several times."""
    group_a, group_b, n = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b, int(ends_a.sum())
    wide = np.bincount(group_a, minlength=n) * np.bincount(group_b, minlength=n) > WIDE
    doc = a.docs[ends_a]
    ids_a, group_a, times_a = _entries(a.ids, group_a, wide)
    ids_b, group_b, times_b = _entries(b.ids, group_b, wide)
    partners = np.bincount(group_b, minlength=n)
    first = np.cumsum(partners) - partners
    fan = partners[group_a]
    at_a = np.repeat(np.arange(len(ids_a)), fan)
    at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(fan) - fan - first[group_a], fan)
    return doc[group_a[at_a]], ids_a[at_a] << 32 | ids_b[at_b], times_a[at_a] * times_b[at_b]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each text's values; texts lie one after another up to their ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[ends])


def align_block(texts: pa.Array, ranks: str, model: str) -> dict[str, pa.Array]:
    """One value per text of every column that ``align`` adds, but the block's number."""
    whole = [f" {t}" if t else "" for t in texts.to_pylist()]
    ids_a = [_byte_level(t, ranks) if t else np.zeros(0, np.int64) for t in whole]
    ids_b = [np.array(i, np.int64) for i in _pieces(model).encode([t[1:] for t in whole], num_threads=1)]
    contents_a, contents_b = _byte_contents(ranks), piece_table(model).contents
    a, b = Side(ids_a, contents_a), Side(ids_b, contents_b)
    plain = pa.array([t.encode() for t in whole], pa.binary())
    same = pc.and_(pc.equal(a.texts, plain), pc.equal(b.texts, plain)).to_numpy(zero_copy_only=False)
    if not same.all():
        nothing = np.zeros(0, np.int64)
        a, b = (Side([i if s else nothing for i, s in zip(ids, same, strict=True)], c) for ids, c in ((ids_a, contents_a), (ids_b, contents_b)))
    ends = close_groups(a, b)
    doc, pair, times = links(a, b, *ends)
    place, pairs = pd.factorize(pair)
    keys, inverse = np.unique(doc * max(len(pairs), 1) + place, return_inverse=True)
    doc, place = keys // max(len(pairs), 1), keys % max(len(pairs), 1)
    times = np.bincount(inverse, weights=times, minlength=len(keys)).astype(np.int64)
    held = np.searchsorted(doc, np.arange(len(texts) + 1))
    # The dictionary stands with the first text of the block.
    dictionary = [[{"a": p >> 32, "b": p & 0xFFFFFFFF, "n_docs": n} for p, n in zip(pairs.tolist(), np.bincount(place, minlength=len(pairs)).tolist(), strict=True)]]
    lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(values, kind))
    return {
        "n_a": pa.array(np.diff(a.offsets), pa.int64()),
        "n_b": pa.array(np.diff(b.offsets), pa.int64()),
        "n_groups": pa.array(_sums(ends[0], a.offsets), pa.int64()),
        "n_links": pa.array(_sums(times, held), pa.int64()),
        "groups": spelled_groups(a, b, *ends).cast(pa.string()),
        "links": lists(place, pa.int32()),
        "times": lists(times, pa.int64()),
        "dictionary": pa.array(dictionary + [None] * (len(texts) - 1), pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "n_docs": pa.int64()}))),
    }


ADDED = "block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<int>, times array<bigint>, dictionary array<struct<a: int, b: int, n_docs: bigint>>"


def align(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Aligns byte-level BPE (rank file ``ranks``, side a) with SentencePiece (``model``, side b) on each text.

    Needs ``doc_id`` and ``text``; other columns are left out. Both sides encode a
    blank and the text; names of special tokens are ordinary text. A null or empty
    text has no tokens, nor has one whose bytes either side doesn't give back.
    Rows that share a doc_id are aligned each for itself.

    ``groups`` spells the groups as ``a1,a2|b1;a3|b2,b3``. ``links`` are places in the
    ``dictionary`` of the row's ``block``, each with its ``times``; the dictionary
    stands in one row of the block. ``with_link_counts`` uses up these columns.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(blocks(batches, "text", BLOCK_BYTES)):
            columns = align_block(batch["text"], ranks, model)
            block = pa.array(np.full(batch.num_rows, first + number))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], block, *columns.values()], ["doc_id", "block", *columns])

    schema = StructType(docs.select("doc_id").schema.fields + StructType.fromDDL(ADDED).fields)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds to ``aligned`` texts how common their links are in all of them.

    The count of an id pair is the number of texts that hold it linked. ``count_sum``
    sums it over a text's links; ``n_best`` is the number of links whose count is the
    highest of all pairs with the same id on side a, ties included.
    """
    spark, path = aligned.sparkSession, scratch_path(aligned.sparkSession, "aligned")
    # Blocks are numbered by task, so they must be fixed before they are read twice.
    aligned.write.parquet(path)
    aligned = spark.read.parquet(path)
    pairs = aligned.where("dictionary is not null").select("block", F.posexplode("dictionary").alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    path = scratch_path(spark, "link-counts")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    # At most one row for each id of side a's vocabulary.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    found = pairs.join(judged, ["a", "b"]).select(F.col("block").alias("of"), "place", "count", "best")
    kept = [c for c in aligned.columns if c not in ("links", "times", "dictionary")]
    schema = StructType(aligned.select(kept).schema.fields + StructType.fromDDL("n_best bigint, count_sum bigint").fields)

    def looked_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        count, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        place = known["place"].to_numpy()
        count[place], best[place] = known["count"].to_numpy(), known["best"].to_numpy()
        held = np.append(0, np.cumsum(pc.list_value_length(texts["links"]).to_numpy()))
        links, times = (pc.list_flatten(texts[c]).to_numpy() for c in ("links", "times"))
        sums = [pa.array(_sums(values[links] * times, held), pa.int64()) for values in (best, count)]
        return pa.Table.from_arrays([*texts.select(kept).columns, *sums], [*kept, "n_best", "count_sum"])

    return aligned.drop("dictionary").groupBy("block").cogroup(found.groupBy("of")).applyInArrow(looked_up, schema)
