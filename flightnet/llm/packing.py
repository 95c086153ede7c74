"""Packing token sequences of a fixed capacity with little waste.

The plan is made over the histogram of piece lengths, which has at most as many
rows as a sequence has tokens, so it takes the same small work for any corpus.
Documents then take the planned slots by their rank among pieces of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightnet.llm.batches import blocks
from flightnet.session import materialize

CAPACITY = 1024
END_ID = 2
# How the byte-level vocabulary splits text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 20_000


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in the file ``ranks``, one base64 token and its id a line."""
    with open(ranks, "rb") as lines:
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=SPECIAL)


def _pieces(ranks: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_to_numpy
        for batch in blocks(batches, "text", 1 << 20):
            rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                tokens = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for number, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(tokens[start:end]))
                    if with_ids:
                        ids.append(tokens[start:end].astype(np.int32))
            columns = [batch["doc_id"].take(pa.array(rows, pa.int32())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def token_pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; all their pieces are full but
    the first. A null text counts as empty and gives one piece that holds ``end_id``.
    Rows that share a doc_id each give their own pieces.
    """
    added = "piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    schema = StructType(docs.select("doc_id").schema.fields + StructType.fromDDL(added).fields)
    return docs.select("doc_id", "text").mapInArrow(_pieces(ranks, capacity, end_id, with_ids), schema)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Gives rows ``(length, first_rank, n, first_sequence, per_sequence, offset)``: the
    ``n`` pieces of ``length`` from ``first_rank`` on go to consecutive sequences,
    ``per_sequence`` to each, from ``offset`` on. A length splits at most a few groups
    of equally filled sequences, so the plan stays within a few rows per length.
    """
    rows, sequences = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and number of sequences
    rooms: list[int] = []

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(room // length, left)
            used = min(n, left // each)
            rows.append((length, rank, used * each, first, each, capacity - room))
            leave(room - each * length, first, used)
            leave(room, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return rows


def ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """``pieces`` with their ``rank`` from 0 among those of equal length.

    Lengths that very many pieces share are ranked in groups, each shifted by the
    size of the groups before it.
    """
    groups = rows // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = (
        dealt.groupBy("length", "deal")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("deal")) - F.col("n"))
        .drop("n")
    )
    within = F.row_number().over(Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32"))
    return dealt.withColumn("within", within).join(before, ["length", "deal"]).withColumn("rank", F.col("within") + F.col("before") - 1).drop("within", "before", "deal")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Sequences are gapless from offset 0. An empty table gives no rows.
    """
    pieces = materialize(pieces)
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan(counts, capacity), "slot_length long, first_rank long, n long, first_sequence long, per_sequence long, first_offset long"
    )
    place = F.col("rank") - F.col("first_rank")
    # The plan has a few rows per length up to the capacity, so it is small for any corpus.
    return (
        ranked(pieces, sum(counts.values()))
        .join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n")))
        .select(
            *[pieces[c] for c in pieces.columns],
            (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
