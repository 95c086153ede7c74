"""Removing passages that repeat anywhere in a corpus, to the byte.

A byte goes if it lies in a string of ``width`` bytes that also starts
somewhere else, in the same text or another. The work runs in four steps:

1. Content-chosen anchors (short byte strings) are counted over the corpus. A
   string that holds an anchor found once can't repeat, so such anchors cut each
   text into the segments that may; the rest of the text needs no sorting.
2. Segments are dealt out by range of their smallest anchor, which brings copies
   together and splits a very common passage over many tasks. Each shard gets a
   suffix array by Larsson-Sadakane refinement and common prefixes by Kasai's
   rule, which show what repeats inside the shard.
3. Each shard sends one sorted key for each different string of ``width`` bytes.
   Ranges of these keys are merged over all shards by binary search.
4. Answers return to the shards' segments and become byte spans of the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightnet.llm.batches import blocks, flat_bytes
from flightnet.llm.hashing import SpanHashes, mix

WIDTH = 400
# One position in 80 is an anchor; an anchor is the 40 bytes from there. Rarer anchors
# take less room, but more strings of 400 bytes then hold none and must be sorted.
ANCHOR_SPACING, ANCHOR_BYTES = 80, 40
# Bytes that name a text: enough to tell any number of texts apart, and no more, as every anchor carries them.
KEY_BYTES = 12
# Positions in a shard take 20 bits, so that two ranks and a position fit one sort key.
POSITION_BITS = 20
SHARD_BYTES = (1 << POSITION_BITS) - 2


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number, zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,)).copy()


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors that lie in one text, and their hashes."""
    words = words_at(data)
    at = np.flatnonzero(words * np.uint64(0x9E3779B97F4A7C15) < np.uint64((1 << 64) // ANCHOR_SPACING))
    ends = offsets[np.searchsorted(offsets, at, side="right")] if len(at) else at
    at = at[at + ANCHOR_BYTES <= ends]
    grams = np.zeros(len(at), np.uint64)
    for step in range(0, ANCHOR_BYTES, 8):
        grams = mix(grams + words[at + step])
    return at, grams


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        data, offsets = flat_bytes(batch["text"])
        at, grams = anchors(data, offsets)
        row = np.searchsorted(offsets, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams.view(np.int64)), batch["key"].take(pa.array(row)), pa.array(at - offsets[row])],
            ["gram", "key", "at"],
        )


def _segment_rows(width: int):
    """Cuts each text at its lone anchors and keeps the segments of at least ``width`` bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            out: list[tuple] = []
            data, offsets = flat_bytes(batch["text"])
            at, grams = anchors(data, offsets)
            for row, (key, lone) in enumerate(zip(batch["key"].to_pylist(), batch["lone"], strict=True)):
                first, end = offsets[row], offsets[row + 1]
                lone = np.sort(lone.values.to_numpy()) if lone.is_valid else np.zeros(0, np.int64)
                starts = np.concatenate([[0], lone + 1])
                ends = np.concatenate([lone + ANCHOR_BYTES - 1, [end - first]])
                for start, stop in zip(starts[ends - starts >= width], ends[ends - starts >= width], strict=True):
                    inside = grams[np.searchsorted(at, first + start) : np.searchsorted(at, first + stop - ANCHOR_BYTES + 1)]
                    order = int(inside.min() >> np.uint64(1)) if len(inside) else 0
                    # A piece must fit a shard; pieces overlap so that each string starts in one of them.
                    for cut in range(start, stop - width + 1, SHARD_BYTES // 2):
                        piece = data[first + cut : first + min(stop, cut + SHARD_BYTES // 2 + width - 1)]
                        out.append((key, int(cut), order, piece.tobytes()))
            if out:
                columns = list(zip(*out, strict=True))
                kinds = [pa.binary(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "at", "rank", "bytes"]
                )

    return run


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` bytes or more from each.

    Larsson-Sadakane refinement: positions start in groups of equal first bytes;
    each pass orders the groups that are still unsorted by the ranks of what
    follows, which doubles the sorted length, and leaves lone positions alone.
    """
    n, shift = len(data), np.uint64(POSITION_BITS)
    keep = np.uint64((1 << POSITION_BITS) - 1)
    sorted_by = 5
    keys = words_at(data).byteswap() >> np.uint64(64 - 8 * sorted_by)
    keys = np.sort(keys << shift | np.arange(n, dtype=np.uint64))
    order, slots, rank = np.zeros(n, np.int64), np.arange(n), np.zeros(n + 1, np.uint64)
    while True:
        members = (keys & keep).astype(np.int64)
        order[slots] = members
        heads = np.ones(len(keys), bool)
        heads[1:] = keys[1:] >> shift != keys[:-1] >> shift
        head = np.maximum.accumulate(np.where(heads, np.arange(len(keys)), 0))
        rank[members] = slots[head].astype(np.uint64) + np.uint64(1)
        alone = heads & np.append(heads[1:], True)
        slots = slots[~alone]
        if sorted_by >= depth or not len(slots):
            return order
        members = members[~alone]
        following = rank[np.minimum(members + sorted_by, n)]
        keys = np.sort(rank[members] << shift + shift | following << shift | members.astype(np.uint64))
        sorted_by *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, the bytes shared with the place before it, counted up to ``most``.

    Kasai's rule: going one position on in the text, at most one shared byte is
    lost. Equal stretches of the text are walked side by side.
    """
    n = len(data)
    shared = np.zeros(n, np.int64)
    if n < 2:
        return shared
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    words = np.append(words_at(data), np.zeros(8, np.uint64))
    stretch = max(1, int(np.sqrt(n)))
    at = np.arange(0, n, stretch)
    ends = np.minimum(at + stretch, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        here, there = np.minimum(at + length, n), np.minimum(other + length, n)
        differ = words[here] ^ words[there]
        lowest = differ & (~differ + np.uint64(1))
        more = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        length = np.where(other < 0, 0, np.minimum(length + more, np.minimum(most, n - np.maximum(at, other))))
        done = (differ != 0) | (length >= np.minimum(most, n - np.maximum(at, other))) | (other < 0)
        shared[at[done]] = length[done]
        at = at + done
        length = np.maximum(length - done, 0)
        if (at >= ends).any():
            going = at < ends
            at, ends, length = at[going], ends[going], length[going]
    return shared[order]


def _planes(values: np.ndarray) -> bytes:
    """Numbers with all first bytes together, then all second ones: sorted keys and small positions then compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true flags, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))


def _sorted_shards(width: int, ranges: int):
    """Finds what repeats in each shard, and the keys to hold against the other shards."""

    def shard(pieces: list[tuple], name: int) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
        sizes = np.array([len(p[2]) for p in pieces])
        offsets = np.cumsum(sizes) - sizes
        inside = np.zeros(len(data), bool)
        repeated = np.zeros(len(data), bool)
        for offset, size in zip(offsets, sizes, strict=True):
            inside[offset : offset + size - width + 1] = True
        # Kasai's rule needs the full order: ties left after ``width`` bytes would make unrelated strings equal.
        order = suffix_array(data, len(data))
        groups = np.cumsum(common_prefixes(data, order, width) < width)
        order, groups = order[inside[order]], groups[inside[order]]
        firsts = np.flatnonzero(np.diff(groups, prepend=-1))
        counts = np.diff(np.append(firsts, len(groups)))
        repeated[order[np.repeat(counts > 1, counts)]] = True
        chosen = order[firsts]
        keys = SpanHashes(data).spans(chosen, chosen + width)
        by = np.argsort(keys)
        keys, asks = keys[by], chosen[by].astype(np.int32)
        # Only strings that are lone in this shard wait for an answer; the others go without their places.
        lone = ~repeated[asks]
        bounds = np.array([(r << 64) // ranges for r in range(ranges)], np.uint64)
        rows = []
        for sent, places in ((keys[lone], asks[lone]), (keys[~lone], asks[:0])):
            cuts = np.append(np.searchsorted(sent, bounds), len(sent))
            rows += [(r, 0, _planes(sent[a:b]), _planes(places[a:b])) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        home = name % ranges
        rows.append((home, 1, b"", _runs(repeated).astype(np.int32).tobytes()))
        places = np.array([[p[1], o, s] for p, o, s in zip(pieces, offsets, sizes, strict=True)], np.int64)
        rows.append((home, 2, b"".join(p[0] for p in pieces), places.tobytes()))
        part, kind, keys_, values = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array([name] * len(rows), pa.int64()), pa.array(kind, pa.int32()), pa.array(keys_, pa.binary()), pa.array(values, pa.binary())],
            ["part", "shard", "kind", "keys", "values"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, held, pieces = (task.partitionId() if task else 0) << 32, 0, []
        for batch in batches:
            for piece in zip(*(batch[c].to_pylist() for c in ("key", "at", "bytes")), strict=True):
                if held + len(piece[2]) > SHARD_BYTES:
                    yield shard(pieces, name)
                    name, held, pieces = name + 1, 0, []
                pieces.append(piece)
                held += len(piece[2])
        if pieces:
            yield shard(pieces, name)

    return run


_SHARD_ROWS = "part int, shard long, kind int, keys binary, values binary"


def _merge(table: pa.Table) -> pa.Table:
    """Holds the sorted keys of one range against each other; the shards' own rows pass through."""
    kinds = table["kind"].to_numpy()
    asked = table.filter(pa.array(kinds == 0))
    runs = [_from_planes(k, np.uint64) for k in asked["keys"].to_pylist()]
    everything = np.sort(np.concatenate([*runs, np.zeros(0, np.uint64)]))
    found = []
    for run, asks in zip(runs, asked["values"].to_pylist(), strict=True):
        asks = _from_planes(asks, np.int32)
        run = run[: len(asks)]
        times = np.searchsorted(everything, run, side="right") - np.searchsorted(everything, run, side="left")
        found.append(asks[times > 1].tobytes())
    answers = asked.set_column(2, "kind", pa.array([3] * len(runs), pa.int32())).set_column(3, "keys", pa.array([b""] * len(runs), pa.binary())).set_column(4, "values", pa.array(found, pa.binary()))
    return pa.concat_tables([t.cast(table.schema) for t in (table.filter(pa.array(kinds != 0)), answers)])


def _spans(width: int):
    """Turns a shard's repeated strings into byte spans of the texts they stand in."""

    def run(table: pa.Table) -> pa.Table:
        by_kind: dict[int, list] = {1: [], 2: [], 3: []}
        for kind, keys, values in zip(table["kind"].to_pylist(), table["keys"].to_pylist(), table["values"].to_pylist(), strict=True):
            by_kind[kind].append((keys, values))
        keys, places = by_kind[2][0]
        places = np.frombuffer(places, np.int64).reshape(-1, 3)
        starts = np.zeros(places[-1, 1] + places[-1, 2], bool)
        for _, values in by_kind[1]:
            for a, b in np.frombuffer(values, np.int32).reshape(-1, 2):
                starts[a:b] = True
        for _, values in by_kind[3]:
            starts[np.frombuffer(values, np.int32)] = True
        out = []
        for i, (at, offset, size) in enumerate(places):
            spans = _runs(starts[offset : offset + size]).reshape(-1, 2)
            if len(spans):
                out.append((keys[KEY_BYTES * i : KEY_BYTES * (i + 1)], (spans + [at, at + width - 1]).ravel()))
        keys, spans = [k for k, _ in out], [s for _, s in out]
        return pa.table({"key": pa.array(keys, pa.binary()), "edges": pa.array(spans, pa.list_(pa.int64()))})

    return run


def repeated_spans(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(key, edges)``: where strings of ``width`` bytes that repeat lie in each text.

    ``rows`` are those of ``keyed``. ``edges`` holds the start and end byte of one span
    after the other; a text may have several rows, and their spans may overlap.
    """
    lone = (
        rows.select("key", "text")
        .mapInArrow(_anchor_rows, "gram long, key binary, at long")
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min("at").alias("at"))
        .where("n = 1")
        # Few anchors of a text meet before the shuffle, so plain rows take less room there than partial lists.
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_list("at").alias("lone"))
    )
    # All columns of the rows go along, so that one shuffle of the texts serves this join and the last one.
    segments = rows.join(lone, "key", "left").mapInArrow(_segment_rows(width), "key binary, at long, rank long, bytes binary")
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        segments.repartitionByRange("rank", "key", "at")
        .sortWithinPartitions("rank", "key", "at")
        .mapInArrow(_sorted_shards(width, ranges), _SHARD_ROWS)
        .groupBy("part")
        .applyInArrow(_merge, _SHARD_ROWS)
        .groupBy("shard")
        .applyInArrow(_spans(width), "key binary, edges array<long>")
    )


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` as ``row``, beside its ``text`` (empty if null) and a ``key`` of both.

    Copies of a text have keys of their own, so that a large group of them spreads
    over the tasks. Rows that are equal in all columns share a key and its spans.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(row.alias("row"), whole.alias("text"), F.substring(F.unhex(F.md5(F.concat(F.to_json(row), whole).cast("binary"))), 1, KEY_BYTES).alias("key"))


def _joined(edges: np.ndarray) -> np.ndarray:
    """The spans in order, those that touch or overlap as one."""
    spans = edges.reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[first, 0], reach[np.append(first[1:], True)]], 1)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        kept, removed = [], []
        for text, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["edges"], strict=True):
            spans = _joined(found.values.to_numpy()).tolist() if found.is_valid else []
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(kept, pa.binary()), pa.array(removed, kind)], ["row", "kept", "removed"]
        )


def without_repeats(docs: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """The other columns of ``docs`` as ``row``, the bytes ``kept`` of its text, and the spans ``removed``.

    A null text counts as empty, and a text shorter than ``width`` bytes is kept
    whole. What is kept may split a character whose bytes only partly repeat.
    """
    rows = keyed(docs, text)
    spans = repeated_spans(rows, width).groupBy("key").agg(F.flatten(F.collect_list("edges")).alias("edges"))
    added = StructType.fromDDL("kept binary, removed array<struct<start: bigint, end: bigint>>")
    schema = StructType(rows.select("row").schema.fields + added.fields)
    return rows.join(spans, "key", "left").select("row", "text", "edges").mapInArrow(_cut, schema)
