"""Texts whose word n-grams overlap: a Jaccard join through MinHash bands.

The number of bands and of hashes in each follows from the wanted recall. Texts
meet where a band's hashes agree, and each pair that meets is verified on its full
n-gram sets. Texts with equal sets are one class throughout, so a thousand copies
cost as much as one. A pair is counted in the first band where it meets, and links
are summed where they are found, so no list of pairs is ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet.llm.batches import blocks
from flightnet.llm.hashing import mix
from flightnet.llm.words import shingles, word_hashes
from flightnet.operators.components import component_labels
from flightnet.session import materialize

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
# Members of a bucket that are compared at once; larger buckets go block by block.
BLOCK = 256
# N-gram sets handed to one task at a time.
TOGETHER = 2000


def banding(threshold: float, recall: float, most_bands: int = 16) -> tuple[int, int]:
    """Bands, and hashes in each: the strictest bands that still find a pair at ``threshold`` with ``recall``."""
    best = (1, 1)
    for rows in range(1, 33):
        missed = math.log1p(-min(threshold**rows, 1 - 1e-12))
        bands = max(1, math.ceil(math.log(1 - recall) / missed))
        # Low thresholds need many bands of a single hash; recall comes first.
        if rows == 1 or bands <= most_bands:
            best = (bands, rows)
    return best


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of band hashes for each n-gram set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(sets), bands), np.uint64)
    for k, factor in enumerate(factors):
        values = flat * factor
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        band = k // rows
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(values, starts) + np.uint64(band + 1))
    return keys


def _node(grams: np.ndarray) -> bytes:
    """Sixteen bytes that name an n-gram set."""
    return np.array([len(grams) + mix(grams).sum(), np.bitwise_xor.reduce(mix(grams * np.uint64(3)))], np.uint64).tobytes()


def _signatures(words: int, bands: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingles(*word_hashes(batch["text"]), words)
            keys = band_keys(sets, bands, rows).view(np.int64)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([_node(s) for s in sets], pa.binary()), flat], ["id", "node", "bands"])

    return run


def _gram_rows(words: int):
    """Reads a class's n-gram set from the text of its first row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingles(*word_hashes(batch["text"]), words)
            # Rows that share an id may hold other texts.
            same = [_node(s) == node for s, node in zip(sets, batch["node"].to_pylist(), strict=True)]
            grams = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["copies"], batch["buckets"], grams], ["node", "copies", "buckets", "grams"]).filter(pa.array(same))

    return run


def compare(grams: list[np.ndarray], copies: np.ndarray, buckets: np.ndarray, sides: np.ndarray, across: bool, bucket: int, threshold: float):
    """Links inside one block of a bucket, or ``across`` two of its blocks, which ``sides`` tells apart.

    Gives for each member the rows it is linked to and the first member of its
    linked group. ``buckets`` has the buckets of each member, zeros to fill up; only
    pairs that meet here first count.
    """
    sizes = np.array([len(g) for g in grams])
    starts = np.cumsum(sizes) - sizes
    _, terms = np.unique(np.concatenate(grams), return_inverse=True)
    flags = np.zeros(terms.max() + 1, np.int32)
    links, roots = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for i in range(len(grams) - 1):
        mine = terms[starts[i] : starts[i] + sizes[i]]
        flags[mine] = 1
        shared = np.add.reduceat(flags[terms[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        flags[mine] = 0
        near = shared >= threshold * (sizes[i] + sizes[i + 1 :] - shared)
        if across:
            near &= sides[i + 1 :] != sides[i]
        others = np.flatnonzero(near) + i + 1
        if len(others):
            common = (buckets[others][:, :, None] == buckets[i]) & (buckets[others] != 0)[:, :, None]
            first = np.where(common.any(2), buckets[others], np.iinfo(np.int64).max).min(1)
            others = others[first == bucket]
        if len(others):
            links[i] += copies[others].sum()
            links[others] += copies[i]
            joined = np.isin(roots, roots[np.append(others, i)])
            roots[joined] = roots[joined].min()
    return links, roots


def _compared(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names = [table[c].to_numpy() for c in ("bucket", "low", "high")]
        order = np.lexsort(names)
        cuts = np.flatnonzero(np.any([np.diff(n[order]) != 0 for n in names], axis=0)) + 1
        sides, copies = table["side"].to_numpy(), table["copies"].to_numpy()
        nodes, lists, packed = table["node"], table["buckets"], table["grams"]
        out: list[tuple] = []
        for rows in np.split(order, cuts):
            ids = [nodes[int(r)].as_py() for r in rows]
            # Repeated rows of a table bring the same class twice.
            rows = rows[np.sort(np.unique(np.array(ids), return_index=True)[1])] if len(set(ids)) < len(ids) else rows
            ids = [nodes[int(r)].as_py() for r in rows]
            own = [lists[int(r)].values.to_numpy() for r in rows]
            buckets = np.zeros((len(rows), max(map(len, own))), np.int64)
            for k, values in enumerate(own):
                buckets[k, : len(values)] = values
            grams = [np.frombuffer(packed[int(r)].as_buffer(), np.uint64) for r in rows]
            across = names[1][rows[0]] != names[2][rows[0]]
            links, roots = compare(grams, copies[rows], buckets, sides[rows], across, int(names[0][rows[0]]), threshold)
            out += [(ids[k], ids[roots[k]], int(links[k])) for k in np.flatnonzero(links)]
        node, root, n = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"node": pa.array(node, pa.binary()), "root": pa.array(root, pa.binary()), "links": pa.array(n, pa.int64())})

    return run


def similar_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """``(id, class_id, n_links)`` for each row of ``docs``.

    ``n_links`` counts the other rows whose word n-gram sets have a Jaccard
    similarity of ``threshold`` or more, and ``class_id`` is the smallest id among all
    rows that such links connect. Words are compared in lower case. A text of fewer
    than ``words`` words is one n-gram; null texts and texts without words equal each
    other. Each repeated row is a row of its own. Rows without an id keep a null
    class and link nothing.
    """
    bands, rows = banding(threshold, recall)
    named = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    signed = materialize(named.where("id IS NOT NULL").mapInArrow(_signatures(words, bands, rows), f"id {kind}, node binary, bands array<long>"))
    classes = materialize(
        signed.groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    )
    members = classes.select("node", F.explode(F.array_distinct("bands")).alias("bucket"))
    # Bands often gather the same members again; one bucket of each such set is enough.
    alike = [F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64("node", F.lit(1)))]
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), alike[0].alias("a"), alike[1].alias("b")).where("n > 1")
    buckets = materialize(buckets.groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    met = materialize(members.join(buckets, "bucket"))
    of_class = met.groupBy("node").agg(F.collect_list(F.struct("bucket", "n")).alias("met"))
    wanted = classes.select("id", "node", "copies").join(of_class, "node")
    shown = (
        named.join(wanted.select("id", "node", "copies", F.col("met.bucket").alias("buckets")), "id")
        .select("text", "node", "copies", "buckets")
        .mapInArrow(_gram_rows(words), "node binary, copies long, buckets array<long>, grams binary")
    )
    sizes = met.select("node", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    placed = sizes.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    placed = placed.select("node", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    tasks = placed.count() // TOGETHER + 1
    found = materialize(
        shown.join(placed, "node")
        .groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks)).alias("task"))
        .applyInArrow(_compared(threshold), "node binary, root binary, links long")
    )
    labels = component_labels(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    grouped = classes.join(labels, classes["node"] == labels["id"], "left").select(
        classes["node"], classes["id"], "copies", F.coalesce("component", "node").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("id").alias("class_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = grouped.join(firsts, "component").join(links, "node", "left").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    unnamed = named.where("id IS NULL").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.select("id", "node").join(known, "node").select("id", "class_id", "n_links").unionByName(unnamed).withColumnRenamed("id", id)
