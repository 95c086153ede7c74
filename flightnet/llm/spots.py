"""SpotSigs fingerprints: what follows the common words of a text.

Common words stand all over natural prose but hardly in menus, tables or lists. A
signature is a run of common words and the two content words after it; a text's
fingerprint is its set of signatures, and likeness is the Jaccard similarity of two
such sets. Sets whose sizes differ too much can't be alike, so a length class tells
which fingerprints are worth comparing. Everything is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightnet.operators.components import component_labels
from flightnet.session import materialize

THRESHOLD = 0.8
# Signatures are counted in so many groups, few enough to hand the counts to every task.
COUNTERS = 1 << 18
# Sets that are compared at once; where more meet, they go block by block.
BLOCK = 128
# Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from "
    "der die und den von zu das mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les en un du une que pour est par qui dans avec sur pas au "
    "el y los se del las por con no su para es al lo"
).split()


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as 32-bit numbers.

    A text without common words has one that stands for the whole text, so that only
    an equal text is like it. A null text counts as empty.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(whole), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Common words are glued to what follows: " out_of_the_house ".
    glued = F.regexp_replace(words, f"(?<= )({'|'.join(COMMON_WORDS)}) (?=[^ ])", "$1_")
    parts = F.split(F.trim(glued), " ")

    def found(parts: Column) -> Column:
        def signature(word: Column, i: Column) -> Column:
            following = F.substring_index(F.coalesce(F.get(parts, i + 1), F.lit("")), "_", -1)
            return F.when(F.contains(word, F.lit("_")), F.shiftrightunsigned(F.xxhash64(word, following), 32))

        return F.array_sort(F.array_distinct(F.filter(F.transform(parts, signature), lambda s: s.isNotNull())))

    # A one-element transform names the words, so that they are split once.
    own = F.transform(F.array(parts), found)[0]
    return F.transform(F.array(own), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.shiftrightunsigned(F.xxhash64(whole), 32))))[0]


def fingerprint(signatures: Column) -> Column:
    """A signature set as text, eight hexadecimal digits for each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def length_class(signatures: Column, threshold: float) -> Column:
    """Sets with a likeness of ``threshold`` or more are in the same length class or in neighbouring ones."""
    # The small addition keeps rounding from moving a size on the edge of a class to the one below.
    return F.floor(F.log(F.size(signatures)) / -math.log(threshold) + 1e-9).cast("int")


def alike(a: Column, b: Column, threshold: float) -> Column:
    """Whether two sets reach ``threshold``; intersects them only if their sizes allow it."""
    return F.when(_sizes_fit(F.size(a), F.size(b), threshold), likeness(a, b) >= threshold).otherwise(False)


def _sizes_fit(a: Column, b: Column, threshold: float) -> Column:
    return F.least(a, b) / F.greatest(a, b) >= threshold


def _linked(members: Column, bucket: Column, across: Column, threshold: float) -> Column:
    """For each member the places of those it is linked to; a pair counts only in the first bucket where it meets."""
    places = F.sequence(F.lit(0), F.size(members) - 1)

    def of(a: Column, at: Column) -> Column:
        def near(place: Column) -> Column:
            b = F.get(members, place)
            first = F.get(F.array_intersect(a["buckets"], b["buckets"]), F.lit(0)) == bucket
            return (place != at) & (~across | (a["side"] != b["side"])) & first & alike(a["own"], b["own"], threshold)

        return F.filter(places, near)

    return F.transform(members, of)


def _roots(linked: Column) -> Column:
    """For each place of ``linked`` the first place that links connect it to."""

    def joined(roots: Column, own: Column) -> Column:
        return F.transform(roots, lambda r: F.when(F.array_contains(own, r), F.array_min(own)).otherwise(r))

    def step(roots: Column, links: Column) -> Column:
        own = F.array_distinct(F.transform(links["to"], lambda place: F.get(roots, place)))
        return F.when(F.size(links["to"]) > 1, F.transform(F.array(own), lambda o: joined(roots, o))[0]).otherwise(roots)

    with_self = F.transform(linked, lambda to, at: F.struct(F.concat(F.array(at), to).alias("to")))
    return F.aggregate(with_self, F.sequence(F.lit(0), F.size(linked) - 1), step)


def alike_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``(id, class_id, n_links)`` for each row of ``docs``.

    ``n_links`` counts the other rows whose fingerprints have a likeness of
    ``threshold`` or more, which lies between 0 and 1; ``class_id`` is the smallest id
    among all rows that such links connect. Texts with equal fingerprints are compared
    once for all of them. Rows without an id keep a null class and link nothing.

    In the order of rarity, two sets that are alike share one of their first
    signatures; how many of these must be looked at follows from the set's size. Sets
    meet there if their length classes are equal or neighbours. Those that meet are
    compared block by block, and only their links are summed, so no pair is written out.
    """
    named = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    signed = named.where("id IS NOT NULL").select("id", signatures(F.col("text")).alias("own"))
    signed = materialize(signed.select("id", F.unhex(F.md5(fingerprint(F.col("own")).cast("binary"))).alias("node"), "own"))
    sets = signed.groupBy("node").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("own").alias("own"))
    sets = materialize(sets.withColumn("number", F.monotonically_increasing_id()))

    # Any order that is the same for all sets finds every pair; counts shared by a few signatures are near enough to put rare ones first.
    counter = lambda s: F.pmod(s, F.lit(COUNTERS)).cast("int")
    counted = sets.select(F.explode("own").alias("signature")).groupBy(counter(F.col("signature")).alias("id")).agg(F.count(F.lit(1)).alias("times"))
    all_counts = docs.sparkSession.range(COUNTERS).select(F.col("id").cast("int")).join(counted, "id", "left").select("id", F.coalesce("times", F.lit(0)).alias("times"))
    times = all_counts.agg(F.sort_array(F.collect_list(F.struct("id", "times")))["times"].alias("times"))
    by_rarity = F.sort_array(F.transform("own", lambda s: F.struct(F.get("times", counter(s)).alias("times"), s.alias("signature"))))
    n = F.size("own")
    firsts = F.slice(by_rarity, F.lit(1), n - F.ceil(threshold * n - 1e-9).cast("int") + 1)
    rare = sets.crossJoin(F.broadcast(times)).select("number", length_class(F.col("own"), threshold).alias("length"), firsts["signature"].alias("rare"))
    # Each set waits in its own length class and in the one below.
    waits = lambda below: F.transform("rare", lambda s: F.xxhash64(s, F.col("length") - below))
    members = materialize(rare.select("number", F.explode(F.array_distinct(F.concat(waits(0), waits(1)))).alias("bucket")))
    # Many signatures gather the same sets again; one bucket for each such gathering is enough.
    same = [F.bit_xor(F.xxhash64("number")), F.bit_xor(F.xxhash64("number", F.lit(1)))]
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), same[0].alias("a"), same[1].alias("b")).where("n > 1")
    buckets = materialize(buckets.groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    met = materialize(members.join(buckets, "bucket"))

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = met.select("number", "bucket", F.pmod(F.xxhash64("number"), blocks).cast("int").alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    placed = placed.select("number", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    of_set = met.groupBy("number").agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))
    shown = sets.select("number", "copies", "own").join(of_set, "number").join(placed, "number")
    together = shown.groupBy("bucket", "low", "high").agg(F.collect_list(F.struct("number", "copies", "side", "buckets", "own")).alias("members"))
    linked = together.where(F.size("members") > 1).withColumn("linked", _linked(F.col("members"), F.col("bucket"), F.col("low") != F.col("high"), threshold))
    linked = linked.where(F.exists("linked", lambda to: F.size(to) > 0)).select("members.number", "members.copies", "linked", _roots(F.col("linked")).alias("roots"))
    total = lambda to: F.aggregate(to, F.lit(0).cast("long"), lambda sum, place: sum + F.get("copies", place))
    row = F.transform("linked", lambda to, at: F.struct(F.get("number", at).alias("number"), F.get("number", F.get("roots", at)).alias("root"), total(to).alias("links")))
    found = materialize(linked.select(F.inline(row)).where("links > 0"))

    labels = component_labels(found.select(F.col("number").alias("u"), F.col("root").alias("v"))).withColumnRenamed("id", "number")
    grouped = sets.select("number", "node", "first_id", "copies").join(labels, "number", "left").withColumn("component", F.coalesce("component", "number"))
    heads = materialize(grouped.groupBy("component").agg(F.min("first_id").alias("class_id")))
    links = found.groupBy("number").agg(F.sum("links").alias("links"))
    known = grouped.join(heads, "component").join(links, "number", "left")
    known = materialize(known.select("node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    unnamed = named.where("id IS NULL").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.select("id", "node").join(known, "node").select("id", "class_id", "n_links").unionByName(unnamed).withColumnRenamed("id", id)


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """``doc_id`` and ``text`` with ``next_text``: that of the document with the next lower id.

    The last document's next is the first. Ids are dealt into ranges, and the first
    document of each range also visits the one before, so no task orders all rows.
    Null ids come last.
    """
    docs = docs.select("doc_id", "text")
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10_000)).first()[0]
    own = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts or [0]))]), lambda c: c < F.col("doc_id")))
    ranged = docs.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(own))
    # One row for each range.
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy("range").collect()
    visits = [(low.doc_id, high.range, False) for low, high in zip(heads, heads[1:], strict=False)]
    visits += [(heads[-1].doc_id, heads[0].range, True)] if heads else []
    guests = docs.sparkSession.createDataFrame(visits, f"head {docs.schema['doc_id'].dataType.simpleString()}, to int, wrapped boolean")
    guests = guests.groupBy("head").agg(F.collect_list(F.struct(F.col("to").alias("range"), F.lit(True).alias("guest"), "wrapped")).alias("visits"))
    at_home = F.array(F.struct("range", F.lit(False).alias("guest"), F.lit(False).alias("wrapped")))
    placed = ranged.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("head")), "left").select(
        "doc_id", "text", F.explode(F.concat(at_home, F.coalesce("visits", F.array().cast("array<struct<range:int,guest:boolean,wrapped:boolean>>")))).alias("at")
    )
    order = Window.partitionBy("at.range").orderBy("at.wrapped", F.desc_nulls_last("doc_id"), "at.guest")
    return placed.withColumn("next_text", F.lead("text").over(order)).where("NOT at.guest").select("doc_id", "text", "next_text")
