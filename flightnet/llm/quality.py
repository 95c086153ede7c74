"""Quality rules: counts of each text, and outliers among them.

A text is first held against fixed rules. Then its transformed statistics are
held against robust estimates of centre and spread for texts of its language and
source: the minimum covariance determinant, which rests on the most concentrated
part of a group, so that junk can't hide itself by widening the estimate.
Everything runs as column expressions and aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightnet.session import materialize, stored

SPACES = r"[\x20\x09-\x0D]"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# Groups below this size borrow the estimates of a wider one.
MIN_GROUP = 200
# Part of a group that the estimates rest on.
CORE = 0.75
# A text is an outlier beyond this Mahalanobis distance. Chi-square tails are far
# too thin for text statistics, so the limit is wide and rejects only what no
# ordinary text of the group comes near.
MAX_DISTANCE = 10.0
# The transformed statistics and the least spread allowed to each, in its own unit.
FEATURES = {
    "word_length": 0.12,
    "symbols": 0.02,
    "repeated_lines": 0.05,
    "repeated_words": 0.05,
    "capitals": 0.05,
    "marks": 0.05,
}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``statistics`` of counts; a null text has no words.

    The counts are n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines, n_capitals and n_marks (the last two count characters).
    """
    # Each step names what the next ones use more than once, so that it is computed once.
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, f"{SPACES}+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.withColumn("statistics", F.struct(whole.alias("text"), words.alias("words"), lines.alias("lines")))
    s = lambda name: F.col(f"statistics.{name}")
    hashed = parts.withColumn("statistics", F.struct(s("text").alias("text"), s("lines").alias("lines"), F.size(s("words")).alias("n"), F.transform(s("words"), lambda w: F.xxhash64(w)).alias("hashes")))
    windows = F.when(
        s("n") >= WINDOW,
        F.transform(F.sequence(F.lit(0), s("n") - WINDOW), lambda i: F.xxhash64(*[F.get(s("hashes"), i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<long>"))
    windowed = hashed.withColumn("statistics", F.struct(s("text").alias("text"), s("lines").alias("lines"), s("n").alias("n"), windows.alias("windows")))
    # Most texts repeat no window; only the others sort theirs.
    placed = F.when(
        F.size(F.array_distinct(s("windows"))) < F.size(s("windows")),
        F.sort_array(F.transform(s("windows"), lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<w:long,i:int>>"))
    sorted_ = windowed.withColumn("statistics", F.struct(s("text").alias("text"), s("lines").alias("lines"), s("n").alias("n"), placed.alias("placed")))
    twice = F.filter(
        s("placed"),
        lambda p, j: F.coalesce(F.get(s("placed"), j - 1)["w"] == p["w"], F.lit(False)) | F.coalesce(F.get(s("placed"), j + 1)["w"] == p["w"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda p: p["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
    )["n"]
    length = F.length(s("text"))
    return sorted_.withColumn(
        "statistics",
        F.struct(
            s("n").cast("long").alias("n_words"),
            _without(s("text"), SPACE_CHARACTERS).cast("long").alias("word_chars"),
            (length - _without(s("text"), SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(s("lines")) - F.size(F.array_distinct(s("lines")))).cast("long").alias("n_dup_lines"),
            covered.cast("long").alias("n_repeat_words"),
            F.size(s("lines")).cast("long").alias("n_lines"),
            (length - F.length(F.regexp_replace(s("text"), r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
            (length - F.length(F.regexp_replace(s("text"), r"\p{Punct}+", ""))).cast("long").alias("n_marks"),
        ),
    )


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def features(s: Column) -> list[Column]:
    """The statistics as values of similar spread whatever the text's length."""
    chars, n_words, n_lines = (F.greatest(s[c], F.lit(1)).cast("double") for c in ("word_chars", "n_words", "n_lines"))
    return [
        F.log(chars / n_words),
        F.sqrt(s["n_symbols"] / chars),
        s["n_dup_lines"] / n_lines,
        s["n_repeat_words"] / n_words,
        F.sqrt(s["n_capitals"] / chars),
        F.sqrt(s["n_marks"] / chars),
    ]


P = len(FEATURES)
X = [f"x{i}" for i in range(P)]


def _distance(centre: list[Column], factor: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, given the covariance's Cholesky factor."""
    z: list[Column] = []
    for i in range(P):
        rest = reduce(lambda a, j: a - factor[i, j] * z[j], range(i), F.col(X[i]) - centre[i])
        z.append(rest / factor[i, i])
    return reduce(lambda a, b: a + b, [v * v for v in z])


def _factored(estimates: DataFrame) -> DataFrame:
    """``estimates`` with the Cholesky factor ``l<i>_<j>`` of their covariances ``c<i>_<j>``."""
    for i in range(P):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}"), range(j), F.col(f"c{i}_{j}"))
            # Rounding can take a hair off a spread; its floor is what is left at least.
            value = F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l{j}_{j}")
            estimates = estimates.withColumn(f"l{i}_{j}", value)
    return estimates


def _estimates(core: DataFrame) -> DataFrame:
    """Centre and factored covariance of each group of ``core``, and the covariance's log determinant."""
    floors = list(FEATURES.values())
    sums = [F.avg(x).alias(f"m{i}") for i, x in enumerate(X)]
    sums += [
        (F.covar_pop(X[i], X[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}_{j}") for i in range(P) for j in range(i + 1)
    ]
    found = _factored(core.groupBy("pool").agg(*sums))
    size = reduce(lambda a, b: a + b, [F.log(F.col(f"l{i}_{i}")) for i in range(P)])
    kept = [f"m{i}" for i in range(P)] + [f"l{i}_{j}" for i in range(P) for j in range(i + 1)]
    # Tables with a row a pool are written out, so that Spark knows how small they are and needn't
    # move the texts to them; a large one is joined by a shuffle that splits busy pools.
    return stored(found.select("pool", size.alias("log_determinant"), *kept))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    factor = {(i, j): F.col(f"l{i}_{j}") for i in range(P) for j in range(i + 1)}
    joined = rows.join(estimates, "pool", "left")
    return joined.withColumn("distance", _distance([F.col(f"m{i}") for i in range(P)], factor)).select(*rows.columns, "distance")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each ``pool`` of feature vectors.

    Starts from the rows nearest to the medians; then the rows nearest to the
    current estimate give the next one, until no pool's determinant shrinks.
    """
    def core(near: DataFrame) -> DataFrame:
        limits = stored(near.groupBy("pool").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")))
        return near.join(limits, "pool").where("distance <= limit")

    medians = stored(vectors.groupBy("pool").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(X)]))
    spread = reduce(lambda a, b: a + b, [((F.col(x) - F.col(f"m{i}")) / f) ** 2 for i, (x, f) in enumerate(zip(X, FEATURES.values(), strict=True))])
    estimates = _estimates(core(vectors.join(medians, "pool").withColumn("distance", spread).select("pool", *X, "distance")))
    while True:
        refined = _estimates(core(_with_distance(vectors, estimates)))
        old = estimates.select("pool", F.col("log_determinant").alias("old"))
        shrunk = refined.join(old, "pool").where("log_determinant < old - 0.01")
        estimates, going = refined, not shrunk.isEmpty()
        if not going:
            return estimates


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` as ``row``, its ``statistics``, ``base_failed``, ``distance`` and ``kept``.

    Each language and source has its own estimates. Small groups of a language
    share one, and small remainders of all languages another; where even that one
    is small, its texts are held against their whole language, large sources
    included, or against all texts if the language is small too. A null language or
    source is a value of its own. Rows that fail the fixed rules take no part in the
    estimates; ``distance`` is null where no text of their language and source passes.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    lang, source = (F.col(c) if c in docs.columns else F.lit(None) for c in ("lang", "source"))
    named = docs.select(others, F.col(text).alias("text"), F.to_json(F.struct(lang.cast("string").alias("lang"))).alias("wide"), F.to_json(F.struct(lang.cast("string").alias("lang"), source.cast("string").alias("source"))).alias("narrow"))
    stats = text_statistics(named).drop("text")
    rows = materialize(
        stats.select("row", "wide", "narrow", "statistics", base_failed(F.col("statistics")).alias("base_failed"), *[f.alias(x) for f, x in zip(features(F.col("statistics")), X, strict=True)])
    )
    sizes = rows.where("NOT base_failed").groupBy("wide", "narrow").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < MIN_GROUP
    rest = sizes.where(small).groupBy("wide").agg(F.sum("n").alias("n_wide"))
    pools = sizes.join(rest, "wide", "left").select(
        "narrow", F.when(~small, F.col("narrow")).when(F.col("n_wide") >= MIN_GROUP, F.col("wide")).otherwise("rest").alias("pool"), "n"
    )
    pools = stored(pools)
    # A last remainder that is small itself is held against all texts of its language, or against all there are.
    left = pools.where("pool = 'rest'").agg(F.sum("n").alias("n_left")).where(F.col("n_left") < MIN_GROUP)
    languages = sizes.groupBy("wide").agg(F.sum("n").alias("n_language"))
    whole = F.when(F.col("n_language") >= MIN_GROUP, F.concat(F.lit("all "), "wide")).otherwise("all")
    pools = pools.join(F.broadcast(left), F.col("pool") == "rest", "left").join(sizes.select("narrow", "wide"), "narrow").join(languages, "wide")
    pools = stored(pools.select("narrow", "wide", F.when(F.col("n_left").isNotNull(), whole).otherwise(F.col("pool")).alias("pool")))
    used = pools.select("pool").distinct()
    # A text can take part in the estimates of its own pool and in those of its language or of all texts.
    parts = stored(pools.select("narrow", F.explode(F.array_distinct(F.array("pool", F.concat(F.lit("all "), "wide"), F.lit("all")))).alias("pool")).join(used, "pool"))
    estimates = robust_estimates(rows.where("NOT base_failed").join(parts, "narrow").select("pool", *X))
    pooled = rows.join(pools.select("narrow", "pool"), "narrow", "left")
    return _with_distance(pooled, estimates).select(
        "row", "statistics", "base_failed", F.sqrt("distance").alias("distance"),
        (~F.col("base_failed") & (F.col("distance").isNull() | (F.col("distance") <= MAX_DISTANCE**2))).alias("kept"),
    )
