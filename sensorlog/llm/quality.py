"""Reject documents by fixed rules and as robust multivariate outliers of their peers.

Documents of one language and source resemble each other. For each such group a minimum
covariance determinant estimate describes the bulk of it, and documents far from that bulk
by Mahalanobis distance are rejected. The estimate of a group leans on that of its language,
and this on that of all documents, the more so the fewer documents it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .expressions import let
from .staging import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STATISTICS = ["word_length", "symbols", "dup_lines", "repeats"]
QUANTUM = 10  # statistics are logarithms in whole tenths, so that many documents share a vector
SPREAD = 3  # least standard deviation of a statistic, in tenths
CERTAINTY = 0.9999
PRIOR = 25  # documents of the wider group that a group's estimate takes in
ANY = "*"  # in place of a language or source: all of them


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of 8 words that occur twice or more in the array."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twin = lambda p, j: (F.get(s, j - 1)["h"] == p["h"]) | (F.get(s, j + 1)["h"] == p["h"])
            return F.sort_array(F.array_compact(F.transform(s, lambda p, j: F.when(twin(p, j), p["i"]))))

        def length(at: Column) -> Column:
            step = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
            return F.aggregate(step, F.lit(0), lambda a, b: a + b)

        return let(let(ordered, positions), length)

    def wider(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    # Hashes of windows of 1, 2, 4 and 8 words, each from two of half the length.
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = let(hashes, lambda h: wider(h, step))
    whole = F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))
    return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_counts(text: Column) -> Column:
    """Struct of the counts the rules use. NULL and blank texts have none of anything."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    by_line = let(lines, lambda n: F.struct(F.size(n).alias("n"), F.size(F.array_distinct(n)).alias("different")))
    symbols = F.regexp_count(text, F.lit(SYMBOL))
    return let(F.struct(counts.alias("w"), by_line.alias("l")), lambda c: F.struct(
        c["w"]["n_words"].alias("n_words"), c["w"]["word_chars"].alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (c["l"]["n"] - c["l"]["different"]).cast("long").alias("n_dup_lines"),
        c["w"]["n_repeat_words"].alias("n_repeat_words"),
        c["l"]["n"].cast("long").alias("n_lines"),
    ))


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def transformed(counts: Column) -> dict[str, Column]:
    """The statistic vector: logarithms of ratios, which long and short texts share."""
    names = {"word_length": "word_chars", "symbols": "n_symbols", "dup_lines": "n_dup_lines", "repeats": "n_repeat_words"}
    words = F.greatest(counts["n_words"], F.lit(1))
    return {name: F.round(QUANTUM * F.log1p(10 * counts[count] / words)).cast("long") for name, count in names.items()}


def chi_square_share(x: float, freedom: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < share else (low, middle)
    return high


def squared_distance(vector: list[Column], fit: str = "") -> Column:
    """Squared Mahalanobis distance of ``vector`` from the centre and Cholesky factor of a fit.

    ``fit`` is the prefix of the fit's columns center_i and chol_i_j.
    """
    steps: list[Column] = []
    for i, value in enumerate(vector):
        rest = value - F.col(f"{fit}center_{i}")
        for j, step in enumerate(steps):
            rest = rest - F.col(f"{fit}chol_{i}_{j}") * step
        steps.append(rest / F.col(f"{fit}chol_{i}_{i}"))
    return sum((s * s for s in steps[1:]), steps[0] * steps[0])


def triangle(size: int) -> list[tuple[int, int]]:
    """Places on and below the diagonal of a square matrix."""
    return [(i, j) for i in range(size) for j in range(i + 1)]


def with_cholesky(fits: DataFrame, size: int) -> DataFrame:
    """Add the lower factor chol_i_j of the covariances cov_i_j."""
    for i, j in triangle(size):
        rest = F.col(f"cov_{i}_{j}")
        for k in range(j):
            rest = rest - F.col(f"chol_{i}_{k}") * F.col(f"chol_{j}_{k}")
        fits = fits.withColumn(f"chol_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"chol_{j}_{j}"))
    return fits


def starting_fits(vectors: DataFrame, names: list[str], draws: int) -> DataFrame:
    """Fits around the medians of each group and around ``draws`` of its rows, with equal spread."""
    # The least of these numbers belongs to each row of a group with equal probability.
    share = lambda draw: (F.pmod(F.xxhash64(F.lit(draw), *names), F.lit(2**40)) + 1) / F.lit(2.0**40 + 1)
    order = lambda draw: F.struct(-F.log(share(draw)) / F.col("n"), *names)
    medians = F.array(*[F.percentile(n, 0.5, F.col("n")) for n in names])
    drawn = [F.min_by(F.array(*[F.col(n).cast("double") for n in names]), order(i)) for i in range(draws)]
    centers = vectors.groupBy("lang", "source").agg(F.sum("n").alias("peers"), F.array(medians, *drawn).alias("centers"))
    fits = centers.select("lang", "source", "peers", F.posexplode("centers").alias("start", "center"))
    return fits.select(
        "lang", "source", "peers", "start", F.lit(float("inf")).alias("determinant"),
        *[F.col("center")[i].alias(f"center_{i}") for i in range(len(names))],
        *[F.lit(float(SPREAD**2 if i == j else 0)).alias(f"cov_{i}_{j}") for i, j in triangle(len(names))],
    )


def concentrate(vectors: DataFrame, fits: DataFrame, names: list[str], share: float) -> DataFrame:
    """Fit each start again to the ``share`` of its group's rows that lie nearest to it.

    ``determinant`` is the logarithm of the new covariance's determinant, ``before`` that of the old one.
    """
    keys, size = ["lang", "source", "start"], len(names)
    near = vectors.join(fits, ["lang", "source"]).withColumn("distance", squared_distance([F.col(n) for n in names]))
    nearer = F.sum("n").over(Window.partitionBy(*keys).orderBy("distance", *names).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    taken = F.least("n", F.ceil(share * F.col("peers")) - nearer)
    bulk = near.select(*keys, "peers", "determinant", *names, taken.alias("taken")).where("taken > 0").groupBy(*keys).agg(
        F.first("peers").alias("peers"), F.first("determinant").alias("before"), F.sum("taken").alias("n"),
        *[F.sum(F.col("taken") * F.col(n)).alias(f"sum_{i}") for i, n in enumerate(names)],
        *[F.sum(F.col("taken") * F.col(names[i]) * F.col(names[j])).alias(f"sum_{i}_{j}") for i, j in triangle(size)],
    )
    # The covariance of the nearest rows understates that of all rows by this factor.
    scale = share / chi_square_share(chi_square_quantile(share, size), size + 2)
    mean = lambda i: F.col(f"sum_{i}") / F.col("n")
    cov = lambda i, j: scale * (F.col(f"sum_{i}_{j}") / F.col("n") - mean(i) * mean(j)) + (SPREAD**2 if i == j else 0)
    fitted = with_cholesky(bulk.select(
        *keys, "peers", "before", *[mean(i).alias(f"center_{i}") for i in range(size)],
        *[cov(i, j).alias(f"cov_{i}_{j}") for i, j in triangle(size)],
    ), size)
    return fitted.withColumn("determinant", sum((2 * F.log(f"chol_{i}_{i}") for i in range(size)), F.lit(0.0)))


def robust_fits(vectors: DataFrame, names: list[str], share: float = 0.75, draws: int = 4) -> DataFrame:
    """Minimum covariance determinant estimate of each group (``lang``, ``source``).

    ``vectors`` are the different statistic vectors of a group with their number ``n``. From
    several starts, the ``share`` of rows nearest to the current estimate gives the next one,
    until no determinant falls any more; the smallest one wins. A least spread is added to
    every covariance, so groups of equal rows have an estimate too. Sums are of whole numbers,
    so a rerun gives the same fit. One task orders the vectors of a group: their number is
    bounded by the steps of the statistics, and does not grow with that of its documents.
    """
    fits = written(with_cholesky(starting_fits(vectors, names, draws), len(names)), "starts")
    while True:
        fits = written(concentrate(vectors, fits, names, share), "fits")
        if fits.where("determinant < before - 1e-9").isEmpty():
            break
    fit = F.struct("peers", *[c for c in fits.columns if c.startswith(("center_", "cov_"))])
    return fits.groupBy("lang", "source").agg(F.min_by(fit, F.struct("determinant", "start")).alias("fit"))


def wider_groups() -> Column:
    """The group of a row (``lang``, ``source``), its language and all documents, by ``level``."""
    levels = [("lang", "source"), ("lang", None), (None, None)]
    part = lambda c, name: (F.col(c) if c else F.lit(ANY)).alias(name)
    return F.explode(F.array(*[F.struct(F.lit(i).alias("level"), part(a, "lang"), part(b, "source")) for i, (a, b) in enumerate(levels)]))


def mixed(own: str, wider: str, size: int, prior: int) -> Column:
    """Centre and covariance of the rows of fit ``own`` together with ``prior`` rows that follow ``wider``."""
    share = F.col(f"{own}.peers") / (F.col(f"{own}.peers") + prior)
    mix = lambda name: share * F.col(f"{own}.{name}") + (1 - share) * F.col(f"{wider}.{name}")
    apart = lambda i: F.col(f"{own}.center_{i}") - F.col(f"{wider}.center_{i}")
    both = F.struct(
        F.col(f"{own}.peers").alias("peers"), *[mix(f"center_{i}").alias(f"center_{i}") for i in range(size)],
        *[(mix(f"cov_{i}_{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"cov_{i}_{j}") for i, j in triangle(size)],
    )
    return F.when(F.col(own).isNull(), F.col(wider)).otherwise(both)


def blend_fits(groups: DataFrame, fits: DataFrame, size: int, prior: int) -> DataFrame:
    """For each group its fit, blended with those of its language and of all documents."""
    wider = groups.select("lang", "source", wider_groups().alias("w")).select("lang", "source", "w.level", F.col("w.lang").alias("l"), F.col("w.source").alias("s"))
    found = wider.join(fits.select(F.col("lang").alias("l"), F.col("source").alias("s"), "fit"), ["l", "s"])
    levels = [F.first(F.when(F.col("level") == i, F.col("fit")), ignorenulls=True).alias(name) for i, name in enumerate(["own", "by_lang", "overall"])]
    blended = found.groupBy("lang", "source").agg(*levels)
    blended = blended.withColumn("by_lang", mixed("by_lang", "overall", size, prior)).withColumn("own", mixed("own", "by_lang", size, prior))
    return with_cholesky(blended.select("lang", "source", "own.*"), size)


def countable(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` as the struct ``row``, beside the counts and the group of each document."""
    group = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(c)
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    return docs.select(row.alias("row"), text_counts(F.col("text")).alias("counts"), group("lang"), group("source"))


def judge_counts(counted: DataFrame, certainty: float, prior: int) -> DataFrame:
    """``row`` and ``quality`` for each row of countable."""
    counted = written(counted, "text-counts")
    counts, size = F.col("counts"), len(STATISTICS)
    statistics = transformed(counts)
    good = counted.where(~base_failed(counts)).select("lang", "source", *[c.alias(n) for n, c in statistics.items()])
    good = good.groupBy("lang", "source", *STATISTICS).agg(F.count(F.lit(1)).alias("n"))
    good = good.select(wider_groups().alias("w"), *STATISTICS, "n").groupBy("w.lang", "w.source", *STATISTICS).agg(F.sum("n").alias("n"))
    fits = robust_fits(written(good, "statistics"), STATISTICS)
    fits = written(blend_fits(counted.select("lang", "source").distinct(), fits, size, prior), "blended-fits")
    judged = counted.join(fits, ["lang", "source"], "left").select("row", "counts", squared_distance(list(statistics.values())).alias("distance"))
    outlier = F.coalesce(F.col("distance") > chi_square_quantile(certainty, size), F.lit(False))
    return judged.select("row", F.struct(
        "counts.*", base_failed(counts).alias("base_failed"), "distance", (~base_failed(counts) & ~outlier).alias("kept")
    ).alias("quality"))


def judge_quality(docs: DataFrame, certainty: float = CERTAINTY, prior: int = PRIOR) -> DataFrame:
    """Add the struct column ``quality`` to documents (``text``, ``lang``, ``source`` and any others).

    It holds the counts of text_counts, ``base_failed``, ``distance`` (squared, from the
    bulk of the document's peers) and ``kept``. Documents that fail the base
    rules take no part in the estimates. A document is rejected as an outlier if one that
    follows the bulk's distribution would lie nearer with probability ``certainty``. Its peers
    are those of its language and source, with ``prior`` more documents like those of its
    language, and these likewise with ``prior`` like all documents. NULL languages and sources
    form groups of their own. An input column named ``quality`` is replaced.
    """
    return judge_counts(countable(docs, [c for c in docs.columns if c != "quality"]), certainty, prior).select("row.*", "quality")


def keep_good(docs: DataFrame, certainty: float = CERTAINTY, prior: int = PRIOR) -> DataFrame:
    """The documents that judge_quality keeps, with all their columns as they are."""
    return judge_counts(countable(docs, docs.columns), certainty, prior).where("quality.kept").select("row.*")


def report_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_counts(countable(read_table(spark, tables_dir, "documents"), ["doc_id"]), CERTAINTY, PRIOR)
    return judged.select("row.doc_id", "quality.*").drop("n_lines")
