"""Quality rules: text statistics, fixed limits and robust outliers.

Texts that pass the fixed limits are compared with their peers, the texts of
the same language and source, and the fewer those are, the more with the whole
language.  The minimum-covariance-determinant estimate
(the mean and covariance of the half of the peers that lie closest together)
is not moved by bad texts among them; a text is rejected when its Mahalanobis
distance from it is too large.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import stored
from weft.operators.common import maybe_broadcast

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
PRIOR_TEXTS = 300  # the wider group counts as much as so many peers
CORE_SHARE = 0.5
STEPS = 3
# The half of normal data that lies closest together spreads less than all of
# it; its covariance times this, 0.5 / P(chi-squared with 7 degrees <= median of
# that with 5), is that of the whole.
CORE_SPREAD = 1.912
SMALL_ROWS = 50_000  # rows of a table of groups that every task may hold
CUT = 20.5  # the 0.999 quantile of chi-squared with five degrees of freedom
BLANKS = " \t\n\x0b\f\r"

# Smallest spread that each statistic is given, in its own unit: peers are
# often exactly alike in one of them, which must not make every other text an
# outlier.
FLOORS = {"word_length": 0.35, "symbols": 0.1, "dup_lines": 0.15, "repeats": 0.08, "capitals": 0.08}
FEATURES = tuple(FLOORS)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside a run of ``WINDOW`` words that occurs more than once."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            return F.array_sort(F.array_compact(F.transform(s, lambda x, k: F.when(
                (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"]))))

        def total(p: Column) -> Column:
            return F.aggregate(F.transform(p, lambda x, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
        return let(let(placed, starts), total)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(let(let(words, windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def statistics(docs: DataFrame) -> DataFrame:
    """Counts for every row; a null text has no words.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (:func:`repeated_words`); ``n_capitals``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"), "lang", "source",
        let(F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), ""), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), repeated_words(w).cast("bigint").alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, BLANKS, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        let(lines, F.size).cast("bigint").alias("n_lines"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("bigint").alias("n_capitals"),
    ).select("*", "w.*").drop("w")


def _features() -> list[Column]:
    """The statistics as rates, on scales where ordinary texts spread evenly."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [c.cast("double").alias(n) for n, c in zip(FEATURES, (
        F.col("word_chars") / words, F.sqrt(F.col("n_symbols") / chars),
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        F.col("n_repeat_words") / words, F.col("n_capitals") / chars), strict=True)]


def _inverse(matrix: Column, size: int) -> Column:
    """Inverse of a row-major positive definite matrix, and its determinant."""
    def sweep(k: int) -> Callable[[Column], Column]:
        def swept(s: Column) -> Column:
            m, pivot = s["m"], s["m"][k * size + k]

            def cell(x: Column, t: Column) -> Column:
                i, j = F.floor(t / size).cast("int"), t % size
                return (F.when((i == k) & (j == k), 1 / pivot)
                        .when(i == k, x / pivot)
                        .when(j == k, -x / pivot)
                        .otherwise(x - F.get(m, i * size + k) * F.get(m, k * size + j) / pivot))
            return F.struct(F.transform(m, cell).alias("m"), (s["det"] * pivot).alias("det"))
        return swept
    state = F.struct(matrix.alias("m"), F.lit(1.0).alias("det"))
    for k in range(size):
        state = let(state, sweep(k))
    return state


def _held(groups: DataFrame) -> DataFrame:
    """A stored table of groups, sent to every task if it is small, so that the
    texts of a large group stay where they are."""
    return maybe_broadcast(groups, True, SMALL_ROWS)


def _estimate(rows: DataFrame, *keys: str) -> DataFrame:
    """Mean, covariance, its inverse and determinant of each group, from the rows
    of its core."""
    n = len(FEATURES)
    pairs = [CORE_SPREAD * (F.avg(F.col(a) * F.col(b)) - F.avg(a) * F.avg(b)) + (F.lit(FLOORS[a] ** 2) if a == b else 0.0)
             for a in FEATURES for b in FEATURES]
    means = rows.groupBy(*keys).agg(F.array(*[F.avg(f) for f in FEATURES]).alias("mean"), F.array(*pairs).alias("cov"))
    return means.select(*keys, "mean", "cov", _inverse(F.col("cov"), n).alias("inv")).select(
        *keys, "mean", "cov", F.col("inv.m").alias("inverse"), F.col("inv.det").alias("det"))


def _blend(own: Column, wider: Column, count: Column) -> Column:
    """Mean and covariance of ``own`` and ``wider`` mixed.

    The share of ``own`` grows steadily with its ``count`` of texts.  As in any
    mixture, the gap between the means is part of the spread, so that a small
    group far from the others is not rejected as a whole.
    """
    n, share = len(FEATURES), count / (count + PRIOR_TEXTS)

    def gap(i: Column) -> Column:
        return F.get(own["mean"], i) - F.get(wider["mean"], i)
    return F.struct(
        F.transform(own["mean"], lambda x, i: share * x + (1 - share) * F.get(wider["mean"], i)).alias("mean"),
        F.transform(own["cov"], lambda x, t: share * x + (1 - share) * F.get(wider["cov"], t) + share * (1 - share)
                    * gap(F.floor(t / n).cast("int")) * gap(t % n)).alias("cov"))


def _distance() -> Column:
    n = len(FEATURES)
    gap = [F.col(f) - F.col("mean")[i] for i, f in enumerate(FEATURES)]
    return sum((gap[i] * gap[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def kept_rows(docs: DataFrame, cut: float = CUT) -> DataFrame:
    """The rows of ``docs`` that :func:`verdicts` keeps, with all their columns."""
    good = verdicts(docs, cut).where("kept").select(F.col("doc_id").alias("id_"), F.col("text_key").alias("key_"))
    return docs.join(good, docs["doc_id"].eqNullSafe(good["id_"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == good["key_"]), "left_semi")


def verdicts(docs: DataFrame, cut: float = CUT) -> DataFrame:
    """Statistics and verdict for every row of ``doc_id, text, lang, source``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent repeated words.  ``distance``: squared
    Mahalanobis distance from the peers, less for short texts, whose rates
    vary by chance (null where ``base_failed``).  ``kept``: the limits hold and
    the distance is at most ``cut``.

    Peers are the texts of a language and source.  Every such group has its own
    estimate, blended with that of the language, which is blended with that of
    all texts (:func:`_blend`).  Null languages and sources are groups of their own.

    The estimate starts from two cores, the texts nearest to the medians and
    the texts nearest to the mean; ``STEPS`` times, the half of the peers with
    the least distance becomes the new core.  The smaller determinant wins.
    """
    stats = stored(statistics(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))), "statistics")
    rows = stats.where(~F.col("base_failed")).select(
        F.coalesce("lang", F.lit("\0")).alias("lang_"), F.coalesce("source", F.lit("\0")).alias("source_"), *_features())
    sizes = rows.groupBy("lang_", "source_").agg(F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes, "peers")
    langs = sizes.groupBy("lang_").agg(F.sum("n").alias("n_lang"))
    group, lang, everything = F.concat_ws("\1", F.lit("group"), "lang_", "source_"), F.concat_ws("\1", F.lit("lang"), "lang_"), F.lit("all")
    rows = rows.withColumn("peers", F.explode(F.array(group, lang, everything)))

    centre = rows.groupBy("peers").agg(*[F.array(F.percentile_approx(f, 0.5, 1000), F.avg(f)).alias("c_" + f) for f in FEATURES])
    started = rows.join(_held(stored(centre, "centres")), "peers").withColumn("start", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "d", sum(((F.col(f) - F.get("c_" + f, F.col("start"))) / FLOORS[f]) ** 2 for f in FEATURES))
    groups = None
    for _ in range(STEPS):
        if groups is not None:
            started = rows.join(_held(groups), "peers").withColumn("d", _distance())
        limit = started.groupBy("peers", "start").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
        limit = _held(stored(limit, "limits"))
        core = started.select("peers", "start", "d", *FEATURES).join(limit, ["peers", "start"]).where("d <= limit")
        groups = stored(_estimate(core, "peers", "start"), "cores")
    best = groups.groupBy("peers").agg(F.min_by(F.struct("mean", "cov"), F.struct("det", "start")).alias("b"))
    best = stored(best, "estimates")
    whole, of_lang, own = (best.select(F.col("peers").alias("p_" + k), F.col("b").alias(k)) for k in ("whole", "of_lang", "own"))
    best = (sizes.join(langs, "lang_").join(own, group == F.col("p_own")).join(of_lang, lang == F.col("p_of_lang"))
            .join(whole, everything == F.col("p_whole"))
            .withColumn("of_lang", _blend(F.col("of_lang"), F.col("whole"), F.col("n_lang")))
            .withColumn("b", _blend(F.col("own"), F.col("of_lang"), F.col("n")))
            .select("lang_", "source_", "b.mean", _inverse(F.col("b.cov"), len(FEATURES))["m"].alias("inverse")))
    best = stored(best, "blended")
    judged = (stats.select("*", F.coalesce("lang", F.lit("\0")).alias("lang_"), F.coalesce("source", F.lit("\0")).alias("source_"),
                           *_features()).join(_held(best), ["lang_", "source_"], "left"))
    distance = _distance() * F.col("n_words") / (F.col("n_words") + 50)
    return judged.withColumn("distance", F.when(~F.col("base_failed"), distance)).select(
        *[c for c in stats.columns], "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cut)).alias("kept"))
