"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Texts differ by language and source, so what is normal is learned per group.  Texts of a
source too small for that are compared with their whole language, and those of a small
language with all texts.  Four
transformed statistics describe a text.  For each group the minimum covariance determinant
estimate gives their centre and spread from the tightest half of its texts, which junk
cannot sway.  Texts whose Mahalanobis distance from the centre is too large are rejected.

The estimate starts from two robust guesses and repeats concentration steps: measure all
distances, keep the half that is closest, and take its mean and covariance.  The start that
ends with the smaller determinant wins.  All of it runs as aggregates and joins; matrices
are solved in unrolled column expressions, and no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.saving import saved

GROUP = ["lang", "source"]
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\f\r"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATISTICS = ["word_length", "symbols", "dup_lines", "repeats"]
#: Standard deviations below which a statistic's spread is not resolved.
RESOLUTION = [0.05, 0.03, 0.15, 0.15]
#: Share of a group's texts that the estimate is made from.
SUBSET = 0.5
STEPS = 3
#: Median of chi-square with four degrees of freedom, to which distances are scaled.
CHI_SQUARE_MEDIAN = 3.357
#: Accuracy of the per-group quantiles: their rank is right within one part in so many.
QUANTILE_ACCURACY = 10_000
#: Squared distance of rejection, well beyond the 0.9999 quantile of chi-square with four degrees, 23.5.
CUTOFF = 35.0
#: Fewer texts are too few to say what is normal; a wider group is asked instead.
MIN_GROUP = 8


def _sized(array: Column) -> Column:
    return F.size(array).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the base counts of every text.

    Words are runs of anything but ASCII white space.  n_repeat_words counts the words
    inside five-word windows that stand twice or more in the text, the first included.
    Windows are compared by 64-bit hashes.  A null text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    split = docs.select("doc_id", *GROUP, text.alias("text"), words.alias("words"), lines.alias("lines"))
    n = F.size("words")
    window = F.transform(
        F.sequence(F.lit(1), n - REPEAT_WINDOW + 1),
        lambda i: F.xxhash64(*(F.element_at("words", i + k) for k in range(REPEAT_WINDOW))),
    )
    counted = split.select(
        "doc_id",
        *GROUP,
        n.cast("bigint").alias("n_words"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.length(F.translate("text", SPACE, "")).cast("bigint").alias("word_chars"),
        _sized(F.col("lines")).alias("n_lines"),
        (_sized(F.col("lines")) - _sized(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(n >= REPEAT_WINDOW, window).alias("windows"),
    )
    # Sorted with their places, equal windows are neighbours.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    found = counted.withColumn("placed", F.when(repeated, placed)).drop("windows")

    def twin(x: Column, k: Column) -> Column:
        same = [F.coalesce(F.get("placed", k + d)["h"] == x["h"], F.lit(False)) for d in (-1, 1)]
        return same[0] | same[1]

    starts = found.withColumn("starts", F.array_sort(F.transform(F.filter("placed", twin), lambda x: x["i"]))).drop("placed")
    # Each window adds the words up to the next one.
    added = F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))), lambda a, b: F.coalesce(F.least(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    total = F.aggregate(added, F.lit(0), lambda s, x: s + x)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint")).drop("starts")


def transformed() -> list[Column]:
    """The statistics as a vector in which ordinary texts form one cloud.

    Word length counts twenty words of five characters extra, so that a short text does
    not stand out by chance.  Shares are taken as square roots.
    """
    return [
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
        F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 100)),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 10)),
        F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 20)),
    ]


DIMENSIONS = range(len(STATISTICS))
LOWER_TRIANGLE = [(i, j) for i in DIMENSIONS for j in range(i + 1)]


def _squared_distance() -> Column:
    """Mahalanobis distance of x from a group's centre, by its triangular factor."""
    solved: list[Column] = []
    for i in DIMENSIONS:
        rest = F.col("x")[i] - F.col("centre")[i]
        for j in range(i):
            rest = rest - F.col("factor")[LOWER_TRIANGLE.index((i, j))] * solved[j]
        solved.append(rest / F.col("factor")[LOWER_TRIANGLE.index((i, i))])
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame) -> DataFrame:
    """Turn n, sums and products per group into centre and Cholesky factor.

    The resolution is added to the variances, so a statistic that is the same for all
    texts of a group leaves the matrix positive definite.
    """
    out = moments.withColumn("centre", F.array(*(F.col(f"s{i}") / F.col("n") for i in DIMENSIONS)))
    for i, j in LOWER_TRIANGLE:
        rest = F.col(f"p{i}{j}") / F.col("n") - F.col("centre")[i] * F.col("centre")[j]
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        if i == j:
            # Rounding may leave a variance of zero slightly below it.
            value = F.sqrt(F.greatest(rest + RESOLUTION[i] ** 2, F.lit(RESOLUTION[i] ** 2 / 2)))
        else:
            value = rest / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", value)
    factor = F.array(*(F.col(f"l{i}{j}") for i, j in LOWER_TRIANGLE))
    return out.select("group", "start", "centre", factor.alias("factor"))


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, QUANTILE_ACCURACY)


def _concentrated(measured: DataFrame) -> DataFrame:
    """One concentration step: centre and factor of the closest texts of each group and start."""
    limits = measured.groupBy("group", "start").agg(F.percentile_approx("d", SUBSET, QUANTILE_ACCURACY).alias("limit"))
    closest = measured.join(saved(limits, "distance-limits"), ["group", "start"]).where("d <= limit")
    x = F.col("x")
    sums = [F.sum(x[i]).alias(f"s{i}") for i in DIMENSIONS]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}{j}") for i, j in LOWER_TRIANGLE]
    return saved(_factored(closest.groupBy("group", "start").agg(F.count("*").alias("n"), *sums, *products)), "estimates")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """(group, centre, factor, scale, size): minimum covariance determinant estimate per group.

    ``vectors`` has a group and an array x.  ``scale`` brings the median squared distance
    to that of normal data, and never tightens the estimate.
    """
    medians = saved(vectors.groupBy("group").agg(F.array(*(_median(F.col("x")[i]) for i in DIMENSIONS)).alias("median")), "medians")
    apart = vectors.join(medians, "group").select("group", *(F.abs(F.col("x")[i] - F.col("median")[i]).alias(f"a{i}") for i in DIMENSIONS))
    widths = apart.groupBy("group").agg(
        F.array(*(F.greatest(1.4826 * _median(F.col(f"a{i}")), F.lit(RESOLUTION[i])) for i in DIMENSIONS)).alias("width")
    )
    scored = vectors.join(saved(medians.join(widths, "group"), "starts"), "group").withColumn(
        "z", F.array(*(F.abs(F.col("x")[i] - F.col("median")[i]) / F.col("width")[i] for i in DIMENSIONS))
    )
    # Two starts: the sum of squared scores, and the largest score.
    guesses = F.array(F.aggregate("z", F.lit(0.0), lambda s, z: s + z * z), F.array_max("z"))
    estimates = _concentrated(scored.select("group", "x", F.posexplode(guesses).alias("start", "d")))
    for _ in range(STEPS):
        measured = vectors.join(estimates, "group").select("group", "start", "x", _squared_distance().alias("d"))
        estimates = _concentrated(measured)
    diagonal = [F.log(F.col("factor")[LOWER_TRIANGLE.index((i, i))]) for i in DIMENSIONS]
    best = estimates.groupBy("group").agg(
        F.min_by(F.struct("centre", "factor"), F.struct(sum(diagonal[1:], diagonal[0]), F.col("start"))).alias("best")
    ).select("group", "best.*")
    medians = vectors.join(best, "group").groupBy("group").agg(_median(_squared_distance()).alias("middle"), F.count("*").alias("size"))
    scale = F.greatest(F.col("middle") / CHI_SQUARE_MEDIAN, F.lit(1.0))
    return best.join(medians, "group").select("group", "centre", "factor", scale.alias("scale"), "size")


def comparison_groups(passed: DataFrame) -> DataFrame:
    """(group, judge, members): by which texts a group is judged, and in which estimates it takes part.

    Both are made of (level, lang, source).  Level 0 is the group itself, 1 its language
    and 2 all texts.  Wider estimates are made only where some group needs them, and then
    from all texts they cover.
    """
    nothing = F.lit(None).cast("string")

    def pool(level: int, lang: Column = nothing, source: Column = nothing) -> Column:
        return F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))

    language = F.struct(F.col("group.lang").alias("lang")).alias("language")
    sizes = saved(passed.groupBy("group").agg(F.count("*").alias("size")).select("*", language), "group-sizes")
    languages = saved(sizes.groupBy("language").agg(F.sum("size").alias("texts"), F.min("size").alias("smallest")), "language-sizes")
    least = languages.agg(F.min("texts").alias("least"))
    known = sizes.join(languages, "language").crossJoin(F.broadcast(least))
    levels = [pool(0, F.col("group.lang"), F.col("group.source")), pool(1, F.col("group.lang")), pool(2)]
    large, spoken = F.col("size") >= MIN_GROUP, F.col("texts") >= MIN_GROUP
    judge = F.when(large, levels[0]).when(spoken, levels[1]).otherwise(levels[2])
    asked = [large, spoken & (F.col("smallest") < MIN_GROUP), F.col("least") < MIN_GROUP]
    members = F.array_compact(F.array(*(F.when(due, level) for due, level in zip(asked, levels))))
    return known.select("group", judge.alias("judge"), members.alias("members"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Base counts, base_failed, distance and kept for every document.

    base_failed: fewer than ten words, or over a fifth of the words in repeated windows.
    kept is false for those and for outliers of their language and source, or of a wider
    group where those have too few texts.  Texts that failed take no part in the estimates.
    A null language or source is a group like any other.  ``distance`` is the scaled squared
    distance; null where the base rules failed, or where fewer than eight texts passed them
    in all.  Columns besides doc_id, text, lang and source are ignored; repeated rows come
    back repeated.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = text_statistics(docs).select("*", failed.alias("base_failed"), F.struct(*GROUP).alias("group"), F.array(*transformed()).alias("x"))
    texts = saved(counted.drop(*GROUP), "text-statistics")
    passed = texts.where("not base_failed").select("group", "x")
    groups = saved(comparison_groups(passed), "comparison-groups")
    vectors = saved(passed.join(groups, "group").select(F.explode("members").alias("group"), "x"), "vectors")
    estimates = robust_estimates(vectors).where(F.col("size") >= MIN_GROUP).withColumnRenamed("group", "judge")
    judged = saved(groups.select("group", "judge").join(estimates, "judge").drop("judge"), "robust-estimates")
    known = texts.join(judged, "group", "left")
    distance = F.when(~F.col("base_failed"), _squared_distance() / F.col("scale"))
    return known.withColumn("distance", distance).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"),
        "distance",
    )
