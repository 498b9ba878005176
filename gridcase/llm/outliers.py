"""Quality rules as robust multivariate outliers.

Each document becomes a vector of transformed text statistics. Per language
and source, a minimum-covariance-determinant estimate finds the mean and
covariance of the most compact half of the documents, which junk cannot
distort, and documents far from it in Mahalanobis distance are rejected.

Everything runs in Spark's own operators: the statistics are array
expressions over whole texts, and each concentration step of the estimate is
a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.session import stored

SPACE = r"[\t-\r ]"
GROUP = ["lang", "source"]
# Standard deviations below which differences never count, per statistic:
# log words, log word length, share of symbols, share of repeated words.
FLOOR = (0.5, 0.1, 0.03, 0.1)
FEATURES = [f"x{i}" for i in range(len(FLOOR))]
# Chi-square with 4 degrees of freedom: median, and the rejection limit (p = 0.001).
MEDIAN, LIMIT = 3.357, 18.47


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``) without the text, with counts over it.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to an earlier line)
    and ``n_repeat_words`` (words inside a run of three that the text has
    twice or more). All are 0 for null and empty texts.
    """
    shift = lambda name, x, n: F.call_function(name, x, n)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\t-\r ]"))
    split = docs.select(
        "*", F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"), lines.alias("_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    ).drop("text")
    # A run of three is a hash whose low bits give way to its place, so that
    # one sort of numbers brings equal runs together.
    counted = split.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("_words"))).alias("_bits")).drop("_lines")
    run = lambda word, i: shift("shiftleft", shift("shiftright", F.xxhash64(
        word, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")), F.col("_bits")) + i
    runs = counted.withColumn("_runs", F.when(F.col("n_words") > 2, F.sort_array(
        F.transform(F.slice("_words", F.lit(1), F.size("_words") - 2), run)))).drop("_words")
    hashed = lambda x: shift("shiftright", x, F.col("_bits"))
    repeated = F.filter("_runs", lambda x, i: (
        (hashed(x) == F.coalesce(hashed(F.get("_runs", i + 1)), hashed(x) + 1))
        | (hashed(x) == F.coalesce(hashed(F.get("_runs", i - 1)), hashed(x) + 1))))
    places = runs.withColumn("_found", repeated).withColumn("_places", F.sort_array(F.transform(
        "_found", lambda x: x - shift("shiftleft", hashed(x), F.col("_bits"))))).drop("_runs", "_found")
    covered = F.aggregate("_places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda s, p: F.struct((s["n"] + p + 3 - F.greatest(s["end"], p)).alias("n"), (p + 3).alias("end")))
    return places.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0).cast("long"))).drop("_places", "_bits")


def _distance(centre: list, factor: dict) -> F.Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor."""
    scaled: list = []
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - centre[i]
        for k in range(i):
            rest = rest - factor[i, k] * scaled[k]
        scaled.append(rest / factor[i, i])
    return sum((z * z for z in scaled[1:]), scaled[0] * scaled[0])


def _factor(moments: DataFrame) -> DataFrame:
    """``moments`` with the Cholesky factor ``l{i}{k}`` of the covariance ``c{i}{k}``."""
    for i in range(len(FEATURES)):
        for k in range(i + 1):
            left = F.col(f"c{i}{k}") + (FLOOR[i] ** 2 if i == k else 0)
            for m in range(k):
                left = left - F.col(f"l{i}{m}") * F.col(f"l{k}{m}")
            moments = moments.withColumn(f"l{i}{k}", F.sqrt(F.greatest(left, F.lit(FLOOR[i] ** 2))) if i == k
                                         else left / F.col(f"l{k}{k}"))
    return moments


def _by_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Joins on language and source, nulls being groups of their own."""
    named = groups.withColumnsRenamed({g: f"_{g}" for g in GROUP})
    same = F.col(GROUP[0]).eqNullSafe(F.col(f"_{GROUP[0]}")) & F.col(GROUP[1]).eqNullSafe(F.col(f"_{GROUP[1]}"))
    return rows.join(named, same).drop(*(f"_{g}" for g in GROUP))


def compact_half(vectors: DataFrame, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimate per language and source.

    Starts from medians and median deviations and takes ``steps``
    concentration steps: the half of the rows nearest to the estimate gives
    the next one, which never has a larger determinant. Returns the mean
    ``m{i}``, the factor ``l{i}{k}``, and ``scale``, which makes distances of
    normal rows chi-square.
    """
    size = range(len(FEATURES))
    middle = vectors.groupBy(*GROUP).agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(FEATURES)])
    spread = _by_group(vectors, stored(middle)).groupBy(*GROUP).agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in size],
        *[F.pow(1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5), 2).alias(f"c{i}{i}")
          for i, x in enumerate(FEATURES)])
    estimate = stored(_factor(spread.withColumns({f"c{i}{k}": F.lit(0.0) for i in size for k in range(i)})))
    centre, factor = [F.col(f"m{i}") for i in size], {(i, k): F.col(f"l{i}{k}") for i in size for k in range(i + 1)}
    columns = [*GROUP, *(f"m{i}" for i in size), *(f"l{i}{k}" for i, k in factor)]
    for step in range(steps + 1):
        measured = _by_group(vectors, estimate.select(*columns)).withColumn("d", _distance(centre, factor))
        half = stored(measured.groupBy(*GROUP).agg(F.percentile_approx("d", 0.5).alias("half")))
        if step == steps:
            scaled = half.withColumn("scale", F.lit(MEDIAN) / F.greatest("half", F.lit(MEDIAN))).drop("half")
            return stored(_by_group(estimate.select(*columns), scaled))
        near = _by_group(measured.select(*GROUP, "d", *FEATURES), half).filter("d <= half")
        moments = near.groupBy(*GROUP).agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)],
            *[F.coalesce(F.covar_pop(FEATURES[i], FEATURES[k]), F.lit(0.0)).alias(f"c{i}{k}") for i, k in factor])
        estimate = stored(_factor(moments))


def judge(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Text statistics, rules and verdict of each row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    not used. ``base_failed`` marks texts under 50 words or with over half of
    their words repeated. The rest are ``kept`` unless their squared distance
    from their group's compact half is over ``limit``. Only texts that pass the
    base rules take part in the estimate. Null languages and sources form
    groups of their own. Differences smaller than a floor never count, so equal
    or few texts in a group are not outliers of each other.
    """
    rows = text_statistics(docs.select("doc_id", "lang", "source", "text"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    vectors = stored(rows.withColumn("base_failed", (F.col("n_words") < 50)
                                     | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumns({
        "x0": F.log(words), "x1": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "x2": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)), "x3": F.col("n_repeat_words") / words}))
    passed = vectors.filter("not base_failed").select(*GROUP, *FEATURES)
    size = range(len(FEATURES))
    distance = _distance([F.col(f"m{i}") for i in size], {(i, k): F.col(f"l{i}{k}") for i in size for k in range(i + 1)})
    judged = _by_group(vectors.filter("not base_failed"), compact_half(passed)).withColumn("distance", distance * F.col("scale"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, (F.col("distance") <= limit).alias("kept"), "distance").unionByName(
        vectors.filter("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
