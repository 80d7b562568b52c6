"""Quality rules: plain limits, and robust outliers among documents of one language and source.

Each document gets a vector of transformed text statistics.  For every language and
source the minimum-covariance-determinant estimate (mean and covariance of the most
central three quarters of the vectors, refined by concentration steps) describes what is
usual there; a document far from it by Mahalanobis distance is rejected.  The fewer
documents a source has, the more its estimate is drawn towards that of its language.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import stored, table

BLANK = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The estimate of a language counts as much as this many documents of a source.
LANGUAGE_WEIGHT = 20.0
CENTRAL = 0.75
STEPS = 3
#: Squared distance beyond which a document is rejected.
MAX_DISTANCE = 60.0

#: Transformed statistics, each with the deviation that is always harmless.  Ratios are
#: square roots, so that their spread does not depend on their level.
FEATURES: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "marks": ("sqrt(n_marks / word_chars)", 0.05),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.18),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.18),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count words, lines and characters of every whole ``text``; a NULL text counts as empty.

    ``n_repeat_words`` is the number of words inside three-word windows that the text holds
    twice or more; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    kept = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", text.alias("text"))
            .withColumn("words", F.array_remove(F.split("text", BLANK), ""))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    rows = rows.withColumn("windows", F.expr(
        "if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), "
        "i -> xxhash64(words[i], words[i + 1], words[i + 2])))"))
    # Only texts that repeat a window have theirs sorted to find where.
    rows = rows.withColumn("ordered", F.expr(
        "if(size(array_distinct(windows)) = size(windows), null, "
        "array_sort(transform(windows, (h, i) -> struct(h, i))))"))
    rows = rows.withColumn("places", F.expr(
        "array_sort(transform(filter(ordered, (x, k) -> (k > 0 and ordered[greatest(k - 1, 0)].h = x.h) "
        "or (k < size(ordered) - 1 and ordered[least(k + 1, size(ordered) - 1)].h = x.h)), x -> x.i))"))
    return rows.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        kept(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(
            "aggregate(transform(places, (p, k) -> if(k = size(places) - 1, 3, "
            "least(3, places[least(k + 1, size(places) - 1)] - p))), 0L, (a, b) -> a + b)"), F.lit(0)).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        kept(r"[^!-/:-@\[-`{-~]+").alias("n_marks"),
        kept(r"[^A-Z]+").alias("n_capitals"))


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance by forward substitution with the Cholesky factor ``l_i_j``."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, value in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * value
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((value * value for value in solved[1:]), solved[0] * solved[0])


def _moments(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per group the number of ``rows``, their mean and their covariance."""
    pairs = combinations_with_replacement(range(len(names)), 2)
    return rows.groupBy("group").agg(
        F.count("*").alias("n"), *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{j}_{i}") for i, j in pairs])


def _factored(moments: DataFrame, floors: list[float]) -> DataFrame:
    """Means and the Cholesky factors of the covariances.

    The harmless deviations are added to the variances, so that constant statistics, as
    most documents have them, leave the covariance regular.
    """
    out = moments
    for i in range(len(floors)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            # Rounding alone could push a pivot below the floor's own share.
            rest = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 4))) if i == j else rest / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", rest)
    return out.select("group", *[x for x in out.columns if x[:2] in ("m_", "l_")])


def _drawn(moments: DataFrame, wider: DataFrame) -> DataFrame:
    """Means and covariances of groups, drawn towards those of the wider group of each.

    ``wider`` maps each ``group`` to its ``wider`` one.  The weight of a group's own estimate
    grows smoothly with its rows.
    """
    values = [x for x in moments.columns if x[:2] in ("m_", "c_")]
    own = F.col("own.n") / (F.col("own.n") + LANGUAGE_WEIGHT)
    return (moments.alias("own").join(wider.alias("w"), "group")
            .join(moments.alias("all"), F.col("w.wider") == F.col("all.group"))
            .select(F.col("own.group").alias("group"),
                    *[(own * F.col(f"own.{x}") + (1 - own) * F.col(f"all.{x}")).alias(x) for x in values]))


def robust_distances(spark: SparkSession, rows: DataFrame, features: dict[str, float]) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance within ``group``, to ``rows``.

    Starts from the rows nearest to the medians and repeats the concentration step: estimate
    mean and covariance from the central rows, then take the rows nearest to that estimate.
    If ``rows`` have a column ``wider``, these larger groups are estimated too, and each
    group's estimate is drawn towards that of its wider one.  ``rows`` is read once per step,
    so pass a stored table.
    """
    names, floors = list(features), list(features.values())
    groups = F.array("group", "wider") if "wider" in rows.columns else F.array("group")
    members = rows.select(F.explode(groups).alias("group"), *names)
    start = members.groupBy("group").agg(*[F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(names)])
    for i, floor in enumerate(floors):
        start = start.withColumns({f"l_{i}_{j}": F.lit(floor if i == j else 0.0) for j in range(i + 1)})
    estimates = stored(spark, start, "estimates")
    for _ in range(STEPS):
        near = members.join(estimates, "group").withColumn("distance", _squared_distance(names)).select("group", "distance", *names)
        limit = near.groupBy("group").agg(F.percentile_approx("distance", CENTRAL, 1000).alias("most"))
        central = near.join(stored(spark, limit, "limits"), "group").where("distance <= most")
        moments = stored(spark, _moments(central, names), "moments")
        estimates = _factored(moments, floors)
    if "wider" in rows.columns:
        estimates = _factored(_drawn(moments, rows.select("group", "wider").distinct()), floors)
    estimates = stored(spark, estimates, "estimates")
    return rows.join(estimates, "group").withColumn("distance", _squared_distance(names)).select(*rows.columns, "distance")


def judge_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    ``base_failed``: under 50 words, or more than half of them in repeated windows.  Of the
    others, ``kept`` is false for outliers of their language and source.  Documents with NULL
    language or source form groups of their own; empty and NULL texts fail the limits; an
    empty table gives an empty result.  Repeated rows are judged alike.
    """
    rows = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    rows = stored(spark, rows, "statistics")
    passed = rows.where("not base_failed")
    passed = passed.select(
        "*", F.xxhash64("lang", F.lit("/"), "source", F.col("source").isNull()).alias("group"), F.xxhash64("lang").alias("wider"),
        *[F.expr(rule).alias(name) for name, (rule, _) in FEATURES.items()])
    judged = robust_distances(spark, stored(spark, passed, "vectors"), {k: v[1] for k, v in FEATURES.items()})
    columns = [x for x in rows.columns]
    return (judged.select(*columns, "distance")
            .unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_documents(spark, table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
