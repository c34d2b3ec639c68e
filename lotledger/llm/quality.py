"""Quality rules: fixed limits, and robust multivariate outliers per language and source.

Each document has a vector of transformed text statistics. Within each language and
source, the mean and covariance are estimated from the three quarters of documents that
lie closest together (minimum covariance determinant, found by repeated concentration
steps), so junk can't widen the estimate that is to expose it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.sources.checkpoints import materialize

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
FEATURES = ("_length", "_symbols", "_lines", "_repeats")
#: Added to each feature's spread: most sound texts have no symbols or repeats at all, and a single one is no fault.
RIDGE = 0.5
CORE_SHARE = 0.75
STEPS = 3
#: Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.357
#: Squared distance beyond which a document is rejected: that distribution's 99.9 % quantile.
CUTOFF = 18.467
#: Smaller groups take the estimate of their whole language.
LEAST_GROUP = 100


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the whole ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                        lambda x: F.xxhash64(x))
    rows = (docs.withColumn("_words", F.array_remove(F.split(text, SPACES, -1), ""))
            .withColumn("_line_keys", lines)
            .withColumn("n_symbols", F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_words", F.size("_words").cast("long")))
    rows = (rows.withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_line_keys") - F.size(F.array_distinct("_line_keys"))).cast("long"))
            .withColumn("_windows", F.when(F.col("n_words") > WINDOW, F.transform(
                F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
                lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    # Only texts with a repeated window sort theirs: equal ones then stand side by side.
    ordered = F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("_ordered", ordered)
    around = lambda i: F.get("_ordered", i)["h"]
    twice = F.filter(F.transform("_ordered", lambda x, i: F.when(
        (x["h"] == around(i - 1)) | (x["h"] == around(i + 1)), x["i"])), lambda i: i.isNotNull())
    rows = rows.withColumn("_starts", F.sort_array(twice))
    covered = F.aggregate(F.transform("_starts", lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, n: a + n)
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return rows.drop("_words", "_line_keys", "_windows", "_ordered", "_starts")


def _features() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c: F.log1p(100.0 * F.col(c) / n)
    return [F.col("word_chars") / n, share("n_symbols"), share("n_dup_lines"), share("n_repeat_words")]


def _distance(prefix: str = "") -> Column:
    """Squared Mahalanobis distance, by forward substitution in the covariance's Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"{prefix}m{i}")
        for j in range(i):
            rest = rest - F.col(f"{prefix}l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"{prefix}l{i}{i}"))
    return sum((x * x for x in solved), F.lit(0.0))


def _estimate(core: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the features' covariance per group."""
    means = [F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)]
    spread = [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in range(len(FEATURES)) for j in range(i + 1)]
    out = core.groupBy(*keys).agg(F.count("*").alias("n"), *means, *spread)
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") + (RIDGE * RIDGE if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return out.drop(*(f"c{i}{j}" for i in range(len(FEATURES)) for j in range(i + 1)))


def robust_estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group of ``keys``, with a scale for its distances."""
    start = rows.groupBy(*keys).agg(F.count("*").alias("n"), *(
        F.percentile_approx(f, 0.5, 1000).alias(f"m{i}") for i, f in enumerate(FEATURES)))
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            start = start.withColumn(f"l{i}{j}", F.lit(RIDGE if i == j else 0.0))
    model = start
    for _ in range(STEPS):
        near = rows.join(model.drop("n"), keys).select(*keys, *FEATURES, _distance().alias("_d"))
        limit = near.groupBy(*keys).agg(F.percentile_approx("_d", CORE_SHARE, 1000).alias("_limit"))
        model = materialize(_estimate(near.join(limit, keys).where("_d <= _limit"), keys))
    scale = (rows.join(model, keys).groupBy(*keys)
             .agg(F.percentile_approx(_distance(), 0.5, 1000).alias("_median"), F.count("*").alias("_rows")))
    return model.join(scale, keys).withColumn("scale", F.greatest(F.col("_median") / CHI2_MEDIAN, F.lit(1.0)))


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Judge ``docs`` (``doc_id``, ``text``, ``lang``, ``source``); one row each, without the text.

    Returns ``doc_id``, the five text statistics, ``base_failed`` (under 20 words, or over
    30 % of words in repeated 8-word windows), ``distance`` from the core of the document's
    language and source, and ``kept``. A null language or source is a group of its own; a
    group of under ``LEAST_GROUP`` documents uses its language's estimate. Null texts count
    as empty and fail; repeated rows are judged alike; other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = with_statistics(docs.select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")))
    rows = materialize(stats.drop("text").withColumn("base_failed", failed)
                       .withColumns(dict(zip(FEATURES, _features(), strict=True))))
    sound = rows.where("not base_failed")
    by_source, by_lang = robust_estimates(sound, ["lang", "source"]), robust_estimates(sound, ["lang"])
    wide = by_lang.select("lang", _renamed(by_lang, "w_"))
    narrow = by_source.select("lang", "source", _renamed(by_source, "s_"))
    judged = rows.join(narrow, ["lang", "source"], "left").join(wide, "lang", "left")
    own = F.col("s_._rows") >= LEAST_GROUP
    distance = F.when(own, _distance("s_.") / F.col("s_.scale")).otherwise(_distance("w_.") / F.col("w_.scale"))
    return (judged.withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "distance"))


def _renamed(model: DataFrame, name: str) -> Column:
    return F.struct(*(c for c in model.columns if c not in ("lang", "source"))).alias(name)
