"""URL filtering: ordered host and path rules, and logistic regression on character n-grams."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = 1 << 14
NGRAM_SIZES = (3, 4, 5)


def url_host(url: Column) -> Column:
    """Host of a URL, ASCII letters in lower case; empty for null and for a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL with its leading slash; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """Longest of ``rules`` (like ``example.org/en/``) that fits; null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _ngrams(part: Column, mark: str, n: int) -> Column:
    """Character n-grams of ``part`` between end marks, each labelled with where it comes from."""
    text = F.concat(F.lit("^"), part, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - (n - 1), F.lit(1))),
                       lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_grams", F.concat(*(
        _ngrams(F.col(part), mark, n) for part, mark in (("host", "h:"), ("path", "p:")) for n in NGRAM_SIZES)))


def train_url_model(labelled: DataFrame, regularisation: float = 0.01) -> PipelineModel:
    """Fit the classifier on ``labelled`` (``url``, ``blocked`` boolean).

    Rows without a label are left out; with one class only, every URL gets that class.
    """
    rows = _with_features(labelled.where("blocked is not null").select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("blocked").cast("double").alias("_label")))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=regularisation,
                                    standardization=False, rawPredictionCol="_raw", probabilityCol="_probability",
                                    predictionCol="_prediction")
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], model: PipelineModel,
               threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to ``pages`` (``url``).

    The longest fitting rule decides; where none fits, the model does. A null URL or
    one without ``://`` has an empty host and path and is judged by the model on
    those. Repeated rows are judged alike; existing columns of these names are replaced.
    """
    rows = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    scored = model.transform(_with_features(rows))
    scored = scored.withColumn("block_probability", F.element_at(vector_to_array("_probability"), -1))
    rule = matching_rule(F.col("host"), F.col("path"), allow + block)
    by_model = F.when(F.col("block_probability") > threshold, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow").otherwise(by_model)
    return (scored.withColumn("rule", rule).withColumn("verdict", verdict)
            .drop("_grams", "_features", "_raw", "_probability", "_prediction"))
