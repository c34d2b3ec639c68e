"""Quality classifier: a support vector machine on naive Bayes features.

A text is described by the n-grams of its words and of their shapes that occur in it. Each
n-gram is scaled by the logarithm of how much likelier good texts have it than poor ones, and
a linear model with hinge loss is fitted on these values by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: N-grams are told apart by this many bits of their hash.
BUCKET_BITS = 18
#: Labelled documents from which the model is fitted, at most.
TRAINING_DOCS = 20_000
CACHED_WORDS = 300_000
SMOOTHING = 1.0
#: Weight of a misplaced document against a wide margin; both classes weigh the same as a whole.
PENALTY = 1.0
ROUNDS = 30

LETTERS, DIGITS, SIGNS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), re.compile(r"([^\w\s])\1+")
SHAPE_BITS = np.uint64(24)
REPEATED = np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def letters_shape(letters: str) -> str:
    return "a" if letters.islower() else "A" if letters.isupper() else "Aa" if letters.istitle() else "aA"


def word_shape(word: str) -> str:
    """How ``word`` is written: letters by their case, ``0`` for digits, signs as they are and repeated ones twice."""
    if word.isalpha():
        return letters_shape(word)
    word = DIGITS.sub("0", SIGNS.sub(r"\1\1", word[:64]))
    return LETTERS.sub(lambda run: letters_shape(run.group()), word)


class WordHashes(dict):
    """40 bits of the hash of a word's lower-case form and 24 of its shape's, for words met before."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        form = xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "replace"))
        shape = xxhash.xxh3_64_intdigest(word_shape(word).encode("utf-8", "replace"))
        value = self[word] = form >> 24 << 24 | shape >> 40
        return value


def ngram_buckets(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct buckets of the n-grams in ``text``: one and two words, and one to three shapes.

    A word that repeats the one before it has a shape of its own.
    """
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int64)
    both = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    forms, shapes = both >> SHAPE_BITS, both & np.uint64((1 << 24) - 1)
    shapes[1:][forms[1:] == forms[:-1]] = REPEATED
    two = shapes[:-1] * STEP + shapes[1:]
    found = [forms, forms[:-1] * STEP + forms[1:], shapes, two, two[:-1] * STEP + shapes[2:]]
    mixed = np.concatenate([(f + np.uint64(k)) * STEP for k, f in enumerate(found)])
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each bucket, the logarithm of its share in good texts over its share in poor ones."""
    shares = []
    for own in (good, ~good):
        counts = np.zeros(1 << BUCKET_BITS)
        for i in np.flatnonzero(own):
            counts[texts[i]] += 1
        shares.append((counts + SMOOTHING) / (own.sum() + 2 * SMOOTHING))
    return np.log(shares[0] / shares[1])


def fit_hinge_loss(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model on the scaled n-grams, by dual coordinate descent.

    Each step moves one document's multiplier to where its own loss is least, the others held.
    """
    side = np.where(good, 1.0, -1.0)
    cap = PENALTY * len(good) / 2 / np.maximum(1, np.where(good, good.sum(), (~good).sum()))
    norm = np.array([ratios[t] @ ratios[t] + 1 for t in texts])
    weights, bias, multipliers = np.zeros(1 << BUCKET_BITS), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(1)
    for _ in range(ROUNDS):
        moved = 0.0
        for i in order.permutation(len(texts)):
            own, values = texts[i], ratios[texts[i]]
            slope = side[i] * (weights[own] @ values + bias) - 1
            new = min(max(multipliers[i] - slope / norm[i], 0.0), cap[i])
            if new != multipliers[i]:
                step = (new - multipliers[i]) * side[i]
                weights[own] += step * values
                bias += step
                moved = max(moved, abs(slope))
                multipliers[i] = new
        if moved < 0.01:
            break
    return weights, bias


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> np.ndarray:
    """Fit the model on texts of ``docs`` (``doc_id``, ``text``) with ``quality`` 1 or 0 in ``labels``.

    Learns from at most ``most`` labelled documents, chosen by a hash of their id, in one task.
    Rows without an id or label are left out. The result holds a weight for each n-gram bucket
    and then the bias; all are 0 if nothing is labelled.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", (F.col("quality") > 0).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [ngram_buckets(t.as_py(), hashes).astype("<u4").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             names=["doc_id", "good", "buckets"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["good"], r["buckets"]) for b in batches for r in b.to_pylist())
        texts = [np.frombuffer(r[2], "<u4").astype(np.int64) for r in rows]
        good = np.array([r[1] for r in rows], bool)
        ratios = log_count_ratios(texts, good)
        weights, bias = fit_hinge_loss(texts, good, ratios)
        yield pa.RecordBatch.from_arrays([pa.array([np.append(weights * ratios, bias).tobytes()])], names=["model"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text")
    described = labelled.mapInArrow(describe, labelled.select("doc_id", "good").schema.add("buckets", "binary"))
    return np.frombuffer(described.repartition(1).mapInArrow(fit, "model binary").first()["model"])


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add to ``docs`` a ``score`` from 0 to 1 for the quality of its whole ``text``; 0.5 and more is good.

    A null or empty text, or one without words, gets the score of the model's bias. Equal texts
    get equal scores, repeated rows are scored each, an empty table gives no rows, and an
    existing column ``score`` is replaced. A text is handled as a whole, so a task needs memory
    for its longest one.
    """
    kept = [c for c in docs.columns if c.lower() != "score"]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = [c.lower() for c in kept].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, weights = WordHashes(), shared.value
        for batch in batches:
            margins = np.array([weights[ngram_buckets(t.as_py(), hashes)].sum() + weights[-1] for t in batch.column(at)])
            scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
