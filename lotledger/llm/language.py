"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds (multiplies)
those of its letters, the first two permuted by their distance from the last; a
document's profile bundles (adds) its trigrams, and a language's prototype bundles
the profiles of its documents. The prototype with the largest cosine wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

DIMENSIONS = 1024
#: Labelled documents per language from which prototypes are learned, about.
TRAINING_DOCS = 4000
UNDETERMINED = "und"
#: Documents whose n-grams are counted together.
BLOCK = 64
CACHED_TRIGRAMS = 50_000
#: Trigrams whose vectors are added up together.
STEP = 4096


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """Random signs of each letter, drawn from its code point alone."""
    codes, places = np.unique(codes, return_inverse=True)
    x = codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    x = x + np.arange(1, DIMENSIONS + 1, dtype=np.uint64)[None, :] * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.where(x >> np.uint64(63), 1, -1).astype(np.int8)[places]


def trigrams(text: str | None) -> np.ndarray:
    """Trigrams of the lower-case letters, other characters between them as one gap.

    Each is one number with 21 bits for each character; empty where there is no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.where(letter, codes, 32)
    keep = letter | np.concatenate(([True], letter[:-1]))
    codes = np.concatenate(([32], codes[keep], [32])).astype(np.int64)
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


class Profiler:
    """Document profiles; remembers the signs of up to ``CACHED_TRIGRAMS`` trigram vectors."""

    def __init__(self):
        self.known, self.places = np.empty(0, np.int64), np.empty(0, np.int64)
        self.signs = np.empty((CACHED_TRIGRAMS, DIMENSIONS), np.int8)

    def trigram_vectors(self, grams: np.ndarray) -> np.ndarray:
        """Vectors of at most ``STEP`` distinct trigrams in rising order."""
        new = np.setdiff1d(grams, self.known, assume_unique=True)
        if len(self.known) + len(new) > CACHED_TRIGRAMS:
            self.known, self.places, new = self.known[:0], self.places[:0], grams
        if len(new):
            a, b, c = (_letter_vectors(new >> s & 0x1FFFFF) for s in (42, 21, 0))
            first = len(self.known)
            self.signs[first:first + len(new)] = np.roll(a, 2, axis=1) * np.roll(b, 1, axis=1) * c
            known = np.concatenate([self.known, new])
            order = np.argsort(known)
            self.known = known[order]
            self.places = np.concatenate([self.places, np.arange(first, len(known))])[order]
        return self.signs[self.places[np.searchsorted(self.known, grams)]].astype(np.float32)

    def profiles(self, texts: list[str | None]) -> np.ndarray:
        """One bundled vector per text, all zero where a text has no letter."""
        grams = [trigrams(t) for t in texts]
        distinct, places = np.unique(np.concatenate(grams), return_inverse=True)
        row = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        order = np.argsort(places, kind="stable")
        places, row = places[order], row[order]
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        for at in range(0, len(distinct), STEP):
            own = distinct[at:at + STEP]
            a, b = np.searchsorted(places, (at, at + STEP))
            counts = np.bincount(row[a:b] * len(own) + places[a:b] - at, minlength=len(texts) * len(own))
            out += counts.reshape(len(texts), len(own)).astype(np.float32) @ self.trigram_vectors(own)
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norm, out=np.zeros_like(vectors), where=norm > 0)


def learn_prototypes(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """Prototype vector of each value of ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Learns from about ``docs_per_language`` documents of each language, chosen by a hash
    of their id. Rows with a null label are left out. The result has one vector for each language.
    """
    rows = labelled.where("lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, docs_per_language / n))))
    draw = F.pmod(F.xxhash64(F.lit("prototype"), "doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = rows.where(draw < share[F.col("lang")]).select("text", "lang")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                texts = own["text"].tolist()
                for at in range(0, len(texts), BLOCK):
                    part = _unit(profiler.profiles(texts[at:at + BLOCK])).sum(axis=0, dtype=np.float64)
                    sums[lang] = sums.get(lang, 0) + part
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    summed = (sample.mapInPandas(bundle, "lang string, place int, value double")
              .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    prototypes = {lang: np.zeros(DIMENSIONS) for lang in counts}
    for r in summed:
        prototypes[r.lang][r.place] = r.value
    return prototypes


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` by comparing whole texts with the prototypes.

    ``score`` is the winning cosine, at least 0. A text that is null, empty or has no
    letter gets ``und`` and 0, as does every text if there is no prototype. Ties go to
    the language first in alphabetical order. Existing columns of these names are replaced.
    """
    names = sorted(prototypes)
    matrix = _unit(np.array([prototypes[n] for n in names] or np.zeros((1, DIMENSIONS)), np.float32).reshape(-1, DIMENSIONS))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for batch in batches:
            texts = batch["text"].tolist()
            cosines = [_unit(profiler.profiles(texts[at:at + BLOCK])) @ matrix.T for at in range(0, len(texts), BLOCK)]
            if not texts or not names:
                yield batch.assign(lang_pred=UNDETERMINED, score=0.0)
                continue
            cosine = np.concatenate(cosines)
            best, blank = cosine.argmax(axis=1), ~cosine.any(axis=1)
            lang = np.where(blank, UNDETERMINED, np.array(names, object)[best])
            yield batch.assign(lang_pred=lang, score=np.clip(cosine.max(axis=1), 0, 1).astype(float))

    return rows.mapInPandas(compare, schema)
