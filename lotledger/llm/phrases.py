"""Collocations: phrases of two and three words that occur together more than by chance.

Phrases are counted in counting quotient filters. The numbers of a phrase's words are packed
into one integer, which an invertible permutation spreads evenly. Its high bits, the quotient,
are given by the place in the filter; the rest, the remainder, is stored in full, so counts are
exact and phrases can be read back. Every worker fills its own filters, cut into ranges of
quotients, and the sorted filters of a range are merged on one worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.checkpoints import materialize

UNKNOWN = "und"
#: Words that get a number, the most frequent ones: three numbers fit in 63 bits.
LISTED_WORDS = (1 << 21) - 1
#: Distinct phrases held by a task before it hands on what it has counted.
HELD = 1 << 21
#: Quotient bits by which filters are dealt out at a time.
DEALT_BITS = 12
CACHED_WORDS = 500_000
#: Parts in which each language's best phrases are first chosen.
RANKING_PARTS = 64

BREAK = b"."
#: Lower case for A-Z, and one sign for every character that ends a piece.
SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")

FILTER_SCHEMA = "part long, part_bits int, quotient_bits int, runs binary, remainders binary, counts binary"
PHRASE_SCHEMA = "word1 long, word2 long, word3 long, n long"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ``text`` in order, with ``BREAK`` between its pieces."""
    return (text or b"").translate(SIGNS).replace(BREAK, b" . ").split()


def language_seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode(), 42)


def texts_by_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.col("text").cast("string").cast("binary").alias("text"))


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """Words with at least ``least`` occurrences in their language, and one row without a word for the count of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, counts in seen.items():
                counts.pop(BREAK, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(counts) + 1)), pa.array([None, *counts], pa.binary()),
                     pa.array([sum(counts.values()), *counts.values()], pa.int64())], names=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = seen.setdefault(lang, Counter())
                held -= len(own)
                own.update(words_of(text.as_py()))
                held += len(own)
                if held > CACHED_WORDS:
                    yield from counted()
                    seen, held = {}, 0
        yield from counted()

    counts = texts_by_language(docs).mapInArrow(run, "lang string, word binary, n long")
    return (counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(f"word is null or n >= {least}")
            .withColumn("hash", F.when(F.col("word").isNotNull(), F.xxhash64("lang", "word"))))


def most_frequent(words: DataFrame, most: int) -> np.ndarray:
    """Sorted hashes of the most frequent words, all of them if there are at most ``most``."""
    length = F.length(F.bin("n"))
    lengths = words.groupBy(length.alias("bits")).count().orderBy(F.desc("bits")).collect()
    least, room = 1 << 62, most
    for r in lengths:
        room -= r["count"]
        if room < 0:
            break
        least = 1 << (r["bits"] - 1)
    hashes = words.where(F.col("n") >= least).select("hash").toArrow().column(0).to_numpy()
    return np.sort(hashes.view(np.uint64))


class WordNumbers(dict):
    """Number of each word of a language among the listed ones, from 1; 0 for a break or any other word."""

    def __init__(self, listed: np.ndarray, lang: str):
        super().__init__({BREAK: 0})
        self.listed, self.seed = listed, language_seed(lang)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self[BREAK] = 0
        value = np.uint64(xxhash.xxh64_intdigest(word, self.seed))
        at = int(np.searchsorted(self.listed, value))
        self[word] = number = at + 1 if at < len(self.listed) and self.listed[at] == value else 0
        return number


@dataclass(frozen=True)
class Permutation:
    """Spreads packed phrases evenly over the integers of ``3 * word_bits`` bits (32 at least), and back."""

    word_bits: int

    @property
    def bits(self) -> int:
        return max(32, 3 * self.word_bits)

    def _steps(self, x: np.ndarray, factors: tuple[int, int], shift_first: bool) -> np.ndarray:
        mask, half = np.uint64((1 << self.bits) - 1), np.uint64((self.bits + 1) // 2)
        for factor in factors:
            if shift_first:
                x = x ^ (x >> half)
            x = (x * np.uint64(factor)) & mask
            if not shift_first:
                x = x ^ (x >> half)
        return x

    def _factors(self) -> tuple[int, int]:
        return 0x1E3779B97F4A7C15 % (1 << self.bits), 0x3F58476D1CE4E5B9 % (1 << self.bits)

    def spread(self, packed: np.ndarray) -> np.ndarray:
        return self._steps(packed, self._factors(), shift_first=False)

    def back(self, spread: np.ndarray) -> np.ndarray:
        first, second = (pow(f, -1, 1 << self.bits) for f in self._factors())
        return self._steps(spread, (second, first), shift_first=True)


def packed_phrases(numbers: np.ndarray, word_bits: int) -> np.ndarray:
    """Every two and three neighbouring words of ``numbers`` without a 0 among them, packed into one integer each."""
    x = np.concatenate([numbers.astype(np.uint64), np.zeros(2, np.uint64)])
    first, second, third = x[:-2], x[1:-1], x[2:]
    two = (first != 0) & (second != 0)
    pairs = first[two] << np.uint64(2 * word_bits) | second[two] << np.uint64(word_bits)
    third = third[two]
    return np.concatenate([pairs, (pairs | third)[third != 0]])


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of keys into one, adding up the counts of equal keys."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
    return key[starts], np.add.reduceat(count, starts) if len(key) else count


def narrow(values: np.ndarray) -> bytes:
    """The values as little-endian integers of one byte for their common width, then as many bytes as the largest needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def widened(data: bytes) -> np.ndarray:
    width = data[0]
    out = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return out.view("<u8").reshape(-1)


def filters_of(keys: np.ndarray, counts: np.ndarray, bits: int, part_bits: int) -> pa.RecordBatch:
    """Sorted ``keys`` with their counts as one filter for each range of keys with equal top ``part_bits``.

    A filter holds, for every quotient of its range, the number of remainders, and then all
    remainders and counts in order.
    """
    parts = keys >> np.uint64(bits - part_bits)
    edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])) if len(keys) else [0]
    rows = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        quotient_bits = min(bits - part_bits, int(b - a).bit_length())
        rest = np.uint64(bits - part_bits - quotient_bits)
        own = keys[a:b] & np.uint64((1 << (bits - part_bits)) - 1)
        runs = np.bincount((own >> rest).astype(np.int64), minlength=1 << quotient_bits)
        rows.append((int(parts[a]), part_bits, quotient_bits, narrow(runs),
                     narrow(own & ((np.uint64(1) << rest) - np.uint64(1))), narrow(counts[a:b])))
    columns = zip(*rows, strict=True) if rows else [()] * 6
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["part", "part_bits", "quotient_bits", "runs", "remainders", "counts"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def read_filter(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of one filter."""
    runs, quotient_bits = widened(row["runs"]).astype(np.int64), row["quotient_bits"]
    rest = bits - row["part_bits"] - quotient_bits
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs) | np.uint64(row["part"] << quotient_bits)
    return quotients << np.uint64(rest) | widened(row["remainders"]), widened(row["counts"]).astype(np.int64)


class Filling:
    """Collects sorted runs of keys; memory stays within a few times ``HELD`` distinct keys."""

    def __init__(self):
        self.keys, self.counts, self.size, self.merged = [], [], 0, 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size - self.merged > HELD:
            self.merge()

    def merge(self) -> None:
        if self.keys:
            key, count = summed(self.keys, self.counts)
            self.keys, self.counts, self.size, self.merged = [key], [count], len(key), len(key)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        self.merge()
        out = (self.keys[0], self.counts[0]) if self.keys else (np.empty(0, np.uint64), np.empty(0, np.int64))
        self.__init__()
        return out


def filters_by_task(docs: DataFrame, listed, spread: Permutation, part_bits: int) -> DataFrame:
    """Filters of the phrases that each task has met."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, WordNumbers] = {}
        filling, waiting, words = Filling(), [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if lang not in numbers:
                    numbers = numbers if len(numbers) < 64 else {}
                    numbers[lang] = WordNumbers(listed.value, lang)
                own = words_of(text.as_py())
                waiting.append(np.fromiter(map(numbers[lang].__getitem__, own), np.uint64, len(own)))
                waiting.append(np.zeros(1, np.uint64))
                words += len(own) + 1
                if words > HELD // 4:
                    found = spread.spread(packed_phrases(np.concatenate(waiting), spread.word_bits))
                    filling.add(*np.unique(found, return_counts=True))
                    waiting, words = [], 0
                    if filling.merged > HELD:
                        yield filters_of(*filling.take(), spread.bits, part_bits)
        if waiting:
            found = spread.spread(packed_phrases(np.concatenate(waiting), spread.word_bits))
            filling.add(*np.unique(found, return_counts=True))
        yield filters_of(*filling.take(), spread.bits, part_bits)

    return texts_by_language(docs).mapInArrow(run, FILTER_SCHEMA)


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield row["part"], row


def finer_filters(filters: DataFrame, bits: int, part_bits: int) -> DataFrame:
    """Merge the filters that meet in a task as far as memory allows, and cut them into smaller ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filling, part = Filling(), None
        for own, row in by_part(batches):
            if own != part or filling.merged > HELD:
                yield filters_of(*filling.take(), bits, part_bits)
            part = own
            filling.add(*read_filter(row, bits))
        yield filters_of(*filling.take(), bits, part_bits)

    return filters.repartition("part").sortWithinPartitions("part").mapInArrow(run, FILTER_SCHEMA)


def merged_phrases(filters: DataFrame, listed, spread: Permutation, least: int) -> DataFrame:
    """Merge all filters of each range and read back the phrases with at least ``least`` occurrences."""
    def phrases(filling: Filling) -> pa.RecordBatch:
        keys, counts = filling.take()
        keys, counts = spread.back(keys[counts >= least]), counts[counts >= least]
        mask = np.uint64((1 << spread.word_bits) - 1)
        numbers = [(keys >> np.uint64(k * spread.word_bits) & mask).astype(np.int64) for k in (2, 1, 0)]
        hashes = listed.value.view(np.int64) if len(listed.value) else np.zeros(1, np.int64)
        columns = [pa.array(hashes[np.maximum(n, 1) - 1], mask=n == 0) for n in numbers]
        return pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=["word1", "word2", "word3", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filling, part = Filling(), None
        for own, row in by_part(batches):
            if own != part:
                yield phrases(filling)
            part = own
            filling.add(*read_filter(row, spread.bits))
        yield phrases(filling)

    return filters.repartition("part").sortWithinPartitions("part").mapInArrow(run, PHRASE_SCHEMA)


def phrases_beyond_list(docs: DataFrame, listed, least: int) -> DataFrame:
    """Phrases with a word that has no number, counted by the hashes of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                seed, own = language_seed(lang), words_of(text.as_py())
                hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in own] + [0, 0], np.uint64)
                broken = np.array([w == BREAK for w in own] + [True, True])
                at = np.minimum(np.searchsorted(listed.value, hashes), max(0, len(listed.value) - 1))
                known = listed.value[at] == hashes if len(listed.value) else np.zeros(len(hashes), bool)
                columns = [hashes[k:len(own) + k].view(np.int64) for k in range(3)]
                two = ~(broken[:-2] | broken[1:-1])
                three = two & ~broken[2:]
                two &= ~(known[:-2] & known[1:-1])
                three &= ~(known[:-2] & known[1:-1] & known[2:])
                first, second = (pa.array(np.concatenate([c[two], c[three]])) for c in columns[:2])
                third = pa.array(np.concatenate([columns[2][two], columns[2][three]]),
                                 mask=np.arange(two.sum() + three.sum()) < two.sum())
                yield pa.RecordBatch.from_arrays([first, second, third], names=["word1", "word2", "word3"])

    met = texts_by_language(docs).mapInArrow(run, "word1 long, word2 long, word3 long")
    return met.groupBy("word1", "word2", "word3").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def count_phrases(docs: DataFrame, words: DataFrame, total: int, least: int, most_listed: int = LISTED_WORDS) -> DataFrame:
    """Occurrences of each phrase of two or three words, by the hashes of its ``words``.

    Only words with ``least`` occurrences can be part of a phrase with as many. The ``most_listed``
    most frequent of them get numbers and go through the filters; phrases with a word beyond
    the list, which only very large corpora have, are counted by hashes instead.
    """
    hashes = most_frequent(words, most_listed)
    listed = docs.sparkSession.sparkContext.broadcast(hashes)
    spread = Permutation(len(hashes).bit_length())
    part_bits = min(30, max(6, (2 * total // HELD).bit_length()))
    depths = [*range(DEALT_BITS, part_bits, DEALT_BITS), part_bits]
    filters = filters_by_task(docs, listed, spread, depths[0])
    for depth in depths[1:]:
        filters = finer_filters(filters, spread.bits, depth)
    phrases = merged_phrases(filters, listed, spread, least)
    return phrases if len(hashes) == words.count() else phrases.unionByName(phrases_beyond_list(docs, listed, least))


def score(both: str, left: str, right: str) -> Column:
    """Millionths of ``both ** 2 / (left * right)``, rounded down; exact for counts below 10 ** 16."""
    both, left, right = (f"cast({c} as decimal(16,0))" for c in (both, left, right))
    return F.expr(f"({both} * {both} * 1000000BD) div ({left} * {right})")


def mine_phrases(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000,
                 most_listed: int = LISTED_WORDS) -> DataFrame:
    """Find the phrases of each language in ``docs`` (``lang``, ``text``) whose words belong together most firmly.

    Candidates are phrases of two or three words, within a piece of text between punctuation
    marks or line ends, that occur at least ``least`` times (``a``). Cut in two, with ``l`` and ``r``
    occurrences of the parts, a phrase scores ``a * a / (l * r)`` in millionths; its lowest-scoring cut
    counts. A phrase inside a longer one that has ``covered`` percent of its occurrences or more is
    left out. Returns the best ``top`` phrases of each language by score, occurrences and text,
    numbered in ``rank``; ``n`` counts all words of the language.

    A null language counts as ``und``. Null and empty texts have no words; repeated rows count
    as often as they occur; an empty table gives no rows; other columns are ignored. A text is
    split into words as a whole, so a task needs memory for its longest text.
    """
    words = materialize(count_words(docs, least))
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    words = words.where("word is not null")
    total = totals.agg(F.sum("total")).first()[0] or 0
    phrases = materialize(count_phrases(docs, words, total, least, most_listed))

    def named(place: int) -> DataFrame:
        return words.select(F.col("hash").alias(f"word{place}"), F.col("lang").alias(f"lang{place}"),
                            F.col("word").cast("string").alias(f"text{place}"), F.col("n").alias(f"n{place}"))

    pairs = materialize(
        phrases.where("word3 is null").join(named(1), "word1").join(named(2), "word2")
        .select("word1", "word2", F.col("lang1").alias("lang"), "text1", "text2", F.col("n").alias("a"), "n1", "n2"))
    triples = (
        phrases.where("word3 is not null")
        .join(pairs.select("word1", "word2", "lang", "text1", "text2", "n1", F.col("a").alias("n12")), ["word1", "word2"])
        .join(pairs.select(F.col("word1").alias("word2"), F.col("word2").alias("word3"), F.col("text2").alias("text3"),
                           F.col("n2").alias("n3"), F.col("a").alias("n23")), ["word2", "word3"])
        .withColumn("early", score("n", "n1", "n23")).withColumn("late", score("n", "n12", "n3")))
    early = F.col("early") <= F.col("late")
    of_three = triples.select(
        "lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), F.col("n").alias("a"),
        F.when(early, F.col("n1")).otherwise(F.col("n12")).alias("l"),
        F.when(early, F.col("n23")).otherwise(F.col("n3")).alias("r"), F.least("early", "late").alias("score"))
    longer = (phrases.where("word3 is not null")
              .select(F.explode(F.array(F.struct("word1", "word2"), F.struct(F.col("word2").alias("word1"), F.col("word3").alias("word2")))).alias("p"), "n")
              .groupBy("p.word1", "p.word2").agg(F.max("n").alias("longer")))
    of_two = (pairs.join(longer, ["word1", "word2"], "left").where(f"longer is null or 100 * longer < {covered} * a")
              .select("lang", F.concat_ws(" ", "text1", "text2").alias("phrase"), "a", F.col("n1").alias("l"),
                      F.col("n2").alias("r"), score("a", "n1", "n2").alias("score")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    ranked = (of_two.unionByName(of_three).withColumn("part", part)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
              .where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
              .where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
