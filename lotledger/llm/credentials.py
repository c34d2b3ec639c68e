"""Finding credentials: fixed patterns, and character Markov models for random strings.

Two first-order character models are compared, one of random strings and one of
ordinary identifiers. A long word is reported where the first explains it better.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
#: Kind -> pattern, in the order in which kinds that start together are listed.
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
LEAST_VALUE = 6
RANDOM = "random"
#: Words that the models judge: all long ones with a letter (digits alone are numbers of cards, accounts or calls).
LONG_WORD = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{12,}+"
IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9_-]{5,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1
#: Rows whose strings train the models, about.
TRAINING_DOCS = 20_000


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match as (start, rank, end, kind, value), in characters, from the left without overlap."""
    rank = [*PATTERNS, RANDOM].index(kind)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.char_length(piece["hit"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        piece["hit"].alias("value"))
        return F.when(piece["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    located = F.aggregate(pieces, start, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), located).otherwise(no_spans())


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")


def pattern_spans(text: Column) -> Column:
    """Matches of all fixed patterns, by start and then kind; assignments of short values are left out."""
    assigned = F.filter(_matches(text, "assign", ASSIGNMENT), lambda s: F.char_length(
        F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= LEAST_VALUE)
    others = [_matches(text, k, p) for k, p in PATTERNS.items() if k != "assign"]
    return F.sort_array(F.concat(assigned, *others))


def labelled_strings(docs: DataFrame, docs_used: int = TRAINING_DOCS) -> DataFrame:
    """Training samples (``value``, ``random``) from about ``docs_used`` rows of ``docs``, chosen by a hash.

    Keys that the fixed patterns find are samples of random strings; other words are ordinary identifiers.
    """
    share = min(1.0, docs_used / max(1, docs.count()))
    draw = F.pmod(F.xxhash64(F.lit("credentials"), "doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = F.concat(*(F.regexp_extract_all(text, F.lit(PATTERNS[k]), F.lit(0)) for k in ("access", "hex")))
    plain = F.filter(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)),
                     lambda w: ~w.rlike(PATTERNS["hex"]) & ~w.rlike(PATTERNS["access"]))
    return docs.where(draw).select(F.explode(F.concat(
        F.transform(keys, lambda w: F.struct(w.alias("value"), F.lit(True).alias("random"))),
        F.transform(plain, lambda w: F.struct(w.alias("value"), F.lit(False).alias("random"))),
    )).alias("s")).select("s.*")


def _pairs(value: Column) -> Column:
    """Number of each pair of neighbouring characters."""
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(2), F.greatest(F.char_length(value), F.lit(2))),
                       lambda i: code(i - 1) * SIZE + code(i))


def train_markov_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character pair.

    ``samples`` has ``value`` and ``random``; null values and labels are left out. Rare pairs
    lean on how often their second character occurs at all. Random strings also follow the
    uniform model in part, as keys of other alphabets occur.
    """
    counts = {(r.random, r.pair): r["count"] for r in samples.where("value is not null and random is not null")
              .select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count()
              .collect()}
    rates = {}
    for kind in (True, False):
        table = [[counts.get((kind, first * SIZE + c), 0) for c in range(SIZE)] for first in range(SIZE)]
        everywhere = [sum(column) + 0.5 for column in zip(*table, strict=True)]
        shares = [n / sum(everywhere) for n in everywhere]
        for first, row in enumerate(table):
            rates |= {(kind, first * SIZE + c): (n + 2 * shares[c]) / (sum(row) + 2) for c, n in enumerate(row)}
    even = 1 / (SIZE - 1)
    return [math.log((rates[True, p] + even) / 2 / rates[False, p]) for p in range(SIZE * SIZE)]


def find_credentials(docs: DataFrame, ratios: list[float], threshold: float = 1.5) -> DataFrame:
    """Add ``found`` to ``docs``: all spans of ``text``, as (start, rank, end, kind, value) by start.

    Besides the fixed patterns, a word of 12 or more characters with a letter is reported as ``random`` where its
    mean log-likelihood ratio per character pair exceeds ``threshold`` and no pattern's span
    touches it. Positions count characters from 0. A null text has no spans; repeated rows are
    scanned alike; a column named ``found`` is replaced, all others are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    weights = F.array(*map(F.lit, ratios))
    rows = docs.withColumn("_fixed", pattern_spans(text)).withColumn("_long", _matches(text, RANDOM, LONG_WORD))

    def is_random(span: Column) -> Column:
        pairs = _pairs(span["value"])
        total = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + F.get(F.col("_weights"), p))
        return total > threshold * F.size(pairs)

    def apart(span: Column) -> Column:
        return ~F.exists(F.col("_fixed"), lambda f: (f["start"] < span["end"]) & (span["start"] < f["end"]))

    rows = rows.withColumn("_weights", F.when(F.size("_long") > 0, weights))
    extra = F.filter("_long", lambda s: apart(s) & is_random(s))
    return rows.withColumn("found", F.sort_array(F.concat("_fixed", extra))).drop("_fixed", "_long", "_weights")


def redact(text: Column, found: Column, mark: str = "[redacted]") -> Column:
    """``text`` with each span of ``found`` (by start) replaced; touching or nested spans get one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return (F.when(span["end"] <= state["at"], state)
                .when(span["start"] < state["at"], F.struct(span["end"].alias("at"), state["out"].alias("out")))
                .otherwise(F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit(mark)).alias("out"))))

    done = F.aggregate(found, start, add, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(found) > 0, done).otherwise(text)
