"""Aligning two tokenizers: where their tokens of a text end together, and which of them do so often.

Every distinct text is tokenised and aligned once, however many documents hold it; its pairs
of tokens count once for each of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.packing import BYTE_SIGNS, PLAIN_BYTES
from lotledger.llm.phrases import Filling
from lotledger.sources.checkpoints import materialize

#: How sentencepiece writes a space.
SPACE = "\u2581"
#: Where byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts aligned before their results are handed on.
TEXTS_AT_ONCE = 500
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class ByteTokens:
    """Byte-level BPE of a ``tokenizers`` file, run by ``tiktoken``, which is faster and remembers no words.

    That needs merges in the order of their tokens' ids, as such vocabularies have them.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        model = json.loads(tokenizer_json)["model"]
        signs = {chr(b): b for b in PLAIN_BYTES} | {chr(s): b for b, s in BYTE_SIGNS.items()}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges of the byte-level vocabulary must stand in the order of their ids")
        ranks = {bytes(signs[c] for c in entry): number for entry, number in model["vocab"].items()
                 if len(entry) == 1 or merged[0] <= number <= merged[-1]}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.int64)


class PieceTokens:
    """Pieces of a ``sentencepiece`` model, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        numbers = range(self.processor.get_piece_size())
        self.tokens = [bytes([int(self.processor.id_to_piece(i)[3:5], 16)]) if self.processor.is_byte(i)
                       else self.processor.id_to_piece(i).replace(SPACE, " ").encode() for i in numbers]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text, num_threads=1), np.int64)


class Aligner:
    """Aligns the tokens ``a`` and ``b`` of one text after the other."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.sides = a, b
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.inside = [np.array([f"{i}," for i in range(len(side.tokens))], object) for side in self.sides]
        self.at_end = [np.array([f"{i}{sign}" for i in range(len(side.tokens))], object)
                       for side, sign in zip(self.sides, "|;", strict=True)]

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both sides and the places in them that end together; nothing if a side changes the text."""
        if not text:
            return None
        data, ids = b" " + text.encode(), [side.encode(text) for side in self.sides]
        if any(b"".join(map(side.tokens.__getitem__, own.tolist())) != data for side, own in zip(self.sides, ids, strict=True)):
            return None
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids, strict=True)]
        _, in_a, in_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        return *ids, in_a, in_b

    def written(self, ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
        """The groups between common ends, as ``a1,a2|b1;a3|b2,b3``."""
        parts, groups = [], []
        for k, (ids, last) in enumerate(((ids_a, in_a), (ids_b, in_b))):
            own = self.inside[k][ids]
            own[last] = self.at_end[k][ids[last]]
            parts.append(own)
            groups.append(2 * np.searchsorted(last, np.arange(len(ids))) + k)
        order = np.argsort(np.concatenate(groups), kind="stable")
        return "".join(np.concatenate(parts)[order].tolist())[:-1]


@cache
def aligner_of(tokenizer_json: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(ByteTokens(tokenizer_json), PieceTokens(model))


def text_key(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def pairs_of(data: bytes, links: int) -> np.ndarray:
    """The pairs of a text as they are stored, in 4 or 8 bytes each."""
    return np.frombuffer(data, f"<u{len(data) // links if links else 8}").astype(np.uint64)


def aligned_texts(docs: DataFrame, shared) -> DataFrame:
    """Measures and linked pairs of every distinct text, with the number of documents that hold it in ``times``.

    A pair is one number: the first id times the size of the second vocabulary, plus the second id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*shared.value)
        width = len(aligner.sizes[1])
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for text in batch.column(2):
                found = aligner.align(text.as_py())
                if found is None:
                    rows.append((0, 0, 0, 0, "", b""))
                    continue
                ids_a, ids_b, in_a, in_b = found
                pairs = (ids_a[in_a] * width + ids_b[in_b]).astype("<u8")
                text_of_groups = aligner.written(*found).encode()
                rows.append((len(ids_a), len(ids_b), len(in_a), len(in_a), sha256(text_of_groups).hexdigest(),
                             pairs.astype("<u4" if len(aligner.sizes[0]) * width <= 1 << 32 else "<u8").tobytes()))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["key", "times", *MEASURES, "groups_sha256", "pairs"])

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text <> ''")
    distinct = texts.groupBy("text").agg(F.count("*").alias("times")).select(text_key("text").alias("key"), "times", "text")
    return distinct.mapInArrow(run, "key binary, times long, n_a long, n_b long, n_groups long, n_links long, "
                                    "groups_sha256 string, pairs binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filling = Filling()
        for batch in batches:
            for times, pairs, links in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                keys, counts = np.unique(pairs_of(pairs, links), return_counts=True)
                filling.add(keys, counts * times)
        keys, counts = filling.take()
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))],
                                         names=["pair", "n"])

    return (aligned.where("n_links > 0").select("times", "pairs", "n_links").mapInArrow(run, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def with_counts(aligned: DataFrame, counts: DataFrame, width: int) -> DataFrame:
    """Add to each text the sum of its links' counts, and how many links are the most frequent for their second token."""
    found = counts.orderBy("pair").toArrow()
    pairs, n = (found.column(c).to_numpy() for c in ("pair", "n"))
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, pairs % width, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs.astype(np.uint64), n, n == highest[pairs % width]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            sums = []
            for own, links in zip(batch.column("pairs").to_pylist(), batch.column("n_links").to_pylist(), strict=True):
                at = np.searchsorted(known, pairs_of(own, links))
                sums.append((int(best[at].sum()), int(counts[at].sum())) if links else (0, 0))
            columns = [pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)]
            rest = [c for c in batch.schema.names if c not in ("times", "pairs")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *columns], names=[*rest, "n_best", "count_sum"])

    return aligned.mapInArrow(run, "key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                   "n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Compare how two tokenizers cut the texts of ``docs`` (``doc_id``, ``text``), each with a space before it.

    Side ``a`` is a byte-level BPE file of ``tokenizers``, side ``b`` a ``sentencepiece`` model; special
    tokens' names inside texts are plain text. Where a token of each ends at the same byte, the two are
    linked and a group ends. Returns one row per document: tokens on each side, groups, links, a
    checksum of the groups, ``count_sum`` (over the links, how many links of all documents hold the same
    two ids) and ``n_best`` (links whose count is the highest for their ``b`` id, ties included).

    A null or empty text, and one that a tokenizer doesn't give back byte for byte, has no tokens:
    zeros and an empty checksum. Repeated rows count as often as they occur; an empty table gives no
    rows; other columns are ignored. A text is aligned as a whole, so a task needs memory for its
    longest one. Of two tokens that end together one is the end of the other, so there are never
    more pairs than the tokens of both vocabularies have bytes: a few hundred thousand, which all workers get.
    """
    with open(tokenizer_path, encoding="utf-8") as f, open(model_path, "rb") as g:
        files = f.read(), g.read()
    aligned = materialize(aligned_texts(docs, docs.sparkSession.sparkContext.broadcast(files)))
    measured = with_counts(aligned, pair_counts(aligned), len(aligner_of(*files).sizes[1]))
    blank = F.unhex(F.sha2(F.concat_ws(" ", F.lit("blank"), F.col("doc_id").cast("string")), 256))
    keyed = docs.select("doc_id", F.when(F.col("text") != "", text_key("text")).otherwise(blank).alias("key"))
    numbers = [*MEASURES, "n_best", "count_sum"]
    return keyed.join(measured, "key", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
