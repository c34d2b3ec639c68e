"""Packing documents into training sequences by harmonic length classes.

A document is cut into full sequences and a few short pieces whose lengths are
reciprocal fractions of the sequence length. Pieces of one length form a class,
and a sequence of class ``L`` takes exactly ``capacity // L`` of them. Every
worker fills its own sequences, so no data moves between workers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
#: Shortest length class made by halving; what a document leaves below it becomes its tail.
GRAIN = 32
CACHED_WORDS = 300_000
#: A space inside white space, or at the end of it, doesn't start a new token.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
LATIN = r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af]"
LATIN_WORD = re.compile(f"{LATIN}+")
#: Tokens also end where a Latin letter meets another ASCII character, and around a lone line feed.
TOKEN_END = re.compile(rf"(?<={LATIN})(?=[\x00-@\[-`{{-\x7f])|(?<=\S\n)(?=\S)")
#: Byte-level BPE writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
PLAIN_BYTES = {*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)}
BYTE_SIGNS = dict(zip((b for b in range(256) if b not in PLAIN_BYTES), range(0x100, 0x200)))
SPACE_SIGN = chr(BYTE_SIGNS[0x20])

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordIds(dict):
    """Token ids, as little-endian uint32 bytes, of a word and what stands before it (``lead``).

    A full cache starts anew and takes over the words that are met again.
    """

    def __init__(self, encode, lead: str, inner: WordIds | None = None):
        super().__init__()
        self.encode, self.lead = encode, lead
        self.inner = self if inner is None else inner
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            first, *rest = (word,) if word.isalpha() else TOKEN_END.split(word)
            if rest:
                ids = self[first] + b"".join(map(self.inner.__getitem__, rest))
            else:
                ids = self.encode(self.lead, word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Byte-level BPE over whole texts, remembering the ids of words.

    Byte-level BPE never joins a space to what stands before it, so a text can
    be encoded word by word, except where white space runs on.
    """

    def __init__(self, tokenizer_json: str, names_are_text: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = names_are_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.names = [] if names_are_text else [token.content for token in added]
        self.model = self.tokenizer.model
        self.words = WordIds(self.encode_part, " ", WordIds(self.encode_part, ""))

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_part(self, lead: str, part: str) -> bytes:
        """Ids of a part of a word; a run of Latin letters needs no splitting and goes to the model itself."""
        if part.isascii() and part.isalpha():
            signs = SPACE_SIGN + part if lead else part
        elif LATIN_WORD.fullmatch(part):
            signs = (lead + part).encode().decode("latin-1").translate(BYTE_SIGNS)
        else:
            return self.encode_whole(lead + part)
        ids = [token.id for token in self.model.tokenize(signs)]
        return pack_ids(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if INNER_SPACE.search(text) or any(name in text for name in self.names):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self.words.__getitem__, rest))


@cache
def encoder_of(tokenizer_json: str, names_are_text: bool) -> Encoder:
    """One encoder for all tasks of a worker process, with the words that earlier ones met."""
    return Encoder(tokenizer_json, names_are_text)


def piece_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths into which a document of ``n`` ids is cut, in order."""
    full, rest = divmod(n, capacity)
    tail = rest % GRAIN
    halves = rest - tail
    if halves and 0 < tail < GRAIN // 2:  # no needlessly short tails
        halves, tail = halves - GRAIN, tail + GRAIN
    out = [capacity] * full
    out += [1 << b for b in range(capacity.bit_length() - 1, -1, -1) if halves >> b & 1]
    return out + [tail] * bool(tail)


class HarmonicPacker:
    """Fills the sequences of one worker; ``rows`` holds the placed pieces."""

    def __init__(self, worker: int, capacity: int):
        self.next_sequence = worker << 33
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, start = len(ids) // 4, 0
        for length in piece_lengths(n, self.capacity):
            pieces = self.open.setdefault(length, [])
            pieces.append((doc_id, start, ids[4 * start:4 * (start + length)], n))
            start += length
            if len(pieces) == self.capacity // length:
                self.emit(pieces)
                self.open[length] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, n, self.next_sequence, offset))
            offset += len(ids) // 4
        self.next_sequence += 1

    def close(self) -> None:
        """Join what the unfilled classes hold, cut to full sequences and then to powers of two."""
        left = [p for _, pieces in sorted(self.open.items()) for p in pieces]
        self.open = {}
        total = sum(len(p[2]) // 4 for p in left)
        sizes = [self.capacity] * (total // self.capacity)
        rest = total % self.capacity
        sizes += [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        left.reverse()
        for size in sizes:
            taken, room = [], size
            while room:
                doc_id, start, ids, n = left.pop()
                here = min(room, len(ids) // 4)
                taken.append((doc_id, start, ids[:4 * here], n))
                if 4 * here < len(ids):
                    left.append((doc_id, start + here, ids[4 * here:], n))
                room -= here
            self.emit(taken)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows, strict=True)) if rows else [()] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 1,
         names_are_text: bool = True) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    Returns one row per piece: its document, its ids (little-endian uint32 bytes),
    where they start in the document, and the sequence and offset that hold them.
    Every id of a document, ``end_id`` closing it, lies in exactly one piece. Only
    full sequences of a tail class carry padding (under ``GRAIN * 1.5`` ids); a
    worker's last sequences have a power of two as length.

    The names of special tokens inside texts are plain text; without ``names_are_text`` they
    become the special tokens' ids, as the tokenizer does by itself.

    A null text counts as empty and yields ``end_id`` alone; repeated rows are
    packed as often as they occur; a null ``doc_id`` is kept; an empty table gives
    no rows; other columns are ignored. ``capacity`` must be a power of two.
    The tokenizer file is read once and sent to the workers.
    """
    if capacity < 2 * GRAIN or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two of at least {2 * GRAIN}")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoder_of(shared.value, names_are_text)
        packer = HarmonicPacker(TaskContext.get().partitionId(), capacity)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, encoder.encode(text.as_py() or "") + end)
                if len(packer.rows) >= 4096:
                    yield packer.take()
        packer.close()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)

