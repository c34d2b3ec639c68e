"""Removing every byte that lies in a 200-byte string found elsewhere, with suffix arrays.

Sorting all suffixes of a corpus is out of reach, and needless: most text is unique. Each
200-byte window has an anchor, the 64-byte string in it with the least hash, and equal
windows have equal anchors. The windows around one anchor form a stretch of text. So

1. stretches whose anchor occurs once are unique and drop out;
2. stretches that are repeated as a whole are repeated in every window;
3. only the others, at the edges of repeated passages, go into suffix arrays. A shard holds
   stretches with equal anchors; where an anchor has too many, its shards are merged by
   binary search of each one's sorted strings in those of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.prefilter import likely_in
from lotledger.sources.checkpoints import materialize

WINDOW = 200
GRAM = 64
#: Bytes that are hashed together; longer texts are read in overlapping parts.
PART = 1 << 18
#: Bytes of text in one suffix array.
SHARD = 1 << 20
#: Ends a text in a shard; UTF-8 never has this byte.
BREAK = b"\xff"
#: Stretches of one anchor in a shard.
MOST_ALIKE = 4000

_random = np.random.default_rng(7919)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE, PART + 1)
INVERSES = _powers(pow(BASE, -1, 1 << 64), PART + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PartHashes:
    """Hashes of any substring of up to ``PART`` bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * INVERSES[start])


def parts(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]]:
    """Join short texts and cut long ones: the bytes, the bounds of each text in them, and its key and offset."""
    held, bounds, owners = [], [0], []
    for key, text in texts:
        for at in range(0, max(1, len(text) - WINDOW + 1), PART - WINDOW + 1):
            piece = text[at:at + PART]
            if len(piece) < WINDOW:
                continue
            if bounds[-1] + len(piece) > PART:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(bounds), owners
                held, bounds, owners = [], [0], []
            held.append(piece)
            bounds.append(bounds[-1] + len(piece))
            owners.append((key, at))
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(bounds), owners


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first and last window start, and hashes of anchor and stretch."""
    hashes = PartHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    least = hashes.between(at, at + GRAM) >> np.uint64(20) << np.uint64(20) | at.astype(np.uint64)
    width, wanted = 1, WINDOW - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + WINDOW <= bounds[text + 1])
    fresh = np.ones(len(start), bool)
    fresh[1:] = (anchor[start][1:] != anchor[start][:-1]) | (text[start][1:] != text[start][:-1])
    begins = np.flatnonzero(fresh)
    first, last = start[begins], start[np.concatenate((begins[1:], [len(start)])) - 1]
    own = anchor[first]
    whole = mixed(hashes.between(first, last + WINDOW) + (own - first).astype(np.uint64) * np.uint64(BASE))
    return text[first], first, last, hashes.between(own, own + GRAM), whole


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ((k, (t.as_py() or "").encode("utf-8", "replace"))
                 for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        for data, bounds, owners in parts(texts):
            text, first, last, anchor, whole = stretches(data, bounds)
            keys, offsets = np.array(owners, np.int64).T
            shift = offsets[text] - bounds[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[text]), pa.array(first + shift), pa.array(last + shift),
                 pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["row_key", "first", "last", "anchor", "whole"])


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``data`` in order, and the place of each.

    Larsson and Sadakane's refinement: suffixes are grouped by a prefix, and each round sorts
    only groups of several, by the ranks of what follows the prefix, which doubles it.
    """
    n, known = len(data), 7
    packed = np.zeros(n, np.int64)
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(known, np.int64)])
    for k in range(known):
        packed = packed << 9 | padded[k:n + k]
    order = np.argsort(packed, kind="stable")
    sorted_keys = packed[order]
    heads = np.flatnonzero(np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1])))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    sizes = np.repeat(np.diff(np.append(heads, n)), np.diff(np.append(heads, n)))
    open_places = np.flatnonzero(sizes > 1)
    while len(open_places):
        own = order[open_places]
        group, after = rank[own], rank[np.minimum(own + known, n)] + 1
        resort = np.argsort(group * (n + 2) + after, kind="stable")
        own, group, after = own[resort], group[resort], after[resort]
        order[open_places] = own
        heads = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (after[1:] != after[:-1]))))
        lengths = np.diff(np.append(heads, len(own)))
        rank[own] = np.repeat(open_places[heads], lengths)
        open_places = open_places[np.repeat(lengths, lengths) > 1]
        known *= 2
    return order, rank[:n]


def common_prefixes(data: np.ndarray, order: np.ndarray, place: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    limit: int) -> np.ndarray:
    """Kasai's common prefix, up to ``limit``, of each window with the suffix sorted before it.

    All texts (``starts``, ``ends``) advance side by side. Going one byte on loses at most one
    byte of the common prefix, so each text compares only what lies beyond.
    """
    out = np.zeros(len(data), np.int64)
    shared = np.zeros(len(starts), np.int64)
    for step in range(int((ends - starts).max()) - limit + 1):
        lane = np.flatnonzero(starts + step + limit <= ends)
        here = starts[lane] + step
        before = order[place[here] - 1]
        length = np.maximum(shared[lane] - 1, 0)
        going = np.flatnonzero(place[here] > 0)
        while len(going):
            at = before[going] + length[going]
            going = going[(at < len(data)) & (data[here[going] + length[going]] == data[np.minimum(at, len(data) - 1)])]
            length[going] += 1
            going = going[length[going] < limit]
        out[here], shared[lane] = length, length
    return out


def repeated_in_shard(texts: list[bytes], whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each window of ``texts``: its text, its start there, its string's number and whether it is repeated.

    ``whole`` marks texts that occur elsewhere as a whole.
    """
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = starts + lengths
    data = np.frombuffer(b"".join(t + BREAK for t in texts), np.uint8)
    order, place = suffix_array(data)
    shared = common_prefixes(data, order, place, starts, ends, WINDOW)
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    windows = order[order + WINDOW <= ends[text[order]]]
    string = np.cumsum(shared[windows] < WINDOW) - 1
    times = np.bincount(string) + np.bincount(string, weights=whole[text[windows]])
    return text[windows], windows - starts[text[windows]], string, times[string] > 1


def _spans(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows of one owner that follow on each other: owner, first and last start."""
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
    heads = np.flatnonzero(fresh)
    tails = np.concatenate((heads[1:], [len(start)]))[:len(heads)] - 1
    return owner[heads], start[heads], start[tails]


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each shard, and the strings that other shards of the same anchor must see."""
    got = list(batches)
    if not got:
        return
    table = pa.Table.from_batches(got).sort_by([("anchor", "ascending"), ("salt", "ascending")])
    anchor, salt = table.column("anchor").to_numpy(), table.column("salt").to_numpy()
    size = np.cumsum([len(t) for t in table.column("text").to_pylist()])
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (salt[1:] != salt[:-1])))).tolist()
    cuts = [0]
    for a, b in zip(new, [*new[1:], len(anchor)], strict=True):
        if a > cuts[-1] and size[b - 1] - (size[cuts[-1] - 1] if cuts[-1] else 0) > SHARD:
            cuts.append(a)
    for a, b in zip(cuts, [*cuts[1:], len(anchor)], strict=True):
        part = table.slice(a, b - a)
        texts = part.column("text").to_pylist()
        key, first, many, whole = (part.column(c).to_numpy() for c in ("row_key", "first", "salts", "whole_times"))
        text, at, string, repeated = repeated_in_shard(texts, whole > 1)
        found = repeated & (whole[text] < 2)
        owner, begin, end = _spans(text[found], at[found])
        rows = [(key[owner], first[owner] + begin, first[owner] + end, np.zeros((2, len(owner)), np.int64))]
        cut = many[text] > 1
        if cut.any():
            # One row for each string of the shard; a repeated one needs no answer, but others must see it.
            strings = [texts[t][s:s + WINDOW] for t, s in zip(text[cut], at[cut], strict=True)]
            hashes = _string_hashes(strings)
            _, once = np.unique(hashes[0], return_index=True)
            owner, begin = text[cut][once], first[text[cut]][once] + at[cut][once]
            sure = repeated[cut][once]
            rows.append((np.where(sure, 0, key[owner]), np.where(sure, -1, begin), begin, hashes[:, once]))
        for k, lo, hi, h in rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(k), pa.array(lo), pa.array(hi), pa.array(h[0]), pa.array(h[1])],
                names=["row_key", "first", "last", "hash1", "hash2"])


def _string_hashes(strings: list[bytes]) -> np.ndarray:
    values = BYTE_VALUES[np.frombuffer(b"".join(strings), np.uint8).reshape(-1, WINDOW)]
    one = mixed((values * POWERS[:WINDOW]).sum(axis=1, dtype=np.uint64)) | np.uint64(1)
    two = mixed((values * INVERSES[:WINDOW]).sum(axis=1, dtype=np.uint64))
    return np.array([one, two]).view(np.int64)


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the strings of each shard in the sorted strings of all: those found twice are repeated."""
    got = list(batches)
    if not got:
        return
    table = pa.Table.from_batches(got)
    key, first, one, two = (table.column(c).to_numpy() for c in ("row_key", "first", "hash1", "hash2"))
    pairs = np.rec.fromarrays([one, two])
    ordered = np.sort(pairs)
    times = np.searchsorted(ordered, pairs, side="right") - np.searchsorted(ordered, pairs, side="left")
    found = (times > 1) & (first >= 0)
    names, owner = np.unique(key[found], return_inverse=True)
    owner, begin, end = _spans(owner, first[found])
    yield pa.RecordBatch.from_arrays([pa.array(names[owner]), pa.array(begin), pa.array(end)],
                                     names=["row_key", "first", "last"])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of each edge stretch of a document."""
    for batch in batches:
        for text, edges in zip(batch.column("text"), batch.column("edges"), strict=True):
            data = (text.as_py() or "").encode("utf-8", "replace")
            part = edges.values
            columns = [part.field(c) for c in ("row_key", "first", "last", "anchor", "salt", "salts", "whole_times")]
            texts = [data[a:b + WINDOW] for a, b in zip(columns[1].to_pylist(), columns[2].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([columns[0], columns[1], *columns[3:], pa.array(texts, pa.binary())],
                                             names=["row_key", "first", "anchor", "salt", "salts", "whole_times", "text"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """First and last start of runs of repeated windows in ``texts`` (``row_key``, ``text``)."""
    found = texts.mapInArrow(_stretch_rows, "row_key long, first long, last long, anchor long, whole long")
    anchors = materialize(found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                                      F.max("whole").alias("high")).where("n > 1")
                          .select("anchor", "n", (F.col("low") != F.col("high")).alias("differ")))
    shared = materialize(likely_in(found, "anchor", anchors).join(anchors, "anchor"))
    alike = materialize(shared.groupBy("anchor", "whole").agg(
        F.count("*").alias("whole_times"), F.first("n").alias("n"), F.first("differ").alias("differ"),
        F.min(F.struct("row_key", "first", "last")).alias("one")))
    copied = alike.where("whole_times > 1").select("anchor", "whole")
    whole = shared.select("row_key", "first", "last", "anchor", "whole").join(copied, ["anchor", "whole"])

    salts = F.ceil(F.col("n") / MOST_ALIKE).cast("long")
    edges = alike.where("differ").select("one.*", "anchor", F.pmod("whole", salts).alias("salt"),
                                         salts.alias("salts"), "whole_times")
    by_row = materialize(edges.groupBy("row_key").agg(F.collect_list(F.struct(*edges.columns)).alias("edges")))
    cut = likely_in(texts, "row_key", by_row).join(by_row, "row_key").select("text", "edges").mapInArrow(
        _cut_texts, "row_key long, first long, anchor long, salt long, salts long, whole_times long, text binary")
    sorted_shards = materialize(cut.repartition("anchor", "salt").mapInArrow(
        _sort_shards, "row_key long, first long, last long, hash1 long, hash2 long"))
    merged = sorted_shards.where("hash1 != 0").repartition("hash1").mapInArrow(
        _merge_shards, "row_key long, first long, last long")
    spans = ["row_key", "first", "last"]
    return whole.select(spans).union(sorted_shards.where("hash1 = 0").select(spans)).union(merged)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            data, joined, out, at = (text.as_py() or "").encode("utf-8", "replace"), [], [], 0
            for run in sorted((r["first"], r["last"] + WINDOW) for r in runs.as_py() or ()):
                if joined and run[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], run[1])
                else:
                    joined.append([*run])
            for start, end in joined:
                out.append(data[at:start])
                at = end
            sizes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in joined])
            kept.append(b"".join([*out, data[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from ``docs`` (``doc_id``, ``text``) each byte covered by a 200-byte string that starts elsewhere too.

    Texts count as UTF-8 bytes; strings don't cross documents, may overlap, and are judged on
    the input, so every copy goes. Returns per row ``doc_id``, ``n_bytes``, ``removed`` (runs from
    ``start`` to ``end``) and ``kept`` (the other bytes, joined).

    A null text counts as empty; texts under 200 bytes are kept whole. Repeated rows are copies
    of each other. A null ``doc_id`` is allowed; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = rows.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    runs = repeated_windows(texts).groupBy("row_key").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"))
    return (rows.withColumn("row_key", F.xxhash64("doc_id", "text")).join(runs, "row_key", "left")
            .select("doc_id", "text", "runs")
            .mapInArrow(_remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
