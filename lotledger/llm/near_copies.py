"""Near-copies by a multi-index Hamming join of short MinHash signatures.

Each set of word shingles gets a signature of 66 eight-bit minima, in eleven chunks of six
places. Every chunk is indexed once for each place that may be wrong, so two signatures meet
under some key if any chunk differs in at most one place: always up to 21 differences, and
nearly always beyond. At a similarity of 0.8, 1 pair in 100,000 has no such chunk. Signatures only group the
documents that may be linked; the links themselves are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.components import connected_components
from lotledger.llm.prefilter import likely_in
from lotledger.sources.checkpoints import materialize

CHUNKS, CHUNK = 11, 6
PLACES = CHUNKS * CHUNK
#: Chance that a pair just similar enough differs in too many places to be compared in full.
MISSED = 1e-6
#: Larger groups are compared block by block, each pair of blocks in its own place.
BLOCK = 2000
#: Rows of a group that are compared with all others at a time.
STRIP = 256
CACHED_WORDS = 200_000

_random = np.random.default_rng(20240607)
MULTIPLIERS = _random.integers(1 << 62, 1 << 63, PLACES, dtype=np.uint64) | np.uint64(1)
ORDER = _random.integers(1 << 62, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles, ASCII letters in lower case.

    A text of fewer words has its whole sequence as one; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(values))
    total = np.full(len(values) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total + values[k:len(values) - width + 1 + k] * ORDER[k % len(ORDER)])
    return np.unique(total)


def signature(own: np.ndarray) -> np.ndarray:
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), 4096):
        least = np.minimum(least, (MULTIPLIERS[:, None] * own[None, at:at + 4096]).min(axis=1))
    return (least >> np.uint64(16)).astype(np.uint8)


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Size, 128-bit key and signature of each document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                own = shingles(text.as_py(), hashes, width)
                keys = np.array([own.sum(), mixed(own ^ ORDER[0]).sum()], np.uint64).view(np.int64)
                rows.append((len(own), int(keys[0]), int(keys[1]), signature(own).tobytes()))
            size, key1, key2, marks = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(key1, pa.int64()), pa.array(key2, pa.int64()),
                 pa.array(marks, pa.binary())], names=["doc_id", "n_shingles", "key1", "key2", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, key1 long, key2 long, signature binary")


def index_keys(sets: DataFrame) -> DataFrame:
    """Keys under which each signature is indexed: five of a chunk's six places, for every chunk and gap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, PLACES).astype(np.int64)
            keys = np.empty((len(marks), PLACES), np.int64)
            for place in range(PLACES):
                first = place - place % CHUNK
                keys[:, place] = place
                for other in range(first, first + CHUNK):
                    if other != place:
                        keys[:, place] = keys[:, place] << 8 | marks[:, other]
            owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), PLACES)
            for at in range(0, len(owner), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1)[at:at + (1 << 16)]), pa.array(owner[at:at + (1 << 16)])],
                    names=["key", "node"])

    return sets.select("node", "signature").mapInArrow(run, "key long, node long")


def dealt_by_block(rows: DataFrame, key: str, size: Column) -> DataFrame:
    """Repartition ``rows`` so that any two of one ``key`` meet in some task, with ``task`` naming where.

    Groups of up to ``BLOCK`` rows stay whole. Larger ones are cut into blocks, and every pair
    of blocks gets a task of its own, so no task holds more than two blocks of a group.
    """
    blocks = F.ceil(size / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return (rows.withColumn("_pair", F.explode(pairs))
            .withColumn("task", F.xxhash64(key, "_pair")).drop("_pair").repartition("task")
            .sortWithinPartitions("task", "node"))


def spread_least(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric adjacency matrix, the first row connected with it."""
    labels = np.arange(len(near))
    near = near | np.eye(len(near), dtype=bool)
    while True:
        new = np.concatenate([np.where(near[at:at + 256], labels, len(near)).min(axis=1)
                              for at in range(0, len(near), 256)])
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``task`` from sorted batches, every node once; holds one group and one batch at a time."""
    def groups(table: pa.Table, edges: np.ndarray) -> Iterator[pa.Table]:
        nodes = table.column("node").to_numpy()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own = nodes[a:b]
            if own[0] != own[-1]:
                group = table.slice(a, b - a)
                again = own[1:] == own[:-1]
                yield group.filter(pa.array(np.concatenate(([True], ~again)))) if again.any() else group

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        tasks = table.column("task").to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(tasks[1:] != tasks[:-1]) + 1))
        yield from groups(table, edges)
        rest = table.slice(edges[-1])
    if rest:
        yield from groups(rest, np.array([0, rest.num_rows]))


def links_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate([np.empty((0, 2), np.int64), *links])
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def most_errors(percent: int) -> int:
    """Places in which signatures may differ; a pair of that similarity exceeds it with a chance under ``MISSED``."""
    other, most, beyond = 1 - percent / 100, PLACES, 0.0
    while most and (beyond := beyond + math.comb(PLACES, most) * other ** most * (1 - other) ** (PLACES - most)) < MISSED:
        most -= 1
    return most


def link_close_signatures(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tie together the nodes of each key whose signatures differ in at most ``most`` places, directly or in steps."""
    links = []
    for group in whole_groups(batches):
        nodes = group.column("node").to_numpy()
        marks = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
        if len(nodes) == 2:
            if (marks[0] != marks[1]).sum() <= most:
                links.append(nodes[None, :])
            continue
        errors = np.zeros((len(nodes), len(nodes)), np.uint8)
        for place in range(PLACES):
            errors += marks[:, place, None] != marks[None, :, place]
        links.append(np.column_stack([nodes, nodes[spread_least(errors <= most)]]))
    yield links_batch(links)


def close_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two of ``sets`` have a Jaccard similarity of at least ``percent`` / 100, as a matrix.

    Shared shingles are counted in products of 0-1 matrices: some columns at a time, and the
    test a strip of rows at a time.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int32)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    in_two = times[column] > 1
    renamed = np.cumsum(times > 1, dtype=np.int32) - 1
    owner, column = owner[in_two], renamed[column[in_two]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    width = max(64, (1 << 21) // n)
    for first in range(0, int((times > 1).sum()), width):
        a, b = np.searchsorted(column, (first, first + width))
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        for at in range(0, n, STRIP):
            shared[at:at + STRIP] += held[at:at + STRIP] @ held.T
    near = np.empty((n, n), bool)
    for at in range(0, n, STRIP):
        both = shared[at:at + STRIP].astype(np.int64)
        near[at:at + STRIP] = 100 * both >= percent * (sizes[at:at + STRIP, None] + sizes[None, :] - both)
    return near


def linked_nodes(groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirm links on full sets: each node with the first node it is connected to in its task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, links = WordHashes(), []
        for group in whole_groups(batches):
            nodes = group.column("node").to_numpy()
            near = close_sets([shingles(t.as_py(), hashes, width) for t in group.column("text")], percent)
            links.append(np.column_stack([nodes, nodes[spread_least(near)]]))
        yield links_batch(links)

    return groups.select("task", "node", "text").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) that are linked, directly or in steps.

    Two documents are linked if their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100 (0.8 or more, for which the index is laid out). A pair
    right at 0.8 is overlooked with a chance of about 1 in 100,000, more similar ones with a smaller one.
    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept``
    (whether that is its own id).

    Documents with equal sets are handled as one, however many there are. A null or empty text,
    or one without words, has no shingles and is linked with nothing. Rows with a null id get a
    null component and are kept. Repeated rows share their result; other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the index finds similarities of 80 percent and more")
    prints = materialize(fingerprints(docs, width))
    same_set = ["n_shingles", "key1", "key2"]
    sets = materialize(prints.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                       .agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature")))
    keys = index_keys(sets)
    shared = materialize(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    met = likely_in(keys, "key", shared).join(shared, "key").join(sets.select("node", "signature"), "node")
    most = most_errors(percent)
    maybe = dealt_by_block(met, "key", F.col("n")).select("task", "node", "signature").mapInArrow(
        lambda batches: link_close_signatures(batches, most), "a long, b long")
    groups = connected_components(maybe)
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    held = likely_in(texts, "node", groups).join(groups.join(sizes, "component"), "node")
    linked = connected_components(linked_nodes(dealt_by_block(held, "component", F.col("n")), width, percent))
    by_set = sets.join(linked, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    found = prints.drop("signature").join(by_set, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
