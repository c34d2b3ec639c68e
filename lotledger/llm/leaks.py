"""Finding benchmark passages in documents by latent semantic retrieval.

A randomised singular value decomposition of TF-IDF passages, computed in Spark tasks,
gives each word a place in a latent space. Passages of every document are compared with
the benchmark's there, and close ones are confirmed by the longest common subsequence of
words, with a check for the item's answer where a passage has been reworded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.licences import words_of
from lotledger.sources.checkpoints import save

#: Words between the starts of passages, and in each passage.
STRIDE, PASSAGE = 16, 32
#: Longer items are searched piece by piece, as a passage would be too small a part of them.
PIECE = 2 * PASSAGE
#: Pieces of benchmark items that share a latent space, and its dimensions.
BLOCK, RANK = 256, 320
LEAST_COSINE = 0.3
#: Share of an item's words found in order: enough alone, and enough if its answer is found too.
SURE, LIKELY = 0.8, 0.6
#: Last share of an item's words that counts as its answer where the benchmark names none.
ANSWER_SHARE = 0.25
TERMS_SENT = 512
#: Pairs of terms that a task counts at a time, and rows of them sent together.
PAIRS, ROWS_SENT = 1 << 24, 64
COUNTS = "top long, places binary, counts binary"
#: Words whose products are held at a time.
READ = 256 * STRIDE


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, all of ``a`` compared at once in the bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b:
        match = row & places.get(word, 0)
        if match:
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def numbers(vocabulary: dict[bytes, int], text: str | None) -> np.ndarray:
    """Number of each word of ``text``, 0 for those outside the vocabulary."""
    words = words_of(text)
    return np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))


class Passages:
    """Word numbers of texts, and weights of their passages."""

    def __init__(self, vocabulary: dict[bytes, int], weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights

    def read(self, text: str | None) -> np.ndarray:
        return numbers(self.vocabulary, text)

    def vector(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a passage and their TF-IDF weights, scaled by the length of the whole vector."""
        terms, times = np.unique(ids, return_counts=True)
        weight = times * self.weights[terms]
        if len(terms) and terms[0] == 0:  # words outside the vocabulary, taken as different ones
            weight[0] = np.sqrt(times[0]) * self.weights[0]
        norm = np.sqrt((weight ** 2).sum()) or 1.0
        known = terms > 0
        return terms[known], weight[known] / norm


def cut(words: Sequence) -> list[Sequence]:
    """All of ``words`` in even pieces of up to ``PIECE``."""
    count = -(-len(words) // PIECE)
    edges = [len(words) * k // count for k in range(count + 1)]
    return [words[edges[k]:edges[k + 1]] for k in range(count)]


def neighbours(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Each known word with itself and the later ones of its passage, and how much a pair counts.

    Passages of ``PASSAGE`` words follow one another here, so every word lies in exactly one.
    """
    at = np.flatnonzero(ids)
    words, passage = ids[at], at // PASSAGE
    yield words, words, 1
    for apart in range(1, PASSAGE):
        same = np.flatnonzero(passage[apart:] == passage[:-apart])
        if not len(same):
            return
        yield words[same], words[same + apart], 2


def word_counts(docs: DataFrame, vocabulary: dict[bytes, int], items: list[np.ndarray]) -> DataFrame:
    """How often each two terms share a passage of ``docs``, as the non-zero ``places`` and ``counts`` of rows of a matrix.

    The matrix and its transpose together hold every pair twice. Row 0 tells instead in how many documents
    each term occurs apart from ``items``, and first the number of documents. A word beside the same neighbour
    as in an item is taken as part of a leak and isn't counted there, so that items that stand in many documents
    keep the weight of their words.

    Documents are read once for every ``PAIRS`` places of the matrix: once for up to 4095 words.
    """
    size = len(vocabulary) + 1
    height = size if size * size <= PAIRS else max(1, PAIRS // size // ROWS_SENT) * ROWS_SENT
    known_pairs = np.unique(np.concatenate([i[:-1] * size + i[1:] for i in items]))

    def apart_from_items(ids: np.ndarray) -> np.ndarray:
        apart = ids > 0
        beside = np.flatnonzero(apart[:-1] & apart[1:])
        if len(beside) and len(known_pairs):
            pairs = ids[beside] * size + ids[beside + 1]
            places = np.minimum(np.searchsorted(known_pairs, pairs), len(known_pairs) - 1)
            beside = beside[known_pairs[places] == pairs]
            apart[beside] = apart[beside + 1] = False
        return np.unique(ids[apart])

    def rows_from(top: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(height * size, np.int32)

            def add(texts: list[np.ndarray]) -> None:
                for first, second, times in neighbours(np.concatenate(texts)):
                    if height < size:
                        here = (first >= top) & (first < top + height)
                        first, second = first[here], second[here]
                    np.add.at(total, (first - top) * size + second, np.int32(times))

            for batch in batches:
                held, words = [], 0
                for text in batch.column(0):
                    ids = numbers(vocabulary, text.as_py())
                    if top == 0:
                        total[apart_from_items(ids)] += 1
                        total[0] += 1
                    held.append(np.pad(ids, (0, -len(ids) % PASSAGE)))
                    words += len(ids)
                    if words >= READ:
                        add(held)
                        held, words = [], 0
                if held:
                    add(held)
            for row in range(0, min(height, size - top), ROWS_SENT):
                part = total[row * size:(row + ROWS_SENT) * size]
                places = np.flatnonzero(part)
                if len(places):
                    yield _record(top + row, places, part[places])

        return docs.select("text").mapInArrow(run, COUNTS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, places, counts in zip(*batch.columns, strict=True):
                total = sums.setdefault(row.as_py(), np.zeros(ROWS_SENT * size, np.int64))
                total[np.frombuffer(places.as_buffer(), np.int32)] += np.frombuffer(counts.as_buffer(), np.int64)
        for row, total in sums.items():
            places = np.flatnonzero(total)
            yield _record(row, places, total[places])

    parts = reduce(DataFrame.union, map(rows_from, range(0, size, height)))
    return save(parts.repartition(1 + size // ROWS_SENT, "top").mapInArrow(merge, COUNTS))


def documents_with(together: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs apart from the items, and the number of documents."""
    counts = np.zeros(ROWS_SENT * size, np.int64)
    for r in together.where("top = 0").collect():
        counts[np.frombuffer(r.places, np.int32)] = np.frombuffer(r.counts, np.int64)
    return counts[:size], int(counts[0])


def _record(top: int, places: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([top], pa.int64()), pa.array([places.astype(np.int32).tobytes()], pa.binary()),
         pa.array([counts.astype(np.int64).tobytes()], pa.binary())], names=["top", "places", "counts"])


def latent_space(together: DataFrame, items: list[np.ndarray], passages: Passages, rank: int) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all documents' passages and ``items``.

    Randomised subspace iteration: tasks multiply their rows of ``together`` (see ``word_counts``), weighted,
    with the current basis, and the results are summed by blocks of terms. The benchmark's items weigh as much
    as all documents.
    """
    weights = passages.weights
    terms = len(weights)
    rank = min(rank, terms)
    own = [passages.vector(i) for i in items]

    def multiplied(basis: np.ndarray) -> np.ndarray:
        shared = together.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weighted = weights[:, None].astype(np.float32) * shared.value
            total, mass = np.zeros((terms, rank), np.float32), 0.0
            for batch in batches:
                for top, places, counts in zip(*batch.columns, strict=True):
                    top = top.as_py()
                    rows = np.zeros(ROWS_SENT * terms, np.float32)
                    rows[np.frombuffer(places.as_buffer(), np.int32)] = np.frombuffer(counts.as_buffer(), np.int64)
                    rows = rows.reshape(ROWS_SENT, terms)[:terms - top]
                    if top == 0:
                        rows[0] = 0
                    here = slice(top, top + len(rows))
                    total[here] += rows @ weighted / 2
                    total += rows.T @ weighted[here] / 2
                    mass += float(rows[np.arange(len(rows)), np.arange(top, top + len(rows))] @ weights[here] ** 2)
            if mass:
                total *= weights[:, None]
                blocks = range(0, terms, TERMS_SENT)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(blocks), pa.int64()), pa.array([mass] * len(blocks), pa.float64()),
                     pa.array([total[a:a + TERMS_SENT].tobytes() for a in blocks], pa.binary())],
                    names=["block", "mass", "part"])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for block, mass, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    entry = sums.setdefault(block, [0, 0])
                    entry[0] += mass
                    entry[1] = entry[1] + np.frombuffer(part, np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int64()), pa.array([s for s, _ in sums.values()], pa.float64()),
                 pa.array([np.asarray(p).tobytes() for _, p in sums.values()], pa.binary())],
                names=["block", "mass", "part"])

        schema = "block long, mass double, part binary"
        summed = together.mapInArrow(run, schema).repartition("block").mapInArrow(merge, schema).collect()
        out, mass = np.zeros((terms, rank)), 1.0
        for r in summed:
            out[r.block:r.block + TERMS_SENT] = np.frombuffer(r.part, np.float32).reshape(-1, rank)
            mass = r.mass
        share = max(1.0, mass / max(1, len(own)))
        for place, value in own:
            out[place] += np.outer(share * value, value @ basis[place])
        return out

    basis = np.linalg.qr(multiplied(np.random.default_rng(11).standard_normal((terms, rank))))[0]
    basis = np.linalg.qr(multiplied(basis))[0]
    _, turn = np.linalg.eigh(basis.T @ multiplied(basis))
    return (basis @ turn[:, ::-1]).astype(np.float32)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs`` (``doc_id``, ``text``), one row for each document and item.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``. An item is found where 80 % of
    its words stand in a passage in order, or 60 % with its answer's words among them; without an
    answer, its last quarter serves. Returns ``doc_id``, ``item_id``, ``cosine``, ``overlap`` (that
    share) and ``first_word`` of the passage.

    The benchmark is the query set: it is read on the driver in blocks of about 256 items (fewer if they are
    long), and each block is compared with every passage of every document. The latent space is fitted on the
    items and on all passages of all documents, by how often words share one. All of an item is searched for, however
    long it is; one longer than a block has a block of its own. Null and empty texts and items match nothing;
    repeated rows are each reported; other columns are ignored.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("text is not null").select("item_id", "text", answer.alias("answer")).orderBy("item_id", "text")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id long, item_id {kind}, cosine double, overlap double, first_word long"
    found, block, pieces = docs.sparkSession.createDataFrame([], schema), [], 0
    for item in items.toLocalIterator():
        words = words_of(item.text)
        if not words:
            continue
        more = len(cut(words))
        if block and pieces + more > BLOCK:
            found, block, pieces = found.union(_search(texts, block, schema)), [], 0
        block.append(item)
        pieces += more
    return found.union(_search(texts, block, schema)) if block else found


def close_passages(ids: np.ndarray, products: np.ndarray, squares: np.ndarray, firsts: np.ndarray,
                   targets: np.ndarray | None = None) -> Iterator[tuple[int, int, float]]:
    """First word, item and cosine of each passage that is close to an item, whose pieces begin at ``firsts``.

    With ``targets``, the many pieces of a single item, ``products`` are the places of words in the latent space.
    """
    steps = PASSAGE // STRIDE
    for at in range(0, max(1, len(ids) - PASSAGE + STRIDE), READ):
        part = ids[at:at + READ + PASSAGE - STRIDE]
        if not len(part):
            return
        starts = np.arange(0, len(part), STRIDE)
        terms, column = np.unique(part, return_inverse=True)
        cells = np.arange(len(part)) // STRIDE * len(terms) + column
        times = np.bincount(cells, minlength=len(starts) * len(terms)).reshape(len(starts), -1)
        sums = times.astype(np.float32) @ products[terms]
        mass = np.add.reduceat(squares[part], starts)
        passages = max(1, len(starts) - steps + 1)
        total = sum(sums[k:k + passages] for k in range(min(steps, len(starts))))
        if targets is not None:
            parts = (targets[a:a + BLOCK] for a in range(0, len(targets), BLOCK))
            total = reduce(np.maximum, ((total @ part.T).max(axis=1, keepdims=True) for part in parts))
        elif len(firsts) < total.shape[1]:
            total = np.maximum.reduceat(total, firsts, axis=1)
        norm = np.sqrt(sum(mass[k:k + passages] for k in range(min(steps, len(starts)))))
        for k, item in np.argwhere(total >= (LEAST_COSINE * norm[:, None]).astype(np.float32)):
            yield at + int(k) * STRIDE, int(item), float(total[k, item] / norm[k])


def _search(docs: DataFrame, block: list, schema: str) -> DataFrame:
    split = [words_of(i.text) for i in block]
    replies = [words_of(i.answer) for i in block]
    often = Counter(w for s in split + replies for w in s)
    # Frequent words come first, so that what is looked up most lies close together.
    vocabulary = {w: n for n, w in enumerate(sorted(often, key=lambda w: (-often[w], w)), 1)}
    items = [np.array([vocabulary[w] for w in s]) for s in split]
    together = word_counts(docs, vocabulary, items)
    counts, total = documents_with(together, len(vocabulary) + 1)
    weights = np.log((total + 1) / (counts + 1)) + 0.1
    weights[0] = np.median(weights)  # words that no item has
    passages = Passages(vocabulary, weights)
    pieces = [cut(i) for i in items]
    firsts = np.cumsum([0, *map(len, pieces[:-1])])
    pieces = [p for own in pieces for p in own]
    space = latent_space(together, pieces, passages, RANK)
    targets = np.array([value @ space[place] for place, value in map(passages.vector, pieces)])
    targets /= np.linalg.norm(targets, axis=1, keepdims=True) + 1e-9
    answers = [[vocabulary[w] for w in reply] or ids[-max(1, int(len(ids) * ANSWER_SHARE)):].tolist()
               for reply, ids in zip(replies, items, strict=True)]
    names = [i.item_id for i in block]
    # What one word adds to a passage's product with each item: a passage needs only their sum.
    # An item longer than a block, always alone in its own, has too many pieces for that.
    many = targets.astype(np.float32) if len(pieces) > BLOCK else None
    products = (weights[:, None] * (space @ targets.T if many is None else space)).astype(np.float32)
    products[0] = 0
    shared = docs.sparkSession.sparkContext.broadcast((passages, products, firsts, items, answers, names, many))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, products, firsts, items, answers, names, many = shared.value
        squares = passages.weights ** 2
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = passages.read(text.as_py())
                best: dict[int, tuple] = {}
                for first, item, cosine in close_passages(ids, products, squares, firsts, many):
                    if best.get(item, (0, 0))[1] == 1:
                        continue
                    size = len(items[item])
                    region = ids[max(0, first - size):first + PASSAGE + size].tolist()
                    overlap = common_subsequence(items[item].tolist(), region) / size
                    if overlap < SURE and (overlap < LIKELY or common_subsequence(answers[item], region)
                                           < SURE * len(answers[item])):
                        continue
                    if overlap > best.get(item, (0, 0))[1]:
                        best[item] = (cosine, overlap, first)
                rows += [(doc_id, names[item], *hit) for item, hit in best.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), None, pa.float64(), pa.float64(), pa.int64()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 names=["doc_id", "item_id", "cosine", "overlap", "first_word"])

    return docs.mapInArrow(run, schema)
