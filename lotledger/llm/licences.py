"""Finding licence notices with a generalised suffix automaton of their words.

The automaton holds every run of words of every notice. A text is streamed through
it once, which gives at each word the longest run of notice words ending there.
Long runs that follow a notice in order are chained, and a notice counts as found
where its chain covers most of it, so small changes in wording don't hide it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and blanks all other ASCII characters but digits and a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
SCHEMA = ("doc_id long, n_words long, places array<struct<label:string,start:int>>, "
          "spans array<struct<label:string,start:int,end:int,coverage:double>>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All word runs of several token sequences, with the places where each run ends."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, token in enumerate(sequence):
                last = self._extend(last, token)
                self.ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, source: int, token: int, target: int) -> int:
        """State for the runs that ``source`` continues with ``token``, apart from longer ones in ``target``."""
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while source >= 0 and self.next[source].get(token) == target:
            self.next[source][token] = part
            source = self.link[source]
        return part

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:  # an earlier sequence has this run
            return self._split(last, token, self.next[last][token])
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token, self.next[last][token])
        return new

    def runs(self, tokens: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each run of at least ``least`` tokens that the next token doesn't prolong."""
        state, length = 0, 0
        for at, token in enumerate(tokens):
            before, grown = (at, length, state), length + 1
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            if length != grown and before[1] >= least:
                yield before
        if length >= least:
            yield len(tokens), length, state


class LicenceMatcher:
    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, str], least: int, gap: int, coverage: float):
        self.least, self.gap, self.coverage = least, gap, coverage
        self.labels = [label for label, texts in notices.items() for _ in texts]
        split = [words_of(t) for texts in notices.values() for t in texts]
        self.sizes = [len(s) for s in split]
        own = sorted({w for s in split for w in s} | {w for p in phrases for w in words_of(p)})
        self.ids = {w: i for i, w in enumerate(own, 1)}
        self.phrases = [([self.ids[w] for w in words_of(p)], label) for p, label in phrases.items()]
        self.automaton = SuffixAutomaton([[self.ids[w] for w in s] for s in split])

    def places(self, ids: np.ndarray) -> list[dict]:
        """Starts of every phrase."""
        out = []
        for phrase, label in self.phrases:
            starts = np.flatnonzero(ids[:max(0, len(ids) - len(phrase) + 1)] == phrase[0])
            for k, word in enumerate(phrase[1:], 1):
                starts = starts[ids[starts + k] == word]
            out += [{"label": label, "start": int(s)} for s in starts]
        return out

    def spans(self, ids: np.ndarray) -> list[dict]:
        """Notices that chains of long runs cover, with the words from first to last run."""
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
        runs = defaultdict(list)
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a < self.least:
                continue
            for end, length, state in self.automaton.runs(ids[a:b].tolist(), self.least):
                for notice, notice_end in self.automaton.ends[state]:
                    runs[notice].append((int(a) + end - length, notice_end - length, length))
        out = []
        for notice, found in runs.items():
            for start, end, covered in self.chains(sorted(found)):
                if covered >= self.coverage * self.sizes[notice]:
                    out.append({"label": self.labels[notice], "start": start, "end": end,
                                "coverage": covered / self.sizes[notice]})
        return sorted(out, key=lambda s: (s["start"], s["label"], s["end"]))

    def chains(self, runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
        """Join runs in text order that go on in the notice at most ``gap`` words later."""
        open_chains: list[list[int]] = []  # start, end, end in the notice, covered words
        for at, notice_at, length in runs:
            closed = [c for c in open_chains if at - c[1] > self.gap]
            yield from ((c[0], c[1], c[3]) for c in closed)
            open_chains = [c for c in open_chains if at - c[1] <= self.gap]
            fits = [c for c in open_chains if c[1] <= at + 1 and c[2] <= notice_at + 1 and notice_at - c[2] <= self.gap]
            if fits:
                chain = max(fits, key=lambda c: c[3])
                shared = max(0, chain[1] - at, chain[2] - notice_at)
                chain[1:] = [at + length, notice_at + length, chain[3] + length - shared]
            else:
                open_chains.append([at, at + length, notice_at + length, length])
        yield from ((c[0], c[1], c[3]) for c in open_chains)


def scan_licences(docs: DataFrame, notices: dict[str, list[str]], phrases: dict[str, str], least: int = 3,
                  gap: int = 6, coverage: float = 0.8) -> DataFrame:
    """Find licence phrases and notices in the whole texts of ``docs`` (``doc_id``, ``text``).

    Returns per row its ``doc_id``, its number of words, ``places`` (label and first
    word of every phrase) and ``spans`` (label, words from ``start`` to ``end``, and the
    share of the notice that is covered). Runs of under ``least`` words are ignored, and
    runs join over up to ``gap`` other words. A null or empty text has no words; repeated
    rows each get their row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(notices, phrases, least, gap, coverage)
        known = matcher.ids.get
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32())])),
                 pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                     ("coverage", pa.float64())]))]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                ids = np.fromiter((known(w, 0) for w in words), np.int32, len(words))
                rows.append((len(words), matcher.places(ids), matcher.spans(ids)))
            columns = list(zip(*rows, strict=True)) if rows else [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds[1:], strict=True))],
                names=["doc_id", "n_words", "places", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)

