"""Phrase mining, the quality classifier and tokenizer alignment against brute force and held-out labels."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from lotledger.llm import classifier, phrases, queries

#: Invented rows: odd spacing, breaks, capitals, other scripts, clashing columns, repeated and empty texts.
ODD_ROWS = [(1, "New York, new york! NEW YORK\tnew\x0byork", "en", 1), (2, None, None, 2), (3, "", "en", 3),
            (4, "İstanbul ÇA ça \x1c x .. . ;new york", "en", 4), (4, "İstanbul ÇA ça \x1c x .. . ;new york", "en", 4),
            (5, "new york is new york is new york is", None, 5), (None, "new york", "de", 6),
            (7, "new york " * 40_000, "de", 7), (8, " \n\t ", "de", 8), (9, "a <|endoftext|> b\n\n  c </s> <unk>", "xx", 9)]
ODD_SCHEMA = "doc_id long, text string, lang string, score long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)


def phrases_by_hand(rows, least: int, covered: int = 50, top: int = 2000) -> list[tuple]:
    total, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, n in found.items():
        ranked = []
        for p, a in n.items():
            longer = max((n[q] for q in n if len(q) == 3 and p in (q[:2], q[1:]) and n[q] >= least), default=0) if a >= least and len(p) == 2 else 0
            if a < least or len(p) == 1 or longer and 100 * longer >= covered * a:
                continue
            score, k = min((a * a * 1_000_000 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, r[2].decode(), -r[1], r[3], r[4], total[lang], -r[0]) for i, r in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("listed", [phrases.LISTED_WORDS, 3])
def test_phrases_match_a_plain_count(odd_docs, listed):
    got = sorted(tuple(r) for r in phrases.mine_phrases(odd_docs, least=2, most_listed=listed).collect())
    assert got == phrases_by_hand([(r[2], r[1]) for r in ODD_ROWS], 2)
    assert phrases.mine_phrases(odd_docs.limit(0)).count() == 0


def test_filters_merged_in_steps_lose_nothing(spark, sf_small, monkeypatch):
    docs = queries.documents(spark, sf_small)
    words = phrases.count_words(docs, 4).where("word is not null")
    in_one = {tuple(r) for r in phrases.count_phrases(docs, words, 1, 4).collect()}
    monkeypatch.setattr(phrases, "DEALT_BITS", 2)
    assert {tuple(r) for r in phrases.count_phrases(docs, words, 1, 4).collect()} == in_one != set()


def test_permutation_and_filters_are_lossless():
    for bits in (1, 10, 16, 21):
        spread = phrases.Permutation(bits)
        packed = np.random.default_rng(bits).integers(0, 1 << 3 * bits, 5000, dtype=np.uint64)
        keys, counts = np.unique(spread.spread(packed), return_counts=True)
        assert (np.sort(spread.back(keys)) == np.unique(packed)).all()
        parts = [phrases.read_filter(row, spread.bits) for row in phrases.filters_of(keys, counts * 300, spread.bits, 6).to_pylist()]
        assert (np.concatenate([p[0] for p in parts]) == keys).all()
        assert (np.concatenate([p[1] for p in parts]) == counts * 300).all()


def test_classifier_tells_held_out_labels(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    got = queries.quality_scores(spark, sf_mid).collect()
    assert len(got) == queries.documents(spark, sf_mid).count()
    told = [r.predicted == labels[r.doc_id] for r in got if r.held_out and labels.get(r.doc_id) is not None]
    assert len(told) > 80 and np.mean(told) >= 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_classifier_takes_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (3, None)], "doc_id long, quality int")
    model = classifier.learn_quality(odd_docs, labels)
    rows = classifier.score_quality(odd_docs, model).collect()
    assert len(rows) == len(ODD_ROWS) and rows[0].__fields__ == ["doc_id", "text", "lang", "score"]
    assert {r.score for r in rows if not (r.text or "").split()} == {1 / (1 + np.exp(-model[-1]))}
    untaught = classifier.learn_quality(odd_docs, labels.limit(0))
    assert not untaught.any() and classifier.score_quality(odd_docs.limit(0), untaught).count() == 0


def alignment_by_hand(rows) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(queries.tokenizer_file())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    size_b = lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
    found, counts = [], Counter()
    for _, text in rows:
        ends_a, ends_b, links, groups = {}, {}, [], []
        if text and b.decode(b.encode(text)) == text:
            for ends, ids, size in ((ends_a, a.encode(" " + text, add_special_tokens=False).ids, lambda i: len(a.id_to_token(i))),
                                    (ends_b, b.encode(text), size_b)):
                at = 0
                for i in ids:
                    ends[at := at + size(i)] = i
            assert max(ends_a) == max(ends_b) == len(text.encode()) + 1
        start = 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append("|".join(",".join(str(i) for e, i in side.items() if start < e <= end) for side in (ends_a, ends_b)))
            links.append((ends_a[end], ends_b[end]))
            start = end
        counts.update(links)
        found.append((len(ends_a), len(ends_b), links, groups))
    best = defaultdict(int)
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    return [(d, na, nb, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for (d, _), (na, nb, links, groups) in zip(rows, found, strict=True)]


def test_alignment_matches_a_plain_walk(spark, odd_docs):
    short = [(r[0], r[1]) for r in ODD_ROWS if len(r[1] or "") < 1000]
    docs = odd_docs.where("text is null or length(text) < 1000")
    job = queries.alignment.align_tokenizers(docs, queries.tokenizer_file(), queries.tokenizer_file("piece_bpe_32k.model"))
    got = job.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, alignment_by_hand(short)))
