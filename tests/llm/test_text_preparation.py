"""Text preparation operators against brute force, exact round trips and held-out texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotledger.llm import (credentials, language, leaks, licences, near_copies, packing, quality, repeats, sharding,
                           urls)
from lotledger.llm.licence_texts import NOTICES, PHRASES

SCHEMA = "doc_id long, text string, lang string, source string, label string"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near-copies, a shared passage, and odd rows."""
    shared, base = prose(1, 60), prose(2, 120)
    near = base.split()
    near[50] = "changed"
    texts = [base, base, " ".join(near), prose(3, 80) + " " + shared + " " + prose(4, 30), shared + " " + prose(5, 50),
             "", None, "   \n\t ", "word", "12 345", "é" * 500, prose(6, 3000), "two  spaces \n and   more ", base]
    out = [(i, t, "xx" if i % 3 else None, "s" if i % 2 else None, "extra") for i, t in enumerate(texts)]
    return [*out, (None, "a row without an id", None, None, None), out[8]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, rows, nothing, monkeypatch):
    data = [(t or "").encode() for _, t, *_ in rows]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    want = []
    for d in data:
        gone = set()
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        want.append(bytes(c for i, c in enumerate(d) if i not in gone))
    assert sorted(bytes(r.kept) for r in repeats.remove_repeats(docs).collect()) == sorted(want)
    assert repeats.remove_repeats(nothing).count() == 0


def test_suffix_array_sorts_all_suffixes():
    data = np.frombuffer((b"banana" * 40 + b"nab" * 30), np.uint8)
    order, place = repeats.suffix_array(data)
    raw = data.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    assert place[order].tolist() == list(range(len(raw)))


def test_packing_keeps_every_id_once(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs, path).toPandas()
    whole = {}
    for r in pieces.sort_values("start").itertuples():
        if r.doc_id == r.doc_id and r.doc_id != 8:  # row 8 occurs twice
            whole[int(r.doc_id)] = whole.get(int(r.doc_id), b"") + r.ids
    for doc_id, text, *_ in rows:
        if doc_id not in (None, 8):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert np.frombuffer(whole[doc_id], "<u4").tolist() == ids
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.pack(nothing, path).count() == 0


def test_ids_by_word_equal_ids_of_the_whole_text(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)  # so that the cache starts anew many times
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    parts = ["a", "Bo", "é", "œ", "'s", "'", "don't", "1", "²", "٣", "\n", "\n\n", " ", "  ", "\t", ".", ",", "_", "中", "я",
             "😀", "\u0301", "\xa0", "\u2003", "\r\n", "<|endoftext|>", "×", "ʰ", "\x00", "\x85", "\xad"]
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert encoder.encode(text) == encoder.encode_whole(text), repr(text)


def test_language_is_recognised_on_held_out_texts(spark, docs, nothing):
    made = [(i, prose(i, 40, "abcdeghio" if i % 2 else "klmnprstu"), "one" if i % 2 else "two") for i in range(120)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    learned = language.learn_prototypes(table.where("doc_id < 80"))
    found = language.identify(table.where("doc_id >= 80"), learned).collect()
    assert all(r.lang_pred == r.lang for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, learned).collect()}
    assert [odd[i] for i in (5, 6, 7, 9)] == ["und"] * 4
    assert language.identify(nothing, learned).count() == 0 and language.learn_prototypes(nothing) == {}


def test_shards_are_even_and_gapless(spark, nothing):
    table = spark.createDataFrame([(i, "same" if i % 3 else prose(i, 5)) for i in range(3000)], "doc_id long, text string")
    size = F.octet_length("text") + 16
    out = sharding.shard_by_bytes(table.withColumn("size", size), F.col("size"), shards=8).toPandas()
    by = out.groupby("shard")["size"].sum()
    assert len(out) == 3000 and len(by) == 8 and by.max() - by.min() < 0.03 * by.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    assert sharding.shard_by_bytes(nothing, F.lit(1)).count() == 0


def test_leaks_are_found_also_when_reworded(spark, docs, nothing):
    item = prose(70, 30)
    changed = item.split()
    changed[4], changed[11] = "other", "words"
    table = spark.createDataFrame([(1, prose(71, 90) + " " + item + " " + prose(72, 40)), (2, prose(73, 200)), (3, None),
                                   (4, prose(74, 33) + " " + " ".join(changed)), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(table, bench).collect()) == [(1, 9), (4, 9)]
    assert leaks.find_leaks(nothing, bench).count() == 0 and leaks.find_leaks(docs, bench.limit(0)).count() == 0
    assert leaks.common_subsequence([1, 2, 3, 4], [2, 9, 4, 1]) == 2


def test_leaks_are_found_when_they_are_widespread(spark):
    items = [prose(200 + i, 16) for i in range(12)]
    table = [(i, prose(300 + i, 40 + i % 16) + (" " + items[0] + " " if i % 3 == 0 else " ") + prose(700 + i, 40))
             for i in range(240)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(table, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 0) for i in range(0, 240, 3)]


def test_long_items_are_found(spark):
    item = prose(80, 1500)
    table = spark.createDataFrame([(1, prose(81, 90) + " " + item + " " + prose(82, 40)), (2, prose(83, 2000)),
                                   (3, " ".join(item.split()[:700]))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, prose(84, 30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.overlap) for r in leaks.find_leaks(table, bench).collect()] == [(1, 7, 1.0)]


def test_every_piece_of_a_very_long_item_is_searched(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK", 2)
    pieces = [" ".join(f"w{i}x{k}" for k in range(leaks.PIECE)) for i in range(12)]
    # Pieces 0 and 6 are missing from the copy; two pieces spread evenly over the item would be just these.
    copy = " ".join(p for i, p in enumerate(pieces) if i not in (0, 6))
    table = spark.createDataFrame([(1, prose(85, 90) + " " + copy), (2, prose(86, 900))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(pieces)), (8, prose(87, 30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(table, bench).collect()] == [(1, 7)]
    assert sum(map(len, leaks.cut(range(20_000)))) == 20_000


def test_words_with_marks_are_taken_apart_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    text = "one word, été; and\nword, one été; naïve"
    assert encoder.encode(text) == encoder.encode_whole(text)
    encoded = []
    encoder.words.encode = encoder.words.inner.encode = lambda lead, part: encoded.append(part)
    assert {"word,", "été;", "and\nword,"} <= encoder.words.keys()
    assert encoder.encode(text) == encoder.encode_whole(text) and not encoded


@pytest.mark.parametrize("pairs", [leaks.PAIRS, 1])
def test_words_of_all_documents_shape_the_latent_space(spark, monkeypatch, pairs):
    monkeypatch.setattr(leaks, "PAIRS", pairs)
    texts = [prose(i, 70, "abc") for i in range(3000)] + [None, ""]
    vocabulary = {w: n for n, w in enumerate(sorted({w.encode() for t in texts[:2] for w in t.split()}), 1)}
    size = len(vocabulary) + 1
    want, with_word = np.zeros((size, size)), np.zeros(size)
    for text in texts:
        ids = [vocabulary.get(w.encode(), 0) for w in (text or "").split()]
        with_word[list({0, *ids})] += 1
        for at in range(0, len(ids), leaks.PASSAGE):
            times = np.bincount(ids[at:at + leaks.PASSAGE], minlength=size)
            want += np.outer(times, times)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    together = leaks.word_counts(table, vocabulary, [np.array([1])])
    found = np.zeros((size + leaks.ROWS_SENT, size))
    for r in together.collect():
        found[r.top:r.top + leaks.ROWS_SENT].ravel()[np.frombuffer(r.places, np.int32)] = np.frombuffer(r.counts, np.int64)
    counts, total = leaks.documents_with(together, size)
    assert total == len(texts) and (counts[1:] == with_word[1:]).all()
    assert ((found[:size] + found[:size].T)[1:, 1:] == 2 * want[1:, 1:]).all()


def test_all_documents_count_when_leaks_are_dropped(spark, scratch, monkeypatch):
    read, word_counts = [], leaks.word_counts
    monkeypatch.setattr(leaks, "word_counts", lambda docs, *rest: read.append(docs.count()) or word_counts(docs, *rest))
    item = prose(5000, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = [(i, prose(i, 40)) for i in range(2500)] + [(2500, prose(5001, 20) + " " + item)]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(table, "doc_id long, text string"), scratch)
    assert kept.count() == 2500 and kept.where("doc_id = 2500").count() == 0 and read == [2501]


def test_reworded_items_need_their_answer(spark):
    item = prose(90, 30)
    reworded = " ".join(w if i % 10 < 7 else "other" for i, w in enumerate(item.split()))
    table = spark.createDataFrame([(1, reworded + " it is unknown"), (2, reworded + " it is forty two")],
                                  "doc_id long, text string")
    bench = spark.createDataFrame([(5, item, "forty two")], "item_id long, text string, answer string")
    assert [r.doc_id for r in leaks.find_leaks(table, bench).collect()] == [2]


def test_near_copies_match_all_pairs(docs, rows, nothing, monkeypatch):
    def own(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: own(t) for i, t, *_ in rows if i is not None}
    want = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                want[b] = min(want[b], want[a])
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()}
    assert found.pop(None, None) is None and found == want
    assert near_copies.near_copies(nothing).count() == 0


def test_near_copies_with_unlike_signatures_are_linked(spark):
    hashes, pairs = near_copies.WordHashes(), []
    for seed in range(2000):
        words = prose(seed, 104).split()
        changed = [w if i not in (20, 70) else "other" for i, w in enumerate(words)]  # 90 of 110 shingles shared
        texts = [" ".join(w) for w in (words, changed)]
        a, b = (near_copies.signature(near_copies.shingles(t, hashes, 5)) for t in texts)
        if (a != b).sum() > 21:
            pairs.append(texts)
    assert pairs
    table = spark.createDataFrame([(2 * i + k, t) for i, p in enumerate(pairs) for k, t in enumerate(p)],
                                  "doc_id long, text string")
    found = near_copies.near_copies(table).collect()
    assert all(r.component_id == r.doc_id - r.doc_id % 2 for r in found)


def test_url_rules_and_model(spark):
    path = urls.matching_rule(F.col("host"), F.col("path"), ["org/", "example.org/en/1", "com/de/"])
    table = spark.createDataFrame([("a.example.org", "/en/12"), ("example.org", "/x"), ("b.com", "/fr"), ("", "")],
                                  "host string, path string")
    assert [r[0] for r in table.select(path).collect()] == ["example.org/en/1", "org/", None, None]
    seen = spark.createDataFrame([(f"http://{w}{i}.net/a", b) for i in range(8) for w, b in (("pills", True), ("garden", False))],
                                 "url string, blocked boolean")
    model = urls.train_url_model(seen)
    pages = spark.createDataFrame([("HTTP://Pills77.net/a?x",), ("http://garden88.net/a",), (None,), ("no scheme",)], "url string")
    out = urls.judge_urls(pages, [], [], model).collect()
    assert [r.verdict for r in out[:2]] == ["block", "allow"]
    assert [(r.host, r.path) for r in out] == [("pills77.net", "/a"), ("garden88.net", "/a"), ("", ""), ("", "")]


def test_licences_are_found_despite_small_changes(spark, docs, nothing):
    notice = NOTICES["mit"][1].replace("free of charge", "wholly free of charge")
    table = spark.createDataFrame([(1, "Intro. " + notice), (2, "CC BY, all rights\nreserved"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(table, NOTICES, PHRASES).collect()}
    assert [s.label for s in found[1].spans] == ["mit"]
    assert sorted((p.label, p.start) for p in found[2].places) == [("cc-by", 0), ("reserved", 2)]
    assert found[3].n_words == 0 and licences.scan_licences(nothing, NOTICES, PHRASES).count() == 0


def test_credentials_are_located_and_redacted(spark, docs, nothing):
    # Invented credentials.
    text = "é token = 'abcdef12' then " + "0123456789abcdef" * 2 + " secret=ab x9Q7zK2mW4pL8vT1rB6n end"
    table = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    samples = [(w, False) for w in prose(5, 3000).split()] + [("0123456789abcdef" * 2, True), (None, True)]
    ratios = credentials.train_markov_models(spark.createDataFrame(samples, "value string, random boolean"))
    assert credentials.labelled_strings(docs).where("random").count() == 0
    out = credentials.find_credentials(table, ratios).withColumn("clean", credentials.redact(F.col("text"), F.col("found")))
    row, empty = out.orderBy("doc_id").collect()
    want = [(m.start(), m.end()) for m in re.finditer(r"token = 'abcdef12|[0-9a-f]{32}|x9Q\w+", text)]
    assert [(s.start, s.end) for s in row.found] == want and empty.found == []
    assert row.clean == "é [redacted]' then [redacted] secret=ab [redacted] end"
    assert credentials.find_credentials(nothing, ratios).count() == 0


def test_random_strings_need_no_digit(spark):
    # Made-up keys: letters only, a short one, and one in lower case; then ordinary long words and a number.
    keys = ["xKqZvWmTbRjHpLcY", "wQzXkVbJmRtP", "qxzvkwjqpzxgvkqj"]
    plain = ["ghijihghijihghij", "4111222233334444", "================"]
    samples = [(w, False) for w in prose(5, 3000).split() + plain[:1]] + [("0123456789abcdef" * 2, True)]
    ratios = credentials.train_markov_models(spark.createDataFrame(samples, "value string, random boolean"))
    table = spark.createDataFrame([(1, " and ".join(keys + plain))], "doc_id long, text string")
    (row,) = credentials.find_credentials(table, ratios).collect()
    assert [s.value for s in row.found] == keys


def test_quality_statistics_and_outliers(spark, nothing):
    good = [(i, prose(i, 60 + i % 40), "xx", "s") for i in range(150)]
    odd = [(900, " ".join(w + "%%%%###" for w in prose(900, 60).split()), "xx", "s"), (901, None, None, None),
           (902, "\n".join([prose(7, 12)] * 9), "xx", None), (903, "short", "xx", "s")]
    out = {r.doc_id: r for r in quality.judge_quality(
        spark.createDataFrame(good + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert all(out[i].kept for i, *_ in good) and not any(out[i].kept for i, *_ in odd)
    assert (out[902].n_dup_lines, out[902].n_repeat_words, out[900].n_symbols) == (8, 108, 420)
    assert quality.judge_quality(nothing).count() == 0


def test_each_quality_feature_can_reject_on_its_own(spark):
    good = [(i, prose(i, 60 + i % 40), "xx", "s") for i in range(150)]
    # Made-up faults: a menu, a few words said again and again, and one line between all others.
    menu = " | ".join(prose(901, 60).split())
    again = prose(902, 150) + " " + " ".join([prose(903, 10)] * 5)
    line = "\n".join(f"{w}\nabc" for w in prose(904, 60).split())
    out = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(
        good + [(901, menu, "xx", "s"), (902, again, "xx", "s"), (903, line, "xx", "s")],
        "doc_id long, text string, lang string, source string")).collect()}
    assert all(out[i].kept for i, *_ in good)
    assert not any(out[i].kept or out[i].base_failed for i in (901, 902, 903))


def test_names_of_special_tokens_become_their_ids_only_when_wanted(spark):
    docs = spark.createDataFrame([(1, "a <|endoftext|> b"), (2, "plain  text")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = {names: {r.doc_id: r.doc_tokens for r in packing.pack(docs, path, names_are_text=names).collect()}
              for names in (True, False)}
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(path)
    assert counts[False] == {i: len(own.encode(t, add_special_tokens=False).ids) + 1 for i, t in docs.collect()}
    assert counts[True][1] > counts[False][1] and counts[True][2] == counts[False][2]


def test_equal_texts_share_a_shard_unless_they_fill_one(spark):
    """Groups of 5 copies fit in a shard; the 300 copies of one text do not."""
    texts = [prose(i, 20) for i in range(100) for _ in range(5)] + ["large group " * 10] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, F.octet_length("text"), shards=10).collect()
    places = {}
    for r in rows:
        places.setdefault(r.text, set()).add(r.shard)
    assert {len(p) for t, p in places.items() if not t.startswith("large")} == {1}
    assert len(places["large group " * 10]) > 2
    sizes = [sum(len(r.text) for r in rows if r.shard == i) for i in range(10)]
    assert max(sizes) < 1.2 * min(sizes)
