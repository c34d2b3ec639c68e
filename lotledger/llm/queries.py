"""Jobs over a folder of tables: each runs one operator on a whole table and returns its digest."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import (alignment, classifier, credentials, language, leaks, licences, near_copies, packing, phrases,
                           quality, repeats, sharding)
from lotledger.llm.licence_texts import NOTICES, PHRASES


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(divisor: int, rest: int) -> Column:
    """Whether a document's id, by its checksum, keeps it out of learning."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)) == rest, F.lit(False))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once all repeated 200-byte strings are cut, as counts and a checksum."""
    left = repeats.remove_repeats(documents(spark, tables_dir))
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return left.select("doc_id", "n_bytes", cut.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, tables_dir), tokenizer_file(), names_are_text=False)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, tables_dir).withColumn("held_out", held_out(4, 2))
    learned = language.learn_prototypes(docs.where("not held_out and doc_id is not null"))
    return language.identify(docs.select("doc_id", "held_out", "text"), learned).select(
        "doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it of every document, with sizes and checksums to verify a copy by."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = documents(spark, tables_dir).select("doc_id", "text", (F.octet_length(data) + 16).cast("long").alias("size"),
                                               F.crc32(data).alias("text_crc32"))
    return sharding.shard_by_bytes(docs, F.col("size"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, and which."""
    return leaks.find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-copies of every document, by three-word shingles and a similarity of 0.85."""
    return near_copies.near_copies(documents(spark, tables_dir), width=3, percent=85)


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states, and where its licence phrases stand."""
    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = licences.scan_licences(documents(spark, tables_dir), NOTICES, PHRASES)
    by_phrase, by_notice = F.transform("places", lambda p: p["label"]), F.transform("spans", lambda s: s["label"])
    starts = F.transform("places", lambda p: p["start"].cast("long"))
    best = F.array_max(F.transform("spans", lambda s: s["coverage"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(by_phrase).alias("base_labels"),
        joined(F.concat(by_phrase, by_notice)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(best, F.lit(0.0)))).alias("score"))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, counted by kind and located by character."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    ratios = credentials.train_markov_models(credentials.labelled_strings(docs))
    found = credentials.find_credentials(docs, ratios)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("found", lambda s: s["kind"] != credentials.RANDOM)
    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, credentials.PATTERNS), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    return quality.judge_quality(documents(spark, tables_dir))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language."""
    return phrases.mine_phrases(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model of the labelled ones, a third of which is held out from learning."""
    docs = documents(spark, tables_dir).select("doc_id", held_out(3, 1).alias("held_out"), "text")
    model = classifier.learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(3, 1)))
    return classifier.score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece-based tokenizer agree on each document."""
    return alignment.align_tokenizers(documents(spark, tables_dir), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
