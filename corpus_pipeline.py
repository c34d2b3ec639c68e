"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on; the last
one returns the packed pieces. Between stages the documents are written as Parquet and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import credentials, language, leaks, near_copies, packing
from lotledger.llm.queries import documents, tokenizer_file
from lotledger.session import checkpoint_root


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised; fill in a missing ``lang``."""
    found = language.identify(docs, language.learn_prototypes(docs))
    return (found.where(F.col("lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: five-word shingles, similarity 0.8."""
    groups = near_copies.near_copies(docs)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count their characters anew."""
    ratios = credentials.train_markov_models(credentials.labelled_strings(docs))
    clean = credentials.find_credentials(docs, ratios).withColumn("text", credentials.redact(F.col("text"), F.col("found")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("identify languages", keep_identified),
    ("drop near-copies", keep_one_of_each),
    ("drop benchmark leaks", drop_leaks),
    ("redact credentials", redact_credentials),
    ("pack sequences", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages and return the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
