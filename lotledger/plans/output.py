"""Where jobs keep what they write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.session import checkpoint_root
from lotledger.sources import sinks


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's output under the shared checkpoint location."""
    return f"{checkpoint_root(spark)}/lotledger-out/{job}-{uuid.uuid4().hex}"


def store(spark: SparkSession, job: str, out_root: str | None, **tables: DataFrame) -> str:
    """Write what ``job`` found as the snapshot ``<out_root>/<job>`` and return its path.

    Each table is stored as ``<name>.parquet``, the way ledger folders name them, so reports can read
    a snapshot's products, lots or transactions. Transactions are partitioned by local month. The
    snapshot appears complete or not at all, and a rerun with the same ``out_root`` keeps it.
    """
    written = {}
    for name, df in tables.items():
        if name == "ledger_entries":
            written[f"{name}.parquet"] = (df.withColumn("month", sinks.ledger_month()), ["month"])
        else:
            written[f"{name}.parquet"] = (df, [])
    return sinks.write_snapshot(spark, out_root or output_folder(spark, job), job, written)


def stored(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot}/{table}.parquet")


def rejected(checked: DataFrame, *columns: str) -> DataFrame:
    """The refused rows of ``checked``, each with its reason."""
    return checked.where(F.col("reason").isNotNull()).select(*columns, "reason")
