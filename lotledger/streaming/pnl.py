"""Daily profit and loss kept current from appended transactions.

Copies of a transaction id count once (streaming de-duplication). Days have no
watermark: expenses may be back-dated without limit, so every day stays
open and a late row updates its own day. The ids seen so far are kept for good
unless the job is told how late a row may arrive. Changed days are emitted per batch
(update mode) and written under the batch id; the current value of a day is
its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.time import local_date
from lotledger.operators.reports import pnl_columns
from lotledger.schemas import MONEY_SUM
from lotledger.streaming.sources import run_until_caught_up, use_rocksdb_state

DAY_COLS = ["local_date", "revenue", "cogs", "gross_profit", "expenses", "adjustments", "operating_profit"]


def daily_pnl_stream(spark: SparkSession, transactions: DataFrame, out_root: str, late_by: str | None = None,
                     cfg: LedgerConfig = DEFAULT):
    """Start from ``transactions`` and run until caught up.

    ``late_by`` (such as ``"30 days"``) bounds how long after newer ones a row or its copy may arrive, by when it was
    created, not by the day it counts for. Older ids then leave the state, and rows that come later still are not counted.
    """
    use_rocksdb_state(spark)
    once = (transactions.dropDuplicates(["id"]) if late_by is None
            else transactions.withWatermark("created_at", late_by).dropDuplicatesWithinWatermark(["id"]))
    days = (once
            .groupBy(local_date("occurred_at", cfg).alias("local_date"))
            .agg(*pnl_columns()))
    days = days.withColumn("operating_profit",
                           (F.col("gross_profit") - F.col("expenses") + F.col("adjustments")).cast(MONEY_SUM))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*DAY_COLS).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_root}/days"))

    writer = days.writeStream.outputMode("update").foreachBatch(sink)
    return run_until_caught_up(writer, f"{out_root}/_checkpoint")


def read_daily_pnl(spark: SparkSession, out_root: str) -> DataFrame:
    """Latest emitted value of every day."""
    rows = spark.read.parquet(f"{out_root}/days")
    w = Window.partitionBy("local_date").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*DAY_COLS)
