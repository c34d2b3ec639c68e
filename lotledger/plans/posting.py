"""Whole-ledger posting jobs: one run, or two runs resumed from a snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.config import DEFAULT
from lotledger.functions.time import instant
from lotledger.operators.ledger import LedgerPosting, resumable_lots
from lotledger.operators.lots import accepted_lots
from lotledger.plans.output import output_folder
from lotledger.sources import sinks
from lotledger.sources.tables import LedgerTables

# Default point where a posting is split: local 1 October 2024.
RESUME_AT = dt.date(2024, 10, 1)


def _read(spark: SparkSession, snap: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{snap}/{table}")


def post_ledger(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                name: str = "ledger") -> DataFrame:
    """Post all commands and orders on the opening lots; write the snapshot; return its transactions."""
    t = LedgerTables(spark, tables_dir)
    run = LedgerPosting(t.ledger_commands, t.order_requests, accepted_lots(t.stock_lots), t.products)
    snap = sinks.write_snapshot(spark, out_root or output_folder(spark, "post_ledger"), name, run.tables())
    return _read(spark, snap, "ledger_entries")


def post_slice(spark: SparkSession, commands: DataFrame, orders: DataFrame, opening_lots: DataFrame,
               products: DataFrame, root: str, name: str) -> str:
    """Post one slice of the log on top of ``opening_lots`` and write it as a snapshot."""
    run = LedgerPosting(commands, orders, opening_lots, products)
    return sinks.write_snapshot(spark, root, name, run.tables())


def resume_posting(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                   resume_at: dt.date = RESUME_AT) -> DataFrame:
    """Post the log up to ``resume_at``, then the rest on top of the saved snapshot.

    The second run reads only the first snapshot's open lots (with their FIFO
    order and carrying costs) and the catalogue; the union of both runs'
    transactions equals posting everything at once.
    """
    t = LedgerTables(spark, tables_dir)
    root = out_root or output_folder(spark, "resume_posting")
    cut = instant(DEFAULT.local_midnight_epoch(resume_at))
    before, after = F.col("posted_at") < cut, F.col("posted_at") >= cut
    first = post_slice(spark, t.ledger_commands.where(before), t.order_requests.where(before),
                       accepted_lots(t.stock_lots), t.products, root, "part-1")
    opening = resumable_lots(_read(spark, first, "lots"))
    catalogue = t.products.unionByName(_read(spark, first, "new_products"))
    second = post_slice(spark, t.ledger_commands.where(after), t.order_requests.where(after),
                        opening, catalogue, root, "part-2")
    return _read(spark, first, "ledger_entries").unionByName(_read(spark, second, "ledger_entries"))
