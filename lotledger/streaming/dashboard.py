"""Live dashboard: products, lots and transactions read as change streams.

The three streams are merged as (table, id, row as JSON). Each micro-batch
upserts its changes into the current version of each table (a row arriving
again replaces the earlier one with the same id; within a batch the later
arrival wins), writes the new versions under the batch id, and recomputes
the dashboard, the inventory list and the recent-activity list from them.
Versions are marked complete last, so a replayed batch is skipped and a
restart resumes from the last complete version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.config import DEFAULT, LedgerConfig
from lotledger.operators import activity, inventory
from lotledger.operators.dashboard import dashboard
from lotledger.streaming.sources import batch_done, mark_done, run_until_caught_up, stream_table

WATCHED = ("products", "stock_lots", "ledger_entries")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed rows of all watched tables; ``arrival`` orders them by their file's time, then by place in it."""
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index")
    parts = [stream_table(spark, tables_dir, t).select(
        F.lit(t).alias("table"), F.col("id"), F.to_json(F.struct("*")).alias("row"), arrival.alias("arrival"))
        for t in WATCHED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_stream(spark: SparkSession, tables_dir: str, suppliers: DataFrame, out_root: str, as_of: dt.date,
                     days=7, cfg: LedgerConfig = DEFAULT):
    def current(table: str, batch_id: int) -> DataFrame:
        for b in range(batch_id - 1, -1, -1):
            folder = f"{out_root}/state/{table}/batch_id={b}"
            if batch_done(spark, folder):
                return spark.read.schema(schemas.TABLES[table]).parquet(folder)
        return spark.createDataFrame([], schemas.TABLES[table])

    def sink(batch: DataFrame, batch_id: int) -> None:
        marker = f"{out_root}/dashboard/batch_id={batch_id}"
        if batch_done(spark, marker):
            return
        batch = batch.persist()
        tables = {}
        for t in WATCHED:
            changed = (batch.where(F.col("table") == t).groupBy("id")
                       .agg(F.max_by("row", "arrival").alias("row"))
                       .select(F.from_json("row", schemas.TABLES[t]).alias("r")).select("r.*"))
            merged = current(t, batch_id).join(changed.select("id"), "id", "left_anti").unionByName(changed)
            folder = f"{out_root}/state/{t}/batch_id={batch_id}"
            merged.write.mode("overwrite").parquet(folder)
            mark_done(spark, folder)
            tables[t] = spark.read.schema(schemas.TABLES[t]).parquet(folder)
        batch.unpersist()
        tx, products, lots = tables["ledger_entries"], tables["products"], tables["stock_lots"]
        inventory.inventory_position(products, lots).select(inventory.POSITION_COLS).write.mode(
            "overwrite").parquet(f"{out_root}/inventory_position/batch_id={batch_id}")
        activity.recent_transactions(tx, products, lots, suppliers).write.mode(
            "overwrite").parquet(f"{out_root}/recent_transactions/batch_id={batch_id}")
        dashboard(tx, products, lots, as_of, days, cfg=cfg).write.mode("overwrite").parquet(marker)
        mark_done(spark, marker)

    return run_until_caught_up(_changes(spark, tables_dir).writeStream.foreachBatch(sink),
                               f"{out_root}/_checkpoint")


def latest_dashboard(spark: SparkSession, out_root: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_root}/dashboard")
    last = rows.agg(F.max("batch_id").alias("_b"))
    return rows.join(last, rows["batch_id"] == last["_b"]).drop("batch_id", "_b")
