"""Filters that reach the scan, lots that edits leave alone, and snapshots after a stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lotledger.plans import editing, reporting
from lotledger.sources import sinks
from lotledger.sources.tables import LedgerTables


def scan_filters(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(line for line in plan.splitlines() if "PushedFilters" in line)


def test_date_filters_reach_the_scan(spark, sf_small):
    for job in (reporting.pnl_day, reporting.pnl_month, reporting.sales_totals):
        assert "occurred_at" in scan_filters(job(spark, sf_small))


def test_description_edit_leaves_a_partly_sold_lot(spark, sf_mid):
    t = LedgerTables(spark, sf_mid)
    edited = editing.patch_purchases(spark, sf_mid).where("lot_id is not null")
    lots = t.stock_lots.where("quantity_remaining < quantity_in").select(F.col("id").alias("lot_id"), "quantity_remaining")
    sold = edited.join(lots, "lot_id")
    assert sold.count() > 0
    assert sold.where("lot_quantity_remaining != quantity_remaining").count() == 0


def test_snapshot_is_written_again_after_a_stop(spark, scratch):
    table = {"t": (spark.createDataFrame([(1,)], "a int"), [])}
    spark.range(3).write.parquet(f"{scratch}/snap/t")  # what a stopped run left, without its mark
    path = sinks.write_snapshot(spark, scratch, "snap", table)
    assert sinks.is_complete(spark, path) and spark.read.parquet(f"{path}/t").count() == 1
    assert sinks.write_snapshot(spark, scratch, "snap", table) == path


def test_formula_guard_covers_unicode_white_space(spark):
    rows = spark.createDataFrame([(" =1+1",), ("plain",), ("\t-2",), ("a=b",)], "c string")
    assert [r[0] for r in rows.select(sinks.neutralise(F.col("c"))).collect()] == ["' =1+1", "plain", "'\t-2", "a=b"]
