"""Streaming admission of multi-line orders, one micro-batch at a time.

Each batch of arriving orders is decided whole by the batch fixed-point
solver against the stock left by the previous batch, which is kept as a
small per-product table written under the batch id and marked complete last.
A replayed batch finds its marker and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.operators.lots import accepted_lots
from lotledger.operators.orders import order_lines, solve_units, unit_demand
from lotledger.schemas import QTY_SUM
from lotledger.sources.checkpoints import materialize
from lotledger.streaming.sources import batch_done, mark_done, run_until_caught_up, use_rocksdb_state


def _stock_after(opening: DataFrame, lines: DataFrame, refused: DataFrame) -> DataFrame:
    ok = lines.where(F.col("order_valid") & F.col("product_id").isNotNull()).join(
        refused, "group_id", "left_anti")
    delta = ok.select("product_id", F.when(F.col("kind") == "purchase", F.col("quantity"))
                      .otherwise(-F.col("quantity")).alias("d"))
    base = opening.select("product_id", F.col("quantity_remaining").alias("d"))
    return base.unionByName(delta).groupBy("product_id").agg(
        F.sum("d").cast(QTY_SUM).alias("quantity_remaining"))


def order_admission_stream(spark: SparkSession, orders: DataFrame, products: DataFrame, stock_lots: DataFrame,
                           out_root: str, cfg: LedgerConfig = DEFAULT):
    use_rocksdb_state(spark)
    initial = (accepted_lots(stock_lots).where(F.col("quantity_remaining") > 0)
               .groupBy("product_id").agg(F.sum("quantity_remaining").cast(QTY_SUM).alias("quantity_remaining")))

    def previous_stock(batch_id: int) -> DataFrame:
        for b in range(batch_id - 1, -1, -1):
            folder = f"{out_root}/stock/batch_id={b}"
            if batch_done(spark, folder):
                return spark.read.parquet(folder)
        return initial

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = f"{out_root}/stock/batch_id={batch_id}"
        if batch_done(spark, done):
            return
        # Arrival order replaces posting order within the batch.
        arrivals = batch.withColumn("posted_at", F.col("received_at"))
        lines = materialize(order_lines(arrivals, products, cfg))
        opening = previous_stock(batch_id)
        refused = solve_units(unit_demand(lines.where(F.col("order_valid") & F.col("product_id").isNotNull()),
                                          opening))
        valid = lines.groupBy("group_id").agg(F.first("order_valid").alias("valid"))
        o = batch.select("request_id", "kind",
                         F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("int").alias("lines"))
        j = (o.join(valid, o["request_id"] == valid["group_id"], "left").drop("group_id")
             .join(refused.withColumn("_short", F.lit(True)), F.col("request_id") == F.col("group_id"), "left"))
        reason = (F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("invalid"))
                  .when(F.col("_short").isNotNull() & (F.col("kind") == "sale"), F.lit("short_stock")))
        decisions = j.select("request_id", "kind", "lines", reason.isNull().alias("admitted"), reason.alias("reason"))
        decisions.write.mode("overwrite").parquet(f"{out_root}/decisions/batch_id={batch_id}")
        _stock_after(opening, lines, refused).write.mode("overwrite").parquet(done)
        mark_done(spark, done)

    deduped = orders.dropDuplicates(["request_id"])
    return run_until_caught_up(deduped.writeStream.foreachBatch(sink), f"{out_root}/_checkpoint")


def read_decisions(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/decisions").drop("batch_id")
