"""Opening cost lots: conforming the older layout, and supplier resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.text import name_key, trimmed

# Older layouts stored the remainder under one of these names; the first one
# present in the table is used.
LEGACY_REMAINDER_COLUMNS = ("remaining_quantity", "quantity_on_hand", "stock_remaining",
                            "current_quantity")


def conform_lots(stock_lots: DataFrame) -> DataFrame:
    """Lots in the current layout with rule checks.

    ``quantity_in`` falls back to the legacy ``quantity``; the remainder falls
    back to the first legacy remainder column the table has (never to
    ``quantity_in``); carrying cost falls back to unit cost. Adds ``reasons``
    (sorted codes) and ``rejected``.
    """
    cols = set(stock_lots.columns)
    q_in = F.col("quantity_in")
    if "quantity" in cols:
        q_in = F.coalesce(q_in, F.col("quantity"))
    remaining = F.col("quantity_remaining")
    legacy = next((c for c in LEGACY_REMAINDER_COLUMNS if c in cols), None)
    if legacy is not None:
        remaining = F.coalesce(remaining, F.col(legacy))
    carrying = F.coalesce(F.col("carrying_unit_cost"), F.col("unit_cost"))
    base = stock_lots.select(
        "id", "product_id",
        *[c for c in ("supplier_id", "supplier") if c in cols],
        "purchase_date",
        q_in.alias("quantity_in"), remaining.alias("quantity_remaining"),
        "unit_cost", carrying.alias("carrying_unit_cost"),
        *[c for c in ("source_transaction_id",) if c in cols],
        "created_at", *[c for c in ("fifo_index",) if c in cols],
    )
    qi, qr, uc, cc = (F.col(c) for c in ("quantity_in", "quantity_remaining", "unit_cost",
                                          "carrying_unit_cost"))
    rules = [
        ("bad_carrying", (cc < 0) | (cc > uc)),
        ("bad_cost", uc <= 0),
        ("bad_quantity_in", qi <= 0),
        ("bad_remaining", (qr < 0) | (qr > qi)),
        ("missing_quantity_in", qi.isNull()),
        ("missing_remaining", qr.isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code))
                                        for code, c in rules]))
    return base.withColumn("reasons", reasons).withColumn("rejected", F.size("reasons") > 0)


def backfill_lots(stock_lots: DataFrame) -> DataFrame:
    """Published result of conforming: one row per lot id."""
    return conform_lots(stock_lots).select(
        F.col("id").alias("lot_id"), "quantity_in", "quantity_remaining",
        "carrying_unit_cost", "rejected", "reasons")


def accepted_lots(stock_lots: DataFrame) -> DataFrame:
    """Conformed lots that pass every rule."""
    return conform_lots(stock_lots).where(~F.col("rejected"))


def open_lots(stock_lots: DataFrame) -> DataFrame:
    """Accepted lots that still hold stock."""
    return accepted_lots(stock_lots).where(F.col("quantity_remaining") > 0)


def supplier_keys(suppliers: DataFrame) -> DataFrame:
    """One row per normalised supplier name: the smallest master id and its name."""
    keyed = suppliers.select(name_key("name").alias("name_key"), "id", "name").where(
        F.col("name_key").isNotNull())
    return keyed.groupBy("name_key").agg(
        F.min("id").alias("supplier_id"),
        F.min_by(trimmed("name"), F.col("id")).alias("master_name"))


def dedupe_suppliers(suppliers: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """One supplier per normalised name from the master list and legacy lot text.

    Master rows win; a name known only from lot text takes the smallest
    trimmed spelling in binary order.
    """
    master = supplier_keys(suppliers).select(
        "name_key", F.col("master_name").alias("name"), F.lit("master").alias("source"),
        "supplier_id")
    legacy = (stock_lots.select(name_key("supplier").alias("name_key"),
                                trimmed("supplier").alias("text"))
              .where(F.col("name_key").isNotNull())
              .groupBy("name_key").agg(F.min("text").alias("name")))
    legacy_only = legacy.join(master.select("name_key"), "name_key", "left_anti").select(
        "name_key", "name", F.lit("legacy").alias("source"),
        F.lit(None).cast("string").alias("supplier_id"))
    return master.unionByName(legacy_only)


def resolve_suppliers(stock_lots: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each lot's supplier id, filled from its free-text name when missing."""
    keys = supplier_keys(suppliers).select(F.col("name_key").alias("_k"),
                                           F.col("supplier_id").alias("_sid"))
    lots = stock_lots.select(F.col("id").alias("lot_id"), "supplier_id",
                             name_key("supplier").alias("_key"))
    j = lots.join(keys, lots["_key"] == keys["_k"], "left")
    own = F.col("supplier_id").isNotNull()
    return j.select(
        "lot_id",
        F.when(own, F.col("supplier_id")).otherwise(F.col("_sid")).alias("supplier_id"),
        F.when(own, F.lit("own"))
        .when(F.col("_sid").isNotNull(), F.lit("text"))
        .when(F.col("_key").isNotNull(), F.lit("new"))
        .alias("resolved_from"))


def lot_per_transaction(stock_lots: DataFrame) -> DataFrame:
    """The lot linked to each transaction id: the smallest lot id when several link."""
    linked = conform_lots(stock_lots).where(F.col("source_transaction_id").isNotNull())
    w = Window.partitionBy("source_transaction_id").orderBy("id")
    return (linked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def supplier_display(lots: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lot id with the supplier name to show: master name, else lot text, else ''."""
    sup = suppliers.select(F.col("id").alias("_sid"), F.col("name").alias("_sname")).dropDuplicates(["_sid"])
    j = lots.join(sup, lots["supplier_id"] == sup["_sid"], "left")
    text = F.when(F.length(F.trim(F.col("supplier"))) > 0, F.col("supplier"))
    return j.withColumn("supplier_name", F.coalesce(F.col("_sname"), text, F.lit(""))).drop("_sid", "_sname")
