"""Command intake: de-duplication, validation and order explosion.

Validation is a projection: every rule is a ``when`` producing a reason code,
and the codes of a row are collected with ``array_compact``. The product
check is one left join against the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.text import trimmed_length
from lotledger.functions.time import local_date, local_month
from lotledger.schemas import NEW_PRODUCT, RATE

COMMAND_KINDS = ("purchase", "sale", "nrv", "expense")


def _in_open_closed(x: Column, low, high) -> Column:
    return x.isNotNull() & (x > low) & (x <= high)


def command_reasons(cfg: LedgerConfig = DEFAULT, *, vat_col: str = "vat_rate",
                    description_col: str = "description") -> Column:
    """Sorted reason codes of a command row joined with ``p_exists``/``p_active``.

    Expects the command columns plus ``p_exists`` and ``p_active`` from the
    catalogue join.
    """
    kind = F.col("kind")
    is_purchase = kind == "purchase"
    is_sale = kind == "sale"
    is_nrv = kind == "nrv"
    is_expense = kind == "expense"
    has_product = F.col("product_id").isNotNull()
    qty = F.col("quantity")
    vat = F.coalesce(F.col(vat_col), F.lit(0).cast(RATE))
    desc_len = trimmed_length(description_col)
    max_money = F.lit(cfg.max_money)
    rules = [
        ("bad_amount", is_expense & ~_in_open_closed(F.col("amount"), 0, max_money)),
        ("bad_cost", is_purchase & ~_in_open_closed(F.col("unit_cost"), 0, max_money)),
        ("bad_description",
         (is_expense & (F.col(description_col).isNull() | (desc_len == 0)))
         | ((is_expense | is_sale) & F.coalesce(desc_len > cfg.max_description, F.lit(False)))),
        ("bad_margin", is_sale & ~(F.col("target_margin").isNotNull()
                                    & (F.col("target_margin") > 0) & (F.col("target_margin") < 0.9))),
        ("bad_nrv", is_nrv & ~(F.col("nrv_unit").isNotNull() & (F.col("nrv_unit") >= 0)
                               & (F.col("nrv_unit") <= max_money))),
        ("bad_quantity", (is_purchase | is_sale) & ~_in_open_closed(qty, 0, F.lit(cfg.max_quantity))),
        ("bad_vat", is_sale & ~((vat >= 0) & (vat <= 1))),
        ("future_time", F.coalesce(
            F.unix_micros(F.col("occurred_at")) - F.unix_micros(F.col("posted_at"))
            > F.lit(cfg.future_tolerance_seconds * 1_000_000), F.lit(False))),
        ("inactive_product", has_product & F.coalesce(F.col("p_exists") & ~F.col("p_active"), F.lit(False))),
        ("long_supplier", F.coalesce(trimmed_length("supplier") > cfg.max_supplier, F.lit(False))),
        ("missing_product",
         (is_purchase & ~has_product & F.col("new_product").isNull())
         | ((is_sale | is_nrv) & ~has_product)),
        ("unknown_product", has_product & ~F.coalesce(F.col("p_exists"), F.lit(False))),
    ]
    # Codes are listed alphabetically, so the compacted array is already sorted.
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))


def with_product_flags(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left join ``p_exists``/``p_active`` from the catalogue on ``product_id``."""
    cat = products.select(F.col("id").alias("_pid"), F.lit(True).alias("p_exists"),
                          F.coalesce(F.col("is_active"), F.lit(False)).alias("p_active"))
    cat = cat.dropDuplicates(["_pid"])
    return (df.join(cat, df["product_id"] == cat["_pid"], "left").drop("_pid"))


def validate_commands(commands: DataFrame, products: DataFrame,
                      cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """De-duplicated commands with ``reasons`` and ``valid`` added.

    Copies of a command id are identical redeliveries and count once.
    """
    return check_commands(commands.dropDuplicates(["command_id"]), products, cfg)


def check_commands(distinct: DataFrame, products: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Commands, one row each, with ``reasons`` and ``valid`` added."""
    flagged = with_product_flags(distinct, products)
    reasons = command_reasons(cfg)
    return (flagged.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("p_exists", "p_active"))


def ingest_commands(commands: DataFrame, products: DataFrame,
                    cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """One row per distinct command: kind, local posting month, validity, reasons."""
    v = validate_commands(commands, products, cfg)
    return v.select("command_id", "kind", local_month("posted_at", cfg).alias("local_month"),
                    "valid", "reasons")


def reject_summary(commands: DataFrame, products: DataFrame,
                   cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Rejected commands per local posting day, kind and reason code."""
    v = validate_commands(commands, products, cfg).where(~F.col("valid"))
    return (v.select(local_date("posted_at", cfg).alias("local_date"), "kind", "command_id",
                     F.explode("reasons").alias("reason"))
            .groupBy("local_date", "kind", "reason")
            .agg(F.count("*").alias("commands")))


ORDER_LINE_COLUMNS = ["group_id", "line_no", "kind", "posted_at", "product_id",
                      "has_new_product", "quantity", "unit_cost", "target_margin",
                      "supplier", "vat_rate", "rejected"]


def order_is_malformed(cfg: LedgerConfig = DEFAULT) -> Column:
    items = F.col("items")
    return (items.isNull() | (F.size(items) < 1) | (F.size(items) > cfg.max_order_lines)
            | F.exists(items, lambda x: x.isNull()))


def explode_order_lines(orders: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Order requests as numbered lines inheriting the order's fields.

    ``orders`` must already hold one row per request id. A malformed order
    (no list, no items, too many, or a null item) becomes one line 0 with
    ``rejected`` true and the request id as its group. Besides the published
    columns the lines keep ``new_product``, ``description`` and
    ``received_at`` so later steps can validate them.
    """
    bad = order_is_malformed(cfg)
    good = (orders.where(~bad)
            .select("*", F.posexplode("items").alias("_pos", "_item"))
            .select(
                F.col("request_id").alias("group_id"),
                (F.col("_pos") + 1).cast("int").alias("line_no"),
                "kind", "posted_at", "received_at",
                F.col("_item.product_id").alias("product_id"),
                F.col("_item.new_product").isNotNull().alias("has_new_product"),
                F.col("_item.new_product").alias("new_product"),
                F.col("_item.quantity").alias("quantity"),
                F.col("_item.unit_cost").alias("unit_cost"),
                F.col("_item.target_margin").alias("target_margin"),
                F.when(F.col("kind") == "purchase", F.col("supplier")).alias("supplier"),
                F.when(F.col("kind") == "sale", F.coalesce(F.col("vat_rate"), F.lit(0).cast(RATE)))
                .cast(RATE).alias("vat_rate"),
                "description",
                F.lit(False).alias("rejected"),
            ))
    malformed = (orders.where(bad)
                 .select(F.col("request_id").alias("group_id"),
                         F.lit(0).alias("line_no"), "kind", "posted_at", "received_at",
                         F.lit(None).cast("string").alias("product_id"),
                         F.lit(None).cast("boolean").alias("has_new_product"),
                         F.lit(None).cast(NEW_PRODUCT).alias("new_product"),
                         F.lit(None).cast("decimal(14,3)").alias("quantity"),
                         F.lit(None).cast("decimal(16,2)").alias("unit_cost"),
                         F.lit(None).cast("decimal(5,4)").alias("target_margin"),
                         F.lit(None).cast("string").alias("supplier"),
                         F.lit(None).cast(RATE).alias("vat_rate"),
                         F.lit(None).cast("string").alias("description"),
                         F.lit(True).alias("rejected")))
    return good.unionByName(malformed, allowMissingColumns=True)


def explode_orders(orders: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Published shape of the exploded order lines."""
    return explode_order_lines(orders.dropDuplicates(["request_id"]), cfg).select(ORDER_LINE_COLUMNS)
