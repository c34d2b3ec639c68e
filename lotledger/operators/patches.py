"""Edit requests (patches) to products and transactions.

A patch is accepted or rejected on its own: every check reads only the
patch's values and facts that no patch changes (a locked product's unit can
only be set to the stored unit, so the stored unit stays current). Applying
accepted patches in (requested_at, patch_id) order therefore reduces to "the
last accepted value of each key wins", an aggregate per target, plus the few
values recomputed from the last accepted patch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.money import round_money
from lotledger.functions.text import length_between, name_key, trimmed
from lotledger.functions.time import local_date, local_noon_of
from lotledger.operators.books import as_declared, new_suppliers
from lotledger.operators.lots import lot_per_transaction, supplier_keys
from lotledger.schemas import MARGIN, MONEY, QTY, RATE

PRODUCT_KEYS = ["name", "category", "unit", "reorder_level", "target_margin", "selling_price_override"]
SALE_KEYS = ["description", "occurred_at", "unit_price", "vat_rate"]
EXPENSE_KEYS = ["description", "occurred_at", "amount"]
ADJUSTMENT_KEYS = ["description", "occurred_at"]
PURCHASE_KEYS = ["description", "occurred_at", "quantity", "unit_cost", "supplier"]
KEYS_BY_TYPE = {"sale": SALE_KEYS, "expense": EXPENSE_KEYS, "adjustment": ADJUSTMENT_KEYS,
                "purchase": PURCHASE_KEYS}
REJECTED_COLUMNS = ["patch_id", "target_type", "target_id", "requested_at", "changes", "reason"]
NUM = "decimal(38,10)"
#: Prices up to 10 ** 12; times a quantity, every digit still has room.
PRICE = "decimal(23,10)"


def has(key: str) -> Column:
    return F.map_contains_key(F.col("changes"), F.lit(key))


def val(key: str) -> Column:
    return F.try_element_at(F.col("changes"), F.lit(key))


def num(key: str) -> Column:
    return val(key).try_cast(NUM)


def _between(x: Column, lo, hi, lo_open=False, hi_open=False) -> Column:
    a = x > lo if lo_open else x >= lo
    b = x < hi if hi_open else x <= hi
    return F.coalesce(x.isNotNull() & a & b, F.lit(False))


def _text_ok(key: str, hi: int) -> Column:
    return F.coalesce(length_between(val(key), 1, hi), F.lit(False))


def parsed_time(cfg: LedgerConfig = DEFAULT) -> Column:
    """occurred_at value: a local date means 12:00 local; else an instant with an offset."""
    v = val("occurred_at")
    d = F.try_to_date(v, "yyyy-MM-dd")
    date_only = v.rlike(r"^\d{4}-\d{2}-\d{2}$")
    with_offset = v.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return (F.when(date_only, local_noon_of(d, cfg))
            .when(with_offset, v.try_cast("timestamp")))


def time_ok(cfg: LedgerConfig = DEFAULT) -> Column:
    v = val("occurred_at")
    d = F.try_to_date(v, "yyyy-MM-dd")
    date_only = v.rlike(r"^\d{4}-\d{2}-\d{2}$")
    ts = parsed_time(cfg)
    ahead = F.unix_micros(ts) - F.unix_micros(F.col("requested_at"))
    return F.coalesce(F.when(date_only, d.isNotNull() & (d <= local_date("requested_at", cfg)))
                      .otherwise(ts.isNotNull() & (ahead <= cfg.future_tolerance_seconds * 1_000_000)),
                      F.lit(False))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Code of the first failing check, or null when all pass."""
    out = None
    for code, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def _key_checks(keys: list[str], rules: dict[str, Column]) -> list[tuple[str, Column]]:
    return [(f"bad_{k}", has(k) & ~rules[k]) for k in keys]


def _common_checks(allowed: list[str]) -> list[tuple[str, Column]]:
    disallowed = F.size(F.array_except(F.map_keys(F.col("changes")), F.array(*[F.lit(k) for k in allowed]))) > 0
    return [("empty_patch", F.size(F.col("changes")) == 0), ("disallowed_key", disallowed)]


def _order() -> Column:
    return F.struct("requested_at", "patch_id")


def _last(key: str, value: Column) -> Column:
    """Value of ``key`` in the last accepted patch that has it (as a struct, so null values survive)."""
    return F.max_by(F.struct(value.alias("v")), F.when(F.col("accepted") & has(key), _order()))


# Products ------------------------------------------------------------------

def check_product_patches(patches: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Product patches with ``reason`` (null when accepted) and ``accepted``."""
    p = patches.where(F.col("target_type") == "product")
    prod = products.select(F.col("id").alias("_id"), F.col("is_active").alias("_active"),
                           F.col("unit").alias("_unit")).dropDuplicates(["_id"])
    used = transactions.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("_used")).distinct()
    j = p.join(prod, p["target_id"] == prod["_id"], "left").join(used, F.col("target_id") == F.col("_used"), "left")
    rules = {
        "name": _text_ok("name", 120),
        "category": _text_ok("category", 80),
        "unit": _text_ok("unit", 30),
        "reorder_level": _between(num("reorder_level"), 0, 1_000_000),
        "target_margin": _between(num("target_margin"), 0, Decimal("0.9"), True, True),
        "selling_price_override": val("selling_price_override").isNull()
        | _between(num("selling_price_override"), 0, 10**12, lo_open=True),
    }
    unit_locked = has("unit") & F.col("_used").isNotNull() & (trimmed(val("unit")) != F.col("_unit"))
    reason = first_failure(
        [("empty_patch", F.size(F.col("changes")) == 0),
         ("unknown_target", F.col("_id").isNull() | ~F.coalesce(F.col("_active"), F.lit(False)))]
        + _common_checks(PRODUCT_KEYS)[1:] + _key_checks(PRODUCT_KEYS, rules)
        + [("unit_locked", unit_locked)])
    return j.withColumn("reason", reason).withColumn("accepted", reason.isNull()).drop(
        "_id", "_active", "_unit", "_used")


def patch_products(patches: DataFrame, products: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every product after its accepted patches; returns (products, checked patches)."""
    checked = check_product_patches(patches, products, transactions)
    last = checked.groupBy("target_id").agg(
        F.count(F.when(F.col("accepted"), 1)).cast("int").alias("patches_applied"),
        _last("name", trimmed(val("name"))).alias("name_"),
        _last("category", trimmed(val("category"))).alias("category_"),
        _last("unit", trimmed(val("unit"))).alias("unit_"),
        _last("reorder_level", F.round(num("reorder_level"), 3).cast(QTY)).alias("reorder_level_"),
        _last("target_margin", F.round(num("target_margin"), 4).cast(MARGIN)).alias("target_margin_"),
        _last("selling_price_override", F.round(num("selling_price_override"), 2).cast(MONEY))
        .alias("selling_price_override_"))
    j = products.join(last, products["id"] == last["target_id"], "left")

    def pick(c: str) -> Column:
        return F.when(F.col(f"{c}_").isNotNull(), F.col(f"{c}_.v")).otherwise(F.col(c)).alias(c)

    out = j.select("id", pick("name"), pick("category"), pick("unit"), pick("reorder_level"),
                   pick("target_margin"), pick("selling_price_override"), "is_active", "created_at",
                   F.coalesce(F.col("patches_applied"), F.lit(0)).alias("patches_applied"))
    return out, checked


# Transactions --------------------------------------------------------------

def check_transaction_patches(patches: DataFrame, transactions: DataFrame, eligibility: DataFrame | None = None,
                              cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Transaction patches with the target's type, ``reason`` and ``accepted``."""
    p = patches.where(F.col("target_type") == "transaction")
    tx = transactions.select(F.col("id").alias("_id"), F.col("type").alias("target_kind"),
                             F.coalesce("quantity", F.lit(0)).alias("_quantity"))
    j = p.join(tx, p["target_id"] == tx["_id"], "left")
    if eligibility is not None:
        el = eligibility.select(F.col("transaction_id").alias("_eid"), "lot_linked", "lot_untouched", "date_locked")
        j = j.join(el, F.col("target_id") == F.col("_eid"), "left")
    kind = F.col("target_kind")
    rules = {
        "description": _text_ok("description", cfg.max_description),
        "occurred_at": time_ok(cfg),
        "unit_price": (_between(num("unit_price"), 0, 10**12, lo_open=True)
                       & round_money(num("unit_price").try_cast(PRICE) * F.col("_quantity")).isNotNull()),
        "vat_rate": _between(num("vat_rate"), 0, 1),
        "amount": _between(num("amount"), 0, 10**12, lo_open=True),
        "quantity": _between(num("quantity"), 0, 1_000_000, lo_open=True),
        "unit_cost": _between(num("unit_cost"), 0, 10**12, lo_open=True),
        "supplier": val("supplier").isNull() | F.coalesce(F.length(F.trim(val("supplier"))) <= cfg.max_supplier,
                                                           F.lit(False)),
    }
    allowed_for = None
    for t, keys in KEYS_BY_TYPE.items():
        extra = F.array_except(F.map_keys(F.col("changes")), F.array(*[F.lit(k) for k in keys]))
        cond = kind == t
        allowed_for = F.when(cond, F.size(extra) > 0) if allowed_for is None else allowed_for.when(cond, F.size(extra) > 0)
    checks = [("empty_patch", F.size(F.col("changes")) == 0),
              ("unknown_target", F.col("_id").isNull() | ~kind.isin(*KEYS_BY_TYPE)),
              ("disallowed_key", allowed_for.otherwise(F.lit(True)))]
    checks += [(f"bad_{k}", has(k) & ~rules[k]) for k in rules]
    if eligibility is not None:
        guarded = has("quantity") | has("unit_cost") | has("supplier") | has("occurred_at")
        is_p = kind == "purchase"
        checks += [
            ("lot_not_linked", is_p & guarded & ~F.coalesce(F.col("lot_linked"), F.lit(False))),
            ("lot_touched", is_p & guarded & ~F.coalesce(F.col("lot_untouched"), F.lit(False))),
            ("date_locked", is_p & has("occurred_at") & F.coalesce(F.col("date_locked"), F.lit(True))),
        ]
    reason = first_failure(checks)
    out = j.withColumn("reason", reason).withColumn("accepted", reason.isNull())
    return out.drop("_id", "_quantity", *(["_eid", "lot_linked", "lot_untouched", "date_locked"] if eligibility is not None else []))


def suppliers_with_edits(checked: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``suppliers`` and those that an accepted purchase edit names for the first time."""
    named = checked.where(F.col("accepted") & (F.col("target_kind") == "purchase")).select(
        val("supplier").alias("supplier"), F.col("requested_at").alias("posted_at"), F.col("patch_id").alias("group_id"),
        F.lit(0).alias("line_no"))
    return suppliers.unionByName(as_declared(new_suppliers(named, suppliers), "suppliers"))


def rejected_for(checked: DataFrame, kind: str) -> DataFrame:
    """Refused edits of one type of transaction, and those whose transaction doesn't exist, with their reason."""
    mine = F.coalesce(F.col("target_kind"), F.lit(kind)) == kind
    return checked.where(~F.col("accepted") & mine).select(REJECTED_COLUMNS)


def _final_common(checked: DataFrame, kind: str, cfg: LedgerConfig, extra: list[Column]) -> DataFrame:
    mine = checked.where(F.col("target_kind") == kind)
    return mine.groupBy("target_id").agg(
        F.count(F.when(F.col("accepted"), 1)).cast("int").alias("patches_applied"),
        _last("description", trimmed(val("description"))).alias("description_"),
        _last("occurred_at", parsed_time(cfg)).alias("occurred_at_"),
        F.max_by(F.struct(*[F.lit(True).alias("any")] + [has(k).alias(k) for k in KEYS_BY_TYPE[kind]]
                          + [val(k).alias(f"raw_{k}") for k in KEYS_BY_TYPE[kind]]),
                 F.when(F.col("accepted"), _order())).alias("last_"),
        *extra).where(F.col("patches_applied") > 0)


def _pick(c: str) -> Column:
    return F.when(F.col(f"{c}_").isNotNull(), F.col(f"{c}_.v")).otherwise(F.col(c))


def patch_sales(checked: DataFrame, transactions: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Sales after accepted patches; totals recomputed from the last accepted patch."""
    f = _final_common(checked, "sale", cfg, [
        _last("unit_price", num("unit_price")).alias("price_"),
        _last("vat_rate", F.round(num("vat_rate"), 5).cast(RATE)).alias("vat_rate_")])
    j = transactions.join(f, transactions["id"] == f["target_id"])
    # The last accepted patch prices with its own (unrounded) price, else the
    # stored price, which earlier patches left rounded to cents.
    p = (F.when(F.col("last_.unit_price"), F.col("last_.raw_unit_price").try_cast(NUM))
         .when(F.col("price_").isNotNull(), F.round(F.col("price_.v"), 2))
         .otherwise(F.col("unit_price")))
    p = p.cast(PRICE)
    vat = _pick("vat_rate").cast(RATE)
    subtotal = round_money(p * F.col("quantity"))
    return j.select("id", _pick("description").alias("description"), _pick("occurred_at").alias("occurred_at"),
                    round_money(p).alias("unit_price"), vat.alias("vat_rate"), subtotal.alias("subtotal"),
                    round_money(p * F.col("quantity") * vat).alias("vat_amount"),
                    (subtotal - F.col("cogs")).try_cast(MONEY).alias("gross_profit"), "patches_applied")


def patch_expenses(checked: DataFrame, transactions: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Expenses after accepted patches."""
    f = _final_common(checked, "expense", cfg, [_last("amount", round_money(num("amount"))).alias("amount_")])
    j = transactions.join(f, transactions["id"] == f["target_id"])
    amount = F.when(F.col("amount_").isNotNull(), F.col("amount_.v"))
    return j.select("id", _pick("description").alias("description"), _pick("occurred_at").alias("occurred_at"),
                    F.coalesce(amount, F.col("unit_price")).cast(MONEY).alias("unit_price"),
                    F.coalesce(amount, F.col("subtotal")).cast(MONEY).alias("subtotal"), "patches_applied")


def patch_adjustments(checked: DataFrame, transactions: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Revaluation adjustments after accepted patches (description and date only)."""
    f = _final_common(checked, "adjustment", cfg, [])
    j = transactions.join(f, transactions["id"] == f["target_id"])
    return j.select("id", _pick("description").alias("description"), _pick("occurred_at").alias("occurred_at"),
                    "patches_applied")


def _of_lot(edited: str, new: Column, own: str) -> Column:
    """The purchase's value where an edit was accepted, else what the lot holds: it may be partly sold."""
    return F.when(F.col("lot_id").isNotNull(), F.when(F.col(edited).isNotNull(), new).otherwise(F.col(own)))


def patch_purchases(checked: DataFrame, transactions: DataFrame, stock_lots: DataFrame, suppliers: DataFrame,
                    cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Purchases and their lots after accepted patches.

    Quantity, cost and supplier edits need a linked, untouched lot; date edits
    also need a product without sales. An unimpaired lot takes the new cost;
    an impaired one keeps min(carrying, new cost) until a cost at or below its
    carrying cost makes it unimpaired. The lot date follows the new local date.
    """
    f = _final_common(checked, "purchase", cfg, [
        _last("quantity", F.round(num("quantity"), 3).cast(QTY)).alias("quantity_"),
        _last("unit_cost", F.round(num("unit_cost"), 2).cast(MONEY)).alias("unit_cost_"),
        _last("supplier", trimmed(val("supplier"))).alias("supplier_"),
        F.min(F.when(F.col("accepted") & has("unit_cost"), F.round(num("unit_cost"), 2).cast(MONEY)))
        .alias("min_cost_")])
    lots = lot_per_transaction(stock_lots).select(
        F.col("source_transaction_id").alias("_tid"), F.col("id").alias("lot_id"),
        F.col("unit_cost").alias("_lc"), F.col("carrying_unit_cost").alias("_lk"),
        F.col("supplier_id").alias("_lsid"), F.col("purchase_date").alias("_ld"),
        F.col("quantity_in").alias("_lin"), F.col("quantity_remaining").alias("_lleft"))
    keys = supplier_keys(suppliers).select(F.col("name_key").alias("_k"), F.col("supplier_id").alias("_sid"))
    j = (transactions.join(f, transactions["id"] == f["target_id"])
         .join(lots, F.col("id") == F.col("_tid"), "left")
         .withColumn("supplier_key", F.when(F.col("supplier_").isNotNull(), name_key(F.col("supplier_.v"))))
         .join(keys, F.col("supplier_key") == F.col("_k"), "left"))
    qty = _pick("quantity").cast(QTY)
    cost = F.when(F.col("unit_cost_").isNotNull(), F.col("unit_cost_.v")).otherwise(F.col("unit_price")).cast(MONEY)
    recovers = F.coalesce(F.col("min_cost_") <= F.col("_lk"), F.lit(False))
    carrying = F.when(F.col("unit_cost_").isNull(), F.col("_lk")).when(
        (F.col("_lk") == F.col("_lc")) | recovers, cost).otherwise(F.col("_lk")).cast(MONEY)
    occurred = _pick("occurred_at")
    return j.select(
        "id", "lot_id", _pick("description").alias("description"), occurred.alias("occurred_at"),
        qty.alias("quantity"), cost.alias("unit_price"), round_money(qty * cost).alias("subtotal"),
        _of_lot("quantity_", qty, "_lin").alias("lot_quantity_in"),
        _of_lot("quantity_", qty, "_lleft").alias("lot_quantity_remaining"),
        _of_lot("unit_cost_", cost, "_lc").alias("lot_unit_cost"),
        carrying.alias("lot_carrying_unit_cost"),
        F.when(F.col("occurred_at_").isNotNull(), local_date(occurred, cfg)).otherwise(F.col("_ld")).alias("purchase_date"),
        "supplier_key",
        F.when(F.col("supplier_").isNotNull(), F.col("_sid")).otherwise(F.col("_lsid")).alias("supplier_id"),
        "patches_applied")
