"""Sequential application of edit requests, one target at a time (test-only model)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

UTC = dt.timezone.utc
LOCAL = dt.timezone(dt.timedelta(hours=7))


def q(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def num(v):
    if v is None:
        return None
    try:
        d = Decimal(v.strip())
    except (InvalidOperation, AttributeError):
        return None
    return d if d.is_finite() else None


def text_ok(v, hi):
    return v is not None and 1 <= len(v.strip(" ")) <= hi


def parse_time(v, requested_at):
    if v is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        try:
            d = dt.date.fromisoformat(v)
        except ValueError:
            return None
        if d > requested_at.astimezone(LOCAL).date():
            return None
        return dt.datetime(d.year, d.month, d.day, 12, tzinfo=LOCAL).astimezone(UTC)
    if not re.search(r"(Z|[+-]\d{2}:?\d{2})$", v):
        return None
    try:
        ts = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if ts - requested_at > dt.timedelta(minutes=5):
        return None
    return ts.astimezone(UTC)


def load(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")

    def rows(sql):
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return [dict(zip(cols, r)) for r in cur.fetchall()]

    patches = rows(f"SELECT * FROM '{tables_dir}/ledger_patches.parquet'")
    for p in patches:
        p["changes"] = dict(p["changes"]) if p["changes"] is not None else {}
    patches.sort(key=lambda p: (p["requested_at"], p["patch_id"]))
    products = {r["id"]: r for r in rows(f"SELECT * FROM '{tables_dir}/products.parquet'")}
    tx = {r["id"]: r for r in rows(
        f"SELECT DISTINCT ON (id) * FROM '{tables_dir}/ledger_entries.parquet' ORDER BY id")}
    return patches, products, tx


def apply_products(patches, products, tx):
    used = {t["product_id"] for t in tx.values() if t["product_id"] is not None}
    state = {k: dict(v, patches_applied=0) for k, v in products.items()}
    allowed = {"name", "category", "unit", "reorder_level", "target_margin", "selling_price_override"}
    for p in patches:
        if p["target_type"] != "product":
            continue
        ch = p["changes"]
        cur = state.get(p["target_id"])
        if not ch or cur is None or not cur["is_active"] or set(ch) - allowed:
            continue
        ok = True
        if "name" in ch and not text_ok(ch["name"], 120):
            ok = False
        if "category" in ch and not text_ok(ch["category"], 80):
            ok = False
        if "unit" in ch:
            if not text_ok(ch["unit"], 30):
                ok = False
            elif p["target_id"] in used and ch["unit"].strip(" ") != cur["unit"]:
                ok = False
        if "reorder_level" in ch:
            n = num(ch["reorder_level"])
            ok = ok and n is not None and 0 <= n <= 1_000_000
        if "target_margin" in ch:
            n = num(ch["target_margin"])
            ok = ok and n is not None and 0 < n < Decimal("0.9")
        if "selling_price_override" in ch and ch["selling_price_override"] is not None:
            n = num(ch["selling_price_override"])
            ok = ok and n is not None and 0 < n <= 10**12
        if not ok:
            continue
        for k in ("name", "category", "unit"):
            if k in ch:
                cur[k] = ch[k].strip(" ")
        if "reorder_level" in ch:
            cur["reorder_level"] = q(num(ch["reorder_level"]), "0.001")
        if "target_margin" in ch:
            cur["target_margin"] = q(num(ch["target_margin"]), "0.0001")
        if "selling_price_override" in ch:
            v = ch["selling_price_override"]
            cur["selling_price_override"] = None if v is None else q(num(v), "0.01")
        cur["patches_applied"] += 1
    return state


TX_KEYS = {"sale": {"description", "occurred_at", "unit_price", "vat_rate"},
           "expense": {"description", "occurred_at", "amount"},
           "adjustment": {"description", "occurred_at"}}


def apply_transactions(patches, tx, kind):
    out = {}
    for p in patches:
        if p["target_type"] != "transaction":
            continue
        base = tx.get(p["target_id"])
        if base is None or base["type"] != kind:
            continue
        ch = p["changes"]
        if not ch or set(ch) - TX_KEYS[kind]:
            continue
        ok = True
        if "description" in ch and not text_ok(ch["description"], 240):
            ok = False
        new_time = None
        if "occurred_at" in ch:
            new_time = parse_time(ch["occurred_at"], p["requested_at"])
            ok = ok and new_time is not None
        for k, lo, hi, lo_open in (("unit_price", 0, 10**12, True), ("vat_rate", 0, 1, False),
                                   ("amount", 0, 10**12, True)):
            if k in ch:
                n = num(ch[k])
                ok = ok and n is not None and (n > lo if lo_open else n >= lo) and n <= hi
        if not ok:
            continue
        cur = out.setdefault(p["target_id"], dict(base, patches_applied=0))
        if "description" in ch:
            cur["description"] = ch["description"].strip(" ")
        if new_time is not None:
            cur["occurred_at"] = new_time
        if kind == "sale":
            price = num(ch["unit_price"]) if "unit_price" in ch else cur["unit_price"]
            if "vat_rate" in ch:
                cur["vat_rate"] = q(num(ch["vat_rate"]), "0.00001")
            cur["unit_price"] = q(price, "0.01")
            cur["subtotal"] = q(price * cur["quantity"], "0.01")
            cur["vat_amount"] = q(price * cur["quantity"] * cur["vat_rate"], "0.01")
            cur["gross_profit"] = cur["subtotal"] - cur["cogs"]
        if kind == "expense" and "amount" in ch:
            cur["unit_price"] = cur["subtotal"] = q(num(ch["amount"]), "0.01")
        cur["patches_applied"] += 1
    return out
