"""A small sequential model of posting, used only to check the Spark jobs.

It walks the command log one row at a time, exactly as a single-user ledger
would, with Python decimals.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import duckdb

CENT = Decimal("0.01")


def r2(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def local_date(ts: dt.datetime) -> dt.date:
    return (ts.astimezone(dt.timezone.utc) + dt.timedelta(hours=7)).date()


def ceil_price(cogs: Decimal, qty: Decimal, margin: Decimal, step: int = 100) -> Decimal:
    raw = Fraction(cogs) / Fraction(qty) / (1 - Fraction(margin)) / step
    k = -((-raw.numerator) // raw.denominator)
    return Decimal(k * step).quantize(CENT)


def conform_lot(row: dict) -> dict:
    q_in = row["quantity_in"] if row["quantity_in"] is not None else row["quantity"]
    rem = row["quantity_remaining"] if row["quantity_remaining"] is not None else row["quantity_on_hand"]
    carry = row["carrying_unit_cost"] if row["carrying_unit_cost"] is not None else row["unit_cost"]
    bad = (q_in is None or rem is None or q_in <= 0 or rem < 0 or rem > q_in
           or row["unit_cost"] <= 0 or carry < 0 or carry > row["unit_cost"])
    return dict(row, quantity_in=q_in, quantity_remaining=rem, carrying_unit_cost=carry, rejected=bad)


def load(tables_dir: str, ingest_sql: str, order: str = "posted"):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("ledger_commands", "products", "stock_lots"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    cur = con.execute(f"""
        WITH v AS ({ingest_sql})
        SELECT c.* FROM (SELECT DISTINCT ON (command_id) * FROM ledger_commands ORDER BY command_id) c
        JOIN v USING (command_id)
        WHERE v.valid AND c.product_id IS NOT NULL AND c.kind IN ('purchase','sale','nrv')
        ORDER BY {"c.posted_at, c.group_id, c.line_no" if order == "posted" else "c.received_at"}, c.command_id""")
    cols = [d[0] for d in cur.description]
    log = [dict(zip(cols, r)) for r in cur.fetchall()]
    cur = con.execute("SELECT * FROM stock_lots")
    cols = [d[0] for d in cur.description]
    lots = [conform_lot(dict(zip(cols, r))) for r in cur.fetchall()]
    cur = con.execute("SELECT id, selling_price_override FROM products")
    fixed = {r[0]: r[1] for r in cur.fetchall()}
    return log, lots, fixed


def run(log: list[dict], lots: list[dict], fixed: dict):
    """Post the log; return admissions, allocations, assessments, lots and costed sales."""
    by_product: dict[str, list[dict]] = {}
    opening = sorted((l for l in lots if not l["rejected"] and l["quantity_remaining"] > 0),
                     key=lambda l: (l["purchase_date"], l["created_at"], l["id"]))
    for l in opening:
        by_product.setdefault(l["product_id"], []).append(dict(
            lot_id=l["id"], purchase_date=l["purchase_date"], quantity_in=l["quantity_in"],
            remaining=l["quantity_remaining"], unit_cost=l["unit_cost"],
            carrying=l["carrying_unit_cost"]))
    admissions, allocations, assessments, costed = {}, [], {}, {}
    for c in log:
        p = c["product_id"]
        pl = by_product.setdefault(p, [])
        if c["kind"] == "purchase":
            pl.append(dict(lot_id=c["command_id"], purchase_date=local_date(c["posted_at"]),
                           quantity_in=c["quantity"], remaining=c["quantity"],
                           unit_cost=c["unit_cost"], carrying=c["unit_cost"]))
        elif c["kind"] == "sale":
            stock = sum((l["remaining"] for l in pl), Decimal(0))
            q = c["quantity"]
            if q > stock:
                admissions[c["command_id"]] = (False, stock)
                continue
            admissions[c["command_id"]] = (True, None)
            need, total = q, Decimal(0)
            for l in pl:
                if need == 0:
                    break
                take = min(need, l["remaining"])
                if take > 0:
                    allocations.append((c["command_id"], l["lot_id"], take, l["carrying"]))
                    total += take * l["carrying"]
                    l["remaining"] -= take
                    need -= take
            cogs = r2(total)
            price = fixed.get(p)
            if price is None:
                price = ceil_price(cogs, q, c["target_margin"])
            subtotal = r2(price * q)
            vat = r2(subtotal * (c["vat_rate"] or Decimal(0)))
            costed[c["command_id"]] = dict(cogs=cogs, unit_price=price, subtotal=subtotal,
                                           vat_amount=vat, gross_profit=subtotal - cogs)
        else:
            nrv = r2(c["nrv_unit"])
            held = [l for l in pl if l["remaining"] > 0]
            qty = sum((l["remaining"] for l in held), Decimal(0))
            if qty == 0:
                assessments[c["command_id"]] = (qty, None)
                continue
            adj = Decimal(0)
            for l in held:
                new = min(l["unit_cost"], nrv)
                adj += (new - l["carrying"]) * l["remaining"]
                l["carrying"] = new
            assessments[c["command_id"]] = (qty, r2(adj))
    final_lots = {l["lot_id"]: l for pl in by_product.values() for l in pl}
    return admissions, allocations, assessments, final_lots, costed


def _strip(s):
    return None if s is None else s.strip(" ")


def order_line_ok(kind, item, order, products) -> bool:
    if item is None:
        return False
    pid = item["product_id"]
    if pid is not None:
        prod = products.get(pid)
        if prod is None or not prod["is_active"]:
            return False
    q = item["quantity"]
    if q is None or not (0 < q <= 1_000_000):
        return False
    if kind == "purchase":
        if pid is None:
            np_ = item["new_product"]
            if np_ is None or not _strip(np_["name"]):
                return False
        c = item["unit_cost"]
        if c is None or not (0 < c <= 10**12):
            return False
        sup = _strip(order["supplier"])
        if sup is not None and len(sup) > 120:
            return False
    else:
        if pid is None:
            return False
        m = item["target_margin"]
        if m is None or not (0 < m < Decimal("0.9")):
            return False
        vat = order["vat_rate"] if order["vat_rate"] is not None else Decimal(0)
        if not (0 <= vat <= 1):
            return False
        d = _strip(order["description"])
        if d is not None and len(d) > 240:
            return False
    return True


def load_orders(tables_dir: str, order: str = "posted"):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"""SELECT DISTINCT ON (request_id) * FROM '{tables_dir}/order_requests.parquet'
                          ORDER BY request_id""")
    cols = [d[0] for d in cur.description]
    orders = sorted((dict(zip(cols, r)) for r in cur.fetchall()),
                    key=lambda o: (o["posted_at" if order == "posted" else "received_at"], o["request_id"]))
    cur = con.execute(f"SELECT * FROM '{tables_dir}/products.parquet'")
    cols = [d[0] for d in cur.description]
    products = {r[0]: dict(zip(cols, r)) for r in cur.fetchall()}
    cur = con.execute(f"SELECT * FROM '{tables_dir}/stock_lots.parquet'")
    cols = [d[0] for d in cur.description]
    lots = [conform_lot(dict(zip(cols, r))) for r in cur.fetchall()]
    return orders, products, lots


def run_orders(orders, products, lots):
    """Walk orders one by one; returns decisions and per-order pricing of admitted sales."""
    stock: dict[str, list[dict]] = {}
    opening = sorted((l for l in lots if not l["rejected"] and l["quantity_remaining"] > 0),
                     key=lambda l: (l["purchase_date"], l["created_at"], l["id"]))
    for l in opening:
        stock.setdefault(l["product_id"], []).append(
            dict(remaining=l["quantity_remaining"], carrying=l["carrying_unit_cost"]))
    decisions, priced = {}, {}
    for o in orders:
        items = o["items"]
        n = 0 if items is None else len(items)
        malformed = items is None or n < 1 or n > 30 or any(i is None for i in items)
        if malformed or not all(order_line_ok(o["kind"], i, o, products) for i in items):
            decisions[o["request_id"]] = (o["kind"], n, False, "invalid")
            continue
        if o["kind"] == "purchase":
            for i in items:
                if i["product_id"] is not None:
                    stock.setdefault(i["product_id"], []).append(
                        dict(remaining=i["quantity"], carrying=i["unit_cost"]))
            decisions[o["request_id"]] = (o["kind"], n, True, None)
            continue
        need: dict[str, Decimal] = {}
        for i in items:
            need[i["product_id"]] = need.get(i["product_id"], Decimal(0)) + i["quantity"]
        if any(q > sum((l["remaining"] for l in stock.get(p, [])), Decimal(0)) for p, q in need.items()):
            decisions[o["request_id"]] = (o["kind"], n, False, "short_stock")
            continue
        decisions[o["request_id"]] = (o["kind"], n, True, None)
        vat_rate = o["vat_rate"] if o["vat_rate"] is not None else Decimal(0)
        tot = dict(cogs=Decimal(0), subtotal=Decimal(0), vat=Decimal(0))
        for i in items:
            left, cost = i["quantity"], Decimal(0)
            for l in stock[i["product_id"]]:
                take = min(left, l["remaining"])
                if take > 0:
                    cost += take * l["carrying"]
                    l["remaining"] -= take
                    left -= take
            cogs = r2(cost)
            price = products[i["product_id"]]["selling_price_override"]
            if price is None:
                price = ceil_price(cogs, i["quantity"], i["target_margin"])
            sub = r2(price * i["quantity"])
            tot["cogs"] += cogs
            tot["subtotal"] += sub
            tot["vat"] += r2(sub * vat_rate)
        priced[o["request_id"]] = tot
    return decisions, priced
