"""FIFO costing of the command log.

One fold per product walks the log in posting order, decides each sale and draws it
from the oldest lots in stock (see ``admission``). Its rows are stored once; allocations, costs,
prices and balances are read off them without sorting the log again.

The fold also lays lots end to end on a quantity axis in FIFO order, and admitted
sales likewise. A lot covers (cum_in - q, cum_in], a sale (cum_out - q, cum_out]. On that axis,
every revaluation finds the first lot still holding stock, so the lots it revalues form
an index range (see ``revaluation``), and every lot finds the last revaluation that touched it.

A lot's carrying cost at any later point is least(unit_cost, NRV) of the
latest assessment posted after the lot, else its starting carrying cost:
an assessment always resets from unit cost, and a lot still drawn on later
held stock at every assessment in between.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.money import cents_to_money, margin_price, milli_to_qty, qty_to_milli, round_money
from lotledger.functions.text import trimmed
from lotledger.functions.time import local_date
from lotledger.operators.admission import admit_in_order
from lotledger.operators.ingest import validate_commands
from lotledger.operators.lots import accepted_lots
from lotledger.operators.revaluation import value_of_ranges
from lotledger.schemas import MONEY, QTY, QTY_SUM, RATE, VALUE
from lotledger.sources.checkpoints import save

ORDER_COLS = ["o1", "k_ts", "k_ts2", "k_str", "k_int", "row_id"]
LOG_KINDS = ("purchase", "sale", "nrv")


def command_log(commands: DataFrame, products: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Valid, de-duplicated stock commands that name a product."""
    v = validate_commands(commands, products, cfg)
    return v.where(F.col("valid") & F.col("product_id").isNotNull() & F.col("kind").isin(*LOG_KINDS))


def _null(t):
    return F.lit(None).cast(t)


def _opening_keys(lots: DataFrame) -> list:
    """FIFO keys of opening lots.

    Lots resumed from a snapshot carry their FIFO index from the run that
    posted them; other lots are ordered by (purchase_date, created_at, id).
    """
    if "fifo_index" in lots.columns:
        return [F.lit(0).alias("o1"), _null("timestamp").alias("k_ts"), _null("timestamp").alias("k_ts2"),
                _null("string").alias("k_str"), F.col("fifo_index").cast("long").alias("k_int")]
    return [F.lit(0).alias("o1"), F.col("purchase_date").cast("timestamp").alias("k_ts"),
            F.col("created_at").alias("k_ts2"), F.col("id").alias("k_str"), F.lit(0).cast("long").alias("k_int")]


def stock_stream(log: DataFrame, opening_lots: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Opening lots (first, in FIFO order) and log rows (in posting order) per product."""
    opening = opening_lots.where(F.col("quantity_remaining") > 0).select(
        "product_id", *_opening_keys(opening_lots), F.col("id").alias("row_id"),
        F.lit("lot").alias("kind"),
        F.col("quantity_remaining").cast(QTY).alias("quantity"),
        F.col("quantity_in").cast(QTY).alias("quantity_in"),
        F.col("unit_cost").cast(MONEY).alias("unit_cost"),
        F.col("carrying_unit_cost").cast(MONEY).alias("carry0"),
        "purchase_date",
        _null(MONEY).alias("nrv_unit"), _null("decimal(5,4)").alias("target_margin"),
        _null(RATE).alias("vat_rate"), _null("timestamp").alias("posted_at"),
        _null("string").alias("group_id"), _null("int").alias("line_no"), _null("string").alias("note"),
    )
    entries = log.select(
        "product_id", F.lit(1).alias("o1"),
        F.col("posted_at").alias("k_ts"), _null("timestamp").alias("k_ts2"),
        F.col("group_id").alias("k_str"), F.col("line_no").cast("long").alias("k_int"),
        F.col("command_id").alias("row_id"),
        "kind",
        F.when(F.col("kind") != "nrv", F.col("quantity")).cast(QTY).alias("quantity"),
        F.when(F.col("kind") == "purchase", F.col("quantity")).cast(QTY).alias("quantity_in"),
        F.when(F.col("kind") == "purchase", F.col("unit_cost")).cast(MONEY).alias("unit_cost"),
        F.when(F.col("kind") == "purchase", F.col("unit_cost")).cast(MONEY).alias("carry0"),
        F.when(F.col("kind") == "purchase", local_date("posted_at", cfg)).alias("purchase_date"),
        F.when(F.col("kind") == "nrv", F.round(F.col("nrv_unit"), 2)).cast(MONEY).alias("nrv_unit"),
        F.when(F.col("kind") == "sale", F.col("target_margin")).alias("target_margin"),
        F.when(F.col("kind") == "sale", F.coalesce(F.col("vat_rate"), F.lit(0).cast(RATE)))
        .cast(RATE).alias("vat_rate"),
        "posted_at", "group_id", "line_no",
        (F.when(F.col("kind") == "sale", F.nullif(trimmed("description"), F.lit(""))) if "description" in log.columns
         else _null("string")).alias("note"),
        *(c for c in ("admitted", "source") if c in log.columns),
    )
    if "source" in log.columns:
        opening = opening.withColumn("source", _null("string"))
    if "admitted" in log.columns:
        # Decisions made upstream (for example per order) ride along; the fold is skipped.
        opening = opening.withColumn("admitted", F.lit(None).cast("boolean"))
        entries = entries.withColumn("admitted", F.when(F.col("kind") == "sale", F.col("admitted")))
    return opening.unionByName(entries).withColumn(
        "q_milli", qty_to_milli(F.coalesce(F.col("quantity"), F.lit(0).cast(QTY))))


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0).cast(QTY)))


def _chunk(cfg: LedgerConfig) -> Column:
    """Scan chunk of a row: a time slice of its ordering instant, or a run of FIFO positions."""
    by_time = F.floor(F.unix_seconds("k_ts") / F.lit(cfg.scan_chunk_seconds))
    by_index = F.floor(F.col("k_int") / F.lit(cfg.scan_chunk_lots))
    return F.when(F.col("k_ts").isNotNull(), by_time).otherwise(by_index).cast("long")


def position_stream(admitted: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Running positions in posting order, per product.

    pos: 1-based posting position; cum_in: lot quantity up to and including
    the row; cum_out: admitted sale quantity likewise; lots_upto: lots posted
    so far (a lot's 0-based FIFO index is lots_upto - 1); last_nrv: the latest
    assessment (pos, nrv) strictly before the row.

    A two-level scan: windows run within (product, o1, chunk), where chunks
    follow the posting order, and a small per-chunk table supplies each
    chunk's offsets (prefix totals and the last assessment of earlier chunks).
    A busy product is thus spread over as many tasks as it has chunks.
    """
    is_lot = F.col("kind").isin("lot", "purchase")
    is_sale_in = (F.col("kind") == "sale") & F.col("admitted")
    is_nrv = F.col("kind") == "nrv"
    part = ["product_id", "o1", "chunk"]
    df = admitted.withColumn("chunk", _chunk(cfg))
    w = Window.partitionBy(*part).orderBy(*ORDER_COLS)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_rn", F.row_number().over(w)).select(
        "*",
        _sum_if(is_lot, F.col("quantity")).over(upto).alias("_in"),
        _sum_if(is_sale_in, F.col("quantity")).over(upto).alias("_out"),
        F.count(F.when(is_lot, 1)).over(upto).alias("_lots"),
        F.last(F.when(is_nrv, F.struct(F.col("_rn").alias("p"), F.col("nrv_unit").alias("nrv"))),
               ignorenulls=True).over(before).alias("_nrv"))
    chunks = local.groupBy(*part).agg(
        _sum_if(is_lot, F.col("quantity")).alias("c_in"),
        _sum_if(is_sale_in, F.col("quantity")).alias("c_out"),
        F.count(F.when(is_lot, 1)).alias("c_lots"),
        F.count("*").alias("c_rows"),
        F.max_by(F.struct(F.col("_rn").alias("p"), F.col("nrv_unit").alias("nrv")),
                 F.when(is_nrv, F.col("_rn"))).alias("c_nrv"))
    cw = Window.partitionBy("product_id").orderBy("o1", "chunk")
    prev = cw.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(QTY_SUM)
    offs = chunks.select(
        *part, "c_nrv",
        F.coalesce(F.sum("c_in").over(prev), zero).alias("o_in"),
        F.coalesce(F.sum("c_out").over(prev), zero).alias("o_out"),
        F.coalesce(F.sum("c_lots").over(prev), F.lit(0)).alias("o_lots"),
        F.coalesce(F.sum("c_rows").over(prev), F.lit(0)).alias("o_rows"))
    offs = offs.withColumn("c_nrv", F.when(F.col("c_nrv").isNotNull(), F.struct(
        (F.col("o_rows") + F.col("c_nrv.p")).alias("p"), F.col("c_nrv.nrv").alias("nrv"))))
    offs = offs.withColumn("o_nrv", F.last("c_nrv", ignorenulls=True).over(prev)).drop("c_nrv")
    j = local.join(offs, part)
    own_nrv = F.when(F.col("_nrv").isNotNull(), F.struct(
        (F.col("o_rows") + F.col("_nrv.p")).alias("p"), F.col("_nrv.nrv").alias("nrv")))
    return j.select(
        *admitted.columns,
        (F.col("o_rows") + F.col("_rn")).alias("pos"),
        (F.col("o_in") + F.col("_in")).cast(QTY_SUM).alias("cum_in"),
        (F.col("o_out") + F.col("_out")).cast(QTY_SUM).alias("cum_out"),
        (F.col("o_lots") + F.col("_lots")).alias("lots_upto"),
        F.coalesce(own_nrv, F.col("o_nrv")).alias("last_nrv"))


def in_buckets(points: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """``points`` with the ``bucket`` of their product's quantity axis that ``x`` falls into, null unless the product is busy."""
    # Bucket width per product: its axis length over the number of buckets it needs. Few products need any.
    stats = points.groupBy("product_id").agg(F.max("x").alias("_xmax"), F.count("*").alias("_n"))
    n_buckets = F.ceil(F.col("_n") / F.lit(cfg.sweep_bucket_rows))
    busy = stats.where(n_buckets > 1).select("product_id", (F.col("_xmax").cast("double") / n_buckets).alias("_width"))
    return points.join(F.broadcast(busy), "product_id", "left").withColumn(
        "bucket", F.floor(F.col("x").cast("double") / F.col("_width")).cast("long")).drop("_width")


def assessed_lots(positioned: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Lots and assessments on the quantity axis, each with its counterpart of the other kind.

    ``first_lot`` of an assessment is the first lot in line that still holds stock (the next to end
    beyond the stock consumed so far). ``assessed`` is the latest assessment before that point: the last one while
    a lot held stock, if it was posted after the lot, and the one that an assessment follows.
    """
    is_nrv = F.col("kind") == "nrv"
    pts = in_buckets(positioned.where(F.col("kind").isin("lot", "purchase", "nrv")).select(
        "product_id", "row_id", "kind", "pos", "quantity", "quantity_in", "purchase_date", "unit_cost", "carry0", "nrv_unit",
        "cum_in", "cum_out", (F.col("lots_upto") - 1).alias("lot_idx"),
        F.when(is_nrv, F.col("cum_out")).otherwise(F.col("cum_in")).alias("x")), cfg)
    lot = F.when(~is_nrv, F.struct("lot_idx", "pos", F.col("cum_in").alias("end"), "unit_cost", "carry0"))
    nrv = F.when(is_nrv, F.struct(F.col("pos").alias("p"), F.col("nrv_unit").alias("nrv"), F.col("lot_idx").alias("hi")))
    # A lot that ends where an assessment stands is empty by then, so it comes first.
    part, start = Window.partitionBy("product_id", "bucket"), Window.unboundedPreceding
    onwards = part.orderBy("x", is_nrv, "pos").rowsBetween(start, -1)
    backwards = part.orderBy(F.col("x").desc(), is_nrv.desc(), F.col("pos").desc()).rowsBetween(start, -1)
    local = pts.select("*", F.last(nrv, ignorenulls=True).over(onwards).alias("_nrv"),
                       F.last(lot, ignorenulls=True).over(backwards).alias("_lot"))
    ends = pts.where("bucket is not null").groupBy("product_id", "bucket").agg(
        F.max_by(nrv, F.when(is_nrv, F.col("pos"))).alias("_b_nrv"), F.min_by(lot, F.when(~is_nrv, F.col("pos"))).alias("_b_lot"))
    buckets = Window.partitionBy("product_id")
    carry = ends.select(
        "product_id", "bucket",
        F.last("_b_nrv", ignorenulls=True).over(buckets.orderBy("bucket").rowsBetween(start, -1)).alias("_c_nrv"),
        F.last("_b_lot", ignorenulls=True).over(buckets.orderBy(F.col("bucket").desc()).rowsBetween(start, -1)).alias("_c_lot"))
    return local.join(F.broadcast(carry), ["product_id", "bucket"], "left").select(
        *(c for c in pts.columns if c not in ("x", "bucket")), F.coalesce("_nrv", "_c_nrv").alias("assessed"),
        F.when(is_nrv, F.coalesce("_lot", "_c_lot")).alias("first_lot"))


def carrying_at(lot: Column, last_nrv: Column) -> Column:
    """Carrying cost of ``lot`` given the latest assessment before the point of use."""
    touched = last_nrv.isNotNull() & (last_nrv["p"] > lot["pos"])
    return F.when(touched, F.least(lot["unit_cost"], last_nrv["nrv"])).otherwise(lot["carry0"]).cast(MONEY)


def _amounts(field: Callable[[str], Column]) -> list[Column]:
    """Quantity and costs of a part that a sale drew from a lot, as decimals."""
    return [milli_to_qty(field("milli")).alias("quantity"), cents_to_money(field("unit_cents")).alias("unit_cost"),
            cents_to_money(field("carrying_cents")).alias("carrying_unit_cost")]


@dataclass
class FifoRun:
    """Lazy results of posting a command log on top of opening lots."""

    stream: DataFrame
    products: DataFrame
    cfg: LedgerConfig = DEFAULT

    @cached_property
    def decided(self) -> DataFrame:
        """The stream with admission decisions, positions and what each sale drew, stored once for all outputs."""
        folded = admit_in_order(self.stream, ORDER_COLS)
        given = [c for c in self.stream.columns if c not in ("admitted", "available_milli")]
        last_nrv = F.when(F.col("nrv_pos").isNotNull(), F.struct(F.col("nrv_pos").alias("p"), cents_to_money(F.col("nrv_cents")).alias("nrv")))
        return save(folded.select(
            *given, "admitted", "available_milli", "pos", milli_to_qty(F.col("in_milli"), QTY_SUM).alias("cum_in"),
            milli_to_qty(F.col("out_milli"), QTY_SUM).alias("cum_out"), "lots_upto", last_nrv.alias("last_nrv"), "cogs_cents", "drawn"))

    @property
    def positioned(self) -> DataFrame:
        """The fold passes every row in posting order, so the decided stream has the positions too."""
        return self.decided

    @cached_property
    def admission(self) -> DataFrame:
        """One row per sale in the log with its decision."""
        return self.decided.where(F.col("kind") == "sale").select(
            F.col("row_id").alias("command_id"), "product_id", "quantity", "admitted",
            milli_to_qty(F.col("available_milli")).alias("available"))

    @property
    def _sales(self) -> DataFrame:
        return self.decided.where((F.col("kind") == "sale") & F.col("admitted"))

    @cached_property
    def allocations(self) -> DataFrame:
        """One row per sale and lot that it drew on."""
        return self._sales.select(F.col("row_id").alias("sale_id"), "product_id", F.inline("drawn")).select(
            "sale_id", "lot_id", "product_id", "purchase_date", *_amounts(F.col), "lot_idx")

    @cached_property
    def lots(self) -> DataFrame:
        """Every lot in the stream with its FIFO index and starting values."""
        return self.positioned.where(F.col("kind").isin("lot", "purchase")).select(
            "product_id", F.col("row_id").alias("lot_id"), (F.col("lots_upto") - 1).alias("lot_idx"),
            "pos", "purchase_date", "quantity_in", F.col("quantity").alias("quantity_start"),
            "unit_cost", "carry0", "cum_in", "kind")

    @cached_property
    def assessed_lots(self) -> DataFrame:
        """Lots and assessments, stored for the adjustments and the balances."""
        return save(assessed_lots(self.positioned, self.cfg))

    @cached_property
    def nrv_adjustments(self) -> DataFrame:
        """One row per assessment: stock revalued, adjustment, rejected, posted.

        The lots holding stock form the FIFO index range [first lot ending beyond the stock
        consumed so far, last lot posted before the assessment]. Only the first can be partly sold.
        """
        lots = self.assessed_lots.where(F.col("kind") != "nrv")
        nrv = self.assessed_lots.where(F.col("kind") == "nrv").withColumn(
            "held", F.greatest(F.col("cum_in") - F.col("cum_out"), F.lit(0)))
        lot = F.col("first_lot")
        part = (F.least(lot["unit_cost"], F.col("nrv_unit")) - carrying_at(lot, F.col("assessed"))) * (
            lot["end"] - F.col("cum_out")).cast(QTY)
        # The other lots change from what the assessment before left, or from their first carrying cost, to the new value.
        after, hi = lot["lot_idx"] + 1, F.col("lot_idx")
        before = F.coalesce(F.col("assessed.hi"), F.lit(-1))

        def lots_at(sign: int, first: Column, last: Column, value: Column) -> Column:
            return F.struct(F.lit(sign).alias("sign"), first.cast("long").alias("first"), last.cast("long").alias("last"),
                            value.cast(MONEY).alias("nrv"))

        ranges = nrv.where((F.col("held") > 0) & (after <= hi)).select(
            "product_id", F.col("row_id").alias("nrv_id"), F.inline(F.array(
                lots_at(1, after, hi, F.col("nrv_unit")),
                lots_at(-1, after, before, F.col("assessed.nrv")),
                lots_at(-1, F.greatest(after, before + 1), hi, F.lit(None)))))
        others = value_of_ranges(ranges, lots)
        j = nrv.join(others, nrv["row_id"] == others["nrv_id"], "left")
        q = F.col("held").cast(QTY)
        rejected = q == 0
        adj = F.when(~rejected, round_money(part + F.coalesce(F.col("value"), F.lit(0))))
        return j.select(F.col("row_id").alias("command_id"), "product_id", q.alias("quantity"), "nrv_unit",
                        adj.alias("adjustment"), rejected.alias("rejected"),
                        F.coalesce(adj != 0, F.lit(False)).alias("posted"))

    @property
    def lot_balances(self) -> DataFrame:
        """Every lot after the whole log: remaining, carrying cost, value, open flag."""
        return self.lots_in_line.drop("fifo_index")

    @cached_property
    def lots_in_line(self) -> DataFrame:
        """The balances of all lots with each lot's place in line, ``fifo_index``."""
        out_total = self.positioned.groupBy("product_id").agg(
            F.max("cum_out").alias("_out_total"))
        lots = self.assessed_lots.where(F.col("kind") != "nrv").join(out_total, "product_id", "left")
        remaining = F.greatest(F.lit(0), F.least(F.col("quantity"), F.col("cum_in") - F.col("_out_total"))).cast(QTY)
        carrying = carrying_at(F.struct("pos", "unit_cost", "carry0"), F.col("assessed"))
        return lots.select(
            F.col("row_id").alias("lot_id"), "product_id", "purchase_date", F.col("quantity_in").cast(QTY).alias("quantity_in"),
            remaining.alias("quantity_remaining"), "unit_cost", carrying.alias("carrying_unit_cost"),
            (remaining * carrying).cast(VALUE).alias("value"), (remaining > 0).alias("is_open"),
            F.col("lot_idx").alias("fifo_index"))

    @cached_property
    def sale_costs(self) -> DataFrame:
        """Per admitted sale: FIFO cogs (rounded once), its own fields, and its ``trail`` of lots, oldest first."""
        trail = F.transform("drawn", lambda d: F.struct(d["lot_id"].alias("batch_id"), d["purchase_date"].alias("purchase_date"),
                                                        *_amounts(lambda name: d[name])))
        return self._sales.select(
            F.col("row_id").alias("command_id"), "product_id", "quantity", "target_margin",
            "vat_rate", "posted_at", "group_id", "line_no", "note", *(c for c in ("source",) if c in self.decided.columns), cents_to_money(F.col("cogs_cents")).alias("cogs"), trail.alias("trail"))

    def cost_sales(self, *more: str) -> DataFrame:
        """Admitted sales priced as posted: cogs, price, subtotal, VAT, total, profit, and ``more`` columns of ``sale_costs``.

        An amount that the money type has no room for is null, and so are those that follow from it.
        """
        prices = self.products.select(F.col("id").alias("_pid"),
                                      F.col("selling_price_override").alias("_fixed")).dropDuplicates(["_pid"])
        s = self.sale_costs.join(prices, self.sale_costs["product_id"] == prices["_pid"], "left")
        cogs = F.col("cogs")
        unit_price = F.coalesce(F.col("_fixed"),
                                margin_price(cogs, F.col("quantity"), F.col("target_margin"),
                                             self.cfg.price_step)).cast(MONEY)
        subtotal = round_money(unit_price * F.col("quantity"))
        vat = round_money(subtotal * F.col("vat_rate"))
        return s.select(
            "command_id", "product_id", local_date("posted_at", self.cfg).alias("local_date"),
            "quantity", cogs.cast(MONEY).alias("cogs"), unit_price.alias("unit_price"),
            subtotal.alias("subtotal"), F.col("vat_rate").cast(RATE).alias("vat_rate"),
            vat.alias("vat_amount"), (subtotal + vat).try_cast(MONEY).alias("total"),
            (subtotal - cogs).try_cast(MONEY).alias("gross_profit"), *more)


def fifo_run(commands: DataFrame, stock_lots: DataFrame, products: DataFrame,
             cfg: LedgerConfig = DEFAULT) -> FifoRun:
    """Post the command log on top of the accepted opening lots (lazily)."""
    log = command_log(commands, products, cfg)
    opening = accepted_lots(stock_lots)
    return FifoRun(stock_stream(log, opening, cfg), products, cfg)


def gross_profit_by_product(costed: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: admitted sales, quantity, revenue, cogs and gross profit."""
    agg = costed.groupBy("product_id").agg(
        F.count("*").alias("sales"),
        F.sum("quantity").cast(QTY_SUM).alias("quantity"),
        F.sum("subtotal").cast("decimal(26,2)").alias("revenue"),
        F.sum("cogs").cast("decimal(26,2)").alias("cogs"),
        F.sum("gross_profit").cast("decimal(26,2)").alias("gross_profit"))
    names = products.select(F.col("id").alias("product_id"), "name").dropDuplicates(["product_id"])
    return agg.join(names, "product_id", "left").select(
        "product_id", "name", "sales", "quantity", "revenue", "cogs", "gross_profit")
