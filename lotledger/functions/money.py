"""Exact decimal money arithmetic.

Rounding is half away from zero (Spark's ``round`` on decimals). Prices that
round up to a step are computed with integer ceiling division on scaled
integers, never through a rounded quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.schemas import MONEY, QTY

D38 = "decimal(38,0)"


def round_money(x: Column) -> Column:
    """Round half away from zero to 2 places, typed as money; null where the type has no room."""
    return F.round(x, 2).try_cast(MONEY)


def ceil_div(num: Column, den: Column) -> Column:
    n = num.cast(D38)
    d = den.cast(D38)
    return F.when(d > 0, F.call_function("div", n + d - F.lit(1).cast(D38), d))


def margin_price(cogs: Column, quantity: Column, margin: Column, step: int = 100) -> Column:
    """cogs / quantity / (1 - margin), rounded up to a multiple of ``step``.

    With cogs C in cents, quantity Q in thousandths and margin M in
    ten-thousandths the price is step * ceil(C * 10^5 / (step * Q * (10^4 - M))).
    """
    c = (cogs * 100).cast(D38)
    q = (quantity * 1000).cast(D38)
    m = (margin * 10000).cast(D38)
    k = ceil_div(c * F.lit(100000).cast(D38), F.lit(step).cast(D38) * q * (F.lit(10000).cast(D38) - m))
    return (k.cast(D38) * F.lit(step)).try_cast(MONEY)


def unit_margin_price(unit_cost: Column, margin: Column, step: int = 100) -> Column:
    """unit_cost / (1 - margin), rounded up to a multiple of ``step`` (margin < 1)."""
    c = (unit_cost * 100).cast(D38)
    m = (margin * 10000).cast(D38)
    k = ceil_div(c * F.lit(100).cast(D38), F.lit(step).cast(D38) * (F.lit(10000).cast(D38) - m))
    return (k.cast(D38) * F.lit(step)).try_cast(MONEY)


def milli_to_qty(milli: Column, kind: str = QTY) -> Column:
    """A quantity counted in thousandths back to a decimal with three places, exactly."""
    return (milli.cast("decimal(20,0)") * F.lit(Decimal("0.001"))).cast(kind)


def cents_to_money(cents: Column) -> Column:
    """An amount counted in cents back to money, exactly."""
    return (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def qty_to_milli(qty: Column) -> Column:
    return (qty * 1000).cast("long")
