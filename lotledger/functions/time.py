"""Business-time helpers.

Instants are UTC; the business day is local time at a fixed offset. The
conversions use epoch arithmetic, so they do not depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig


def local_date(ts: Column | str, cfg: LedgerConfig = DEFAULT) -> Column:
    """Local calendar date of a UTC instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor((F.unix_seconds(ts) + F.lit(cfg.utc_offset_seconds)) / F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def local_month(ts: Column | str, cfg: LedgerConfig = DEFAULT) -> Column:
    """``yyyy-MM`` of the local date of a UTC instant."""
    return F.date_format(local_date(ts, cfg), "yyyy-MM")


def instant(epoch_seconds: int) -> Column:
    """A timestamp literal from epoch seconds (folded to a constant by Catalyst)."""
    return F.timestamp_seconds(F.lit(int(epoch_seconds)))


def local_day_start(day: dt.date, cfg: LedgerConfig = DEFAULT) -> Column:
    """UTC instant of local 00:00 on ``day``."""
    return instant(cfg.local_midnight_epoch(day))


def local_noon_of(date_col: Column, cfg: LedgerConfig = DEFAULT) -> Column:
    """UTC instant of local 12:00 on a date column."""
    seconds = F.unix_date(date_col).cast("long") * 86400 + (12 * 3600 - cfg.utc_offset_seconds)
    return F.timestamp_seconds(seconds)


def parse_date(value) -> dt.date:
    """Strictly parse a ``yyyy-MM-dd`` string (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
