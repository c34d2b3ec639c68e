"""Business settings shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class LedgerConfig:
    """Settings of one ledger.

    The business day is local time at a fixed offset from UTC (no daylight
    saving). Suggested prices round up to a multiple of ``price_step``.
    """

    utc_offset_hours: int = 7
    price_step: int = 100
    default_unit: str = "stem"
    default_margin: str = "0.55"
    preview_fallback_margin: str = "0.4"
    max_order_lines: int = 30
    max_quantity: int = 1_000_000
    max_money: int = 10**12
    max_description: int = 240
    max_supplier: int = 120
    future_tolerance_seconds: int = 300
    turnover_tax_rate: str = "0.005"
    # Running sums per product are computed in time chunks of this width (and
    # lots resumed from a snapshot in runs of this many FIFO positions), then
    # offset by the totals of earlier chunks, so one busy product is scanned
    # by many tasks.
    scan_chunk_seconds: int = 86_400
    scan_chunk_lots: int = 100_000
    # The quantity-axis sweep of a product with more end points than this is
    # split into buckets of about this many end points.
    sweep_bucket_rows: int = 200_000
    # Display labels of transaction types in activity lists.
    type_labels: dict = field(
        default_factory=lambda: {
            "sale": "Sale",
            "purchase": "Purchase",
            "expense": "Expense",
            "adjustment": "NRV adjustment",
        }
    )

    @property
    def utc_offset_seconds(self) -> int:
        return self.utc_offset_hours * 3600

    def local_midnight_epoch(self, day: dt.date) -> int:
        """Epoch seconds of local 00:00 on ``day``."""
        midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        return int(midnight.timestamp()) - self.utc_offset_seconds


DEFAULT = LedgerConfig()
