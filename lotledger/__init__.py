"""lotledger: FIFO inventory costing and profitability analytics on Spark.

The library turns raw ledger tables (catalogue, suppliers, opening cost lots,
posted transactions, incoming commands, order requests, edit requests and
invoice archives) into postings and reports. Every operator is a function of
DataFrames, so jobs compose lazily into one Catalyst plan.
"""

from lotledger.config import LedgerConfig

__all__ = ["LedgerConfig"]
