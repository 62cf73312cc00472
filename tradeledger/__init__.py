"""Brokerage ledger and options analytics on Spark.

The library turns landed broker payloads (transactions, orders, positions and
instrument lookups) into typed ledger tables, reports income, profit and loss
and trading activity against a market calendar, keeps a trade journal, checks
ledger integrity and evaluates option strategies. Every operator takes and
returns DataFrames, so the same code runs for one account or for millions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
