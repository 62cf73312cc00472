"""Reading landed payload tables and the caller-filled ledger tables.

Every reader declares its schema; nothing is inferred. A table is a Parquet
folder or file named ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger import schemas

PAYLOAD_SCHEMAS: dict[str, str] = {
    "txn_payloads": schemas.TRANSACTION_PAYLOAD,
    "order_payloads": schemas.ORDER_PAYLOAD,
    "position_payloads": schemas.POSITION_PAYLOAD,
    "instrument_payloads": schemas.INSTRUMENT_PAYLOAD,
    "linked_accounts": schemas.LINKED_ACCOUNTS,
    "holiday_rules": schemas.HOLIDAY_RULES,
    "trade_assignments": schemas.TRADE_ASSIGNMENTS,
    "option_strategies": schemas.OPTION_STRATEGIES,
    "strategy_legs": schemas.STRATEGY_LEGS,
    "brokerages": "broker_id BIGINT, name STRING",
    "holders": schemas.LEDGER_TABLES["users"],
    "ledger_accounts": schemas.LEDGER_TABLES["accounts"],
    "journal_strategies": schemas.LEDGER_TABLES["strategies"],
    "journal_trades": schemas.LEDGER_TABLES["trades"] + ", entered_at TIMESTAMP",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed or caller-filled table with its declared schema."""
    return spark.read.schema(PAYLOAD_SCHEMAS[name]).parquet(table_path(base, name))
