"""Declared schemas: landed broker payloads and the fourteen ledger tables.

Schemas are DDL strings, parsed by Spark where they are used. Payloads are
read with these schemas and never inferred, so a batch without
options still carries the option fields. Ledger tables are the typed targets
of the loaders; ``write_ledger_table`` casts to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY_IN = "DECIMAL(20,8)"

TRANSACTION_PAYLOAD = (
    "source_file STRING, record_no INT, landed_at TIMESTAMP, "
    "activityId BIGINT, accountNumber STRING, tradeDate STRING, type STRING, status STRING, "
    f"netAmount {_MONEY_IN}, orderId BIGINT, positionId BIGINT, description STRING, "
    "transferItems ARRAY<STRUCT<"
    f"amount: {_MONEY_IN}, price: {_MONEY_IN}, cost: {_MONEY_IN}, feeType: STRING, positionEffect: STRING, "
    "instrument: STRUCT<assetType: STRING, status: STRING, symbol: STRING, description: STRING, "
    f"putCall: STRING, strikePrice: {_MONEY_IN}, underlyingSymbol: STRING, expirationDate: STRING, "
    f"maturityDate: STRING, multiplier: {_MONEY_IN}>>>"
)

ORDER_PAYLOAD = (
    "pulled_at TIMESTAMP, orderId BIGINT, accountNumber STRING, status STRING, "
    "enteredTime STRING, cancelTime STRING, closeTime STRING, orderType STRING, "
    f"quantity {_MONEY_IN}, filledQuantity {_MONEY_IN}, remainingQuantity {_MONEY_IN}, "
    "requestedDestination STRING, orderStrategyType STRING, "
    f"price {_MONEY_IN}, orderDuration STRING, orderClass STRING, "
    "orderLegCollection ARRAY<STRUCT<legId: INT, orderLegType: STRING, instruction: STRING, "
    f"quantity: {_MONEY_IN}, instrument: STRUCT<assetType: STRING, symbol: STRING, "
    "description: STRING, cusip: STRING, putCall: STRING, underlyingSymbol: STRING, "
    f"maturityDate: STRING, optionDeliverables: ARRAY<STRUCT<deliverableUnits: {_MONEY_IN}>>>>>"
)

POSITION_PAYLOAD = (
    "snapshot_at TIMESTAMP, securitiesAccount STRUCT<accountNumber: STRING, positions: ARRAY<STRUCT<"
    f"shortQuantity: {_MONEY_IN}, longQuantity: {_MONEY_IN}, averagePrice: {_MONEY_IN}, "
    f"maintenanceRequirement: {_MONEY_IN}, marketValue: {_MONEY_IN}, "
    f"currentDayProfitLoss: {_MONEY_IN}, currentDayProfitLossPercentage: {_MONEY_IN}, "
    "instrument: STRUCT<assetType: STRING, putCall: STRING, cusip: STRING, symbol: STRING, "
    f"underlyingSymbol: STRING, description: STRING, variableRate: {_MONEY_IN}, "
    f"netChange: {_MONEY_IN}, maturityDate: STRING>>>>"
)

INSTRUMENT_PAYLOAD = (
    "fetched_at TIMESTAMP, lookup_key STRING, projection STRING, "
    "instruments ARRAY<STRUCT<symbol: STRING, description: STRING, exchange: STRING, assetType: STRING>>"
)

LINKED_ACCOUNTS = (
    "account_number STRING, hash_value STRING, linked_at TIMESTAMP"
)

HOLIDAY_RULES = (
    "rule_id BIGINT, name STRING, month INT, day INT, weekday INT, nth INT, first_year INT"
)

TRADE_ASSIGNMENTS = (
    "trade_id BIGINT, account_id BIGINT, transaction_id BIGINT, assigned_at TIMESTAMP"
)

OPTION_STRATEGIES = (
    "strategy_key BIGINT, user_id BIGINT, name STRING, kind STRING, underlying STRING, "
    "spot DOUBLE, time_to_expiry DOUBLE, implied_vol DOUBLE, risk_free_rate DOUBLE, "
    "grid_low DOUBLE, grid_high DOUBLE, grid_points INT, initial_cost DOUBLE, created_at TIMESTAMP"
)

STRATEGY_LEGS = (
    "strategy_key BIGINT, leg_no INT, option_type STRING, side STRING, strike DOUBLE, "
    "premium DOUBLE, shares_per_contract INT, quantity INT"
)

# Ledger tables. Money is DECIMAL(18,2); ids are BIGINT throughout so account
# and user ids from any source fit.
_D = "DECIMAL(18,2)"

LEDGER_TABLES: dict[str, str] = {
    "brokers": "broker_id BIGINT, name STRING",
    "users": (
        "user_id BIGINT, first_name STRING, last_name STRING, email STRING, password_hash STRING, "
        "phone STRING, address STRING, city STRING, state STRING, zip STRING, country STRING"
    ),
    "accounts": (
        f"account_id BIGINT, user_id BIGINT, account_number BIGINT, broker_id BIGINT, name STRING, "
        f"type STRING, balance {_D}"
    ),
    "account_balances": f"id BIGINT, account_id BIGINT, balance {_D}, date DATE",
    "strategies": (
        "strategy_id BIGINT, user_id BIGINT, name STRING, description STRING, author STRING, link STRING"
    ),
    "trades": (
        "trade_id BIGINT, user_trade_id INT, strategy_id BIGINT, user_id BIGINT, account_id BIGINT, "
        "open_date DATE, close_date DATE, type STRING, status STRING, order_id BIGINT, "
        f"position_id BIGINT, amount {_D}, profit_target {_D}, stop_loss_target {_D}, "
        f"starting_margin {_D}, ending_margin {_D}, max_margin {_D}, adjustments INT, "
        "comment STRING, description STRING"
    ),
    "transactions": (
        "transaction_id BIGINT, account_id BIGINT, trade_id BIGINT, date DATE, type STRING, "
        f"status STRING, order_id BIGINT, position_id BIGINT, amount {_D}, description STRING"
    ),
    "transaction_items": (
        "account_id BIGINT, transaction_id BIGINT, ordinal INT, loader STRING, asset_type STRING, "
        f"transaction STRING, amount {_D}, quantity {_D}, symbol STRING, description STRING, "
        f"strike_price {_D}, expiration_date DATE, underlying STRING, extended_amount {_D}, "
        "position_effect STRING"
    ),
    "quotes": (
        f"quote_id BIGINT, symbol STRING, date DATE, bid {_D}, ask {_D}, last {_D}, "
        f"open_interest INT, volume INT, ivol {_D}, delta {_D}, gamma {_D}, theta {_D}, "
        f"vega {_D}, rho {_D}"
    ),
    "calendar": (
        "date DATE, year INT, quarter INT, month INT, month_name STRING, short_month_name STRING, "
        "day INT, week INT, weekday INT, day_name STRING, is_weekday BOOLEAN, is_holiday BOOLEAN, "
        "is_current_year BOOLEAN, is_current_month BOOLEAN, is_market_open BOOLEAN"
    ),
    "positions": (
        f"account_id BIGINT, date TIMESTAMP_NTZ, ordinal INT, asset_type STRING, short_quantity {_D}, "
        f"long_quantity {_D}, average_price {_D}, market_value {_D}, net_change {_D}, cusip STRING, "
        "symbol STRING, underlying STRING, description STRING, maturity_date TIMESTAMP_NTZ, "
        "latest STRING"
    ),
    "broker_orders": (
        "account_id BIGINT, order_id BIGINT, pulled_at TIMESTAMP, entered_time TIMESTAMP_NTZ, "
        "close_time TIMESTAMP_NTZ, cancel_time TIMESTAMP_NTZ, order_type STRING, "
        f"quantity {_D}, filled_quantity {_D}, remaining_quantity {_D}, requested_destination STRING, "
        f"order_strategy_type STRING, status STRING, price {_D}, order_duration STRING, "
        "order_class STRING"
    ),
    "order_items": (
        "account_id BIGINT, order_id BIGINT, pulled_at TIMESTAMP, order_item_id INT, "
        f"order_leg_type STRING, instruction STRING, quantity {_D}, asset_type STRING, symbol STRING, "
        "description STRING, cusip STRING, put_call STRING, underlying STRING, maturity_date DATE, "
        f"strike_price {_D}, multiplier INT"
    ),
    "securities": "symbol STRING, description STRING, exchange STRING, asset_type STRING",
}

# Primary keys, required columns and parent links of the ledger tables.
LEDGER_KEYS: dict[str, tuple[str, ...]] = {
    "brokers": ("broker_id",),
    "users": ("user_id",),
    "accounts": ("account_id",),
    "account_balances": ("id",),
    "strategies": ("strategy_id",),
    "trades": ("trade_id",),
    "transactions": ("account_id", "transaction_id"),
    "transaction_items": ("account_id", "transaction_id", "ordinal", "loader"),
    "quotes": ("quote_id",),
    "calendar": ("date",),
    "positions": ("account_id", "date", "ordinal"),
    "broker_orders": ("account_id", "order_id"),
    "order_items": ("account_id", "order_id", "order_item_id"),
    "securities": ("symbol",),
}

# Keys that must be unique beside the primary ones.
LEDGER_UNIQUE: tuple[tuple[str, tuple[str, ...]], ...] = (("strategies", ("user_id", "name")),)

LEDGER_REQUIRED: dict[str, tuple[str, ...]] = {
    "brokers": ("name",),
    "users": ("first_name", "last_name", "email", "phone", "address", "city", "state", "zip", "country"),
    "accounts": ("user_id", "broker_id", "name", "type", "balance"),
    "strategies": ("user_id", "name", "description", "author"),
    "trades": (
        "strategy_id", "user_id", "account_id", "open_date", "close_date", "type", "status",
        "amount", "description",
    ),
    "transactions": ("date", "type", "status", "amount"),
    "transaction_items": ("asset_type",),
    "calendar": (),
    "positions": (),
    "broker_orders": (),
    "order_items": (),
    "securities": ("description", "exchange", "asset_type"),
}

# (child table, child columns, parent table, parent columns, on delete)
LEDGER_PARENTS: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...], str], ...] = (
    ("accounts", ("user_id",), "users", ("user_id",), "restrict"),
    ("accounts", ("broker_id",), "brokers", ("broker_id",), "restrict"),
    ("account_balances", ("account_id",), "accounts", ("account_id",), "cascade"),
    ("strategies", ("user_id",), "users", ("user_id",), "cascade"),
    ("trades", ("strategy_id",), "strategies", ("strategy_id",), "cascade"),
    ("trades", ("account_id",), "accounts", ("account_id",), "cascade"),
    ("trades", ("user_id",), "users", ("user_id",), "cascade"),
    ("transactions", ("account_id",), "accounts", ("account_id",), "cascade"),
    (
        "transaction_items", ("account_id", "transaction_id"),
        "transactions", ("account_id", "transaction_id"), "cascade",
    ),
    ("positions", ("account_id",), "accounts", ("account_id",), "cascade"),
    ("broker_orders", ("account_id",), "accounts", ("account_id",), "restrict"),
    ("order_items", ("account_id", "order_id"), "broker_orders", ("account_id", "order_id"), "cascade"),
)

# Column defaults filled when rows are written.
LEDGER_DEFAULTS: dict[str, dict[str, object]] = {
    "trades": {"user_trade_id": 0, "adjustments": 0},
    "positions": {"latest": "N"},
}


def ledger_schema(name: str) -> T.StructType:
    """The StructType of one ledger table (needs an active session)."""
    return T.StructType.fromDDL(LEDGER_TABLES[name])
