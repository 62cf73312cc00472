"""Small hand-built inputs for tests: broker payload rows in the declared schemas.

All accounts, symbols and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tradeledger import schemas

UTC = dt.timezone.utc


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def instrument(asset_type, symbol=None, put_call=None, strike=None, underlying=None, expiration=None,
               description=None, status="ACTIVE", maturity=None, multiplier=None):
    return {
        "assetType": asset_type, "status": status, "symbol": symbol, "description": description,
        "putCall": put_call, "strikePrice": D(strike), "underlyingSymbol": underlying,
        "expirationDate": expiration, "maturityDate": maturity, "multiplier": D(multiplier),
    }


def item(inst, amount=None, price=None, cost=None, fee_type=None, effect=None):
    return {"amount": D(amount), "price": D(price), "cost": D(cost), "feeType": fee_type,
            "positionEffect": effect, "instrument": inst}


def fee(amount, fee_type):
    return item(instrument("CURRENCY", "CURRENCY_USD"), amount=amount, cost=amount, fee_type=fee_type)


def cash(amount):
    return item(instrument("CURRENCY", "CURRENCY_USD"), amount=amount, cost=amount)


def record(source_file, record_no, activity_id, trade_date, type_, items, account="10000001",
           net=0, order_id=None, position_id=None, description=None, status="VALID",
           landed_at=dt.datetime(2024, 3, 1, tzinfo=UTC)):
    return {
        "source_file": source_file, "record_no": record_no, "landed_at": landed_at,
        "activityId": activity_id, "accountNumber": account, "tradeDate": trade_date, "type": type_,
        "status": status, "netAmount": D(net), "orderId": order_id, "positionId": position_id,
        "description": description, "transferItems": items,
    }


def txn_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTION_PAYLOAD)


def holding(put_call, symbol, underlying, market_value, short=0, long=1, asset_type="OPTION", cusip=None):
    return {
        "shortQuantity": D(short), "longQuantity": D(long), "averagePrice": D(1),
        "maintenanceRequirement": D(0), "marketValue": D(market_value), "currentDayProfitLoss": D(0),
        "currentDayProfitLossPercentage": D(0),
        "instrument": {"assetType": asset_type, "putCall": put_call, "cusip": cusip, "symbol": symbol,
                       "underlyingSymbol": underlying, "description": None, "variableRate": None,
                       "netChange": None, "maturityDate": None},
    }


def snapshot_frame(spark, rows):
    """rows: (snapshot_at, account_number, holdings list or None)."""
    data = [{"snapshot_at": at, "securitiesAccount": {"accountNumber": acct, "positions": pos}}
            for at, acct, pos in rows]
    return spark.createDataFrame(data, schemas.POSITION_PAYLOAD)


def accounts_frame(spark, rows):
    """rows: (account_id, user_id, account_number, name, type)."""
    data = [(a, u, n, 1, name, t, D("0.00")) for a, u, n, name, t in rows]
    return spark.createDataFrame(data, schemas.LEDGER_TABLES["accounts"])


def linked_frame(spark, numbers):
    data = [(n, "0" * 64, dt.datetime(2024, 1, 1, tzinfo=UTC)) for n in numbers]
    return spark.createDataFrame(data, schemas.LINKED_ACCOUNTS)
