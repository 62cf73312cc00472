"""Comparing a job's DataFrame with the reference SQL's result in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "brokerages holiday_rules holders ledger_accounts linked_accounts txn_payloads order_payloads "
    "position_payloads instrument_payloads journal_trades trade_assignments option_strategies strategy_legs"
).split()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records), key=lambda t: tuple(str(x) for x in t)
    )


def compare(spark_df, con, sql, float_tol=1e-6):
    """Return None when equal, else a message describing the first difference."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = [dict(zip(names, row)) for row in res.fetchall()]
    missing = [c for c in columns if c not in names]
    if missing:
        return f"SQL result lacks columns {missing}"
    want = rows_of(want_raw, columns)
    if len(got) != len(want):
        return f"row count {len(got)} != SQL {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, float):
                if abs(a - b) > float_tol * max(1.0, abs(b)):
                    return f"column {c}: {g} != {w}"
            elif a != b:
                return f"column {c}: {g} != {w}"
    return None
