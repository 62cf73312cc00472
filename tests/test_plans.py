"""Plan shape: every job stays in the JVM (no Python evaluation) and joins by
keys (no cartesian products or nested-loop joins)."""

import pytest

from tradeledger.plans import jobs
from tradeledger.plans.ledger import LedgerSources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = (
    "read_transaction_files", "resolve_accounts", "select_transactions", "select_orders",
    "read_position_snapshots", "read_instruments", "new_transactions", "transaction_headers",
    "transaction_items", "income_items", "resolve_income_symbols", "fee_totals",
    "classify_order_changes", "order_headers", "order_legs", "position_rows",
    "apply_position_snapshots", "security_lookup_keys", "upsert_securities", "transaction_view",
    "monthly_income", "lifetime_pnl", "lifetime_pnl_corrected", "days_in_trade",
    "trading_days_by_year", "market_days", "trader_status", "us_holidays", "build_calendar",
    "add_trades", "assign_transactions", "journal_assign_transactions", "unassigned_transactions",
    "unassigned_total", "constraint_violations", "leg_payoffs", "payoff_curves",
    "vertical_spread_metrics", "iron_condor_metrics", "iron_butterfly_metrics",
    "black_scholes_prices", "option_quote_greeks", "t0_lines", "strategy_risk_report", "strategy_payoff_report", "load_summary",
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cross_join(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, found


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_refresh_moves_pulls_once(spark, data_dir):
    chosen, _ = LedgerSources(spark, f"{data_dir}/sf0.001").refreshed_orders
    assert _plan(chosen).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["lifetime_pnl_corrected", "unassigned_total"])
def test_reports_sort_out_landed_records_once(spark, data_dir, name):
    # Headers, items and securities start from stored records, not from the landed files.
    assert "txn_payloads" not in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_stored_snapshots_are_sorted_out_once(spark, data_dir):
    sources = LedgerSources(spark, f"{data_dir}/sf0.001")
    sources.store_snapshots()
    # Securities and positions start from the stored snapshots, not from the landed documents.
    assert "position_payloads" not in _plan(sources.positions)
    assert "position_payloads" not in _plan(sources.position_rows)
