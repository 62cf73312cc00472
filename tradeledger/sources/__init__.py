"""Sources and sinks: landed payloads, account resolution, request windows and
the ledger table store."""

from tradeledger.sources.accounts import (
    account_map,
    attach_account,
    resolve_accounts,
    unmatched_accounts,
    unresolved_rows,
)
from tradeledger.sources.ledger_store import (
    append_ledger_table,
    conform,
    read_ledger_table,
    write_ledger_table,
)
from tradeledger.sources.selection import select_orders, select_transactions
from tradeledger.sources.snapshots import (
    distinct_snapshots,
    read_instruments,
    read_position_snapshots,
    snapshot_headers,
)
from tradeledger.sources.tables import read_input, table_path
from tradeledger.sources.transaction_files import (
    accepted_rows,
    read_transaction_files,
    read_transaction_records,
    record_keys,
    rejected_rows,
    split_records,
    whole_records,
    with_file_account,
)

__all__ = [
    "accepted_rows",
    "account_map",
    "append_ledger_table",
    "attach_account",
    "conform",
    "distinct_snapshots",
    "read_input",
    "read_instruments",
    "read_ledger_table",
    "read_position_snapshots",
    "read_transaction_files",
    "read_transaction_records",
    "record_keys",
    "rejected_rows",
    "resolve_accounts",
    "select_orders",
    "select_transactions",
    "snapshot_headers",
    "split_records",
    "table_path",
    "unmatched_accounts",
    "unresolved_rows",
    "whole_records",
    "with_file_account",
    "write_ledger_table",
]
