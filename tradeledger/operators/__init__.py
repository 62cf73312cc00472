"""Operators: DataFrame-to-DataFrame steps of the ledger.

- ``transactions``: winners per key, headers, the six item loaders, income symbols.
- ``orders``: order headers and legs, change classification, upserts, daily refresh.
- ``positions``: holding rows, latest-snapshot flags.
- ``securities``: lookup keys and the description-keyed securities table.
- ``reports``: the fee-allocating view and the income, P/L and activity reports.
- ``calendar``: holidays from rules and the date dimension.
- ``journal``: entry numbering, assignments and the unassigned list.
- ``integrity``: constraint checks and cascading deletes.
- ``options``: payoffs, spread metrics and Black-Scholes values.
"""
