r"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states in plain SQL what one job of ``jobs`` returns, over the
landed tables registered as views under their own names. The test suite runs
both and compares; the SQL is an independent statement of the same rules, not
the way the jobs compute them. Shared steps are common table expressions
defined once below and composed into each statement.
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _num(expr: str) -> str:
    """Broker account text as an integer, as the jobs convert it."""
    trimmed = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({trimmed}, '[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END)"


def _money(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(18,2))"


ACCOUNT_MAP = f"""acct_map AS (
  SELECT DISTINCT p.number, a.account_id
  FROM (SELECT {_num('account_number')} AS number FROM linked_accounts) p
  JOIN (SELECT account_number, min(account_id) AS account_id FROM ledger_accounts
        WHERE account_number IS NOT NULL GROUP BY account_number) a
    ON a.account_number = p.number)"""

RECORDS = f"""recs AS (
  SELECT * FROM txn_payloads QUALIFY row_number() OVER (PARTITION BY source_file, record_no) = 1),
file_acct AS (
  SELECT source_file, max(CASE WHEN record_no = 0 THEN accountNumber END) AS file_account_number
  FROM recs GROUP BY source_file),
accepted AS (
  SELECT r.*, f.file_account_number FROM recs r JOIN file_acct f USING (source_file)
  WHERE r.source_file LIKE '%.json'
    AND f.file_account_number IS NOT NULL AND r.activityId IS NOT NULL AND r.tradeDate IS NOT NULL
    AND r.type IS NOT NULL AND r.status IS NOT NULL AND r.netAmount IS NOT NULL
    AND r.transferItems IS NOT NULL),
records AS (
  SELECT a.*, m.account_id FROM accepted a JOIN acct_map m ON m.number = {_num('a.file_account_number')}),
winners AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY account_id, activityId ORDER BY landed_at, source_file, record_no) = 1),
items_raw AS (
  SELECT w.account_id, w.activityId AS transaction_id, w.type, w.description AS hdesc,
         CAST(o.ordinal - 1 AS INTEGER) AS ordinal, o.item
  FROM winners w, unnest(w.transferItems) WITH ORDINALITY AS o(item, ordinal))"""

SNAPSHOTS = f"""snaps AS (
  SELECT * FROM position_payloads
  QUALIFY row_number() OVER (PARTITION BY securitiesAccount.accountNumber, snapshot_at) = 1),
snap_res AS (
  SELECT s.*, m.account_id,
         CAST(date_trunc('second', timezone('UTC', s.snapshot_at)) AS TIMESTAMP) AS date,
         coalesce(len(s.securitiesAccount.positions), 0) AS holdings,
         CASE WHEN coalesce(len(s.securitiesAccount.positions), 0) > 0
              THEN s.securitiesAccount.positions[1].shortQuantity IS NOT NULL END AS first_has_short
  FROM snaps s JOIN acct_map m ON m.number = {_num('s.securitiesAccount.accountNumber')}),
prow AS (
  SELECT r.account_id, r.date, r.snapshot_at, r.holdings, r.first_has_short,
         CAST(o.ordinal - 1 AS INTEGER) AS ordinal, o.p
  FROM snap_res r, unnest(r.securitiesAccount.positions) WITH ORDINALITY AS o(p, ordinal)),
position_rows AS (
  SELECT account_id, date, ordinal,
         CASE WHEN coalesce(p.instrument.putCall, p.instrument.assetType) = 'COLLECTIVE_INVESTMENT' THEN 'EQUITY'
              ELSE coalesce(p.instrument.putCall, p.instrument.assetType) END AS asset_type,
         {_money('p.shortQuantity')} AS short_quantity, {_money('p.longQuantity')} AS long_quantity,
         {_money('p.averagePrice')} AS average_price, {_money('p.marketValue')} AS market_value,
         {_money('coalesce(p.instrument.netChange, 0)')} AS net_change,
         p.instrument.cusip AS cusip, p.instrument.symbol AS symbol,
         coalesce(p.instrument.underlyingSymbol, p.instrument.symbol) AS underlying,
         p.instrument.description AS description,
         TRY_CAST(substr(p.instrument.maturityDate, 1, 19) AS TIMESTAMP) AS maturity_date,
         snapshot_at, holdings, first_has_short
  FROM prow)"""

_NULL_ITEM = {
    "asset_type": "CAST(NULL AS VARCHAR)",
    "transaction": "CAST(NULL AS VARCHAR)",
    "amount": "CAST(NULL AS DECIMAL(18,2))",
    "quantity": "CAST(NULL AS DECIMAL(18,2))",
    "symbol": "CAST(NULL AS VARCHAR)",
    "description": "CAST(NULL AS VARCHAR)",
    "strike_price": "CAST(NULL AS DECIMAL(18,2))",
    "expiration_date": "CAST(NULL AS DATE)",
    "underlying": "CAST(NULL AS VARCHAR)",
    "extended_amount": "CAST(NULL AS DECIMAL(18,2))",
    "position_effect": "CAST(NULL AS VARCHAR)",
}

_LEG = {
    "transaction": "CASE WHEN item.amount > 0 THEN 'BUY' ELSE 'SELL' END",
    "quantity": _money("abs(item.amount)"),
    "amount": _money("item.price"),
    "extended_amount": _money("item.cost"),
}

_LEGACY_SIX = "substr(item.instrument.symbol, strpos(item.instrument.symbol, '_') + 1, 6)"
_LEGACY_EXPIRY = (
    f"CASE WHEN strpos(item.instrument.symbol, '_') > 0 AND regexp_full_match({_LEGACY_SIX}, '[0-9]{{6}}') "
    f"THEN CAST(try_strptime((CASE WHEN CAST(substr({_LEGACY_SIX}, 5, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END) "
    f"|| substr({_LEGACY_SIX}, 5, 2) || '-' || substr({_LEGACY_SIX}, 1, 2) || '-' || substr({_LEGACY_SIX}, 3, 2), "
    f"'%Y-%m-%d') AS DATE) END"
)


def _loader(name: str, where: str, values: dict[str, str]) -> str:
    cols = {**_NULL_ITEM, **values}
    fields = ", ".join(f"{v} AS {k}" for k, v in cols.items())
    return (
        f"SELECT account_id, transaction_id, ordinal, '{name}' AS loader, {fields} "
        f"FROM items_with_symbols WHERE {where}"
    )


INCOME_LOADER = _loader(
    "income",
    "type = 'DIVIDEND_OR_INTEREST'",
    {
        "asset_type": "item.instrument.assetType",
        "transaction": "CASE WHEN contains(lower(hdesc), 'interest') OR starts_with(lower(hdesc), 'bank int') "
        "THEN 'INTEREST' ELSE 'DIVIDEND' END",
        "amount": _money("item.amount"),
        "quantity": "CAST(0 AS DECIMAL(18,2))",
        "symbol": "income_symbol",
        "underlying": "income_symbol",
        "extended_amount": _money("item.amount"),
    },
)
FEE_LOADER = _loader(
    "fee",
    "type = 'TRADE' AND item.instrument.assetType = 'CURRENCY'",
    {
        "asset_type": "'CURRENCY'",
        "transaction": "'FEE'",
        "amount": _money("item.amount"),
        "quantity": "CAST(0 AS DECIMAL(18,2))",
        "description": "coalesce(item.feeType, 'Not Specified')",
        "extended_amount": _money("item.amount"),
    },
)
OPTION_LOADER = _loader(
    "option",
    "item.instrument.assetType = 'OPTION'",
    {
        **_LEG,
        "asset_type": "item.instrument.putCall",
        "symbol": "item.instrument.symbol",
        "description": "item.instrument.description",
        "strike_price": _money("item.instrument.strikePrice"),
        "underlying": "item.instrument.underlyingSymbol",
        "position_effect": "item.positionEffect",
        "expiration_date": "CASE WHEN item.instrument.expirationDate IS NULL THEN NULL "
        f"WHEN item.instrument.status = 'DISABLED' THEN {_LEGACY_EXPIRY} "
        "ELSE TRY_CAST(substr(item.instrument.expirationDate, 1, 10) AS DATE) END",
    },
)
FUTURE_LOADER = _loader(
    "future",
    "item.instrument.assetType = 'FUTURE'",
    {
        **_LEG,
        "asset_type": "'FUTURE'",
        "symbol": "item.instrument.symbol",
        "description": "item.instrument.description",
        "expiration_date": "TRY_CAST(substr(item.instrument.expirationDate, 1, 10) AS DATE)",
    },
)
EQUITY_LOADER = _loader(
    "equity",
    "item.instrument.assetType IN ('EQUITY', 'COLLECTIVE_INVESTMENT')",
    {
        **_LEG,
        "asset_type": "item.instrument.assetType",
        "symbol": "item.instrument.symbol",
        "underlying": "item.instrument.symbol",
    },
)
FIXED_INCOME_LOADER = _loader(
    "fixed_income",
    "item.instrument.assetType = 'FIXED_INCOME'",
    {
        **_LEG,
        "asset_type": "'FIXED_INCOME'",
        "amount": _money("item.price * coalesce(item.instrument.multiplier, 1)"),
        "symbol": "item.instrument.symbol",
        "description": "item.instrument.description",
        "expiration_date": "CASE WHEN item.instrument.maturityDate IS NOT NULL AND item.instrument.maturityDate <> '' "
        "THEN TRY_CAST(substr(item.instrument.maturityDate, 1, 10) AS DATE) END",
    },
)

NO_SYMBOLS = "items_with_symbols AS (SELECT *, CAST(NULL AS VARCHAR) AS income_symbol FROM items_raw)"

INSTRUMENT_ROWS = """inst AS (
  SELECT lookup_key, timezone('UTC', fetched_at) AS fetched_at, instruments[1].symbol AS symbol, instruments[1].description AS description,
         instruments[1].exchange AS exchange, instruments[1].assetType AS asset_type
  FROM instrument_payloads WHERE coalesce(len(instruments), 0) > 0)"""


def _securities_from(source: str) -> str:
    return f"""cand AS (
  SELECT *, lower(rtrim(description)) AS dkey FROM {source}
  WHERE symbol IS NOT NULL AND description IS NOT NULL),
by_key AS (SELECT dkey, min(symbol) AS symbol FROM cand GROUP BY dkey),
by_sym AS (SELECT symbol, min(dkey) AS dkey FROM by_key GROUP BY symbol),
securities AS (
  SELECT symbol, description, exchange, asset_type FROM cand JOIN by_sym USING (symbol, dkey)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, description) = 1)"""


LOOKUP_KEYS = """lookup_keys AS (
  SELECT DISTINCT key_type, lookup_key FROM (
    SELECT 'symbol' AS key_type, item.instrument.symbol AS lookup_key FROM items_raw
    WHERE item.instrument.assetType IN ('EQUITY', 'COLLECTIVE_INVESTMENT')
    UNION ALL
    SELECT CASE WHEN cusip IS NOT NULL THEN 'cusip' ELSE 'symbol' END, coalesce(cusip, symbol)
    FROM position_rows WHERE asset_type = 'EQUITY') k
  WHERE lookup_key IS NOT NULL)"""

NEEDED_SECURITIES = (
    LOOKUP_KEYS
    + ",\nused AS (SELECT * FROM inst WHERE lookup_key IN (SELECT lookup_key FROM lookup_keys)),\n"
    + _securities_from("used")
)

WITH_SYMBOLS = r"""sec_by_desc AS (
  SELECT lower(rtrim(description)) AS dkey, min(symbol) AS sec_symbol FROM securities GROUP BY 1),
header_symbols AS (
  SELECT w.account_id, w.activityId AS transaction_id, w.description,
         CASE WHEN contains(lower(w.description), 'dividend~') OR contains(lower(w.description), 'foreign tax withheld~')
              THEN regexp_replace(split_part(w.description, '~', 2), '^\s+|\s+$', '', 'g')
              ELSE s.sec_symbol END AS income_symbol
  FROM winners w LEFT JOIN sec_by_desc s ON s.dkey = lower(rtrim(w.description))
  WHERE w.type = 'DIVIDEND_OR_INTEREST'),
items_with_symbols AS (
  SELECT i.*, h.income_symbol FROM items_raw i
  LEFT JOIN header_symbols h USING (account_id, transaction_id))"""

LEDGER_PRELUDE = (ACCOUNT_MAP, RECORDS, SNAPSHOTS, INSTRUMENT_ROWS, NEEDED_SECURITIES, WITH_SYMBOLS)

ALL_ITEMS = "all_items AS (" + "\nUNION ALL\n".join(
    [INCOME_LOADER, FEE_LOADER, OPTION_LOADER, FUTURE_LOADER, EQUITY_LOADER, FIXED_INCOME_LOADER]
) + ")"

HEADERS = f"""headers AS (
  SELECT activityId AS transaction_id, account_id, CAST(NULL AS BIGINT) AS trade_id,
         TRY_CAST(substr(tradeDate, 1, 10) AS DATE) AS date, type, status,
         orderId AS order_id, positionId AS position_id, {_money('netAmount')} AS amount, description
  FROM winners)"""

ORDER_PULLS = f"""pulls AS (
  SELECT o.*, m.account_id FROM (
    SELECT * FROM order_payloads QUALIFY row_number() OVER (PARTITION BY orderId, pulled_at) = 1) o
  JOIN acct_map m ON m.number = {_num('o.accountNumber')}),
order_hdr AS (
  SELECT account_id, orderId AS order_id, timezone('UTC', pulled_at) AS pulled_at,
         TRY_CAST(substr(enteredTime, 1, 19) AS TIMESTAMP) AS entered_time,
         TRY_CAST(substr(closeTime, 1, 19) AS TIMESTAMP) AS close_time,
         TRY_CAST(substr(cancelTime, 1, 19) AS TIMESTAMP) AS cancel_time,
         orderType AS order_type, {_money('quantity')} AS quantity, {_money('filledQuantity')} AS filled_quantity,
         {_money('remainingQuantity')} AS remaining_quantity, requestedDestination AS requested_destination,
         orderStrategyType AS order_strategy_type, status, {_money('price')} AS price,
         orderDuration AS order_duration, orderClass AS order_class,
         CAST(coalesce(len(orderLegCollection), 0) AS INTEGER) AS leg_count
  FROM pulls),
day_winners AS (
  SELECT *, CAST(pulled_at AS DATE) AS day FROM order_hdr
  QUALIFY row_number() OVER (PARTITION BY account_id, order_id, CAST(pulled_at AS DATE)
                             ORDER BY pulled_at DESC) = 1),
day_marked AS (
  SELECT *, lag(status) OVER (PARTITION BY account_id, order_id ORDER BY day) AS prev_status,
         row_number() OVER (PARTITION BY account_id, order_id ORDER BY day) AS rn
  FROM day_winners),
final_orders AS (
  SELECT * FROM day_marked WHERE rn = 1 OR prev_status IS DISTINCT FROM status
  QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY day DESC) = 1)"""

POSITIONS = """applicable AS (
  SELECT account_id, snapshot_at, date FROM snap_res WHERE holdings = 0 OR first_has_short),
newest AS (SELECT account_id, max(date) AS newest FROM applicable GROUP BY account_id),
positions AS (
  SELECT r.account_id, r.date, r.ordinal, r.asset_type, r.short_quantity, r.long_quantity, r.average_price,
         r.market_value, r.net_change, r.cusip, r.symbol, r.underlying, r.description, r.maturity_date,
         CASE WHEN r.date = n.newest THEN 'Y' ELSE 'N' END AS latest
  FROM position_rows r JOIN newest n USING (account_id)
  WHERE r.holdings = 0 OR r.first_has_short)"""

VIEW = f"""fee_sums AS (
  SELECT account_id, transaction_id, sum(quantity) AS q,
         coalesce(sum(CASE WHEN description = 'COMMISSION' THEN amount END), 0) AS c,
         coalesce(sum(CASE WHEN transaction = 'FEE' AND description <> 'COMMISSION' THEN amount END), 0) AS o
  FROM all_items GROUP BY account_id, transaction_id),
view AS (
  SELECT i.account_id, h.date, strftime(h.date, '%b') AS month, CAST(year(h.date) AS INTEGER) AS year,
         h.transaction_id, h.position_id, h.trade_id, h.order_id, f.close_time AS order_date,
         coalesce(i.description, h.description) AS description, i.quantity,
         coalesce(i.symbol, '') AS symbol, coalesce(i.underlying, '') AS underlying, i.amount,
         CAST(CASE WHEN s.q IS NULL OR s.q = 0 THEN 0
                   ELSE round(-(CAST(s.c AS DECIMAL(38,10)) * i.quantity) / s.q, 6) END AS DECIMAL(24,6)) AS commission,
         CAST(CASE WHEN s.q IS NULL OR s.q = 0 THEN 0
                   ELSE round(-(CAST(s.o AS DECIMAL(38,10)) * i.quantity) / s.q, 6) END AS DECIMAL(24,6)) AS fees,
         i.transaction, i.asset_type, i.expiration_date, i.strike_price, i.extended_amount
  FROM all_items i
  JOIN headers h USING (account_id, transaction_id)
  JOIN fee_sums s USING (account_id, transaction_id)
  LEFT JOIN final_orders f ON f.account_id = i.account_id AND f.order_id = h.order_id
  WHERE i.transaction IN ('BUY', 'SELL', 'INTEREST', 'DIVIDEND')
    AND i.account_id IN (SELECT account_id FROM ledger_accounts))"""

HOLIDAYS = """years AS (SELECT CAST(y AS INTEGER) AS year FROM range(1999, 2102) t(y)),
rule_years AS (
  SELECT r.*, y.year FROM holiday_rules r, years y WHERE r.first_year IS NULL OR y.year >= r.first_year),
fixed AS (
  SELECT name, CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS date
  FROM rule_years WHERE day IS NOT NULL AND weekday IS NULL),
floating AS (
  SELECT name, date FROM (
    SELECT name, month, CASE WHEN nth = -1
        THEN last_day(make_date(year, month, 1))
             - CAST(((isodow(last_day(make_date(year, month, 1))) - 1) - weekday + 7) % 7 AS INTEGER)
        ELSE make_date(year, month, 1)
             + CAST((weekday - (isodow(make_date(year, month, 1)) - 1) + 7) % 7 AS INTEGER)
             + CAST(7 * (nth - 1) AS INTEGER) END AS date
    FROM rule_years WHERE weekday IS NOT NULL AND nth IS NOT NULL) f
  WHERE month(date) = month),
every AS (
  SELECT date, name, false AS observed FROM fixed WHERE date IS NOT NULL
  UNION ALL SELECT date, name, false FROM floating
  UNION ALL SELECT CASE isodow(date) WHEN 6 THEN date - 1 WHEN 7 THEN date + 1 END, name, true
            FROM fixed WHERE isodow(date) IN (6, 7)),
holidays AS (
  SELECT date, arg_min(name, (observed, name)) AS name, min(observed) AS observed FROM every
  WHERE date BETWEEN DATE '2000-01-01' AND DATE '2100-12-31' GROUP BY date)"""

CALENDAR = """days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2000-01-01', DATE '2101-01-01', INTERVAL 1 DAY) t(d)),
calendar AS (
  SELECT d.date, CAST(year(d.date) AS INTEGER) AS year, CAST(quarter(d.date) AS INTEGER) AS quarter,
         CAST(month(d.date) AS INTEGER) AS month, strftime(d.date, '%B') AS month_name,
         strftime(d.date, '%b') AS short_month_name, CAST(day(d.date) AS INTEGER) AS day,
         CAST(strftime(d.date, '%U') AS INTEGER) AS week, CAST(isodow(d.date) - 1 AS INTEGER) AS weekday,
         strftime(d.date, '%A') AS day_name, isodow(d.date) <= 5 AS is_weekday,
         h.date IS NOT NULL AS is_holiday,
         year(d.date) = 2024 AS is_current_year,
         year(d.date) = 2024 AND month(d.date) = 6 AS is_current_month,
         isodow(d.date) <= 5 AND h.date IS NULL AS is_market_open
  FROM days d LEFT JOIN holidays h USING (date))"""

TRADE_LEGS = """legs AS (
  SELECT i.account_id, i.transaction_id, i.symbol, i.transaction, h.date, h.position_id,
         a.name AS account, a.type AS account_type
  FROM all_items i JOIN headers h USING (account_id, transaction_id)
  JOIN ledger_accounts a ON a.account_id = i.account_id
  WHERE i.transaction IN ('BUY', 'SELL') AND h.type = 'TRADE')"""

STRATEGY_GRID = """legs1 AS (SELECT DISTINCT * FROM strategy_legs),
grid AS (
  SELECT s.*, CAST(i AS INTEGER) AS i,
         s.grid_low + i * (CASE WHEN s.grid_points > 1 THEN (s.grid_high - s.grid_low) / (s.grid_points - 1) ELSE 0.0 END) AS price
  FROM option_strategies s, range(0, greatest(s.grid_points, 0)) t(i)),
long_pay AS (
  SELECT g.strategy_key, l.leg_no, g.i, g.price, l.side, l.shares_per_contract, l.quantity,
         CASE l.option_type WHEN 'call' THEN greatest(g.price - l.strike, 0.0) - l.premium
                            WHEN 'put' THEN greatest(l.strike - g.price, 0.0) - l.premium END AS payoff
  FROM grid g JOIN legs1 l USING (strategy_key))"""


def _ncdf(x: str) -> str:
    """Hart's normal distribution function as a SQL expression of ``x``."""
    p = (0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
         112.079291497871, 221.213596169931, 220.206867912376)
    q = (0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
         296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)
    z = f"abs({x})"

    def horner(cs):
        acc = repr(cs[0])
        for c in cs[1:]:
            acc = f"({acc} * {z} + {c!r})"
        return acc

    gauss = f"exp(-{z} * {z} / 2)"
    cont = f"({z} + 0.65)"
    for k in (4, 3, 2, 1):
        cont = f"({z} + {k}.0 / {cont})"
    tail = (
        f"(CASE WHEN {z} < 7.07106781186547 THEN {gauss} * {horner(p)} / {horner(q)} "
        f"WHEN {z} <= 37.0 THEN {gauss} / {cont} / 2.506628274631 ELSE 0.0 END)"
    )
    return f"(CASE WHEN {x} > 0 THEN 1 - {tail} ELSE {tail} END)"


def _bs(kind: str, s: str, k: str, t: str, v: str, r: str) -> str:
    d1 = f"((ln({s} / {k}) + ({r} + {v} * {v} / 2) * {t}) / ({v} * sqrt({t})))"
    d2 = f"({d1} - {v} * sqrt({t}))"
    disc = f"exp(-{r} * {t})"
    return (
        f"(CASE WHEN {v} IS NULL OR {s} <= 0 OR {k} <= 0 OR {t} < 0 OR {v} < 0 THEN NULL "
        f"WHEN ({t} = 0 OR {v} = 0) AND {kind} = 'call' THEN greatest({s} - {k} * {disc}, 0.0) "
        f"WHEN ({t} = 0 OR {v} = 0) AND {kind} = 'put' THEN greatest({k} * {disc} - {s}, 0.0) "
        f"WHEN {kind} = 'call' THEN {s} * {_ncdf(d1)} - {k} * {disc} * {_ncdf(d2)} "
        f"WHEN {kind} = 'put' THEN {k} * {disc} * {_ncdf('-' + d2)} - {s} * {_ncdf('-' + d1)} END)"
    )


def _pivot(kind_filter: str) -> str:
    return f"""piv AS (
  SELECT s.strategy_key,
    count(l.leg_no) AS n_legs, count(DISTINCT l.shares_per_contract) AS n_spc, count(DISTINCT l.quantity) AS n_qty,
    min(l.shares_per_contract) AS spc, min(l.quantity) AS qty,
    count(*) FILTER (WHERE l.side = 'long' AND l.option_type = 'call') AS n_lc,
    count(*) FILTER (WHERE l.side = 'short' AND l.option_type = 'call') AS n_sc,
    count(*) FILTER (WHERE l.side = 'long' AND l.option_type = 'put') AS n_lp,
    count(*) FILTER (WHERE l.side = 'short' AND l.option_type = 'put') AS n_sp,
    max(l.strike) FILTER (WHERE l.side = 'long' AND l.option_type = 'call') AS lc_k,
    max(l.strike) FILTER (WHERE l.side = 'short' AND l.option_type = 'call') AS sc_k,
    max(l.strike) FILTER (WHERE l.side = 'long' AND l.option_type = 'put') AS lp_k,
    max(l.strike) FILTER (WHERE l.side = 'short' AND l.option_type = 'put') AS sp_k,
    max(l.premium) FILTER (WHERE l.side = 'long' AND l.option_type = 'call') AS lc_p,
    max(l.premium) FILTER (WHERE l.side = 'short' AND l.option_type = 'call') AS sc_p,
    max(l.premium) FILTER (WHERE l.side = 'long' AND l.option_type = 'put') AS lp_p,
    max(l.premium) FILTER (WHERE l.side = 'short' AND l.option_type = 'put') AS sp_p
  FROM option_strategies s LEFT JOIN (SELECT DISTINCT * FROM strategy_legs) l USING (strategy_key)
  WHERE {kind_filter} GROUP BY s.strategy_key)"""


def _condor(kind: str, equal_shorts: bool) -> str:
    extra = " AND sc_k = sp_k" if equal_shorts else ""
    valid = (
        f"coalesce(n_legs = 4 AND n_lc = 1 AND n_sc = 1 AND n_lp = 1 AND n_sp = 1 AND n_spc = 1 AND n_qty = 1{extra}, false)"
    )
    return _with(_pivot(f"s.kind = '{kind}'")) + f"""
SELECT strategy_key, {valid} AS is_valid,
  CASE WHEN {valid} THEN ((sc_p - lc_p) + (sp_p - lp_p)) * CAST(spc * qty AS DOUBLE) END AS max_profit,
  CASE WHEN {valid} THEN ((sc_p - lc_p) + (sp_p - lp_p) - greatest(abs(sc_k - lc_k), abs(sp_k - lp_k))) * CAST(spc * qty AS DOUBLE) END AS max_loss,
  CASE WHEN {valid} THEN least(lc_k - sc_k + (sc_p - lc_p), sp_p - lp_p) * CAST(spc * qty AS DOUBLE) END AS max_loss_compat,
  CASE WHEN {valid} THEN sc_k + ((sc_p - lc_p) + (sp_p - lp_p)) END AS upper_breakeven,
  CASE WHEN {valid} THEN sp_k - ((sc_p - lc_p) + (sp_p - lp_p)) END AS lower_breakeven
FROM piv"""


# ------------------------------------------------------------ statements

US_HOLIDAYS = _with(HOLIDAYS) + "SELECT date, name, observed FROM holidays"

BUILD_CALENDAR = _with(HOLIDAYS, CALENDAR) + "SELECT * FROM calendar"

MARKET_DAYS = _with(HOLIDAYS, CALENDAR) + """
SELECT year, count(*) AS days_total, count(*) FILTER (WHERE date <= DATE '2024-06-28') AS days_completed
FROM calendar WHERE is_market_open GROUP BY year"""

RESOLVE_ACCOUNTS = f"""
SELECT l.account_number, l.hash_value, {_num('l.account_number')} AS number, a.account_id,
       a.account_id IS NOT NULL AS matched
FROM linked_accounts l
LEFT JOIN (SELECT account_number, min(account_id) AS account_id FROM ledger_accounts
           WHERE account_number IS NOT NULL GROUP BY account_number) a
  ON a.account_number = {_num('l.account_number')}"""

READ_TRANSACTION_FILES = _with(ACCOUNT_MAP, RECORDS) + """
SELECT source_file, record_no, timezone('UTC', landed_at) AS landed_at, file_account_number, activityId, type, status, tradeDate, netAmount,
       orderId, positionId, description, CAST(len(transferItems) AS INTEGER) AS item_count
FROM accepted"""

TRANSACTION_HEADERS = _with(ACCOUNT_MAP, RECORDS, HEADERS) + "SELECT * FROM headers"

NEW_TRANSACTIONS = _with(ACCOUNT_MAP, RECORDS) + """
SELECT account_id, activityId, source_file, record_no FROM records r
WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM records s WHERE s.landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
                  AND s.account_id = r.account_id AND s.activityId = r.activityId)
QUALIFY row_number() OVER (PARTITION BY account_id, activityId ORDER BY landed_at, source_file, record_no) = 1"""

SELECT_TRANSACTIONS = _with(ACCOUNT_MAP, RECORDS) + """
SELECT source_file, record_no, account_id, activityId, type, trade_time FROM (
  SELECT *, TRY_CAST(substr(tradeDate, 1, 19) AS TIMESTAMP) AS trade_time FROM records) r
WHERE type IN ('TRADE', 'DIVIDEND_OR_INTEREST')
  AND trade_time BETWEEN TIMESTAMP '2024-06-21 16:00:00' AND TIMESTAMP '2024-06-28 16:00:00'"""

SELECT_ORDERS = """
SELECT orderId, timezone('UTC', pulled_at) AS pulled_at, accountNumber, status, entered_time FROM (
  SELECT *, TRY_CAST(substr(enteredTime, 1, 19) AS TIMESTAMP) AS entered_time FROM order_payloads
  QUALIFY row_number() OVER (PARTITION BY orderId, pulled_at) = 1) o
WHERE entered_time BETWEEN TIMESTAMP '2024-06-21 16:00:00' AND TIMESTAMP '2024-06-28 16:00:00'"""

READ_POSITION_SNAPSHOTS = """
SELECT securitiesAccount.accountNumber AS account_number, timezone('UTC', date_trunc('second', snapshot_at)) AS snapshot_at,
       CAST(coalesce(len(securitiesAccount.positions), 0) AS INTEGER) AS holdings,
       CASE WHEN coalesce(len(securitiesAccount.positions), 0) > 0
            THEN securitiesAccount.positions[1].shortQuantity IS NOT NULL END AS first_has_short
FROM (SELECT * FROM position_payloads
      QUALIFY row_number() OVER (PARTITION BY securitiesAccount.accountNumber, snapshot_at) = 1) s"""

READ_INSTRUMENTS = _with(INSTRUMENT_ROWS) + "SELECT * FROM inst"

UPSERT_SECURITIES = _with(INSTRUMENT_ROWS, _securities_from("inst")) + "SELECT * FROM securities"

SECURITY_LOOKUP_KEYS = _with(ACCOUNT_MAP, RECORDS, SNAPSHOTS, LOOKUP_KEYS) + "SELECT * FROM lookup_keys"

REFRESH_SECURITIES = _with(ACCOUNT_MAP, RECORDS, SNAPSHOTS, INSTRUMENT_ROWS, NEEDED_SECURITIES) + "SELECT * FROM securities"

RESOLVE_INCOME_SYMBOLS = _with(*LEDGER_PRELUDE) + """
SELECT account_id, transaction_id, ordinal, hdesc AS description, income_symbol AS symbol
FROM items_with_symbols WHERE type = 'DIVIDEND_OR_INTEREST'"""

INCOME_ITEMS = _with(*LEDGER_PRELUDE) + INCOME_LOADER
FEE_ITEMS = _with(ACCOUNT_MAP, RECORDS, NO_SYMBOLS) + FEE_LOADER
OPTION_ITEMS = _with(ACCOUNT_MAP, RECORDS, NO_SYMBOLS) + OPTION_LOADER
FUTURE_ITEMS = _with(ACCOUNT_MAP, RECORDS, NO_SYMBOLS) + FUTURE_LOADER
EQUITY_ITEMS = _with(ACCOUNT_MAP, RECORDS, NO_SYMBOLS) + EQUITY_LOADER
FIXED_INCOME_ITEMS = _with(ACCOUNT_MAP, RECORDS, NO_SYMBOLS) + FIXED_INCOME_LOADER

TRANSACTION_ITEMS = _with(*LEDGER_PRELUDE, ALL_ITEMS) + "SELECT * FROM all_items"

FEE_TOTALS = _with(*LEDGER_PRELUDE, ALL_ITEMS) + """
SELECT account_id, transaction_id, CAST(coalesce(sum(quantity), 0) AS DECIMAL(18,2)) AS quantity,
       CAST(coalesce(sum(amount) FILTER (WHERE description = 'COMMISSION'), 0) AS DECIMAL(18,2)) AS commission,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction = 'FEE' AND description <> 'COMMISSION'), 0) AS DECIMAL(18,2)) AS other
FROM all_items GROUP BY account_id, transaction_id"""

ORDER_HEADERS = _with(ACCOUNT_MAP, ORDER_PULLS) + "SELECT * EXCLUDE (leg_count) FROM order_hdr"


def _order_legs(exact: bool) -> str:
    strike = (
        "round(TRY_CAST(substr(leg.instrument.symbol, -8, 8) AS DECIMAL(20,0)) / 1000, 2)"
        if exact
        else "TRY_CAST(substr(leg.instrument.symbol, -8, 6) AS DECIMAL(20,0)) / 10"
    )
    return _with(ACCOUNT_MAP, ORDER_PULLS) + f"""
SELECT account_id, orderId AS order_id, timezone('UTC', pulled_at) AS pulled_at, leg.legId AS order_item_id, leg.orderLegType AS order_leg_type,
       leg.instruction, {_money('leg.quantity')} AS quantity, leg.instrument.assetType AS asset_type,
       leg.instrument.symbol AS symbol, leg.instrument.description AS description, leg.instrument.cusip AS cusip,
       leg.instrument.putCall AS put_call, leg.instrument.underlyingSymbol AS underlying,
       TRY_CAST(substr(leg.instrument.maturityDate, 1, 10) AS DATE) AS maturity_date,
       CASE WHEN leg.instrument.assetType = 'OPTION' THEN {_money(strike)} END AS strike_price,
       coalesce(TRY_CAST(leg.instrument.optionDeliverables[1].deliverableUnits AS INTEGER), 1) AS multiplier
FROM (SELECT *, unnest(orderLegCollection) AS leg FROM pulls) p"""


ORDER_LEGS = _order_legs(False)
ORDER_LEGS_EXACT_STRIKE = _order_legs(True)

CLASSIFY_ORDER_CHANGES = _with(ACCOUNT_MAP, ORDER_PULLS) + """
, stored AS (SELECT * FROM order_hdr WHERE pulled_at < TIMESTAMP '2024-07-01 00:00:00'
             QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY pulled_at DESC) = 1),
incoming AS (SELECT * FROM order_hdr WHERE pulled_at >= TIMESTAMP '2024-07-01 00:00:00'
             QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY pulled_at DESC) = 1)
SELECT i.account_id, i.order_id, s.status AS stored_status, i.status AS incoming_status,
       CASE WHEN s.order_id IS NULL THEN 'new' WHEN s.status = i.status THEN 'skipped' ELSE 'updated' END AS change
FROM incoming i LEFT JOIN stored s USING (account_id, order_id)"""

REFRESH_ORDERS = _with(ACCOUNT_MAP, ORDER_PULLS) + """
SELECT account_id, order_id, pulled_at, status, filled_quantity, close_time, leg_count FROM final_orders"""

POSITION_ROWS = _with(ACCOUNT_MAP, SNAPSHOTS) + """
SELECT account_id, date, ordinal, asset_type, short_quantity, long_quantity, average_price, market_value,
       net_change, cusip, symbol, underlying, description, maturity_date, 'Y' AS latest
FROM position_rows"""

REFRESH_POSITIONS = _with(ACCOUNT_MAP, SNAPSHOTS, POSITIONS) + "SELECT * FROM positions"
APPLY_POSITION_SNAPSHOTS = REFRESH_POSITIONS

LIST_ACCOUNTS = "SELECT account_id, name FROM ledger_accounts"

OPEN_TRADES = """
SELECT trade_id, user_id, account_id, user_trade_id, type, open_date, close_date, description
FROM journal_trades WHERE status = 'Open'"""

ADD_TRADES = """
SELECT trade_id, user_id, user_trade_id, strategy_id, status FROM journal_trades WHERE user_trade_id IS NOT NULL
UNION ALL
SELECT t.trade_id, t.user_id,
       CAST(coalesce(m.top, 0) + row_number() OVER (PARTITION BY t.user_id ORDER BY t.trade_id) AS INTEGER),
       t.strategy_id, t.status
FROM journal_trades t
LEFT JOIN (SELECT user_id, max(user_trade_id) AS top FROM journal_trades GROUP BY user_id) m USING (user_id)
WHERE t.user_trade_id IS NULL AND t.strategy_id IS NOT NULL"""

JOURNAL_ADD_TRADES = """
SELECT trade_id, user_id, user_trade_id, strategy_id, status FROM journal_trades WHERE user_trade_id IS NOT NULL
UNION ALL
SELECT t.trade_id, t.user_id,
       CAST(coalesce(m.top, 0) + row_number() OVER (
         PARTITION BY t.user_id ORDER BY CAST(timezone('UTC', t.entered_at) AS DATE), t.trade_id) AS INTEGER),
       t.strategy_id, t.status
FROM journal_trades t
LEFT JOIN (SELECT user_id, max(user_trade_id) AS top FROM journal_trades GROUP BY user_id) m USING (user_id)
WHERE t.user_trade_id IS NULL AND t.strategy_id IS NOT NULL"""


def _assignments(batched: bool) -> str:
    batch = "assigned_at" if batched else "CAST(0 AS INTEGER)"
    return f"""assign AS (SELECT DISTINCT {batch} AS batch, trade_id, account_id, transaction_id FROM trade_assignments),
conflicts AS (SELECT batch, account_id, transaction_id FROM assign GROUP BY ALL HAVING count(DISTINCT trade_id) > 1),
accepted_assign AS (
  SELECT a.* FROM assign a
  WHERE a.trade_id IN (SELECT trade_id FROM journal_trades)
    AND EXISTS (SELECT 1 FROM headers h WHERE h.account_id = a.account_id AND h.transaction_id = a.transaction_id)
    AND NOT EXISTS (SELECT 1 FROM conflicts c WHERE c.batch = a.batch AND c.account_id = a.account_id
                    AND c.transaction_id = a.transaction_id)),
last_assign AS (SELECT * FROM accepted_assign
                QUALIFY row_number() OVER (PARTITION BY account_id, transaction_id ORDER BY batch DESC) = 1),
assigned AS (
  SELECT h.account_id, h.transaction_id, l.trade_id
  FROM headers h LEFT JOIN last_assign l USING (account_id, transaction_id))"""


ASSIGN_TRANSACTIONS = _with(ACCOUNT_MAP, RECORDS, HEADERS, _assignments(False)) + "SELECT * FROM assigned"
JOURNAL_ASSIGN_TRANSACTIONS = _with(ACCOUNT_MAP, RECORDS, HEADERS, _assignments(True)) + "SELECT * FROM assigned"

_LEDGER_VIEW = (*LEDGER_PRELUDE, ALL_ITEMS, HEADERS, ORDER_PULLS, VIEW)

TRANSACTION_VIEW = _with(*_LEDGER_VIEW) + "SELECT * FROM view"


def _monthly(net: bool) -> str:
    value = (
        "extended_amount - abs(commission) - abs(fees)" if net else "extended_amount - commission - fees"
    )
    return _with(*_LEDGER_VIEW) + f"""
SELECT year, month, format('{{:,.2f}}', round(sum({value}), 2)) AS income,
       count(DISTINCT position_id) AS trades
FROM view
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2100-12-31'
  AND asset_type IN ('CURRENCY', 'CALL', 'PUT') AND underlying NOT IN ('SPX', 'SPXW', 'VIX')
  AND NOT starts_with(symbol, '/')
GROUP BY year, month(date), month ORDER BY year, month(date)"""


MONTHLY_INCOME = _monthly(False)
MONTHLY_INCOME_NET_OF_FEES = _monthly(True)
MONTHLY_INCOME_FROM_PAYLOADS = MONTHLY_INCOME

LIFETIME_PNL = _with(*_LEDGER_VIEW, POSITIONS) + """
, cash AS (SELECT account_id, underlying, asset_type, sum(extended_amount) AS cash FROM view GROUP BY ALL)
SELECT c.account_id, c.underlying, CAST(sum(c.cash) + coalesce(sum(p.market_value), 0) AS DECIMAL(18,2)) AS pnl
FROM cash c LEFT JOIN (SELECT * FROM positions WHERE latest = 'Y') p
  ON p.account_id = c.account_id AND p.underlying = c.underlying AND p.asset_type = c.asset_type
GROUP BY c.account_id, c.underlying"""
LIFETIME_PNL_FROM_PAYLOADS = LIFETIME_PNL

LIFETIME_PNL_CORRECTED = _with(*_LEDGER_VIEW, POSITIONS) + """
, cash AS (
  SELECT account_id, underlying, CASE WHEN asset_type = 'COLLECTIVE_INVESTMENT' THEN 'EQUITY' ELSE asset_type END AS kind,
         sum(extended_amount) AS cash FROM view GROUP BY ALL),
held AS (
  SELECT account_id, underlying, CASE WHEN asset_type = 'COLLECTIVE_INVESTMENT' THEN 'EQUITY' ELSE asset_type END AS kind,
         sum(market_value) AS mv FROM positions WHERE latest = 'Y' GROUP BY ALL)
SELECT c.account_id, c.underlying, CAST(sum(c.cash) + coalesce(sum(h.mv), 0) AS DECIMAL(18,2)) AS pnl
FROM cash c LEFT JOIN held h ON h.account_id = c.account_id AND h.underlying = c.underlying AND h.kind = c.kind
GROUP BY c.account_id, c.underlying"""

DAYS_IN_TRADE = _with(*LEDGER_PRELUDE, ALL_ITEMS, HEADERS, TRADE_LEGS) + """
, per_position AS (
  SELECT year(date) AS year, position_id, account, count(*) AS n, max(date) - min(date) AS days
  FROM legs WHERE year(date) IN (2023, 2024) GROUP BY year(date), position_id, account HAVING count(*) > 1)
SELECT CAST(year AS INTEGER) AS year, account, CAST(sum(n) AS BIGINT) AS transactions, avg(days) AS avg_days
FROM per_position GROUP BY year, account"""

TRADING_DAYS_BY_YEAR = _with(*LEDGER_PRELUDE, ALL_ITEMS, HEADERS, TRADE_LEGS) + """
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS trading_days
FROM legs WHERE year(date) IN (2023, 2024) AND account_id IN (1, 2, 3) GROUP BY year(date)"""

TRADER_STATUS = _with(*LEDGER_PRELUDE, ALL_ITEMS, HEADERS, TRADE_LEGS, HOLIDAYS, CALENDAR) + """
, md AS (SELECT count(*) AS total, count(*) FILTER (WHERE date <= DATE '2024-06-28') AS done
         FROM calendar WHERE is_market_open AND year = 2024),
acc AS (
  SELECT account_id, account, count(DISTINCT date) AS d,
         count(DISTINCT (date, coalesce(symbol, chr(0) || 'null'), transaction)) AS n, max(date) AS last_trade
  FROM legs WHERE account_type = 'TAXABLE' AND year(date) = 2024 GROUP BY account_id, account)
SELECT 2024 AS year, account_id, account, done AS market_days_completed, total - done AS market_days_left,
       d AS days_with_trade,
       CASE WHEN done > 0 THEN CAST(round(CAST(100 * d AS DECIMAL(38,10)) / done, 1) AS DECIMAL(30,1)) || '%' END AS trading_ratio_ytd,
       CASE WHEN total > 0 THEN CAST(round(CAST(100 * d AS DECIMAL(38,10)) / total, 1) AS DECIMAL(30,1)) || '%' END AS trading_ratio,
       n AS transactions,
       CASE WHEN done > 0 THEN CAST(round(CAST(n AS DECIMAL(38,10)) / done, 2) AS DECIMAL(18,2)) END AS avg_daily_transactions,
       last_trade, '75%' AS target_trading_ratio,
       CAST(ceil(0.75 * total) AS BIGINT) AS target_trading_days,
       (total - done) - (CAST(ceil(0.75 * total) AS BIGINT) - d) AS days_allowed_with_no_trade
FROM acc, md"""
TRADER_STATUS_FROM_PAYLOADS = TRADER_STATUS

UNASSIGNED_TOTAL = _with(*_LEDGER_VIEW, _assignments(True)) + """
SELECT CAST(coalesce(sum(v.extended_amount), 0) AS DECIMAL(18,2)) AS total, count(*) AS row_count
FROM view v JOIN assigned a USING (account_id, transaction_id)
WHERE a.trade_id IS NULL AND v.account_id = 1"""

LOAD_TRANSACTIONS = _with(ACCOUNT_MAP, RECORDS, HEADERS) + "SELECT * FROM headers"
INGEST_TRANSACTION_INBOX = LOAD_TRANSACTIONS

CONSTRAINT_VIOLATIONS = """
SELECT DISTINCT * FROM (
  SELECT 'brokerages' AS table_name, 'duplicate_key' AS rule, 'broker_id' AS column_name, CAST(broker_id AS VARCHAR) AS row_key
  FROM brokerages WHERE broker_id IS NOT NULL GROUP BY broker_id HAVING count(*) > 1
  UNION ALL SELECT 'holders', 'duplicate_key', 'user_id', CAST(user_id AS VARCHAR)
  FROM holders WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'ledger_accounts', 'duplicate_key', 'account_id', CAST(account_id AS VARCHAR)
  FROM ledger_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
  UNION ALL SELECT 'journal_trades', 'duplicate_key', 'trade_id', CAST(trade_id AS VARCHAR)
  FROM journal_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
  UNION ALL SELECT 'journal_trades', 'null_required', c, CAST(trade_id AS VARCHAR) FROM (
    SELECT trade_id, unnest([
      CASE WHEN strategy_id IS NULL THEN 'strategy_id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
      CASE WHEN account_id IS NULL THEN 'account_id' END, CASE WHEN open_date IS NULL THEN 'open_date' END,
      CASE WHEN close_date IS NULL THEN 'close_date' END, CASE WHEN type IS NULL THEN 'type' END,
      CASE WHEN status IS NULL THEN 'status' END, CASE WHEN amount IS NULL THEN 'amount' END,
      CASE WHEN description IS NULL THEN 'description' END]) AS c FROM journal_trades) x WHERE c IS NOT NULL
  UNION ALL SELECT 'ledger_accounts', 'null_required', c, CAST(account_id AS VARCHAR) FROM (
    SELECT account_id, unnest([
      CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN broker_id IS NULL THEN 'broker_id' END,
      CASE WHEN name IS NULL THEN 'name' END, CASE WHEN type IS NULL THEN 'type' END,
      CASE WHEN balance IS NULL THEN 'balance' END]) AS c FROM ledger_accounts) x WHERE c IS NOT NULL
  UNION ALL SELECT 'ledger_accounts', 'missing_parent', 'user_id', CAST(account_id AS VARCHAR) FROM ledger_accounts
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM holders WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'ledger_accounts', 'missing_parent', 'broker_id', CAST(account_id AS VARCHAR) FROM ledger_accounts
  WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM brokerages WHERE broker_id IS NOT NULL)
  UNION ALL SELECT 'journal_trades', 'missing_parent', 'account_id', CAST(trade_id AS VARCHAR) FROM journal_trades
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM ledger_accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'journal_trades', 'missing_parent', 'user_id', CAST(trade_id AS VARCHAR) FROM journal_trades
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM holders WHERE user_id IS NOT NULL)
) v"""

CASCADE_DELETE = _with(*LEDGER_PRELUDE, ALL_ITEMS, HEADERS) + """
, doomed AS (SELECT account_id, transaction_id FROM headers WHERE type IN ('JOURNAL', 'ACH_DISBURSEMENT'))
SELECT 'transactions' AS table_name, count(*) AS rows_removed FROM doomed
UNION ALL
SELECT 'transaction_items', count(*) FROM all_items i JOIN doomed d USING (account_id, transaction_id)"""

DELETE_ACCOUNTS_CASCADE = _with(*LEDGER_PRELUDE, ALL_ITEMS, HEADERS, ORDER_PULLS, POSITIONS) + """
, requested AS (SELECT account_id FROM ledger_accounts WHERE account_id % 50 = 7),
blocked AS (SELECT DISTINCT account_id FROM final_orders)
SELECT r.account_id,
       CASE WHEN b.account_id IS NOT NULL THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN b.account_id IS NOT NULL THEN 0 ELSE (SELECT count(*) FROM journal_trades t WHERE t.account_id = r.account_id) END AS trades_removed,
       CASE WHEN b.account_id IS NOT NULL THEN 0 ELSE (SELECT count(*) FROM headers h WHERE h.account_id = r.account_id) END AS transactions_removed,
       CASE WHEN b.account_id IS NOT NULL THEN 0 ELSE (SELECT count(*) FROM all_items i WHERE i.account_id = r.account_id) END AS items_removed,
       CASE WHEN b.account_id IS NOT NULL THEN 0 ELSE (SELECT count(*) FROM positions p WHERE p.account_id = r.account_id) END AS positions_removed
FROM requested r LEFT JOIN blocked b USING (account_id)"""

LEG_PAYOFFS = _with(STRATEGY_GRID) + "SELECT strategy_key, leg_no, i, price, payoff FROM long_pay"

PAYOFF_CURVES = _with(STRATEGY_GRID) + """
SELECT strategy_key, i, price,
       sum(CASE side WHEN 'long' THEN 1.0 WHEN 'short' THEN -1.0 END * payoff * shares_per_contract * quantity) AS payoff
FROM long_pay GROUP BY strategy_key, i, price"""

BLACK_SCHOLES_PRICES = """
SELECT l.strategy_key, l.leg_no, """ + _bs(
    "l.option_type", "s.spot", "l.strike", "s.time_to_expiry", "s.implied_vol", "s.risk_free_rate"
) + """ AS price
FROM (SELECT DISTINCT * FROM strategy_legs) l JOIN option_strategies s USING (strategy_key)"""

T0_LINES = _with(STRATEGY_GRID) + """
SELECT g.strategy_key, g.i, g.price,
       sum(CASE l.side WHEN 'long' THEN 1.0 WHEN 'short' THEN -1.0 END * """ + _bs(
    "l.option_type", "g.price", "l.strike", "g.time_to_expiry", "g.implied_vol", "g.risk_free_rate"
) + """ * l.shares_per_contract * l.quantity) - any_value(g.initial_cost) AS value
FROM grid g JOIN legs1 l USING (strategy_key)
GROUP BY g.strategy_key, g.i, g.price"""

IRON_CONDOR_METRICS = _condor("iron_condor", False)
IRON_BUTTERFLY_METRICS = _condor("iron_butterfly", True)

VERTICAL_SPREAD_METRICS = _with(_pivot("s.kind IN ('bear_call_spread', 'bull_put_spread')")) + """
, v AS (
  SELECT p.*, s.kind, s.kind = 'bear_call_spread' AS is_call,
         CASE WHEN s.kind = 'bear_call_spread' THEN lc_k ELSE lp_k END AS long_k,
         CASE WHEN s.kind = 'bear_call_spread' THEN sc_k ELSE sp_k END AS short_k,
         CASE WHEN s.kind = 'bear_call_spread' THEN lc_p ELSE lp_p END AS long_p,
         CASE WHEN s.kind = 'bear_call_spread' THEN sc_p ELSE sp_p END AS short_p,
         coalesce(n_legs = 2 AND (CASE WHEN s.kind = 'bear_call_spread' THEN n_lc = 1 AND n_sc = 1
                                       ELSE n_lp = 1 AND n_sp = 1 END), false) AS ok
  FROM piv p JOIN option_strategies s USING (strategy_key))
SELECT strategy_key, kind, ok AS is_valid,
       CASE WHEN ok THEN short_p - long_p END AS max_profit,
       CASE WHEN ok THEN (short_p - long_p) - abs(short_k - long_k) END AS max_loss,
       CASE WHEN ok THEN CASE WHEN is_call THEN long_k - short_k + (short_p - long_p) ELSE short_p - long_p END END AS max_loss_compat,
       CASE WHEN ok THEN (CASE WHEN is_call THEN 'Bear Call Spread: ' ELSE 'Bull Put Spread: ' END)
         || (CASE WHEN is_call THEN 'Call' ELSE 'Put' END) || ' option with strike ' || CAST(long_k AS VARCHAR)
         || ' and premium ' || CAST(long_p AS VARCHAR) || ' - '
         || (CASE WHEN is_call THEN 'Call' ELSE 'Put' END) || ' option with strike ' || CAST(short_k AS VARCHAR)
         || ' and premium ' || CAST(short_p AS VARCHAR) END AS label
FROM v"""


LOAD_SUMMARY = _with(ACCOUNT_MAP, RECORDS, SNAPSHOTS, ORDER_PULLS) + """
, incoming_files AS (SELECT DISTINCT source_file FROM txn_payloads WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
read_files AS (SELECT DISTINCT source_file FROM records WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
incoming_records AS (SELECT * FROM records WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
fresh AS (
  SELECT * FROM incoming_records r
  WHERE NOT EXISTS (SELECT 1 FROM records s WHERE s.landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
                    AND s.account_id = r.account_id AND s.activityId = r.activityId)
  QUALIFY row_number() OVER (PARTITION BY account_id, activityId ORDER BY landed_at, source_file, record_no) = 1),
stored_o AS (SELECT * FROM order_hdr WHERE pulled_at < TIMESTAMP '2024-07-01 00:00:00'
             QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY pulled_at DESC) = 1),
incoming_o AS (SELECT * FROM order_hdr WHERE pulled_at >= TIMESTAMP '2024-07-01 00:00:00'
               QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY pulled_at DESC) = 1),
changes AS (
  SELECT CASE WHEN s.order_id IS NULL THEN 'new' WHEN s.status = i.status THEN 'skipped' ELSE 'updated' END AS change
  FROM incoming_o i LEFT JOIN stored_o s USING (account_id, order_id))
SELECT (SELECT count(*) FROM read_files) AS files_read,
       (SELECT count(*) FROM incoming_files WHERE source_file NOT IN (SELECT source_file FROM read_files)) AS files_skipped,
       (SELECT count(*) FROM fresh) AS new_transactions,
       (SELECT count(*) FROM incoming_records) - (SELECT count(*) FROM fresh) AS skipped_transactions,
       (SELECT count(*) FROM changes WHERE change = 'new') AS new_orders,
       (SELECT count(*) FROM changes WHERE change = 'updated') AS updated_orders,
       (SELECT count(*) FROM changes WHERE change = 'skipped') AS skipped_orders,
       (SELECT CAST(coalesce(sum(holdings), 0) AS BIGINT) FROM snap_res
        WHERE snapshot_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND (holdings = 0 OR first_has_short)) AS positions"""

UPSERT_ORDERS = _with(ACCOUNT_MAP, ORDER_PULLS) + """
, stored_o AS (SELECT * FROM order_hdr WHERE pulled_at < TIMESTAMP '2024-07-01 00:00:00'
               QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY pulled_at DESC) = 1),
incoming_o AS (SELECT * FROM order_hdr WHERE pulled_at >= TIMESTAMP '2024-07-01 00:00:00'
               QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY pulled_at DESC) = 1),
chosen AS (
  SELECT CASE WHEN i.order_id IS NOT NULL AND (s.order_id IS NULL OR s.status <> i.status) THEN i.account_id ELSE s.account_id END AS account_id,
         CASE WHEN i.order_id IS NOT NULL AND (s.order_id IS NULL OR s.status <> i.status) THEN i.order_id ELSE s.order_id END AS order_id,
         CASE WHEN i.order_id IS NOT NULL AND (s.order_id IS NULL OR s.status <> i.status) THEN i.pulled_at ELSE s.pulled_at END AS pulled_at,
         CASE WHEN i.order_id IS NOT NULL AND (s.order_id IS NULL OR s.status <> i.status) THEN i.status ELSE s.status END AS status,
         CASE WHEN i.order_id IS NOT NULL AND (s.order_id IS NULL OR s.status <> i.status) THEN i.filled_quantity ELSE s.filled_quantity END AS filled_quantity,
         CASE WHEN i.order_id IS NOT NULL AND (s.order_id IS NULL OR s.status <> i.status) THEN i.close_time ELSE s.close_time END AS close_time,
         CASE WHEN i.order_id IS NOT NULL AND (s.order_id IS NULL OR s.status <> i.status) THEN i.leg_count ELSE s.leg_count END AS leg_count
  FROM stored_o s FULL OUTER JOIN incoming_o i USING (account_id, order_id))
SELECT * FROM chosen"""

_UNASSIGNED_ROWS = """unassigned AS (
  SELECT v.transaction_id, v.date, v.order_id, v.description, v.quantity, v.symbol, v.underlying, v.commission,
         v.fees, v.transaction, v.asset_type, v.expiration_date, v.strike_price, v.extended_amount
  FROM view v JOIN assigned a USING (account_id, transaction_id)
  WHERE a.trade_id IS NULL AND v.account_id = 1 {search}),
numbered AS (
  SELECT row_number() OVER (ORDER BY transaction_id DESC NULLS FIRST, date NULLS FIRST, order_id NULLS FIRST,
           description NULLS FIRST, quantity NULLS FIRST, symbol NULLS FIRST, underlying NULLS FIRST,
           commission NULLS FIRST, fees NULLS FIRST, transaction NULLS FIRST, asset_type NULLS FIRST,
           expiration_date NULLS FIRST, strike_price NULLS FIRST, extended_amount NULLS FIRST) AS row_no, *
  FROM unassigned)"""

_PUT_SEARCH = (
    "AND (contains(lower(v.description), 'put') OR contains(lower(v.symbol), 'put') "
    "OR contains(lower(v.underlying), 'put') OR contains(lower(v.transaction), 'put') "
    "OR contains(lower(v.asset_type), 'put'))"
)

UNASSIGNED_TRANSACTIONS = _with(*_LEDGER_VIEW, _assignments(True), _UNASSIGNED_ROWS.format(search=_PUT_SEARCH)) + """
SELECT * FROM numbered WHERE row_no > 20 AND row_no <= 70"""


def _text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


def _dollars(col: str) -> str:
    return f"coalesce('$' || CAST(CAST(round({col}, 2) AS DECIMAL(18,2)) AS VARCHAR), '')"


UNASSIGNED_TRANSACTIONS_DISPLAY = _with(*_LEDGER_VIEW, _assignments(True), _UNASSIGNED_ROWS.format(search="")) + f"""
SELECT row_no, {_text('transaction_id')} AS transaction_id, coalesce(strftime(date, '%Y-%m-%d'), '') AS date,
       {_text('order_id')} AS order_id, {_text('description')} AS description,
       {_text('CAST(trunc(quantity) AS BIGINT)')} AS quantity, {_text('symbol')} AS symbol,
       {_text('underlying')} AS underlying, {_dollars('commission')} AS commission, {_dollars('fees')} AS fees,
       {_text('transaction')} AS transaction, {_text('asset_type')} AS asset_type,
       coalesce(strftime(expiration_date, '%Y-%m-%d'), '') AS expiration_date,
       {_dollars('strike_price')} AS strike_price, {_dollars('extended_amount')} AS extended_amount
FROM numbered WHERE row_no > 20 AND row_no <= 70"""


def reference_statements() -> dict[str, str]:
    """Reference SQL by job name."""
    names = {
        "us_holidays": US_HOLIDAYS,
        "build_calendar": BUILD_CALENDAR,
        "publish_market_calendar": BUILD_CALENDAR,
        "market_days": MARKET_DAYS,
        "resolve_accounts": RESOLVE_ACCOUNTS,
        "read_transaction_files": READ_TRANSACTION_FILES,
        "transaction_headers": TRANSACTION_HEADERS,
        "load_transactions": LOAD_TRANSACTIONS,
        "ingest_transaction_inbox": INGEST_TRANSACTION_INBOX,
        "new_transactions": NEW_TRANSACTIONS,
        "select_transactions": SELECT_TRANSACTIONS,
        "select_orders": SELECT_ORDERS,
        "read_position_snapshots": READ_POSITION_SNAPSHOTS,
        "read_instruments": READ_INSTRUMENTS,
        "upsert_securities": UPSERT_SECURITIES,
        "security_lookup_keys": SECURITY_LOOKUP_KEYS,
        "refresh_securities": REFRESH_SECURITIES,
        "resolve_income_symbols": RESOLVE_INCOME_SYMBOLS,
        "income_items": INCOME_ITEMS,
        "fee_items": FEE_ITEMS,
        "option_items": OPTION_ITEMS,
        "future_items": FUTURE_ITEMS,
        "equity_items": EQUITY_ITEMS,
        "fixed_income_items": FIXED_INCOME_ITEMS,
        "transaction_items": TRANSACTION_ITEMS,
        "fee_totals": FEE_TOTALS,
        "order_headers": ORDER_HEADERS,
        "order_legs": ORDER_LEGS,
        "order_legs_exact_strike": ORDER_LEGS_EXACT_STRIKE,
        "classify_order_changes": CLASSIFY_ORDER_CHANGES,
        "refresh_orders": REFRESH_ORDERS,
        "position_rows": POSITION_ROWS,
        "refresh_positions": REFRESH_POSITIONS,
        "apply_position_snapshots": APPLY_POSITION_SNAPSHOTS,
        "list_accounts": LIST_ACCOUNTS,
        "open_trades": OPEN_TRADES,
        "add_trades": ADD_TRADES,
        "journal_add_trades": JOURNAL_ADD_TRADES,
        "assign_transactions": ASSIGN_TRANSACTIONS,
        "journal_assign_transactions": JOURNAL_ASSIGN_TRANSACTIONS,
        "transaction_view": TRANSACTION_VIEW,
        "monthly_income": MONTHLY_INCOME,
        "monthly_income_net_of_fees": MONTHLY_INCOME_NET_OF_FEES,
        "monthly_income_from_payloads": MONTHLY_INCOME_FROM_PAYLOADS,
        "lifetime_pnl": LIFETIME_PNL,
        "lifetime_pnl_corrected": LIFETIME_PNL_CORRECTED,
        "lifetime_pnl_from_payloads": LIFETIME_PNL_FROM_PAYLOADS,
        "days_in_trade": DAYS_IN_TRADE,
        "trading_days_by_year": TRADING_DAYS_BY_YEAR,
        "trader_status": TRADER_STATUS,
        "trader_status_from_payloads": TRADER_STATUS_FROM_PAYLOADS,
        "unassigned_total": UNASSIGNED_TOTAL,
        "constraint_violations": CONSTRAINT_VIOLATIONS,
        "cascade_delete": CASCADE_DELETE,
        "delete_accounts_cascade": DELETE_ACCOUNTS_CASCADE,
        "leg_payoffs": LEG_PAYOFFS,
        "payoff_curves": PAYOFF_CURVES,
        "black_scholes_prices": BLACK_SCHOLES_PRICES,
        "t0_lines": T0_LINES,
        "iron_condor_metrics": IRON_CONDOR_METRICS,
        "iron_butterfly_metrics": IRON_BUTTERFLY_METRICS,
        "vertical_spread_metrics": VERTICAL_SPREAD_METRICS,
        "load_summary": LOAD_SUMMARY,
        "upsert_orders": UPSERT_ORDERS,
        "unassigned_transactions": UNASSIGNED_TRANSACTIONS,
        "unassigned_transactions_display": UNASSIGNED_TRANSACTIONS_DISPLAY,
    }
    return names
