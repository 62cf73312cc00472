"""Transaction normalisation: broker records into ledger transactions and items.

Each accepted record carries the ledger ``account_id`` of its file. Per
(account_id, activityId) the first record by (landed_at, source_file,
record_no) wins; the stored row always beats a later copy. A winner's
``transferItems`` are offered to six loaders that are not exclusive, so one
item yields zero, one or two ledger item rows keyed by (account_id,
transaction_id, ordinal, loader).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import legacy_expiry, money, strip_ws, wall_clock_date
from tradeledger.operators.common import first_per_key

TRANSACTION_KEY = ("account_id", "activityId")
WINNER_ORDER = ("landed_at", "source_file", "record_no")

HEADER_COLUMNS = (
    "transaction_id",
    "account_id",
    "trade_id",
    "date",
    "type",
    "status",
    "order_id",
    "position_id",
    "amount",
    "description",
)

ITEM_FIELDS: tuple[tuple[str, str], ...] = (
    ("asset_type", "string"),
    ("transaction", "string"),
    ("amount", "decimal(18,2)"),
    ("quantity", "decimal(18,2)"),
    ("symbol", "string"),
    ("description", "string"),
    ("strike_price", "decimal(18,2)"),
    ("expiration_date", "date"),
    ("underlying", "string"),
    ("extended_amount", "decimal(18,2)"),
    ("position_effect", "string"),
)
ITEM_COLUMNS = ("account_id", "transaction_id", "ordinal", "loader") + tuple(n for n, _ in ITEM_FIELDS)

INCOME_TYPE = "DIVIDEND_OR_INTEREST"


# ---------------------------------------------------------------- headers


def winning_records(records: DataFrame) -> DataFrame:
    """One record per (account_id, activityId): the first by landed_at, then
    source_file, then record_no."""
    return first_per_key(records, TRANSACTION_KEY, WINNER_ORDER)


def new_transactions(incoming: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Incoming records whose (account_id, activityId) is not stored, first per key.

    ``stored_keys`` has account_id and activityId (or transaction_id). The
    stored row always wins, whatever the incoming copy says.
    """
    if "activityId" not in stored_keys.columns:
        stored_keys = stored_keys.withColumnRenamed("transaction_id", "activityId")
    fresh = incoming.join(
        stored_keys.select(*TRANSACTION_KEY).distinct(), list(TRANSACTION_KEY), "left_anti"
    )
    return winning_records(fresh)


def transaction_headers(winners: DataFrame) -> DataFrame:
    """Ledger transaction rows from winning records."""
    return winners.select(
        F.col("activityId").alias("transaction_id"),
        "account_id",
        F.lit(None).cast("bigint").alias("trade_id"),
        wall_clock_date("tradeDate").alias("date"),
        "type",
        "status",
        F.col("orderId").alias("order_id"),
        F.col("positionId").alias("position_id"),
        money("netAmount").alias("amount"),
        "description",
    )


# ---------------------------------------------------------- income symbols

TILDE_MARKERS = ("dividend~", "foreign tax withheld~")


def description_key(c: Column) -> Column:
    """Descriptions compare in lower case with trailing spaces removed."""
    return F.lower(F.rtrim(c))


def income_symbol(description: Column, security_symbol: Column) -> Column:
    """The symbol of an income record: the second '~' field when the
    description carries a tilde marker, else the matched security's symbol."""
    lowered = F.lower(description)
    tilde = F.lit(False)
    for marker in TILDE_MARKERS:
        tilde = tilde | lowered.contains(marker)
    return F.when(tilde, strip_ws(F.split_part(description, F.lit("~"), F.lit(2)))).otherwise(
        security_symbol
    )


def with_income_symbols(records: DataFrame, securities: DataFrame) -> DataFrame:
    """Add ``income_symbol`` to income records by tilde field or security description.

    Only income records are joined to the securities, so the lookup never
    sees the NULL keys of other record types.
    """
    by_description = securities.filter(
        F.col("symbol").isNotNull() & F.col("description").isNotNull()
    ).groupBy(description_key(F.col("description")).alias("_desc_key")).agg(
        F.min("symbol").alias("_security_symbol")
    )
    income = records.filter(F.col("type") == INCOME_TYPE)
    resolved = (
        income.join(by_description, description_key(income["description"]) == by_description["_desc_key"], "left")
        .withColumn("income_symbol", income_symbol(F.col("description"), F.col("_security_symbol")))
        .drop("_desc_key", "_security_symbol")
    )
    others = records.filter(F.col("type") != INCOME_TYPE).withColumn(
        "income_symbol", F.lit(None).cast("string")
    )
    return resolved.unionByName(others)


def resolve_income_symbols(records: DataFrame, securities: DataFrame) -> DataFrame:
    """One row per income item: account_id, transaction_id, ordinal, the header
    description and the resolved symbol."""
    resolved = with_income_symbols(records.filter(F.col("type") == INCOME_TYPE), securities)
    return resolved.select(
        "account_id",
        F.col("activityId").alias("transaction_id"),
        F.posexplode("transferItems").alias("ordinal", "_item"),
        "description",
        F.col("income_symbol").alias("symbol"),
    ).drop("_item")


# ------------------------------------------------------------------ items


def exploded_items(records: DataFrame) -> DataFrame:
    """One row per transfer item of each record, with its ordinal."""
    cols = ["account_id", F.col("activityId").alias("transaction_id"), "type", "description"]
    if "income_symbol" in records.columns:
        cols.append("income_symbol")
    else:
        cols.append(F.lit(None).cast("string").alias("income_symbol"))
    return records.select(*cols, F.posexplode("transferItems").alias("ordinal", "item"))


def _leg_side(item: Column) -> dict[str, Column]:
    """The shared rule of trade legs: BUY if amount > 0, else SELL."""
    return {
        "transaction": F.when(item["amount"] > 0, F.lit("BUY")).otherwise(F.lit("SELL")),
        "quantity": money(F.abs(item["amount"])),
        "amount": money(item["price"]),
        "extended_amount": money(item["cost"]),
    }


def income_loader(extra_interest_prefixes: Sequence[str] = ()) -> Callable[[], tuple[Column, dict[str, Column]]]:
    """Every item of a dividend or interest record becomes INTEREST or DIVIDEND.

    INTEREST when the lower-cased header description contains 'interest' or
    starts with 'bank int' (or one of ``extra_interest_prefixes``).
    """

    def loader() -> tuple[Column, dict[str, Column]]:
        item = F.col("item")
        lowered = F.lower(F.col("description"))
        interest = lowered.contains("interest") | lowered.startswith("bank int")
        for prefix in extra_interest_prefixes:
            interest = interest | lowered.startswith(prefix.lower())
        return F.col("type") == INCOME_TYPE, {
            "asset_type": item["instrument"]["assetType"],
            "transaction": F.when(interest, F.lit("INTEREST")).otherwise(F.lit("DIVIDEND")),
            "amount": money(item["amount"]),
            "quantity": F.lit(0).cast("decimal(18,2)"),
            "symbol": F.col("income_symbol"),
            "underlying": F.col("income_symbol"),
            "extended_amount": money(item["amount"]),
        }

    return loader


def fee_loader() -> tuple[Column, dict[str, Column]]:
    """Currency items of a TRADE become FEE rows described by their fee type."""
    item = F.col("item")
    return (F.col("type") == "TRADE") & (item["instrument"]["assetType"] == "CURRENCY"), {
        "asset_type": F.lit("CURRENCY"),
        "transaction": F.lit("FEE"),
        "amount": money(item["amount"]),
        "quantity": F.lit(0).cast("decimal(18,2)"),
        "description": F.coalesce(item["feeType"], F.lit("Not Specified")),
        "extended_amount": money(item["amount"]),
    }


def option_loader() -> tuple[Column, dict[str, Column]]:
    """OPTION items become BUY or SELL legs typed CALL or PUT."""
    item = F.col("item")
    inst = item["instrument"]
    expiry = F.when(
        inst["expirationDate"].isNotNull(),
        F.when(inst["status"] == "DISABLED", legacy_expiry(inst["symbol"])).otherwise(
            wall_clock_date(inst["expirationDate"])
        ),
    )
    return inst["assetType"] == "OPTION", {
        **_leg_side(item),
        "asset_type": inst["putCall"],
        "symbol": inst["symbol"],
        "description": inst["description"],
        "strike_price": money(inst["strikePrice"]),
        "underlying": inst["underlyingSymbol"],
        "position_effect": item["positionEffect"],
        "expiration_date": expiry,
    }


def future_loader() -> tuple[Column, dict[str, Column]]:
    """FUTURE items become BUY or SELL legs with an optional expiry."""
    item = F.col("item")
    inst = item["instrument"]
    return inst["assetType"] == "FUTURE", {
        **_leg_side(item),
        "asset_type": F.lit("FUTURE"),
        "symbol": inst["symbol"],
        "description": inst["description"],
        "expiration_date": wall_clock_date(inst["expirationDate"]),
    }


def equity_loader() -> tuple[Column, dict[str, Column]]:
    """Equity and fund items become legs whose underlying is their own symbol."""
    item = F.col("item")
    inst = item["instrument"]
    return inst["assetType"].isin("EQUITY", "COLLECTIVE_INVESTMENT"), {
        **_leg_side(item),
        "asset_type": inst["assetType"],
        "symbol": inst["symbol"],
        "underlying": inst["symbol"],
    }


def fixed_income_loader() -> tuple[Column, dict[str, Column]]:
    """Bond items: price per unit times the multiplier, maturity as expiry."""
    item = F.col("item")
    inst = item["instrument"]
    maturity = inst["maturityDate"]
    return inst["assetType"] == "FIXED_INCOME", {
        **_leg_side(item),
        "asset_type": F.lit("FIXED_INCOME"),
        "amount": money(item["price"] * F.coalesce(inst["multiplier"], F.lit(1).cast("decimal(20,8)"))),
        "symbol": inst["symbol"],
        "description": inst["description"],
        "expiration_date": F.when(maturity.isNotNull() & (maturity != ""), wall_clock_date(maturity)),
    }


def loaders(extra_interest_prefixes: Sequence[str] = ()) -> dict[str, Callable[[], tuple[Column, dict[str, Column]]]]:
    """The six item loaders by name, in the order they are offered an item."""
    return {
        "income": income_loader(extra_interest_prefixes),
        "fee": fee_loader,
        "option": option_loader,
        "future": future_loader,
        "equity": equity_loader,
        "fixed_income": fixed_income_loader,
    }


def _loader_struct(name: str, values: dict[str, Column]) -> Column:
    fields = [F.lit(name).alias("loader")]
    for field, dtype in ITEM_FIELDS:
        value = values.get(field, F.lit(None))
        fields.append(value.cast(dtype).alias(field))
    return F.struct(*fields)


@lru_cache(maxsize=32)
def _item_rows(only: tuple[str, ...] | None, extra_interest_prefixes: tuple[str, ...]) -> Column:
    """The generator emitting each item's candidate rows, one per loader that
    takes it. Built once per process: the expression is large and does not
    depend on the data or the session."""
    chosen = loaders(extra_interest_prefixes)
    if only is not None:
        chosen = {k: v for k, v in chosen.items() if k in only}
    candidates = []
    for name, make in chosen.items():
        cond, values = make()
        candidates.append(F.when(cond, _loader_struct(name, values)))
    return F.inline(F.array(*candidates))


def transaction_items(
    records: DataFrame,
    only: Sequence[str] | None = None,
    extra_interest_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Ledger item rows of the given (winning) records.

    ``records`` may carry ``income_symbol`` (see ``with_income_symbols``).
    All loaders run in one pass: each item becomes an array of candidate rows,
    one per loader that takes it, and ``inline`` emits them.
    """
    rows = _item_rows(tuple(only) if only is not None else None, tuple(extra_interest_prefixes))
    items = exploded_items(records)
    return (
        items.select("account_id", "transaction_id", "ordinal", rows)
        .filter(F.col("loader").isNotNull())
        .select(*ITEM_COLUMNS)
    )


def fee_totals(items: DataFrame) -> DataFrame:
    """Per transaction: total quantity, commission and other fees."""
    return items.groupBy("account_id", "transaction_id").agg(*fee_total_columns())


def fee_total_columns() -> list[Column]:
    desc = F.col("description")
    commission = F.when(desc == "COMMISSION", F.col("amount"))
    other = F.when((F.col("transaction") == "FEE") & (desc != "COMMISSION"), F.col("amount"))
    return [
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(18,2)").alias("quantity"),
        F.coalesce(F.sum(commission), F.lit(0)).cast("decimal(18,2)").alias("commission"),
        F.coalesce(F.sum(other), F.lit(0)).cast("decimal(18,2)").alias("other"),
    ]
