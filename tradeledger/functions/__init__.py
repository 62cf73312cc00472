"""Column expressions: money rounding, broker time text, symbols, formatting
and the normal distribution function."""

from tradeledger.functions.columns import (
    ALLOCATION,
    MONEY,
    account_number_value,
    comma_amount,
    dollars,
    double_text,
    legacy_expiry,
    money,
    percent_text,
    strip_ws,
    utc_day,
    utc_wall_clock,
    wall_clock_date,
    wall_clock_time,
)
from tradeledger.functions.normal import normal_cdf

__all__ = [
    "ALLOCATION",
    "MONEY",
    "account_number_value",
    "comma_amount",
    "dollars",
    "double_text",
    "legacy_expiry",
    "money",
    "normal_cdf",
    "percent_text",
    "strip_ws",
    "utc_day",
    "utc_wall_clock",
    "wall_clock_date",
    "wall_clock_time",
]
