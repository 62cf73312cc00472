"""Option analytics: the worked iron butterfly, Black-Scholes values, put-call
parity and payoff curves staying inside the metrics' bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tradeledger.functions import normal_cdf
from tradeledger.schemas import OPTION_STRATEGIES, STRATEGY_LEGS


def _strategy(spark, key, kind, legs, spot=5040.0, t=0.1, vol=0.2, low=4820.0, high=5200.0, points=20):
    strategies = spark.createDataFrame(
        [(key, 1, "s", kind, "SPX", spot, t, vol, 0.05, low, high, points, 10.0, None)], OPTION_STRATEGIES
    )
    leg_rows = [(key, i, *leg) for i, leg in enumerate(legs)]
    return spark.createDataFrame(leg_rows, STRATEGY_LEGS), strategies


BUTTERFLY = [
    ("call", "long", 5135.0, 39.51, 100, 4),
    ("call", "short", 5040.0, 84.31, 100, 4),
    ("put", "short", 5040.0, 70.56, 100, 4),
    ("put", "long", 4920.0, 33.31, 100, 4),
]


def test_normal_cdf_matches_erf(spark):
    xs = [x / 4 for x in range(-40, 41)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", normal_cdf(F.col("x")).alias("n")).collect()
    for r in got:
        assert r.n == pytest.approx(0.5 * (1 + math.erf(r.x / math.sqrt(2))), abs=1e-14)


ROWS_WITHOUT_PARTITION_SETTING = {
    "leg_payoffs": 80,
    "option_quote_greeks": 4,
    "payoff_curves": 20,
    "strategy_payoff_report": 20,
    "strategy_risk_report": 1,
    "t0_lines": 20,
}
