"""Backtest of a portfolio of all coins driven by daily crowd signals, with no fees or equity floor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide.operators.equity import CAPITAL
from crowdtide.operators.series import PRODUCT, Series

_CURVE_SERIES = Series(("model_used",), "trade_date")


def crowd_portfolio(signals: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Compute positions, returns and ``equity`` per model and trading day, with a long-only benchmark of all coins.

    ``signals`` holds daily signals with their ``coin`` and ``next_return``; rows with a null return are not traded.
    Each coin gets one position per day: long if its subreddits' BUY signals outnumber SELL, short if the reverse, and
    flat on a tie. Capital is equally weighted across the day's coins, including those with a flat position.
    """
    position = F.col("position")
    next_return = F.col("next_return")
    net_votes = F.count_if(F.col("daily_signal") == "BUY") - F.count_if(
        F.col("daily_signal") == "SELL"
    )
    positions = (
        signals.filter(next_return.isNotNull())
        .groupBy("model_used", F.date_add("post_date", 1).alias("trade_date"), "coin")
        .agg(
            F.signum(net_votes).alias("position"),
            F.max(next_return).alias("next_return"),
        )
    )
    daily = positions.groupBy(*_CURVE_SERIES.row_key).agg(
        F.count("*").alias("coins"),
        F.count_if(position > 0).alias("long_coins"),
        F.count_if(position < 0).alias("short_coins"),
        F.avg(position * next_return).alias("portfolio_return"),
        F.avg(next_return).alias("market_return"),
    )
    growth = {
        "equity": 1 + F.col("portfolio_return"),
        "market_equity": 1 + F.col("market_return"),
    }
    return _CURVE_SERIES.with_running(daily, PRODUCT, growth).withColumns(
        {c: capital * F.col(c) for c in growth}
    )


def final_equities(equity_curves: DataFrame) -> DataFrame:
    """Return each model's trading day count and its final portfolio and benchmark equity."""
    final_values = [
        F.max_by(name, _CURVE_SERIES.time).alias(name)
        for name in ("equity", "market_equity")
    ]
    return equity_curves.groupBy(*_CURVE_SERIES.keys).agg(
        F.count("*").alias("trade_days"), *final_values
    )
