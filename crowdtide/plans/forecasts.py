"""Jobs that evaluate logged forecasts against true trend labels and backtest their trading performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide.errors import AlignmentError
from crowdtide.functions.trends import class_to_position, decode_prediction
from crowdtide.operators import equity, evaluation
from crowdtide.operators.datasets import VALIDATION, filter_split
from crowdtide.operators.equity import CAPITAL
from crowdtide.operators.series import DAILY
from crowdtide.plans.inputs import daily_bars
from crowdtide.runtime import materialize
from crowdtide.sources.tables import load_table

_CURVE_SERIES = DAILY.within("strategy")


def decode_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid forecast into a trend name and a long or short position, joined with the day's close."""
    valid_forecasts = _load_forecasts(spark, data_dir).dropna(subset="pred_class")
    forecasts_with_close = equity.attach_close(
        valid_forecasts, daily_bars(spark, data_dir), DAILY
    )
    decoded = forecasts_with_close.withColumns(decode_prediction(F.col("probs")))
    position = class_to_position(F.col("pred_class")).alias("trade_position")
    return decoded.select(
        *_CURVE_SERIES.row_key,
        "close_price",
        "pred_class",
        "probability",
        "stored_label",
        "trend_name",
        position,
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, split: str = VALIDATION
) -> DataFrame:
    """Count samples by true and predicted trend class for each strategy."""
    labelled = evaluation.with_true_class(
        _load_forecasts(spark, data_dir, split), daily_bars(spark, data_dir)
    )
    return evaluation.confusion_matrix(labelled)


def classification_report(
    spark: SparkSession, data_dir: str, *, split: str = VALIDATION
) -> DataFrame:
    """Report each strategy's accuracy and its per-class and average precision, recall and F1."""
    return evaluation.classification_report(
        confusion_matrix(spark, data_dir, split=split)
    )


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cross-entropy and accuracy per strategy and split. A gap between splits indicates overfitting."""
    labelled = evaluation.with_true_class(
        _load_forecasts(spark, data_dir), daily_bars(spark, data_dir)
    )
    return evaluation.loss_and_accuracy(labelled, ["strategy", "split_name"])


def equity_curves(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Backtest long/short positions on the validation split and return daily equity and PnL per strategy and coin."""
    curves = equity.equity_curve(
        _load_tradable_forecasts(spark, data_dir).dropna(subset="pred_class"),
        _CURVE_SERIES,
        capital,
    )
    return curves.select(
        *_CURVE_SERIES.row_key, "close_price", "trade_position", "pnl", "equity"
    )


def position_balance(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Track the running balance, holding each position until a valid forecast reverses it."""
    balances = equity.position_balance(
        _load_tradable_forecasts(spark, data_dir), _CURVE_SERIES, capital
    )
    return balances.select(*_CURVE_SERIES.row_key, "trade_position", "balance")


def final_equity(
    spark: SparkSession, data_dir: str, *, capital: float = CAPITAL
) -> DataFrame:
    """Return the final equity for each strategy and coin."""
    return equity.final_equity(
        equity_curves(spark, data_dir, capital=capital), _CURVE_SERIES
    )


def strategy_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return versus buy-and-hold, drawdown, Sharpe ratio and position changes per strategy and coin."""
    return equity.risk_report(equity_curves(spark, data_dir), _CURVE_SERIES)


def compare_equity(
    spark: SparkSession,
    data_dir: str,
    *,
    strategies: Sequence[str] = ("run_a", "run_b", "run_c"),
) -> DataFrame:
    """Pivot equity curves to one column per strategy, keeping only dates common to all strategies."""
    comparison = materialize(
        equity.compare_equity(equity_curves(spark, data_dir), DAILY, strategies)
    )
    if comparison.isEmpty():
        raise AlignmentError(
            f"The strategies {', '.join(strategies)} share no date on any symbol."
        )
    return comparison


def _load_forecasts(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    forecast_log = load_table(spark, data_dir, "forecast_log")
    return evaluation.read_forecasts(
        filter_split(forecast_log, split) if split else forecast_log
    )


def _load_tradable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validation forecasts for days with a positive close price."""
    forecasts = equity.attach_close(
        _load_forecasts(spark, data_dir, VALIDATION), daily_bars(spark, data_dir), DAILY
    )
    return forecasts.filter(F.col("close_price") > 0)
