"""Property-based tests for invariants that must hold for any price series."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from crowdtide import schemas
from crowdtide.operators import indicators, prices
from crowdtide.operators.series import HOURLY
from tests.helpers import assert_same_rows, collect_column, make_df, hour, records

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)

PRICE = st.floats(1e-4, 1e5)
BARS = st.lists(
    st.tuples(*[PRICE] * 4, st.one_of(st.none(), st.just(0.0), PRICE)),
    min_size=4,
    max_size=25,
)


def make_fetches(
    symbol: str, bars: list[tuple], start: int = 0, fetched: int = 0
) -> list[tuple]:
    return [
        (symbol, hour(offset), *values, hour(fetched))
        for offset, values in enumerate(bars, start)
    ]


def features(spark, rows: list[tuple], partitions: int = 1):
    bars_df = prices.normalize_bars(
        make_df(spark, schemas.TABLE_SCHEMAS["hourly_bars"], rows).repartition(
            partitions
        ),
        HOURLY,
    )
    return indicators.atr(
        indicators.hull_ma(prices.log_diffs(bars_df, HOURLY), HOURLY), HOURLY
    )


@few_examples
@given(BARS, BARS, st.randoms())
def test_features_ignore_row_order_duplicates_stale_fetches_future_bars_and_other_symbols(
    spark, bars, other_bars, rng
):
    base_rows = make_fetches("eth", bars)
    noise_rows = (
        base_rows
        + make_fetches("eth", other_bars, fetched=-1)
        + make_fetches("eth", other_bars, len(bars))
        + make_fetches("btc", other_bars)
    )
    noisy_df = features(
        spark,
        rng.sample(base_rows + noise_rows, len(base_rows + noise_rows)),
        partitions=3,
    )
    assert_same_rows(
        noisy_df.where((F.col("symbol") == "eth") & (F.col("ts") < hour(len(bars)))),
        features(spark, base_rows),
    )


@few_examples
@given(BARS)
def test_hull_ma_matches_composition_of_three_emas(spark, bars):
    def compute_ema(values: pd.Series, span: int) -> pd.Series:
        decay = 1 - 2 / (span + 1)
        weighted_sums = [
            sum((1 - decay) * decay ** (t - i) * values[i] for i in range(1, t + 1))
            for t in values.index
        ]
        return pd.Series(weighted_sums) + values[0] * decay ** values.index.to_series()

    closes = pd.Series([bar[0] for bar in bars])
    expected = compute_ema(2 * compute_ema(closes, 25) - compute_ema(closes, 50), 7)
    assert collect_column(
        features(spark, make_fetches("eth", bars)), "hull_sma", "ts"
    ) == approx(list(expected))
