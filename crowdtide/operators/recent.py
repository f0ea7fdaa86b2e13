"""Latest daily features per coin, computed by scanning only as much history as needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.operators.prices import normalize_bars, price_features
from crowdtide.operators.series import DAILY
from crowdtide.operators.skew import join_lookup
from crowdtide.operators.tables import union_tables

# Initial lookback in days, and the factor by which it grows on each subsequent pass.
RECENT_DAYS, WIDENING = 40, 10

# Maximum number of symbols to push down to the scan as an IN filter. Above this, only the join filters by symbol.
MAX_FILTER_SYMBOLS = 1_000


def get_symbol_date_ranges(raw_bars: DataFrame) -> DataFrame:
    """Return each symbol's ``first_day`` and ``last_day`` as days since the epoch, without reading price columns."""
    first_day, last_day = (F.unix_date(agg_fn("bar_date")) for agg_fn in (F.min, F.max))
    return raw_bars.groupBy("symbol").agg(
        first_day.alias("first_day"), last_day.alias("last_day")
    )


def recent_features(raw_bars: DataFrame, ranges: DataFrame, min_rows: int) -> DataFrame:
    """Return at least the latest ``min_rows`` rows of ``price_features`` per symbol in ``ranges``, or all if fewer.

    The first pass pushes down a date filter to scan only recent weeks. A feature row depends only on the current and
    previous bar, so results match a full-history scan. Only symbols left with too few rows, due to delisting or gaps,
    are rescanned with a longer lookback.
    """
    # Use the median so that a single far-future bar date cannot shift the cutoff for all symbols.
    end_day = ranges.agg(F.percentile_approx("last_day", 0.5)).first()[0] or 0
    days, results = RECENT_DAYS, []
    pending = ranges.withColumn("since", F.lit(end_day - days))
    batch = raw_bars.filter(_on_or_after(end_day - days))
    while True:
        features = runtime.materialize(price_features(normalize_bars(batch, DAILY)))
        complete = features.groupBy("symbol").count().filter(F.col("count") >= min_rows)
        days *= WIDENING
        next_cutoff = F.greatest(F.least("since", "last_day") - days, "first_day")
        incomplete = pending.filter("first_day < since").join(
            complete, "symbol", "left_anti"
        )
        pending = runtime.materialize(incomplete.withColumn("since", next_cutoff))
        pending_rows = pending.orderBy("since").take(MAX_FILTER_SYMBOLS + 1)
        if not pending_rows:
            return union_tables(*results, features)
        results.append(features.join(pending, "symbol", "left_anti"))
        filtered_bars = raw_bars.filter(_on_or_after(pending_rows[0].since))
        if len(pending_rows) <= MAX_FILTER_SYMBOLS:
            filtered_bars = filtered_bars.filter(
                F.col("symbol").isin([row.symbol for row in pending_rows])
            )
        pending_bars = join_lookup(
            filtered_bars, pending.select("symbol", "since"), ["symbol"]
        )
        batch = pending_bars.filter(_on_or_after(F.col("since"))).drop("since")


def _on_or_after(epoch_day: int | Column) -> Column:
    return F.col("bar_date") >= F.date_from_unix_date(F.lit(epoch_day))
