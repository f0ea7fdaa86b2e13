"""Compute BUY, SELL, HOLD and NEUTRAL signals per post and per day, and compare them with price performance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions import votes
from crowdtide.functions.numbers import parse_number, total
from crowdtide.functions.relevance import DEFAULT_RULES, RelevanceRules
from crowdtide.models.text import Scorer, StrictScorer
from crowdtide.operators.posts import (
    model_text,
    preprocess_posts,
    filter_trading_posts,
    with_trading_text,
)
from crowdtide.operators.scoring import (
    RESULT_TYPE,
    with_label_scores,
    with_scoring_results,
)
from crowdtide.operators.series import DAILY
from crowdtide.operators.tables import compute_once, union_tables

DAY_KEYS = ("model_used", "subreddit", "post_date")
DAY_VALUES = (
    "daily_signal",
    "signal_strength",
    "buy_ratio",
    "sell_ratio",
    "hold_ratio",
    "total_posts",
    "avg_confidence",
    "total_score",
)

# Ratios within this tolerance are tied, so floating-point summation order cannot change the daily signal.
TIE_MARGIN = 1e-9

_WEIGHTS = {signal: f"{signal.lower()}_weight" for signal in votes.SIGNALS}
_MODEL_RESULTS = f"array<struct<model_used: string, _result: {RESULT_TYPE}>>"


def with_rule_votes(posts: DataFrame, lowercase_col: str) -> DataFrame:
    """Add keyword counts for a lowercase text column, and the resulting ``rule_signal``."""
    with_counts = posts.withColumns(votes.keyword_counts(F.col(lowercase_col)))
    vote = votes.rule_vote(
        F.col("buy_signals"), F.col("sell_signals"), F.col("hold_signals")
    )
    return with_counts.withColumn("rule_signal", vote)


def classify_posts(
    posts: DataFrame, scorers: Mapping[str, Scorer], batch_size: int | None = None
) -> DataFrame:
    """Return one row per post and ``model_used``, with its ``signal``, ``confidence`` and ``audit`` record.

    Requires a ``trading_text`` column; posts where it is null are not scored. Keywords are counted once and the
    text is transferred to Python once, regardless of the number of models.
    """
    with_results = _with_model_results(posts, scorers, batch_size)
    per_model = (
        with_rule_votes(with_results, "trading_text")
        .select("*", F.inline("_results"))
        .select("*", "_result.*")
    )
    scored = with_label_scores(
        per_model.drop("_results", "_result"), lexicon.SIGNAL_CANDIDATES
    )
    predictions = scored.withColumn(
        "model_signal", F.upper(votes.label_class(F.col("top_label")))
    )
    vote = votes.hybrid_vote(
        F.col("rule_signal"), F.col("model_signal"), F.col("top_score")
    )
    classified = predictions.withColumns({**vote, "audit": _audit_record()})
    return classified.drop(
        "logits", "scores", "ranked_labels", *lexicon.KEYWORD_COUNTERS
    )


def detect_post_signals(
    posts: DataFrame,
    scorers: Mapping[str, Scorer],
    rules: RelevanceRules = DEFAULT_RULES,
    batch_size: int | None = None,
) -> DataFrame:
    """Preprocess raw posts and classify those about trading. Filters run first, so other posts are never scored."""
    return classify_posts(
        filter_trading_posts(preprocess_posts(posts, rules=rules), rules),
        scorers,
        batch_size,
    )


def classify_preprocessed_posts(
    preprocessed: DataFrame,
    scorers: Mapping[str, Scorer],
    rules: RelevanceRules = DEFAULT_RULES,
) -> DataFrame:
    """Run ``classify_posts`` on all preprocessed posts, scoring only those that pass the trading filter (``kept``)."""
    text = F.col("trading_text")
    flagged = compute_once(
        with_trading_text(preprocessed), kept=rules.passes_trading(text)
    )
    return classify_posts(
        flagged.withColumn("trading_text", F.when(F.col("kept"), text)), scorers
    )


def daily_signal_sums(signals: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Aggregate signal weights and post totals per day, excluding undated posts. The sums are additive across batches.

    Each post has weight ``ln(1 + score) * confidence``, or zero if its score is negative.
    """
    weight = F.log1p(F.greatest("score", F.lit(0))) * F.col("confidence")
    weighted = signals.filter(F.col("post_date").isNotNull()).withColumn(
        "_weight", weight
    )
    return weighted.groupBy(*keys).agg(
        *(
            F.sum(F.when(F.col("signal") == s, F.col("_weight")).otherwise(0.0)).alias(
                w
            )
            for s, w in _WEIGHTS.items()
        ),
        F.count("*").alias("total_posts"),
        F.sum("confidence").alias("total_confidence"),
        F.coalesce(F.sum("score"), F.lit(0)).alias("total_score"),
    )


def with_daily_signal(sums: DataFrame) -> DataFrame:
    """Add the daily signal and ratios to the output of ``daily_signal_sums``. Days with zero weight are NEUTRAL."""
    total_weight = total(map(F.col, _WEIGHTS.values()))
    ratio_cols = {signal: f"{signal.lower()}_ratio" for signal in votes.SIGNALS}
    with_ratios = sums.withColumns(
        {
            ratio_cols[s]: F.coalesce(F.try_divide(w, total_weight), F.lit(0.0))
            for s, w in _WEIGHTS.items()
        }
    )
    ratios = {signal: F.col(name) for signal, name in ratio_cols.items()}
    with_signal = with_ratios.withColumn(
        "daily_signal", votes.dominant_signal(ratios, TIE_MARGIN)
    )
    strength = F.coalesce(
        *(
            F.when(F.col("daily_signal") == signal, ratio)
            for signal, ratio in ratios.items()
        )
    )
    confidence = F.col("total_confidence") / F.col("total_posts")
    return with_signal.withColumns(
        {"signal_strength": strength, "avg_confidence": confidence}
    )


def daily_weighted_signals(
    signals: DataFrame, keys: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Aggregate dated post signals into one signal per day, weighted by votes and confidence."""
    return with_daily_signal(daily_signal_sums(signals, keys)).select(
        *keys, *DAY_VALUES
    )


def dated_post_signals(
    posts: DataFrame,
    scorers: Mapping[str, Scorer],
    rules: RelevanceRules = DEFAULT_RULES,
) -> DataFrame:
    """Classify raw posts about trading and return the columns needed for daily aggregation. Supports streaming.

    Undated posts are not scored. Daily aggregates cannot record per-post errors, so a model failure stops the query.
    """
    dated = preprocess_posts(posts, rules=rules).filter(F.col("post_date").isNotNull())
    strict_scorers = {model: StrictScorer(scorer) for model, scorer in scorers.items()}
    return classify_posts(filter_trading_posts(dated, rules), strict_scorers).select(
        *DAY_KEYS, "signal", "confidence", "score"
    )


def detect_daily_signals(
    posts: DataFrame,
    scorers: Mapping[str, Scorer],
    rules: RelevanceRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each model's signal per subreddit and day from raw posts, in one scan and one shuffle."""
    return daily_weighted_signals(dated_post_signals(posts, scorers, rules))


def signal_totals(condition: Column) -> dict[str, Column]:
    """Build aggregates for the row count, signal counts and mean confidence of posts matching ``condition``."""
    return {
        "rows_kept": F.count_if(condition),
        **{
            f"{signal.lower()}_posts": F.count_if(
                condition & (F.col("signal") == signal)
            )
            for signal in votes.SIGNALS
        },
        "avg_confidence": F.avg(F.when(condition, F.col("confidence"))),
    }


def run_summary(
    posts: DataFrame, scorer: Scorer, rules: RelevanceRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each subreddit's signals and its post counts before and after the trading filter, in one scan."""
    classified = classify_preprocessed_posts(
        preprocess_posts(posts, rules=rules), {"model": StrictScorer(scorer)}, rules
    )
    rows_kept, *signal_aggs = (
        column.alias(name) for name, column in signal_totals(F.col("kept")).items()
    )
    return classified.groupBy("subreddit").agg(
        F.count("*").alias("rows_in"),
        rows_kept,
        (100.0 * F.count_if("kept") / F.count("*")).alias("kept_pct"),
        *signal_aggs,
        F.count_distinct(F.when(F.col("kept"), F.col("post_date"))).alias(
            "signal_days"
        ),
    )


def detection_report(classified: DataFrame, daily_signals: DataFrame) -> DataFrame:
    """Count the ``kept`` posts and the days with each signal, for each model and subreddit in ``classified``."""
    keys = ["model_used", "subreddit"]
    totals = signal_totals(F.col("kept"))
    post_counts = F.array(
        *(totals.pop(f"{signal.lower()}_posts") for signal in votes.SIGNALS)
    ).alias("posts")
    day_counts = F.array(
        *(F.count_if(F.col("daily_signal") == signal) for signal in votes.SIGNALS)
    ).alias("days")
    summary = (
        classified.groupBy(*keys)
        .agg(
            post_counts,
            F.count("*").alias("rows_in"),
            *(column.alias(name) for name, column in totals.items()),
        )
        .join(
            daily_signals.groupBy(*keys).agg(
                day_counts, F.count("*").alias("total_days")
            ),
            keys,
            "left",
        )
        .fillna(0, ["total_days"])
        .select("*", F.posexplode(F.lit(list(votes.SIGNALS))).alias("place", "signal"))
    )
    num_posts, num_days = (
        F.coalesce(F.get(name, "place"), F.lit(0)) for name in ("posts", "days")
    )
    return summary.select(
        *keys,
        "signal",
        num_posts.alias("posts_with_signal"),
        F.try_divide(100.0 * num_posts, "rows_kept").alias("post_pct"),
        num_days.alias("days_with_signal"),
        "rows_in",
        "rows_kept",
        "total_days",
        "avg_confidence",
    )


def with_coin(daily_signals: DataFrame) -> DataFrame:
    """Derive ``coin`` from the subreddit, stripping the market subreddit prefix added when posts were routed."""
    subreddit = F.col("subreddit")
    coin_cases = [
        F.when(subreddit == f"{lexicon.MARKET_SUBREDDIT}_{coin}", coin)
        for coin in lexicon.COIN_MENTIONS
    ]
    return daily_signals.withColumn("coin", F.coalesce(*coin_cases, subreddit))


def with_performance(
    daily_rows: DataFrame, performance: DataFrame, date_col: str
) -> DataFrame:
    """Left join performance records on coin and date. Assumes ``daily_rows`` has few rows per date."""
    return daily_rows.join(
        performance.withColumnRenamed("perf_date", date_col), ["coin", date_col], "left"
    )


def signals_with_prices(
    signals: DataFrame, performance: DataFrame, date_col: str = "signal_date"
) -> DataFrame:
    """Apply ``with_performance`` to signals with nullable dates. Null dates never match, so they bypass the join."""
    has_date = F.col(date_col).isNotNull()
    return union_tables(
        with_performance(signals.filter(has_date), performance, date_col),
        signals.filter(~has_date),
    )


def performance_by_signal(signals: DataFrame, performance: DataFrame) -> DataFrame:
    """Compute statistics per model and signal, equivalent to aggregating the output of ``signals_with_prices``.

    Performance is pre-aggregated by coin and day so that duplicate dates cannot cause join fan-out.
    """
    change = F.col("_change")
    daily_performance = (
        performance.withColumn("_change", parse_number(F.col("performance_by_day")))
        .groupBy("coin", "perf_date")
        .agg(
            F.count("*").alias("records"),
            F.count(change).alias("measured"),
            F.count_if(change > 0).alias("up"),
            F.sum(change).alias("change"),
        )
    )
    counts = (
        signals.dropna(subset="daily_signal")
        .groupBy("coin", "signal_date", "model_name", "daily_signal")
        .count()
    )
    joined = with_performance(counts, daily_performance, "signal_date").fillna(
        {"records": 1, "measured": 0, "up": 0}
    )
    signal_rows, measured_rows, up_rows, total_change = (
        F.sum(F.col("count") * F.col(name)) for name in daily_performance.columns[2:]
    )
    return joined.groupBy("model_name", "daily_signal").agg(
        signal_rows.alias("signal_rows"),
        measured_rows.alias("measured_rows"),
        up_rows.alias("up_rows"),
        F.try_divide(total_change, measured_rows).alias("mean_performance"),
    )


def with_next_returns(daily_signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``coin`` and ``next_return``, the next day's close-to-close return (null if unknown), to daily signals.

    Posts partly react to same-day prices, so only the next day's return can show whether a signal is predictive.
    """

    def build_next_return(window: WindowSpec) -> dict[str, Column]:
        is_next_day = F.lead("bar_date").over(window) == F.date_add("bar_date", 1)
        return {
            "next_return": F.when(
                is_next_day,
                F.lead("close_price").over(window) / F.col("close_price") - 1,
            )
        }

    returns = DAILY.with_nearby(
        bars.filter(F.col("close_price") > 0), build_next_return, after=1
    )
    returns = returns.select(
        F.col("symbol").alias("coin"),
        F.col("bar_date").alias("perf_date"),
        "next_return",
    )
    return with_performance(with_coin(daily_signals), returns, "post_date")


def next_day_returns(daily_signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarize the output of ``with_next_returns`` per model and signal."""
    return (
        with_next_returns(daily_signals, bars)
        .groupBy("model_used", "daily_signal")
        .agg(
            F.count("*").alias("signal_days"),
            F.count("next_return").alias("measured_days"),
            F.count_if(F.col("next_return") > 0).alias("up_days"),
            F.avg("next_return").alias("mean_return"),
        )
    )


def signal_agreement(
    daily_signals: DataFrame, first_model: str, second_model: str
) -> DataFrame:
    """Cross-tabulate two models' daily signals, counting the subreddit-days for each pair of signals."""
    signal_cols = [
        F.max(F.when(F.col("model_used") == model, F.col("daily_signal"))).alias(name)
        for name, model in (
            ("first_signal", first_model),
            ("second_signal", second_model),
        )
    ]
    pivoted = daily_signals.groupBy("subreddit", "post_date").agg(*signal_cols)
    return pivoted.groupBy("first_signal", "second_signal").agg(
        F.count("*").alias("signal_days")
    )


def _with_model_results(
    posts: DataFrame, scorers: Mapping[str, Scorer], batch_size: int | None
) -> DataFrame:
    """Add ``_results``, an array with each model's name and scoring result."""
    with_text = posts.withColumn(
        "_text", F.when(F.col("trading_text").isNotNull(), model_text())
    )
    result_cols = {name: f"_result{index}" for index, name in enumerate(scorers)}
    scorer_inputs = [
        (scorer, {result_cols[name]: F.col("_text")})
        for name, scorer in scorers.items()
    ]
    scored = with_scoring_results(
        with_text, scorer_inputs, lexicon.SIGNAL_CANDIDATES, batch_size
    )
    results = F.array(
        *(
            F.struct(F.lit(name), F.col(column).alias("_result"))
            for name, column in result_cols.items()
        )
    )
    return scored.select(*posts.columns, results.cast(_MODEL_RESULTS).alias("_results"))


def _audit_record() -> Column:
    scores = {
        label.split()[0]: F.col("scores")[index]
        for index, label in enumerate(lexicon.SIGNAL_CANDIDATES)
    }
    counts = {name: F.col(name) for name in lexicon.KEYWORD_COUNTERS}
    return votes.prediction_detail(
        F.col("top_label"), F.col("top_score"), scores, counts, F.col("error")
    )
