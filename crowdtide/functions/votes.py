"""Column expressions that derive trading signals from keyword counts and model scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions.text import count_terms

TRADE_ACTIONS = ("BUY", "SELL", "HOLD")
NEUTRAL = "NEUTRAL"
SIGNALS = (*TRADE_ACTIONS, NEUTRAL)

# Weight of the keyword rule's vote (the model's weight is its top score), and bounds on the resulting confidence.
RULE_WEIGHT = 0.2
MAX_ACTION_CONFIDENCE = 0.95
MIN_NEUTRAL_CONFIDENCE = 0.3

# Random baseline score for buy, sell and hold, and an epsilon to avoid dividing by a zero sell score.
CHANCE_SCORE = 0.33
RATIO_EPSILON = 1e-6


def keyword_counts(
    lowered: Column, counters: Mapping[str, Sequence[str]] = lexicon.KEYWORD_COUNTERS
) -> dict[str, Column]:
    """Count term occurrences in lowercased text, returning one column per counter."""
    return {name: count_terms(lowered, terms) for name, terms in counters.items()}


def rule_vote(buy: Column, sell: Column, hold: Column) -> Column:
    """Return BUY or SELL if its keyword count exceeds both others, else HOLD if ``hold`` is positive, else NEUTRAL."""
    return (
        F.when(buy > F.greatest(sell, hold), "BUY")
        .when(sell > F.greatest(buy, hold), "SELL")
        .when(hold > 0, "HOLD")
        .otherwise(NEUTRAL)
    )


def label_class(label: Column) -> Column:
    """Return the class of a candidate label, which is its first word."""
    return F.substring_index(label, " ", 1)


def hybrid_vote(rule: Column, model: Column, top_score: Column) -> dict[str, Column]:
    """Compute ``signal`` and ``confidence`` from a weighted vote between the keyword rule and the model.

    The higher-weighted vote sets the signal, and its share of the total weight is the confidence before clamping.
    Agreement gives a share of 1, and a tie gives NEUTRAL. Unscored posts are NEUTRAL with minimum confidence.
    """
    signal = (
        F.when((model == rule) | (top_score > RULE_WEIGHT), model)
        .when(top_score < RULE_WEIGHT, rule)
        .otherwise(NEUTRAL)
    )
    vote_weight = F.when(model == signal, top_score).otherwise(0.0) + F.when(
        rule == signal, RULE_WEIGHT
    ).otherwise(0.0)
    vote_share = vote_weight / (top_score + RULE_WEIGHT)
    confidence = F.when(
        signal == NEUTRAL, F.greatest(vote_share, F.lit(MIN_NEUTRAL_CONFIDENCE))
    ).otherwise(F.least(vote_share, F.lit(MAX_ACTION_CONFIDENCE)))
    return {"signal": signal, "confidence": confidence}


def dominant_signal(shares: Mapping[str, Column], margin: float) -> Column:
    """Return the trade action whose share exceeds every other signal's by more than ``margin``, else NEUTRAL."""
    candidates = [
        F.when(
            shares[action]
            - F.greatest(*(shares[other] for other in SIGNALS if other != action))
            > margin,
            action,
        )
        for action in TRADE_ACTIONS
    ]
    return F.coalesce(*candidates, F.lit(NEUTRAL))


def prediction_detail(
    top_label: Column,
    top_score: Column,
    scores: Mapping[str, Column],
    counts: Mapping[str, Column],
    error: Column,
) -> Column:
    """Build a post's audit record: a struct of the inputs to its signal and any model error."""
    return F.struct(
        top_label.alias("top_label"),
        top_score.alias("top_score"),
        F.struct(*(score.alias(name) for name, score in scores.items())).alias(
            "all_scores"
        ),
        F.struct(*(count.alias(name) for name, count in counts.items())).alias(
            "rule_counts"
        ),
        error.alias("error"),
    )


def threshold_signal(top_label: Column, top_score: Column, threshold: float) -> Column:
    """Return the predicted class if it is 'buy', 'sell' or 'hold' and its score reaches ``threshold``, else null."""
    prediction = label_class(top_label)
    return F.when(
        F.upper(prediction).isin(*TRADE_ACTIONS) & (top_score >= threshold), prediction
    )


def signal_metrics(buy: Column, sell: Column) -> dict[str, Column]:
    """Compute the buy/sell ratio, signal strength and signal direction from a post's buy and sell scores."""
    return {
        "buy_sell_ratio": buy / (sell + RATIO_EPSILON),
        "signal_strength": F.greatest(buy, sell) - CHANCE_SCORE,
        "signal_direction": buy - sell,
    }
