"""Test column functions against hand-computed expected values. All posts are synthetic."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions import numbers, paths, text, times, trends, votes
from crowdtide.functions.relevance import DEFAULT_RULES, RelevanceRules
from tests.helpers import collect_column, make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases with the given input types."""

    def assert_cases(column_fn, input_types, cases):
        column_names = [f"argument{index}" for index in range(len(input_types))]
        schema = ", ".join(
            [
                "n int",
                *(
                    f"{name} {data_type}"
                    for name, data_type in zip(column_names, input_types)
                ),
            ]
        )
        input_df = make_df(
            spark, schema, [(n, *case[:-1]) for n, case in enumerate(cases)]
        )
        result = column_fn(*map(F.col, column_names))
        if isinstance(result, dict):
            result = F.struct(*(column.alias(name) for name, column in result.items()))
        actual = collect_column(
            input_df.select("n", result.alias("result")), "result", "n"
        )
        actual = [
            tuple(value.values()) if isinstance(value, dict) else value
            for value in actual
        ]
        assert actual == [case[-1] for case in cases]

    return assert_cases


def test_strip_and_word_count_handle_unicode_whitespace(check):
    padded = "\t\N{IDEOGRAPHIC SPACE}a\N{NO-BREAK SPACE}b\N{ZERO WIDTH SPACE}c\r\n"
    check(
        text.strip,
        ["string"],
        [(padded, padded[2:-2]), (None, ""), (text.WHITE_SPACE, "")],
    )
    check(text.word_count, ["string"], [(padded, 2), (None, 0), (text.WHITE_SPACE, 0)])


def test_compose_text_length_boundaries(check):
    cases = [
        ("title", "", True, ""),
        ("title", "b" * 19, False, "title"),
        ("t" * 15, "b" * 20, False, "b" * 20),
        ("t" * 20, "b" * 20, False, "b" * 20),
        ("t" * 21, "b" * 20, False, "t" * 21),
        ("t" * 10, "b" * 21, False, "b" * 21),
        ("t" * 11, "b" * 21, False, "t" * 11 + " " + "b" * 21),
        ("title", "http" + "b" * 30, False, "title"),
        ("title", "🚀" * 19, False, "title"),
    ]
    check(text.compose_text, ["string", "string", "boolean"], cases)


def test_outlook_prefix_requires_non_null_coin(check):
    cases = [
        ("up", "ETH", "ETH price outlook: up"),
        (None, "ETH", "ETH price outlook: "),
        ("up", None, "up"),
    ]
    check(text.outlook_prefix, ["string", "string"], cases)


def test_masking_splits_on_plain_spaces_and_is_idempotent(check):
    cases = [
        ("@ @bob https://x.io", "@ @user http"),
        (" a\n@bob  xhttp @a\tb ", " a\n@bob  xhttp @user "),
        (None, ""),
    ]
    check(text.mask_tokens, ["string"], cases)
    check(lambda column: text.mask_tokens(text.mask_tokens(column)), ["string"], cases)


def test_clean_text_and_content_tokens(check):
    check(
        text.clean_text,
        ["string"],
        [("Seehttp://a.b #été_1 @ http café, 5x!", "See http caf x"), (None, "")],
    )
    check(
        text.content_tokens,
        ["string"],
        [("The dip I buy is a DIP", ["dip", "buy", "dip"]), ("to be", []), ("", [])],
    )


def test_keywords_match_as_substrings(check):
    check(
        DEFAULT_RULES.passes_basic,
        ["string"],
        [("something is on the table", True), ("buy eth right now", False)],
    )
    check(
        votes.keyword_counts,
        ["string"],
        [("buying, i know", (2, 0, 0, 1, 0, 0)), ("pumpump", (1, 0, 0, 0, 0, 0))],
    )


def test_relevance_score_counts_each_evidence_type_once(check):
    cases = [
        ("BTC btc", 2),
        ("loss", 0),
        ("losses", 1.5),
        ("élong", 0),
        ("5K", 1.5),
        ("1.5", 1),
        ("eth ５%", 4.5),
    ]
    check(
        lambda column: DEFAULT_RULES.score(column, F.lower(column)), ["string"], cases
    )
    strict_rules = RelevanceRules(min_score=2.5)
    check(
        lambda column: strict_rules.has_evidence(column, F.lower(column)),
        ["string"],
        [("btc", False), ("5k", True)],
    )


def test_parses_dates_and_times_from_filenames(check):
    cases = [
        ("a_2025-01-02_2025-03-04", datetime.date(2025, 1, 2)),
        ("2025-02-30_2025-03-04", None),
        ("none", None),
    ]
    check(times.date_from_filename, ["string"], cases)
    check(
        times.time_from_filename,
        ["string"],
        [("a_0005.csv", "0005"), ("a_12345.csv", "Unknown")],
    )
    expected_hours = {
        "5": 0,
        "45": 0,
        "929": 9,
        "1129": 11,
        "2399": 23,
        "2400": None,
        "Unknown": None,
        "12\n": None,
    }
    check(times.hour_from_hhmm, ["string"], list(expected_hours.items()))


def test_local_times_ignore_session_time_zone(check):
    # 02:30 on 2025-03-09 falls in the DST gap of the test session's time zone.
    instant = datetime.datetime(2025, 3, 8, 18, 30, tzinfo=datetime.UTC)
    check(times.snapshot_stamp, ["timestamp"], [(instant, "2025-03-09_0230")])
    cases = [(datetime.date(2025, 3, 9), 2, instant.replace(minute=0)), (None, 2, None)]
    check(
        lambda date, hour: times.hour_timestamp(date, hour, times.COLLECTOR_ZONE),
        ["date", "int"],
        cases,
    )


def test_subreddit_from_path(check):
    cases = [
        ("ETH/reddit_data_Sol_2025-01-01.csv", "eth"),
        ("reddit_data/reddit_data_Sol_2025-01-01.csv", "Sol"),
        ("./reddit_data_Sol_2025-01-01.csv", "Sol"),
        ("reddit_data/manual_Sol.csv", "reddit_data"),
    ]
    check(paths.subreddit_from_path, ["string"], cases)


def test_rule_vote_requires_strict_plurality(check):
    cases = [
        (2, 1, 1, "BUY"),
        (0, 1, 0, "SELL"),
        (2, 2, 1, "HOLD"),
        (1, 0, 1, "HOLD"),
        (1, 1, 0, "NEUTRAL"),
    ]
    check(votes.rule_vote, ["int"] * 3, cases)


def test_hybrid_vote(check):
    cases = [
        ("BUY", "BUY", 0.6, ("BUY", 0.95)),
        ("SELL", "BUY", 0.6, ("BUY", pytest.approx(0.75))),
        ("NEUTRAL", "NEUTRAL", 0.6, ("NEUTRAL", 1.0)),
        ("SELL", "HOLD", 0.1, ("SELL", pytest.approx(2 / 3))),
        ("BUY", "SELL", 0.2, ("NEUTRAL", 0.3)),
        ("BUY", None, None, ("NEUTRAL", 0.3)),
        ("NEUTRAL", None, None, ("NEUTRAL", 0.3)),
    ]
    check(votes.hybrid_vote, ["string", "string", "double"], cases)


def test_threshold_is_inclusive(check):
    buy, *_, irrelevant = lexicon.THRESHOLD_CANDIDATES
    cases = [(buy, 0.4, "buy"), (buy, 0.39, None), (irrelevant, 0.9, None)]
    check(
        lambda label, score: votes.threshold_signal(label, score, 0.4),
        ["string", "double"],
        cases,
    )


def test_softmax_and_ranking_handle_extreme_logits(check):
    cases = [
        ([0, 0, math.log(2)], (0.25, 0.25, 0.5)),
        ([900, 0, -900], (1, 0, 0)),
        ([0, 0, 0], (0.3333,) * 3),
    ]
    check(
        lambda logits: numbers.softmax_scores(logits, "abc"), ["array<double>"], cases
    )
    cases = [
        ([-900, 900, -800], list("bca")),
        ([-0.0, 1, 0.0], list("bac")),
        (None, None),
    ]
    check(lambda logits: numbers.rank_labels(logits, "abc"), ["array<double>"], cases)


def test_percentages_round_half_to_even(check):
    check(
        numbers.percent_of,
        ["long", "long"],
        [(1, 32, 3.12), (3, 32, 9.38), (23, 160, 14.38), (49, 160, 30.62)],
    )


def test_trend_classes(check):
    check(trends.one_hot, ["int"], [(2, [0, 0, 1, 0])])
    check(
        trends.class_to_position,
        ["int"],
        [(0, 1), (1, -1), (2, 1), (3, -1), (4, None), (None, None)],
    )
    invalid_probs = [[1, 0, 0], [1, 0, 0, math.nan], [1, 0, 0, None], None]
    cases = [([0, 0.5, 0.5, 0], 1), *((probs, None) for probs in invalid_probs)]
    check(trends.predicted_class, ["array<double>"], cases)


def test_decode_prediction_falls_back_for_unknown_classes(check):
    cases = [
        ([0.1, 0.1, 0.4, 0.4], (2, 0.4, 3, "Uptrend", "Uptrend continuation signal.")),
        ([0, 0, 0, 0, 0, 1], (5, 1, 5, "5", "No description available.")),
    ]
    check(trends.decode_prediction, ["array<double>"], cases)
