"""Tests for PII detection with the CRF tagger, regex patterns and both combined. All PII is synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtide.llm import crf, jobs, pii
from crowdtide.llm.tagger import SpanTagger
from tests.helpers import make_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    generate_prose,
    write_folder,
)

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def generate_examples(count: int, seed: int) -> list[tuple[str, list[tuple]]]:
    """Generate labeled texts with one numeric value each. Only the preceding word distinguishes a PIN from a year."""
    rng, examples = random.Random(seed), []
    templates = [("phone", "", "(###) ###-####"), ("card", "", "#### #### #### ####")]
    templates += [("pin", "PIN ", "####"), ("", "in ", "####")]
    for _ in range(count):
        kind, context, template = rng.choice(templates)
        prefix = (
            f"{generate_prose(rng.randint(0, 6), rng.getrandbits(30), 'fr')} {context}"
        )
        value = re.sub("#", lambda _: str(rng.randrange(10)), template)
        suffix = f"{rng.choice(['', '.', ','])} {generate_prose(rng.randint(0, 6), rng.getrandbits(30))}"
        examples.append(
            (
                prefix + value + suffix,
                [(kind, len(prefix), len(prefix + value))] if kind else [],
            )
        )
    return examples


@pytest.fixture(scope="module")
def tagger():
    texts, spans = zip(*generate_examples(300, seed=1))
    return SpanTagger.fit([text.encode() for text in texts], spans)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5, 3, 2])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    token_marginals = np.zeros_like(emissions)
    transition_marginals = np.zeros_like(transitions)
    for tokens in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(tokens))
        ]
        weights = np.exp(
            [
                emissions[tokens, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        best_labels += paths[weights.argmax()].tolist()
        for path, probability in zip(paths, weights / weights.sum()):
            token_marginals[tokens, path] += probability
            np.add.at(transition_marginals, (path[:-1], path[1:]), probability)
    assert crf.viterbi(emissions, transitions, lengths).tolist() == best_labels
    for actual, expected in zip(
        crf.marginals(emissions, transitions, lengths),
        (token_marginals, transition_marginals),
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("stickiness", [0, 4, 1_000])
def test_splitting_long_sequences_preserves_labels_with_ties(monkeypatch, stickiness):
    rng = np.random.default_rng(stickiness)
    lengths = np.array([3_000, 0, 14, 15, 1, 700])
    emissions = rng.integers(-4, 5, (lengths.sum(), 4)).astype(float)
    transitions = rng.integers(-2, 3, (4, 4)) + stickiness * np.eye(4)
    monkeypatch.setattr(crf, "PIECE_TOKENS", lengths.max())
    unsplit_labels = crf.viterbi(emissions, transitions, lengths)
    monkeypatch.setattr(crf, "PIECE_TOKENS", 8)
    _, segment_lengths = crf.split_at_certain_labels(emissions, transitions, lengths)
    assert (
        segment_lengths.max() == 3_000
        if stickiness == 1_000
        else segment_lengths.max() < 300
    )
    assert (
        crf.viterbi(emissions, transitions, lengths).tolist() == unsplit_labels.tolist()
    )


def test_long_line_is_decoded_in_short_segments_without_losing_spans(
    tagger, monkeypatch
):
    snippet = generate_prose(100).replace("\n", " ") + " (555) 010-0199 "
    max_lengths, original_steps = [], crf._steps
    monkeypatch.setattr(
        crf,
        "_steps",
        lambda lengths: max_lengths.append(lengths.max()) or original_steps(lengths),
    )
    ends = range(len(snippet) - 1, 2_000 * len(snippet), len(snippet))
    assert tagger.tag([snippet.encode() * 2_000]) == [
        [("phone", end - 14, end) for end in ends]
    ]
    assert max(max_lengths) <= 4 * crf.PIECE_TOKENS


def test_tagger_generalizes_to_unseen_examples_and_ignores_plain_prose(tagger):
    texts, spans = zip(*generate_examples(200, seed=2))
    predictions = tagger.tag([text.encode() for text in texts])
    assert (
        np.mean([actual == expected for actual, expected in zip(predictions, spans)])
        >= 0.98
    )
    assert not any(
        tagger.tag(
            [
                (text or "").encode()
                for text in [generate_prose(20_000, lang="de"), *EDGE_CASE_TEXTS]
            ]
        )
    )
    assert tagger.tag([b""]) == [[]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-_+ (é", "1", "25", "256", "0007", "x.y", "1.2.", "4111 1111 "]
        ),
        max_size=25,
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    reference_patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    text = "".join(fragments)
    matches = [
        (kind, match)
        for kind, pattern in reference_patterns.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if pii.PATTERNS[kind][1](match[0])
    ]
    assert pii.find_pattern_spans(text) == valid_spans


def test_matches_failing_validation_are_dropped_without_retry():
    assert pii.find_pattern_spans("4111-1111-1111-1111, 0001.2.3.255") == [
        ("ip", 21, 33),
        ("card", 0, 19),
    ]
    for text in (
        "4111111111111112",
        "9999 4111111111111111",
        "1256.1.1.1.1",
        "+1234567",
        "1" * 200_000 + ".1.1.1@",
    ):
        assert pii.find_pattern_spans(text) == []


def test_masks_pattern_and_tagger_spans_in_edge_case_rows(spark, tagger):
    line = generate_prose(3000).replace("\n", " ")
    cases = [
        ("é a@b.example or (555) 010-0199.", "é <EMAIL> or <PHONE>."),
        ("on 10.0.0.1@b.example", "on <EMAIL>"),
        (f"{line} PIN 1234", f"{line} PIN <PIN>"),
        (None, ""),
    ] * 2
    docs = make_df(
        spark,
        "text string, expected string, n_masked string",
        [(*case, "stale") for case in cases],
    )
    actual = records(pii.mask_personal_data(docs, tagger))
    assert [row["masked_text"] for row in actual] == [expected for _, expected in cases]
    assert [row["n_masked"] for row in actual] == [2, 1, 1, 0] * 2
    assert pii.find_personal_data(docs.limit(0), tagger).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, (None, 0, 1), ("pin", None, 1)])]]
)
def test_tagger_trained_without_valid_examples_returns_no_spans(spark, rows):
    assert pii.train_tagger(make_df(spark, EXAMPLE_SCHEMA, rows)).tag(
        [b"PIN 1234"]
    ) == [[]]


def test_precision_and_recall_count_exact_spans_per_kind(spark, tagger):
    rows = [
        ("PIN 1234", [("pin", 4, 8)]),
        ("PIN 1234", [None, ("pin", None, 8)]),
        ("in 1999", [("year", 3, 7)]),
    ]
    rows += [("PIN 4321", [("pin", 4, 8)]), ("PIN 4321", [("pin", 0, 8)]), (None, None)]
    metrics = records(
        pii.evaluate_tagger(make_df(spark, EXAMPLE_SCHEMA, rows), tagger), "kind"
    )
    assert [tuple(row.values()) for row in metrics] == [
        ("pin", 3, 4, 2 / 4, 2 / 3),
        ("year", 1, 0, None, 0.0),
    ]
    assert pii.evaluate_tagger(make_df(spark, EXAMPLE_SCHEMA, []), tagger).isEmpty()


def test_report_counts_pattern_spans_and_lists_all_spans(spark, tmp_path):
    texts = [
        "é PIN 1234 or +44 20 7946 0000, 10.0.0.1 and a@b.example, c@d.example",
        None,
    ]
    data_dir = write_folder(tmp_path, documents=document_rows(texts))
    report = jobs.report_personal_data(
        spark,
        data_dir,
        examples=make_df(spark, EXAMPLE_SCHEMA, generate_examples(300, seed=1)),
    )
    pii_row, null_row = records(report, "doc_id")
    assert [pii_row[f"n_{kind}"] for kind in pii.PATTERNS] == [2, 1, 0, 1]
    assert pii_row["spans"] == "email:45:56,email:58:69,ip:32:40,phone:14:30,pin:6:10"
    assert (
        pii_row["base_sha256"]
        == hashlib.sha256(b"email:45:56,email:58:69,ip:32:40,phone:14:30").hexdigest()
    )
    assert (null_row["n_email"], null_row["spans"], null_row["base_sha256"]) == (
        0,
        "",
        hashlib.sha256().hexdigest(),
    )
