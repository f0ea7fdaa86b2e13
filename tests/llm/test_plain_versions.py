"""Compare corpus jobs with slow Python reference implementations. All hosts, PII and corrupted texts are synthetic."""

import hashlib
import itertools
import math
import posixpath
import random
import re
import string
from collections import Counter
from urllib.parse import parse_qsl, unquote, urlsplit

import numpy as np
import pytest
import zstandard

from crowdtide.llm import jobs
from crowdtide.llm.quality_classifier import score_quality, train_quality_model
from crowdtide.llm.quality_rules import fit_bands
from crowdtide.llm.words import Words
from tests.helpers import collect_column, make_df, hour, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    noise,
    generate_prose,
    write_folder,
)


def matches_url_pattern(pattern: str, url: str) -> bool:
    rule = urlsplit(f"//{pattern}")
    page = urlsplit(url)
    rule_path, page_path = (
        re.findall("[^/]+", posixpath.normpath(unquote(parts.path) or "/"))
        for parts in (rule, page)
    )
    if not f".{page.hostname}".endswith(f".{rule.hostname}"):
        return False
    if rule.query:
        return page_path == rule_path and set(parse_qsl(rule.query)) <= set(
            parse_qsl(page.query)
        )
    return page_path[: len(rule_path)] == rule_path


def get_active_rules(
    entries: list[tuple], as_of, expire_days: int | None
) -> list[tuple]:
    added_at = {}
    for *rule, action, ts in sorted(entries, key=lambda entry: (entry[4], entry[3])):
        if ts <= as_of:
            added_at[tuple(rule)] = ts if action == "add" else None
    return [
        rule
        for rule, ts in added_at.items()
        if ts and (as_of - ts).days < (expire_days or math.inf)
    ]


@pytest.mark.parametrize("expire_days", [None, 1])
def test_url_verdicts_match_point_in_time_replay(spark, expire_days):
    choice = random.Random(0).choice
    hosts = ["a.example", "www.a.example", "ba.example", "b.test"]
    timestamps = [hour(n) for n in range(0, 96, 6)]
    patterns = [
        host + suffix
        for host in hosts
        for suffix in ("", "/ads", "/ads/x", "/p?id=1", "/p?id=1&v=2")
    ]
    paths = [
        "",
        "/ads",
        "/%61ds/x/y",
        "/adsx",
        "/q/../ads",
        "/p?id=1",
        "/p?v=2&id=1",
        "/p?id=12",
        "/p/q?id=1",
    ]
    column_values = (
        ["one", "two"],
        ["block", "block", "allow"],
        patterns,
        ["add", "add", "remove"],
        timestamps,
    )
    entries = [tuple(map(choice, column_values)) for _ in range(120)]
    captures = [
        (f"https://{choice(hosts)}{choice(paths)}", choice(timestamps))
        for _ in range(400)
    ]
    schema = "list_name string, verdict string, pattern string, action string, effective_at timestamp"
    captures_df = make_df(spark, "url string, fetched_at timestamp", captures)
    entries_df = make_df(spark, schema, entries)
    actual = records(
        jobs.check_url_lists(
            spark, "", expire_days=expire_days, captures=captures_df, entries=entries_df
        )
    )

    def precedence_key(rule: tuple) -> tuple:
        parts = urlsplit(f"//{rule[2]}")
        return -len(parts.netloc), -len(parts.path), -len(parts.query), rule[1], rule[0]

    assert Counter((row["url"], row["fetched_at"]) for row in actual) == Counter(
        captures
    )
    assert {row["verdict"] for row in actual} == {"allow", "block", None}
    for row in actual:
        active_rules = get_active_rules(entries, row["fetched_at"], expire_days)
        matching_rules = [
            rule for rule in active_rules if matches_url_pattern(rule[2], row["url"])
        ]
        assert (row["list_name"], row["verdict"], row["pattern"]) == min(
            matching_rules, key=precedence_key, default=(None,) * 3
        )
        assert (row["n_active_rules"], row["blocked"]) == (
            len(matching_rules),
            row["verdict"] == "block",
        )


def passes_quality_rules(text: str, bands) -> bool:
    content = text.encode()
    words = content.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    if len(words) < 50 or 2 * len(repeated_positions) > len(words):
        return False

    def is_within_band(data: bytes) -> bool:
        limits = bands.by_width[round(2 * len(content) / len(text)) / 2]
        shorter, longer = next(
            pair for pair in itertools.pairwise(limits) if pair[1][0] >= len(data)
        )
        fraction = math.log(len(data) / shorter[0], longer[0] / shorter[0])
        low, high = (
            start + fraction * (end - start)
            for start, end in zip(shorter[1:], longer[1:])
        )
        return (
            low
            <= len(zstandard.ZstdCompressor(write_content_size=False).compress(data))
            / len(data)
            <= high
        )

    chunks = [
        content[:end][-1024:]
        for end in range(1024, len(content) + 1024, 1024)
        if len(content) >= 1024
    ]
    return is_within_band(content) and sum(
        not is_within_band(chunk) for chunk in chunks
    ) <= 0.3 * len(chunks)


def test_quality_rules_match_reference_implementation(spark, tmp_path):
    texts = (
        [generate_prose(30 + 12 * seed, seed) for seed in range(120)]
        + EDGE_CASE_TEXTS
        + ["buy it now " * 40]
    )
    texts += [generate_prose(600, seed) + noise(300 * seed, seed) for seed in range(20)]
    texts += [
        generate_prose(500, seed).replace(" ", "$$$$ ", 25 * seed) for seed in range(20)
    ]
    actual = records(
        jobs.check_quality_rules(
            spark, write_folder(tmp_path, documents=document_rows(texts))
        ),
        "doc_id",
    )
    bands = fit_bands(make_df(spark, "text string", [(text,) for text in texts]))
    assert [row["kept"] for row in actual] == [
        passes_quality_rules(text or "", bands) for text in texts
    ]
    assert len({row["reason"] for row in actual}) == 6


def reference_spans(text: str) -> list[str]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        products = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            len(extract_digits(match)) in range(16, 20)
            and sum(extract_digits(products)) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: len(extract_digits(match)) in range(8, 16),
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pii_report_matches_reference_implementation(spark, tmp_path):
    fragments = [
        "a.b@c.example",
        "10.0.0.1",
        "1.2.3.256",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
    ]
    fragments += [
        "4111111111111112",
        "+1 (555) 010-0199",
        "+12 34",
        "é🙂",
        "7",
        ".",
        "-",
        "@",
        "\n",
        *[" and "] * 8,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=20)) for _ in range(200)
    ] + EDGE_CASE_TEXTS[:-1]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    examples = make_df(spark, schema, [("and 7 and", [("pin", 4, 5)])] * 10)
    report = jobs.report_personal_data(
        spark, write_folder(tmp_path, documents=document_rows(texts)), examples=examples
    )
    for text, row in zip(texts, records(report, "doc_id"), strict=True):
        spans = reference_spans(text or "")
        counts = Counter(
            {kind: row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")}
        )
        assert counts == Counter(span.partition(":")[0] for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))


def reference_score(text: str, model) -> float:
    content = text.encode()
    space = model.space
    fm = model.machine
    words = content.lower().split()
    lines = content.split(b"\n")
    buckets = Counter(
        int(Words([word]).hashes[0]) >> 64 - space.word_bits for word in words
    )
    n_words = max(len(words), 1)
    n_bytes = max(len(content), 1)
    nonblank_lines = [line for line in lines if line.split()]
    symbols = set(string.punctuation) - set(".,!?")
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,",
        "!?",
        symbols,
    )
    statistics = [
        *(
            math.sqrt(sum(character in char_class for character in text) / n_bytes)
            for char_class in char_classes
        ),
        *map(math.log, (n_words, n_bytes / n_words, n_words / len(lines))),
        len(buckets) / n_words,
        math.sqrt(sum(math.perm(count, 2) for count in buckets.values())) / n_words,
        (len(nonblank_lines) - len(set(nonblank_lines))) / len(lines),
    ]
    values = [(bucket, math.sqrt(count / n_words)) for bucket, count in buckets.items()]
    values += enumerate(
        np.clip((statistics - space.means) / space.deviations, -4, 4),
        start=2**space.word_bits,
    )
    pairs = itertools.combinations(values, 2)
    logit = fm.bias + sum(fm.weights[feature] * value for feature, value in values)
    logit += sum(fm.factors[i] @ fm.factors[j] * x * y for (i, x), (j, y) in pairs)
    return 1 / (1 + math.exp(-logit))


def test_quality_scores_match_pairwise_reference_implementation(spark):
    texts = [
        (
            generate_prose(20 + seed, seed)
            if seed % 3
            else f"{generate_prose(5, seed).upper()}!!\n" * 6
        )
        for seed in range(45)
    ]
    labels = make_df(
        spark,
        "doc_id long, quality int",
        [(seed, int(seed % 3 > 0)) for seed in range(45)],
    )
    texts += [
        *EDGE_CASE_TEXTS,
        *(good + bad for good, bad in zip(texts[1::3], texts[::3])),
    ]
    docs = make_df(spark, "doc_id long, text string", enumerate(texts))
    model = train_quality_model(docs, labels)
    expected = [reference_score(text or "", model) for text in texts]
    assert collect_column(
        score_quality(docs, model), "score", "doc_id"
    ) == pytest.approx(expected, rel=1e-3)
