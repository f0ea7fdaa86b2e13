"""Tests for text statistics and compression ratio bands."""

import zstandard

from crowdtide.llm import jobs
from crowdtide.llm.quality_rules import CompressionBands, apply_quality_rules, fit_bands
from tests.helpers import collect_column, make_df, records
from tests.llm.corpus import (
    document_rows,
    replace_random_words,
    noise,
    get_executed_plan,
    generate_prose,
    write_folder,
)


def test_statistics_match_hand_computed_values(spark):
    text = "a b c é\n \na b c é\n \n<#> a b"
    (row,) = records(
        apply_quality_rules(make_df(spark, "text string", [(text,)]), min_words=11)
    )
    counts = [
        row[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    assert counts == [11, 13, 3, 1, 8]
    assert (row["base_failed"], row["kept"], row["reason"]) == (
        True,
        False,
        "repeated_words",
    )


def test_rejects_low_quality_text_and_keeps_prose_of_varying_length(spark):
    # The low-quality texts are synthetic. The padded text has no repeated trigrams, so only compression detects it.
    padded = " ".join(f"{'=' * 40}{number}" for number in range(150))
    cases = [
        *((generate_prose(n_words), None) for n_words in (50, 300, 5000, 150_000)),
        (generate_prose(49), "too_short"),
        (None, "too_short"),
        ("", "too_short"),
        ("buy it now " * 30, "repeated_words"),
        (padded, "repetitive"),
        (noise(5000), "incompressible"),
        (generate_prose(1500) + padded + noise(4000), "chunks_out_of_band"),
    ]
    rows = [(*case, "stale", "mine") for case in cases * 2]
    result_df = apply_quality_rules(
        make_df(spark, "text string, expected string, kept string, `a.b` string", rows)
    )
    actual = records(result_df)
    assert [row["reason"] for row in actual] == [row["expected"] for row in actual]
    assert all(
        row["kept"] is (row["reason"] is None) and row["a.b"] == "mine"
        for row in actual
    )
    assert len(actual) == len(rows)
    assert get_executed_plan(result_df.filter("kept")).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_executed_plan(result_df)


def test_limits_depend_on_length_and_chunks_cover_the_whole_text():
    bands = CompressionBands(
        limits=[(100, 0.4, 1.0), (10_000, 0.2, 0.6)], chunk_bytes=1000
    )
    text = generate_prose(500).encode()
    assert [round(float(limit), 6) for limit in bands.band(1000)] == [0.3, 0.8]
    ratios, _, _, chunk_counts, _, _ = bands.measure(
        [text[:999], text[:1000], text[:2001]]
    )
    assert chunk_counts == (0, 1, 3)
    assert (
        ratios[1]
        == len(zstandard.ZstdCompressor(write_content_size=False).compress(text[:1000]))
        / 1000
    )


def test_fitted_bands_reject_lightly_padded_text_and_keep_prose_in_every_script(
    spark, tmp_path
):
    # All texts are synthetic: Latin prose, the same prose mapped to other scripts, and deliberately padded prose.
    cyrillic, chinese = (
        {letter: start + letter for letter in range(97, 123)}
        for start in (0x3CF, 0x4E00)
    )
    latin = [
        generate_prose(n_words, 1000 * n_words + seed)
        for n_words in (150, 300, 600, 1200, 2400)
        for seed in range(30)
    ]
    clean = [
        *latin,
        *(text.translate(cyrillic) for text in latin),
        latin[-1].translate(chinese),
        generate_prose(50_000),
    ]
    padded = [
        generate_prose(n_words).replace(" ", "$$$ ") for n_words in (400, 1500, 20_000)
    ]
    low_quality = [
        *padded,
        *[padded[1]] * 100,
        *(replace_random_words(padded[0], 1, seed) for seed in range(100)),
    ]
    result_df = jobs.check_quality_rules(
        spark, write_folder(tmp_path, documents=document_rows(clean + low_quality))
    )
    assert collect_column(result_df, "reason", "doc_id") == [None] * len(clean) + [
        "repetitive"
    ] * len(low_quality)


def test_fit_narrows_bands_only_for_observed_lengths(spark):
    texts = [generate_prose(600, seed) for seed in range(40)]
    bands = fit_bands(make_df(spark, "text string", [(text,) for text in texts]))
    ratios = bands.ratios([text.encode() for text in texts])
    low, high = bands.band(len(texts[0]))
    assert 0.9 * min(ratios) < low < min(ratios) and max(ratios) < high
    assert bands.band(65536) == CompressionBands().band(65536)


def test_bands_tighten_gradually_with_sample_size(spark):
    def fit_lower_bound(sample_size: int) -> float:
        texts = [(generate_prose(600, seed),) for seed in range(sample_size)]
        return float(
            fit_bands(make_df(spark, "text string", texts)).band(
                len(generate_prose(600))
            )[0]
        )

    bound_0, bound_10, bound_19, bound_20 = map(fit_lower_bound, (0, 10, 19, 20))
    assert bound_0 + 0.05 < bound_10 < bound_20 - 0.05
    assert abs(bound_20 - bound_19) < 0.08 * (bound_20 - bound_0)
