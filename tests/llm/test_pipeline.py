"""Tests that each pipeline stage removes only the test documents it is meant to filter out."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from crowdtide import runtime
from tests.helpers import make_arrow_table, collect_column, make_df, write_table
from tests.llm.corpus import (
    SCHEMAS,
    document_rows,
    replace_random_words,
    generate_prose,
    write_folder,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = document_rows(
        [generate_prose(200, seed) for seed in range(80)]
        + [None, "", generate_prose(30_000, 99)]
    )
    clean += document_rows(
        [generate_prose(200, seed, "de") for seed in range(15)], "de", first_id=100
    )
    # Generate synthetic low-quality documents by corrupting prose.
    low_quality = document_rows(
        [
            generate_prose(200, seed).upper().replace(" ", "$$$ ")
            for seed in range(200, 230)
        ],
        first_id=200,
    )
    duplicates = document_rows(
        [clean[0][1], replace_random_words(clean[1][1], 2, 0)], lang=None, first_id=300
    )
    contaminated = document_rows(
        [f"{generate_prose(170, 400)} {generate_prose(30, 401)}"], first_id=400
    )
    labels = [(row[0], 1, 0) for row in clean[40:]] + [
        (row[0], 0, 0) for row in low_quality[10:]
    ]
    data_dir = write_folder(
        tmp_path / "data", labels=labels, benchmark=[(1, generate_prose(30, 401))]
    )
    extra_cols = ["score", "kept", "contaminated", "rate", "copies", "n_tokens"]
    schema = StructType.fromDDL(
        SCHEMAS["documents"] + "".join(f", {name} string" for name in extra_cols)
    )
    rows = [
        (*row, *extra_cols)
        for row in [*clean, clean[2], *low_quality, *duplicates, *contaminated]
    ]
    write_table(Path(data_dir), "documents", make_arrow_table(schema, rows))
    monkeypatch.setattr(runtime, "output_folder", lambda *_: str(tmp_path))

    tokenized = corpus_pipeline.run(spark, data_dir).toArrow()
    filtered, deduplicated, decontaminated, mixed = (
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    clean_ids = [row[0] for row in clean]
    assert sorted(filtered["doc_id"].to_pylist()) == sorted(
        [*clean_ids, 2, 300, 301, 400]
    )
    assert sorted(deduplicated["doc_id"].to_pylist()) == [*clean_ids, 400]
    assert sorted(decontaminated["doc_id"].to_pylist()) == clean_ids
    assert {tuple(row.values()) for row in mixed.to_pylist()} < set(rows)
    assert mixed["lang"].to_pylist().count("de") == 15
    assert 25 < mixed["lang"].to_pylist().count("en") < 55
    german_stats = json.loads((tmp_path / "reports/mixture.json").read_text())["de"]
    assert german_stats == pytest.approx(
        dict.fromkeys(["available", "target", "expected"], 15 * 200), rel=0.01
    )
    assert sorted(tokenized["doc_id"].to_pylist()) == sorted(
        mixed["doc_id"].to_pylist()
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path)).collect() == []


def test_rare_language_is_fully_retained_without_shrinking_others(spark, tmp_path):
    languages = ["en"] * 150 + ["de"] * 50 + ["fr"]
    rows = [
        (n, generate_prose(100, n, lang), lang, None, None)
        for n, lang in enumerate(languages)
    ]
    data_dir = write_folder(tmp_path, labels=[(row[0], 1, 0) for row in rows])
    sampled_langs = collect_column(
        corpus_pipeline.balance_languages(
            spark, make_df(spark, SCHEMAS["documents"], rows), data_dir
        ),
        "lang",
    )
    assert (sampled_langs.count("fr"), sampled_langs.count("de")) == (1, 50)
    assert 95 < sampled_langs.count("en") < 120
