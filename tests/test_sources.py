"""I/O tests for raw folders, CSV files, stored tables and the shared folder. All text is synthetic."""

import csv
import io
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from crowdtide import runtime, schemas
from crowdtide.errors import CrowdtideError
from crowdtide.operators import series
from crowdtide.plans import ingestion, sentiment, signals
from crowdtide.sources import (
    csv_files,
    filesystem,
    folders,
    listing,
    readings,
    sinks,
    snapshots,
)
from crowdtide.sources.store import KEEP_VERSIONS_SETTING, StoredTable
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    collect_column,
    configured,
    day,
    make_df,
    hour,
    read_csv,
    read_table,
    records,
    write_files,
    write_table,
)

FIELDS = st.text('ab ,"\r\n\\é#', max_size=6)
TABLES = st.lists(st.tuples(FIELDS, FIELDS, FIELDS), max_size=5)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(TABLES, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])),
        min_size=15,
        max_size=30,
    )
)
def test_csv_writer_output_round_trips(spark, files):
    raw_files, expected_rows = [], []
    for file_index, (rows, quoting) in enumerate(files):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([("c", "unused", "a"), *rows])
        raw_files.append((str(file_index), buffer.getvalue()))
        expected_rows += [(str(file_index), a or None, c or None) for c, _, a in rows]
    schema = schemas.build_schema({"a": schemas.STRING, "c": schemas.STRING})
    actual_df = csv_files.read_table(
        make_df(spark, schemas.RAW_FILE, raw_files), schema, {"c": "renamed"}
    )
    assert_same_rows(
        actual_df,
        make_df(spark, "file_path string, a string, renamed string", expected_rows),
    )


def test_csv_sink_preserves_text_nulls_and_numbers(spark, tmp_path):
    texts = [*awkward_data.BODIES, "NA", "#", '""', "\r"]
    df = make_df(
        spark,
        "text string, n double, at timestamp",
        [(t, n / 7, hour(n / 7)) for n, t in enumerate(texts)],
    )
    sinks.write_table(df, f"{tmp_path}/out", order=["n"])
    assert records(
        sinks.read_dataset(spark, f"{tmp_path}/out", df.schema), "n"
    ) == records(df, "n")
    assert [row["text"] or None for row in read_csv(tmp_path / "out")] == [
        text or None for text in texts
    ]


def test_existing_dataset_is_not_overwritten(spark, tmp_path):
    sinks.write_table(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_table(spark.range(1), f"{tmp_path}/out")
    assert len(read_csv(tmp_path / "out")) == 3


@pytest.fixture(scope="module")
def real_folders(tmp_path_factory, awkward):
    """Write the edge-case raw files as directory trees instead of tables."""
    data_dir = tmp_path_factory.mktemp("real folders")
    write_files(data_dir / "snapshot_files", awkward_data.SNAPSHOT_FILES)
    write_files(data_dir / "market_files", awkward_data.MARKET_FILES)
    return write_table(data_dir, "model_weights", read_table(awkward, "model_weights"))


@pytest.mark.parametrize(
    "job",
    [
        ingestion.audit_snapshot_files,
        ingestion.ingest_snapshot_files,
        ingestion.read_price_files,
        signals.evaluate_daily_signals,
        sentiment.batch_folder_sentiment,
    ],
    ids=lambda job: job.__name__,
)
def test_folder_and_table_inputs_give_same_results(spark, awkward, real_folders, job):
    assert_same_rows(job(spark, real_folders), job(spark, awkward))


@pytest.fixture
def every_file_is_large(spark, monkeypatch):
    """Lower the size thresholds so that small files are read in chunks, across multiple input splits."""
    monkeypatch.setattr(folders, "PIECE_BYTES", 30)
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4_000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        yield


@pytest.mark.parametrize(
    "job",
    [
        ingestion.audit_snapshot_files,
        ingestion.ingest_snapshot_files,
        ingestion.read_price_files,
    ],
    ids=lambda job: job.__name__,
)
def test_chunked_reads_match_whole_file_reads(
    spark, awkward, real_folders, every_file_is_large, job
):
    assert_same_rows(job(spark, real_folders), job(spark, awkward))


def test_chunking_preserves_record_boundaries_with_arbitrary_quoting(
    spark, tmp_path, every_file_is_large, every_key_is_hot, monkeypatch
):
    monkeypatch.setattr(series, "MAX_SERIES_ROWS", 500)
    rng = random.Random(4)
    files = [
        (f"{n}.csv", "".join(rng.choices('aa,,""\n\r', k=9_000 // n)) + "\n")
        for n in range(1, 30)
    ]
    write_files(tmp_path, files)
    chunks_df = runtime.materialize(folders.read_folder(spark, str(tmp_path)))
    assert chunks_df.count() > 10 * len(files)
    schema = schemas.build_schema({"a": schemas.STRING})
    actual_df, expected_df = (
        csv_files.parse_csv_records(df, schema)
        for df in (chunks_df, make_df(spark, schemas.RAW_FILE, files))
    )
    assert_same_rows(actual_df, expected_df)


def test_invalid_utf8_marks_file_unreadable_regardless_of_size(
    spark, tmp_path, every_file_is_large
):
    # The 0xff byte is intentionally invalid UTF-8.
    valid_csv = awkward_data.HEADER.encode() + b"t,b,True,1,\n" * 20
    for name, content in {
        "small.csv": b"a\xff\n",
        "large.csv": valid_csv + b"\xff\n" + valid_csv,
        "sound.csv": valid_csv,
    }.items():
        (tmp_path / name).write_bytes(content)
    audit_df = snapshots.audit_files(
        snapshots.parse_snapshot_records(folders.read_folder(spark, str(tmp_path)))
    )
    assert [tuple(row.values()) for row in records(audit_df, "file_path")] == [
        ("large.csv", "unreadable", 0, 0),
        ("small.csv", "unreadable", 0, 0),
        ("sound.csv", "ok", 20, 0),
    ]


def test_reads_hidden_files_but_skips_spark_marker_files(spark, tmp_path):
    files = {
        "ETH/_x 1%.csv": "x",
        "ETH/_old/deep/y.csv": "y",
        "ETH/a/.z.csv": "",
        "ETH/.notes": None,
        "ETH/a.csv": "a",
    }
    markers = dict.fromkeys(
        ["ETH/_SUCCESS", "ETH/.b.csv.crc", "ETH/_temporary/0/part-0.csv"], "marker"
    )
    write_files(tmp_path, (files | markers).items())
    assert dict(folders.read_folder(spark, str(tmp_path), ["ETH"]).collect()) == files


def test_large_hidden_files_are_listed_on_executors_and_read_in_chunks(
    spark, tmp_path, every_file_is_large, monkeypatch
):
    monkeypatch.delattr(filesystem, "walk")
    text = (
        '"a",b\r\n'
        + "".join(f'"é\n{n}",{"x" * n * n}\n' for n in range(9))
        + "last,row"
    )
    write_files(tmp_path, [("_old/big 1%.csv", f"\N{BYTE ORDER MARK}{text}")])
    chunks_df = runtime.materialize(folders.read_folder(spark, str(tmp_path)))
    assert chunks_df.count() > 5
    schema = schemas.build_schema({"a": schemas.STRING, "b": schemas.STRING})
    whole_file_df = make_df(spark, schemas.RAW_FILE, [("_old/big 1%.csv", text)])
    assert_same_rows(
        csv_files.parse_csv_records(chunks_df, schema),
        csv_files.parse_csv_records(whole_file_df, schema),
    )


def test_io_error_on_hidden_file_fails_task(spark, tmp_path):
    write_files(tmp_path, [("_a.csv", "a")])
    files_df = folders.read_folder(spark, str(tmp_path))
    (tmp_path / "_a.csv").unlink()
    assert collect_column(files_df, "file_text") == [None]
    (tmp_path / "_a.csv").mkdir()
    with pytest.raises(Exception, match="is a directory"):
        files_df.collect()


def test_reads_filesystem_that_executors_cannot_list(
    spark, tmp_path, every_file_is_large
):
    files = {
        "a [1] 5%.csv": "a",
        "deep/blank.csv": "",
        ".notes": None,
        "large.csv": "a\n" + "b" * 40 + "\n",
    }
    write_files(tmp_path, files.items())
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./in", tmp_path.as_uri()
    )
    assert dict(folders.read_folder(spark, "viewfs://mounted/in").collect()) == files


def test_files_pruned_by_path_filter_are_not_opened(spark, tmp_path):
    write_files(
        tmp_path,
        [
            ("batches/eth/2025-01-01/a.csv", "a trap"),
            ("batches/eth/2025-01-02/a.csv", "ok"),
        ],
    )
    files_df = snapshots.filter_dated_files(folders.read_folder(spark, str(tmp_path)))
    (tmp_path / "batches/eth/2025-01-01/a.csv").unlink()
    (tmp_path / "batches/eth/2025-01-01/a.csv").mkdir()
    assert collect_column(files_df.filter("snap_date > '2025-01-01'"), "file_text") == [
        "ok"
    ]
    assert (
        collect_column(files_df.select("snap_date"), "snap_date", "snap_date")[0].day
        == 1
    )
    with pytest.raises(Exception, match="is a directory"):
        files_df.collect()


def test_file_renamed_after_listing_does_not_fail_job(spark, tmp_path):
    write_files(
        tmp_path, [("a.csv", awkward_data.HEADER), ("b.csv.tmp", awkward_data.HEADER)]
    )
    audit_df = snapshots.audit_files(
        snapshots.parse_snapshot_records(folders.read_folder(spark, str(tmp_path)))
    )
    (tmp_path / "b.csv.tmp").rename(tmp_path / "b.csv")
    assert collect_column(audit_df, "status", "file_path") == ["ok", "ignored"]


def test_each_manifest_file_has_one_audit_row_even_if_deleted_or_truncated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "PIECE_BYTES", 100)
    small_csv, large_csv = (
        awkward_data.HEADER + "t,b,True,1,\n" * count for count in (1, 20)
    )
    files = {
        "gone.csv": small_csv,
        "large gone.csv": large_csv,
        "large.csv": large_csv,
        "lines.csv": "\n" * 200,
        "cut.csv": large_csv,
    }
    write_files(
        tmp_path,
        (
            files | {"file=parts.csv/part-0": small_csv, "file=parts.csv/part-1": ""}
        ).items(),
    )
    manifest_df = folders.build_manifest(spark, str(tmp_path))
    for name in ("gone.csv", "large gone.csv"):
        (tmp_path / name).unlink()
    write_files(tmp_path, [("cut.csv", ""), ("later.csv", small_csv)])
    audit_df = snapshots.audit_files(
        snapshots.parse_snapshot_records(
            folders.read_manifest_files(manifest_df, str(tmp_path))
        )
    )
    assert [tuple(row.values())[:3] for row in records(audit_df, "file_path")] == [
        ("cut.csv", "empty", 0),
        ("gone.csv", "unreadable", 0),
        ("large gone.csv", "unreadable", 0),
        ("large.csv", "ok", 20),
        ("lines.csv", "empty", 0),
        ("parts.csv", "ok", 1),
    ]


def test_large_directory_tree_is_listed_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 2)
    paths = sorted(
        f"{coin}/{date}/{name}.csv"
        for coin in "abc"
        for date in range(4)
        for name in "xy"
    )
    write_files(tmp_path, [(path, "") for path in paths])
    assert (
        collect_column(
            folders.build_manifest(spark, str(tmp_path)), "file_path", "file_path"
        )
        == paths
    )


def test_byte_order_mark_is_stripped(spark, tmp_path):
    write_files(tmp_path, [("a.csv", "\N{BYTE ORDER MARK}title")])
    assert collect_column(folders.read_folder(spark, str(tmp_path)), "file_text") == [
        "title"
    ]


@pytest.fixture
def table(spark, tmp_path):
    schema = schemas.build_schema(
        {"key": schemas.STRING, "date": schemas.DATE, "version": schemas.INT}
    )
    return StoredTable(spark, str(tmp_path), schema, ("key", "date"), "date")


def test_upsert_rewrites_only_affected_partitions(spark, table):
    assert table.read().isEmpty()
    table.upsert(
        make_df(
            spark, table.schema, [("a", day(0), 5), ("a", day(1), 5), ("b", day(1), 5)]
        )
    )
    folders_before = table.folders()
    assert table.upsert(
        make_df(spark, table.schema, [("a", day(1), 1), ("c", day(1), 1)])
    ) == [str(day(1))]
    assert collect_column(table.read(), "version", "date", "key") == [5, 1, 5, 1]
    assert table.folders()[str(day(0))] == folders_before[str(day(0))]
    assert table.superseded() == [f"{table.path}/{folders_before[str(day(1))]}"]

    table.upsert(
        make_df(spark, table.schema, [("a", day(1), 3), ("b", day(1), 3)]),
        version="version",
    )
    assert collect_column(table.read(), "version", "date", "key") == [5, 3, 5, 1]
    assert table.upsert(make_df(spark, table.schema, [])) == []


def test_new_daily_results_for_one_coin_rewrite_only_its_bucket(spark, tmp_path):
    results_table = readings.results_table(spark, str(tmp_path))
    rows = [
        (f"coin{n // 2}", day(0), f"{n}.csv", "0100", 1, *[0.5] * 6) for n in range(20)
    ]
    readings.write_daily_results(
        make_df(spark, results_table.schema, rows[1:]), results_table
    )
    folders_before = results_table.folders()
    assert readings.write_daily_results(
        make_df(spark, results_table.schema, rows[:1]), results_table
    ) == [str(day(0))]
    assert (
        len(folders_before) > 3
        and len(results_table.folders().items() - folders_before.items()) == 1
    )
    assert_same_rows(results_table.read(), make_df(spark, results_table.schema, rows))


def test_upsert_filesystem_calls_do_not_grow_with_commit_history(
    spark, table, tmp_path, monkeypatch
):
    calls = []
    update_df = make_df(spark, table.schema, [("a", day(0), 1)])
    for name in ("exists", "list_names", "read_text"):
        original = getattr(filesystem, name)
        monkeypatch.setattr(
            filesystem,
            name,
            lambda _, path, original=original: calls.append(path)
            or original(spark, path),
        )

    def count_calls_per_upsert() -> int:
        table.upsert(update_df)
        calls.clear()
        table.upsert(update_df)
        assert f"{table.path}/commits" not in calls
        return len(calls)

    baseline_count = count_calls_per_upsert()
    latest_commit = (tmp_path / "commits/0000000002.json").read_text()
    write_files(
        tmp_path / "commits",
        [(f"{commit_id:010d}.json", latest_commit) for commit_id in range(3, 1000)],
    )
    assert count_calls_per_upsert() == baseline_count
    assert (tmp_path / "commits/0000001001.json").exists()


def test_retention_expires_only_versions_written_by_current_run(spark, table):
    replace(table).upsert(make_df(spark, table.schema, [("a", day(0), 0)]))
    version_folders = [*table.folders().values()]
    with configured(spark, {KEEP_VERSIONS_SETTING: 1}):
        for version in (1, 2, 3):
            table.upsert(make_df(spark, table.schema, [("a", day(0), version)]))
            version_folders += table.folders().values()
    assert [Path(table.path, folder).exists() for folder in version_folders] == [
        True,
        False,
        True,
        True,
    ]
    assert collect_column(table.read(), "version") == [3]


def test_uncommitted_upsert_is_not_visible(spark, table, crash_before_commit):
    table.upsert(make_df(spark, table.schema, [("a", day(0), 1)]))
    update_df = make_df(spark, table.schema, [("a", day(0), 2), ("a", day(1), 2)])
    with crash_before_commit():
        table.upsert(update_df)
    assert collect_column(table.read(), "version") == [1]
    table.upsert(update_df)
    assert collect_column(table.read(), "version") == [2, 2]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.create_text(spark, f"{tmp_path}/a/b", "é")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, f"{tmp_path}/a/b", "other")
    assert filesystem.read_text(spark, f"{tmp_path}/a/b") == "é"


def test_checkpoints_and_default_output_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    runtime.materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert runtime.output_folder(spark, None).startswith(f"file:{shared_dir}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(CrowdtideError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(fake_spark)
