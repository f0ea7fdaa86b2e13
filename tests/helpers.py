"""Helpers for building small test inputs and comparing results."""

import contextlib
import datetime
import json
import math
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from crowdtide import schemas

START = datetime.datetime(2025, 10, 30, tzinfo=datetime.UTC)


def hour(offset: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=offset)


def day(offset: int) -> datetime.date:
    return START.date() + datetime.timedelta(days=offset)


def post(
    row_id: int, body: str | None, file_name: str = f"x_{day(0)}_0100.csv"
) -> tuple:
    return (row_id, "eth", "a", file_name, None, body, True, 3, None, hour(0))


def make_failing_scorer(fail_on: str, log_dir: Path | None = None):
    """Build a stub scorer that predicts the second label and fails any batch with a text containing ``fail_on``.

    Successfully scored texts are logged to ``log_dir``, if given, and can be read back with ``read_scored_texts``.
    """

    def load(labels):
        def score(texts):
            if any(fail_on in text for text in texts.to_pylist()):
                raise RuntimeError(f"cannot read {fail_on}")
            if log_dir:
                log_dir.mkdir(exist_ok=True)
                (log_dir / uuid.uuid4().hex).write_text(json.dumps(texts.to_pylist()))
            return np.tile(np.eye(len(labels))[1], (len(texts), 1))

        return score

    return load


def read_scored_texts(log_dir: Path) -> list[str]:
    return sorted(
        text for path in log_dir.glob("*") for text in json.loads(path.read_text())
    )


@contextlib.contextmanager
def configured(spark, settings: dict):
    """Temporarily override Spark settings, resetting them to their defaults on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextlib.contextmanager
def shuffled_bytes(spark):
    """Yield a list that is populated on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    write_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield write_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    write_bytes += [
        store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stage_ids
    ]
    assert write_bytes


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, schema: str | StructType, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows))


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns. Timestamps are returned in UTC."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[col] for col in sort_cols]
    )


def collect_column(df: DataFrame, col: str, *sort_cols: str) -> list:
    return [row[col] for row in records(df, *sort_cols)]


def write_table(folder: Path, name: str, rows, part: str = "part-0") -> str:
    """Add a Parquet file to an input table and return the data directory."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(schemas.TABLE_SCHEMAS[name], rows)
    )
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it atomically, since a streaming query may be watching the directory.
    pq.write_table(table, folder / ".arriving")
    (folder / ".arriving").rename(folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_files(folder: Path, files) -> None:
    """Write (path, text) pairs to disk. If the text is None, write invalid UTF-8 bytes instead."""
    for path, text in files:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"\xff\xfe\xfd" if text is None else text.encode())


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def read_csv(path: Path | str) -> list[dict]:
    """Read a CSV dataset in file order, using DuckDB as a reader independent of Spark."""
    with duckdb.connect() as connection:
        options = "header = true, union_by_name = true, escape = '\"', quote = '\"'"
        return pa.table(
            connection.sql(f"FROM read_csv('{path}/**/part-*.csv', {options})")
        ).to_pylist()


def read_report(folder: Path | str, name: str, key_col: str, value_col: str) -> dict:
    """Read a job's report as a dictionary mapping ``key_col`` to ``value_col``."""
    return {
        row[key_col]: row[value_col] for row in read_csv(f"{folder}/reports/{name}")
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float32_cols = {field.name for field in actual.schema if "float" in str(field.type)}
    float_cols = float32_cols | {
        field.name for field in actual.schema if "double" in str(field.type)
    }
    sort_cols = sorted(actual.column_names, key=float_cols.__contains__)
    actual_rows, expected_rows = (
        sorted(
            table.to_pylist(),
            key=lambda row: [(row[col] is None, row[col]) for col in sort_cols],
        )
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        for col in sort_cols:
            tolerance = 1e-7 if col in float32_cols else 1e-9
            assert left[col] == right[col] or _is_close(
                left[col], right[col], tolerance
            ), (col, left, right)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
