"""Tests that compare jobs with their reference SQL on sample data plus edge cases, and run them on empty tables."""

import pytest

from crowdtide import cli
from crowdtide.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, document_rows, run_sql, write_folder

SQL_BY_JOB = {
    jobs.archive_pages: jobs_sql.ARCHIVED_PAGES,
    jobs.check_quality_rules: jobs_sql.TEXT_STATISTICS,
    jobs.deduplicate_lines: jobs_sql.DEDUPLICATED_LINES,
    jobs.report_contamination: jobs_sql.CONTAMINATION,
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.describe_prefix_trie: jobs_sql.PREFIX_TRIE,
}
JOBS_WITHOUT_SQL = [
    jobs.tokenize_documents,
    jobs.plan_domain_mixture,
    jobs.score_documents,
    jobs.group_by_simhash,
    jobs.group_spellings,
]


@pytest.fixture(scope="module")
def data_dir(spark, tiny, tmp_path_factory):
    def read_rows(table_name: str) -> list[tuple]:
        return [tuple(row.values()) for row in read_table(tiny, table_name).to_pylist()]

    edge_cases = EDGE_CASE_TEXTS * 5
    return write_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=read_rows("documents")
        + document_rows(edge_cases, lang=None, first_id=1000),
        pages=read_rows("pages")
        + [(1000 + n, None, text) for n, text in enumerate(edge_cases)],
        benchmark=read_rows("benchmark") + list(enumerate(EDGE_CASE_TEXTS, start=99)),
        conversations=read_rows("conversations")
        + [(1000 + n % 14, n // 20 or None, None, t) for n, t in enumerate(edge_cases)],
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert_same_rows(job(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize("job", [*SQL_BY_JOB, *JOBS_WITHOUT_SQL])
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_folder(tmp_path)).collect() == []


def test_job_runs_from_cli(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, documents=document_rows(["a b c d"]), benchmark=[(1, "b c x")]
    )
    argv = [
        "report_contamination",
        data_dir,
        "--width",
        "2",
        "--save",
        f"{data_dir}/found.parquet",
    ]
    assert cli.main(argv, [jobs]) == 0
    assert read_table(data_dir, "found")["n_hit"].to_pylist() == [2]
