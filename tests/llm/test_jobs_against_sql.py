"""Test the deduplication jobs against their reference SQL queries."""

import duckdb
import pytest

from epitally.llm import jobs, jobs_sql
from tests.support import assert_same_rows

EXPECTED_SQL_BY_JOB = {
    jobs.exact_duplicates: jobs_sql.EXACT_DEDUP_SQL,
    jobs.near_duplicates: jobs_sql.NEAR_DEDUP_SQL,
    jobs.repeated_lines: jobs_sql.LINE_DEDUP_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, job):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        expected = connection.sql(EXPECTED_SQL_BY_JOB[job]).to_arrow_table()
    assert_same_rows(job(spark, small_dir), expected)
