"""Test that streaming matches batch results despite out-of-order rows and mid-batch failures."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epitally.plans import extracts_sql, features_sql, ingest_sql, streams
from epitally.plans.streams_sql import (
    DEATH_METRIC_WITH_COVERAGE,
    FILE_ROW_COUNTS,
    LATEST_COUNTY_COUNTS,
)
from epitally.session import create_small_dataframe
from epitally.sources import stored_tables
from epitally.sources.county_lines import CountyIngestStore
from epitally.sources.tables import resolve_table_names, stream_table
from epitally.streaming.death_metric import DeathMetricStream
from tests import made_up_tables
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


class SimulatedStreamSource:
    """File source that delivers one table's rows in random order across several batches."""

    def __init__(self, folder: Path, table: str, num_batches: int):
        self.folder, self.deliveries = folder, num_batches
        self.rows = {}
        folder.mkdir()
        for name, rows in made_up_tables.make_edge_case_tables().items():
            if name in resolve_table_names(table):
                (folder / f"{name}.parquet").mkdir()
                self.rows[name] = random.Random(0).sample(rows, len(rows))
            else:
                pq.write_table(
                    made_up_tables.make_arrow_table(name, rows),
                    folder / f"{name}.parquet",
                )

    def deliver(self, batch_id: int) -> str:
        for name, rows in self.rows.items():
            batch = made_up_tables.make_arrow_table(
                name, rows[batch_id :: self.deliveries]
            )
            pq.write_table(
                batch, self.folder / f"{name}.parquet" / f"{batch_id}.parquet"
            )
        return str(self.folder)


def inject_write_failure(monkeypatch, fail_after_write: bool):
    """Make the job fail immediately before or after it writes the next new directory."""
    write_once = stored_tables.write_once

    def failing_write(*args):
        if fail_after_write and write_once(*args) is None:
            return None
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(stored_tables, "write_once", failing_write)


@pytest.mark.parametrize(
    ("job", "table", "outputs", "sql"),
    [
        (streams.stream_county_csv_ingest, "county_csv_lines", 3, FILE_ROW_COUNTS),
        (
            streams.stream_county_features,
            "counties",
            1,
            features_sql.COUNTY_FEATURES_SQL,
        ),
        (streams.stream_death_metric, "states", 3, DEATH_METRIC_WITH_COVERAGE),
        (
            streams.stream_latest_county_counts,
            "county_updates",
            1,
            LATEST_COUNTY_COUNTS,
        ),
    ],
    ids=["deliveries", "features", "death metric", "latest counts"],
)
def test_exactly_once_output_with_failures_before_and_after_each_write(
    spark, awkward_dir, tmp_path, job, table, outputs, sql
):
    source = SimulatedStreamSource(tmp_path / "data", table, 3)
    store_dir = str(tmp_path / "store")
    job(spark, source.deliver(0), store_dir)
    data_dir = source.deliver(1)
    for fail_after_write in [False, *[True] * outputs]:
        with pytest.MonkeyPatch.context() as patch:
            inject_write_failure(patch, fail_after_write)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job(spark, data_dir, store_dir)
    assert_same_rows(
        job(spark, source.deliver(2), store_dir), run_sql(sql, awkward_dir)
    )
    assert_same_rows(job(spark, data_dir, store_dir), run_sql(sql, awkward_dir))
    if table == "county_csv_lines":
        outcomes_df = CountyIngestStore(spark, store_dir).outcomes()
        assert_same_rows(
            outcomes_df, run_sql(ingest_sql.CSV_PARSE_RESULTS_SQL, awkward_dir)
        )


def test_replayed_batch_does_not_duplicate_shares(spark, awkward_dir, tmp_path):
    source = SimulatedStreamSource(tmp_path / "data", "counties", 3)
    store_dir = tmp_path / "store"
    for batch_id in (0, 1):
        streams.stream_county_shares(spark, source.deliver(batch_id), str(store_dir))
    # Simulate a crash between writing the second batch and committing it to the checkpoint.
    for name in ("1", ".1.crc"):
        (store_dir / "progress" / "commits" / name).unlink()
    result_df = streams.stream_county_shares(spark, source.deliver(2), str(store_dir))
    assert_same_rows(result_df, run_sql(extracts_sql.COUNTY_SHARES_SQL, awkward_dir))


def test_stream_processes_backlog_in_batches_and_removes_old_versions(
    spark, awkward_dir, tmp_path
):
    source = SimulatedStreamSource(tmp_path / "data", "states", 4)
    job = DeathMetricStream(spark, str(tmp_path / "store"))
    for batch_id in range(4):
        source.deliver(batch_id)
    query = job.start(
        stream_table(spark, str(source.folder), "states", batch_bytes=1), "0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.reports.tags() == job.metric.tags() == ["2", "3"]
    assert_same_rows(job.result(), run_sql(DEATH_METRIC_WITH_COVERAGE, awkward_dir))


def test_late_report_rewrites_only_its_quarter_partition(spark, tmp_path):
    def make_reports(*months_and_deaths):
        rows = [
            ("A", date(2021, month, 1), deaths) for month, deaths in months_and_deaths
        ]
        return create_small_dataframe(
            spark, rows, "state STRING, date DATE, deaths BIGINT"
        )

    job = DeathMetricStream(spark, str(tmp_path))
    job.apply(make_reports((1, 0), (2, 10), (5, 16), (12, 30)), "on-time")
    assert collect_sorted_tuples(job.result()) == [("A", 4, date(2021, 12, 1), 3, 10)]
    job.apply(make_reports((4, None)), "late")
    assert [
        row[1].month for row in collect_sorted_tuples(job.reports.read_changed("late"))
    ] == [4, 5]
    assert collect_sorted_tuples(job.result()) == [("A", 5, date(2021, 12, 1), 2, 12)]


def test_missing_data_dir_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_death_metric(spark, str(tmp_path / "missing"))
