"""Streaming death metric over state reports that may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.arithmetic import ratio
from epitally.functions.expressions import named_columns
from epitally.operators.series import merge_reports, with_increments
from epitally.sources.stored_tables import VersionedTable
from epitally.streaming.job import StreamJob
from epitally.study.trends import STATE_KEY

_COVERAGE_SCHEMA = "state STRING, date_count BIGINT, last_date DATE, changes BIGINT"


class DeathMetricStream(StreamJob):
    """Incrementally updates each state's mean change in deaths.

    A late report between two others changes the increments on both sides, so ``reports`` must
    retain one deduplicated row per state and date. It is partitioned by calendar quarter, with a
    separate summary per state and quarter. A micro-batch recomputes only the affected quarters,
    and ``metric`` is aggregated from the summaries without rescanning older reports.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        report_schema = "state STRING, date DATE, deaths BIGINT"
        quarter_schema = f"{_COVERAGE_SCHEMA}, change BIGINT, first_deaths BIGINT, last_deaths BIGINT"
        self.reports = VersionedTable(
            spark, f"{folder}/reports", report_schema, _quarter_key_expr("date")
        )
        self.quarters = VersionedTable(
            spark, f"{folder}/quarters", quarter_schema, _quarter_key_expr("last_date")
        )
        self.metric = VersionedTable(
            spark, f"{folder}/metric", f"{_COVERAGE_SCHEMA}, deaths DOUBLE"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("state", "date", "deaths").dropna(
            subset=["state", "date"]
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.reports.merge(batch_df, _merge_state_reports, tag)
        self.quarters.write(_summarise_quarters(self.reports.read_changed(tag)), tag)
        self.metric.write(_combine_quarters(self.quarters.read()), tag)
        for table in (self.reports, self.quarters, self.metric):
            table.remove_superseded()

    def result(self) -> DataFrame:
        return self.metric.read()


def _quarter_key_expr(date: str) -> str:
    return f"(year({date}) * 10 + quarter({date}))"


def _merge_state_reports(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return merge_reports(stored.unionByName(arrived), STATE_KEY, ["deaths"])


def _summarise_quarters(reports: DataFrame) -> DataFrame:
    """Aggregate the increments and the first and last death counts per state and quarter."""
    group_keys = ["state", "quarter"]
    reports = reports.select("*", *named_columns(quarter=_quarter_key_expr("date")))
    aggregates = named_columns(
        date_count="count(*)",
        last_date="max(date)",
        changes="count(new_deaths)",
        change="coalesce(sum(new_deaths), 0)",
        first_deaths="min_by(deaths, date)",
        last_deaths="max_by(deaths, date)",
    )
    increments = with_increments(reports, group_keys, ["deaths"])
    return increments.groupBy(*group_keys).agg(*aggregates).drop("quarter")


def _combine_quarters(quarters: DataFrame) -> DataFrame:
    """Roll up quarterly summaries per state, including increments across quarter boundaries."""
    boundary_increment = (
        "first_deaths - lag(last_deaths) OVER (PARTITION BY state ORDER BY last_date)"
    )
    aggregates = named_columns(
        date_count="sum(date_count)",
        last_date="max(last_date)",
        changes="sum(changes) + count(across)",
        change="sum(change + coalesce(across, 0))",
    )
    state_totals = (
        quarters.select("*", *named_columns(across=boundary_increment))
        .groupBy("state")
        .agg(*aggregates)
    )
    return state_totals.select(
        "*", *named_columns(deaths=ratio("change", "changes"))
    ).drop("change")
