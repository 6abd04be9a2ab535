"""Streaming jobs over the input table directories.

Each job processes the available files and returns the stored result. Rerunning with the same
``store`` processes only new files; setting ``every`` to a trigger interval (e.g. '1 minute') keeps
the job running. ``store`` defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sources.storage import make_scratch_path
from epitally.sources.tables import read_tables, stream_table
from epitally.streaming.county_reports import CountyFeatureStream, CountyShareStream
from epitally.streaming.death_metric import DeathMetricStream
from epitally.streaming.deliveries import CountyIngestStream
from epitally.streaming.latest_counts import LatestCountStream


def stream_county_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming county CSV lines, quarantine invalid ones, and count outcomes per file."""
    job = CountyIngestStream(
        spark, store or make_scratch_path(spark, "delivery-stream")
    )
    return job.run(stream_table(spark, data_dir, "county_csv_lines"), every)


def stream_county_shares(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append shares and mask survey responses for incoming county reports to a stored table."""
    masks, states = read_tables(spark, data_dir, "masks", "states")
    job = CountyShareStream(
        store or make_scratch_path(spark, "share-stream"), masks, states
    )
    return job.run(stream_table(spark, data_dir, "counties"), every)


def stream_county_features(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each state's county and mask features from incoming county reports."""
    masks, states = read_tables(spark, data_dir, "masks", "states")
    job = CountyFeatureStream(
        store or make_scratch_path(spark, "feature-stream"), masks, states
    )
    return job.run(stream_table(spark, data_dir, "counties"), every)


def stream_death_metric(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each state's death metric from possibly out-of-order state reports."""
    job = DeathMetricStream(
        spark, store or make_scratch_path(spark, "death-metric-stream")
    )
    return job.run(stream_table(spark, data_dir, "states"), every)


def stream_latest_county_counts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Consume the update feed and maintain a table of the latest counts for each county."""
    job = LatestCountStream(
        spark, store or make_scratch_path(spark, "latest-count-stream")
    )
    return job.run(stream_table(spark, data_dir, "county_updates"), every)
