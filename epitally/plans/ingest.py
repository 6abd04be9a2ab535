"""Batch jobs that load or update stored tables and return the resulting contents.

Each job is safe to rerun on the same ``store``. Input that would be skipped as already ingested is
rejected if its files have changed. Without a ``store``, a job uses a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.expressions import named_columns
from epitally.session import cached
from epitally.sources.county_lines import CountyIngestStore, parse_lines
from epitally.sources.storage import make_scratch_path
from epitally.sources.stored_tables import VersionedTable
from epitally.sources.tables import (
    COUNTY_SCHEMA,
    YEARLY_COUNTY_TABLES,
    read_table,
    read_tables,
    compute_table_fingerprint,
)
from epitally.study.stores import CountyFeatureStore, CountySeries


def county_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    delivery: str = "first",
) -> DataFrame:
    """Parse the raw county CSV lines, quarantine malformed ones and return each line's outcome.

    Each ``delivery`` name is ingested once per store; new data needs a new name.
    """
    ingest_store = CountyIngestStore(
        spark, store or make_scratch_path(spark, "county-deliveries")
    )
    with cached(
        parse_lines(read_table(spark, data_dir, "county_csv_lines"))
    ) as parsed_df:
        ingest_store.store(
            parsed_df,
            delivery,
            compute_table_fingerprint(spark, data_dir, "county_csv_lines"),
        )
    return ingest_store.outcomes()


def union_yearly(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Union the yearly county tables and overwrite the stored time series."""
    table = VersionedTable(
        spark, store or make_scratch_path(spark, "county-rows"), COUNTY_SCHEMA
    )
    table.write(read_table(spark, data_dir, "counties"), f"load-{uuid.uuid4().hex}")
    return table.read()


def county_updates_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert revised and late-arriving rows into the stored county time series."""
    counties_df, updates_df = read_tables(spark, data_dir, "counties", "county_updates")
    series = CountySeries(spark, store or make_scratch_path(spark, "county-series"))
    series.start_from(
        counties_df, compute_table_fingerprint(spark, data_dir, "counties")
    )
    series.merge(updates_df)
    return series.read()


def incremental_county_features(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Add each yearly county table to the feature store and return a snapshot after each year."""
    masks_df, states_df = read_tables(spark, data_dir, "masks", "states")
    feature_store = CountyFeatureStore(
        spark, store or make_scratch_path(spark, "county-features")
    )
    snapshots = []
    for year, table in YEARLY_COUNTY_TABLES.items():
        fingerprint = compute_table_fingerprint(spark, data_dir, table)
        feature_store.add(
            table, read_table(spark, data_dir, table), masks_df, states_df, fingerprint
        )
        snapshots.append(
            feature_store.features(through=table).select(
                *named_columns(through_year=str(year)), "*"
            )
        )
    return reduce(DataFrame.union, snapshots)
