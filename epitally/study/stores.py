"""Stored tables that are updated incrementally as county data arrives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.expressions import named_columns
from epitally.functions.moments import Moments
from epitally.operators.upsert import apply_upserts
from epitally.sources.stored_tables import VersionedTable
from epitally.sources.tables import COUNTY_SCHEMA
from epitally.study.features import (
    COUNTY_FEATURES,
    COUNTY_MEASURES,
    compute_county_moments,
    build_feature_columns,
    pool_moments_by_state,
)
from epitally.study.pairing import filter_states_to_date_range


class CountySeries:
    """A merge-on-read table of county reports and their revisions.

    Each merge writes only the latest update per key in its batch, and updates are applied on read.
    Periodic compaction rewrites the series with all updates applied.
    """

    KEY = ("date", "state", "county")
    VERSION = ("published_at", "update_id")

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{COUNTY_SCHEMA}, update_id BIGINT, published_at TIMESTAMP"
        self.table = VersionedTable(spark, path, schema)

    def start_from(self, counties: DataFrame, source: str | None = None) -> None:
        """Load the original reports, including duplicates, unless the series already exists.

        Raises an error if the series was initialised from a different ``source``.
        """
        if not self.table.has("original", source) and not self.table.tags():
            null_version_columns = named_columns(
                update_id="bigint(NULL)", published_at="timestamp(NULL)"
            )
            self.table.write(
                counties.select("*", *null_version_columns), "original", source
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update per county and date, ignoring rows with a null key column.

        Updates may be duplicated or out of order; an older update never overwrites a newer one.
        """
        valid_updates = updates.dropna(subset=list(self.KEY))
        self.table.log(valid_updates, self._resolved, f"updates-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Return the current series; ``update_id`` is null in rows that were never revised."""
        return self._resolved(self.table.read()).drop("published_at")

    def _resolved(self, df: DataFrame) -> DataFrame:
        return apply_upserts(df, self.KEY, self.VERSION)


class CountyFeatureStore:
    """Stores the 14 county features per state, updated incrementally from batches of county rows.

    Each state's row also stores the underlying moments, so adding a batch reads that batch and
    those moments without rescanning earlier county rows.
    """

    _MOMENTS = ", ".join(map(Moments.schema, COUNTY_MEASURES))
    _FEATURES = ", ".join(f"{name} DOUBLE" for name in COUNTY_FEATURES)
    _SCHEMA = f"state STRING, pairs BIGINT, {_MOMENTS}, {_FEATURES}"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self._SCHEMA)

    def add(
        self,
        tag: str,
        counties: DataFrame,
        masks: DataFrame,
        states: DataFrame,
        source: str | None = None,
    ) -> None:
        """Update the features with a batch of county rows, unless ``tag`` is already committed.

        Raises an error if ``tag`` was committed from a different ``source``.
        """
        if self.table.has(tag, source):
            return
        batch_moments = compute_county_moments(
            counties, masks, filter_states_to_date_range(counties, states)
        )
        moments = pool_moments_by_state(
            self.table.read().drop(*COUNTY_FEATURES).unionByName(batch_moments)
        )
        self.table.write(
            moments.select("*", *build_feature_columns(COUNTY_MEASURES)), tag, source
        )

    def features(self, through: str | None = None) -> DataFrame:
        """Return ``state``, ``pairs`` and the features as of tag ``through`` (default: latest)."""
        return self.table.read(as_of=through).select("state", "pairs", *COUNTY_FEATURES)
