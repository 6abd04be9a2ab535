"""Maintain each county's latest counts from an update feed with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epitally.functions.expressions import named_columns
from epitally.sources.stored_tables import VersionedTable
from epitally.streaming.job import StreamJob
from epitally.study.trends import COUNTY_KEY

_SCHEMA = (
    "state STRING, county STRING, update_id BIGINT, date DATE, fips BIGINT, cases BIGINT, "
    "deaths BIGINT, published_at TIMESTAMP, updates BIGINT"
)


class LatestCountStream(StreamJob):
    """Upserts one row per county with its latest update and its distinct update count.

    Updates are ordered by date, then publication time, then ID, so a late revision of an old date
    never overwrites a newer date. Each micro-batch writes only its own latest rows, which are
    merged with earlier ones on read or compaction. Spark's state store holds only the IDs seen.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.latest = VersionedTable(spark, f"{folder}/latest", _SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_updates = stream_df.dropna(subset=[*COUNTY_KEY, "date"])
        return valid_updates.mapInArrow(
            _deduplicate_batches, valid_updates.schema
        ).dropDuplicates(["update_id"])

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if self.latest.has(tag):
            # A replayed micro-batch must be fully consumed for Spark to commit the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        self.latest.log(
            batch_df.select("*", *named_columns(updates="1L")),
            _select_latest_updates,
            tag,
        )
        self.latest.remove_superseded()

    def result(self) -> DataFrame:
        return _select_latest_updates(self.latest.read()).drop("published_at")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle sends all copies of an update to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["update_id"].to_numpy(), return_index=True)[1])


def _select_latest_updates(updates: DataFrame) -> DataFrame:
    latest_expr = """max_by(struct(update_id, date, fips, cases, deaths, published_at),
                       struct(date, published_at, update_id))"""
    return (
        updates.groupBy(*COUNTY_KEY)
        .agg(*named_columns(winner=latest_expr, updates="sum(updates)"))
        .select(*COUNTY_KEY, "winner.*", "updates")
    )
