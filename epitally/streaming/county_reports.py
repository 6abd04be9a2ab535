"""Compute shares and features from streaming county reports and static mask and state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epitally.sources.stored_tables import AppendOnlyTable
from epitally.sources.tables import MASK_ANSWERS
from epitally.streaming.job import StreamJob
from epitally.study.pairing import (
    SHARE_EXPRESSIONS,
    county_shares,
    filter_states_to_date_range,
)
from epitally.study.stores import CountyFeatureStore


class CountyShareStream(StreamJob):
    """Stateless job that appends each report's shares and mask answers to a Parquet table."""

    def __init__(self, folder: str, masks: DataFrame, states: DataFrame):
        super().__init__(folder)
        numeric_fields = ", ".join(
            f"{name} DOUBLE" for name in (*SHARE_EXPRESSIONS, *MASK_ANSWERS)
        )
        schema = f"date DATE, state STRING, county STRING, {numeric_fields}"
        self.masks, self.states = masks, states
        self.shares = AppendOnlyTable(states.sparkSession, f"{folder}/shares", schema)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.shares.append(
            county_shares(
                batch_df, self.masks, filter_states_to_date_range(batch_df, self.states)
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.shares.read()


class CountyFeatureStream(StreamJob):
    """Incrementally updates the 14 county and mask features, storing one row per state."""

    def __init__(self, folder: str, masks: DataFrame, states: DataFrame):
        super().__init__(folder)
        self.masks, self.states = masks, states
        self.store = CountyFeatureStore(states.sparkSession, f"{folder}/features")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.store.add(tag, batch_df, self.masks, self.states)
        self.store.table.remove_superseded()

    def result(self) -> DataFrame:
        return self.store.features().drop("pairs")
