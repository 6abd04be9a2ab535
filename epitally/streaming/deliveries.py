"""Continuous ingestion of raw county CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.expressions import named_columns
from epitally.session import cached
from epitally.sources.county_lines import (
    PARSE_ERROR_TYPES,
    CountyIngestStore,
    parse_lines,
)
from epitally.sources.stored_tables import AppendOnlyTable
from epitally.streaming.job import StreamJob

# Maps each row count column to its SQL predicate.
_ROW_COUNT_CONDITIONS = {
    "good_rows": "problem IS NULL",
    **{name: f"problem = '{name}'" for name in PARSE_ERROR_TYPES},
}


class CountyIngestStream(StreamJob):
    """Stores valid lines as typed rows, quarantines invalid lines, and counts both per file.

    A file's lines may span micro-batches and arrive in any order. Each micro-batch appends
    partial counts, which ``result`` sums.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        count_fields = ", ".join(f"{name} BIGINT" for name in _ROW_COUNT_CONDITIONS)
        schema = f"file_name STRING, {count_fields}, first_date DATE, last_date DATE"
        self.deliveries = CountyIngestStore(spark, folder)
        self.tallies = AppendOnlyTable(spark, f"{folder}/tallies", schema)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        count_exprs = {
            name: f"count_if(line_no != 1 AND {condition})"
            for name, condition in _ROW_COUNT_CONDITIONS.items()
        }
        date_expr = "if(line_no != 1, date, NULL)"
        with cached(parse_lines(batch_df)) as parsed_df:
            self.deliveries.store(parsed_df, tag)
            file_stats = parsed_df.groupBy("file_name").agg(
                *named_columns(
                    **count_exprs,
                    first_date=f"min({date_expr})",
                    last_date=f"max({date_expr})",
                )
            )
            self.tallies.append(file_stats, tag)

    def result(self) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in _ROW_COUNT_CONDITIONS}
        aggregates = named_columns(
            **sum_exprs, first_date="min(first_date)", last_date="max(last_date)"
        )
        return self.tallies.read().groupBy("file_name").agg(*aggregates)
