"""Data quality checks to run before using the features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sources.tables import read_table, read_tables
from epitally.study import quality
from epitally.study.trends import COUNTY_KEY, STATE_KEY


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the county and college rows that the joins drop or duplicate, per state."""
    source_dfs = read_tables(spark, data_dir, "states", "counties", "masks", "colleges")
    return quality.audit_join_losses(*source_dfs)


def state_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's totals with the sum of its county counts, per date."""
    return quality.reconcile_state_totals(
        *read_tables(spark, data_dir, "states", "counties")
    )


def county_series_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, missing values and downward corrections per county."""
    return quality.check_series_quality(
        read_table(spark, data_dir, "counties"), COUNTY_KEY
    )


def state_series_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the time series quality checks on the state table, from which the labels are derived."""
    return quality.check_series_quality(
        read_table(spark, data_dir, "states"), STATE_KEY
    )
