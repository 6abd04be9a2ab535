"""Increments between reports, the death metric, and state and county rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.series import increments
from epitally.sources.tables import COUNT_COLUMNS, read_table
from epitally.study import trends


def compute_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's new cases and deaths per report from its cumulative totals."""
    return increments(
        read_table(spark, data_dir, "states"), trends.STATE_KEY, COUNT_COLUMNS
    )


def compute_county_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's new cases and deaths per report, including across year boundaries."""
    return increments(
        read_table(spark, data_dir, "counties"), trends.COUNTY_KEY, COUNT_COLUMNS
    ).drop(*COUNT_COLUMNS)


def compute_mean_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's mean new deaths and mean new cases per report, and their ratio."""
    return trends.compute_mean_changes(read_table(spark, data_dir, "states"))


def compute_epidemic_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular reports to daily new cases and deaths, with 7-day rolling averages."""
    return trends.epidemic_curves(read_table(spark, data_dir, "states"))


def rank_best_states(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the states with the lowest mean new deaths per report."""
    return trends.best_states(
        trends.compute_death_metric(read_table(spark, data_dir, "states")), count
    )


def worst_states(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the states with the highest mean new deaths per report."""
    return trends.worst_states(
        trends.compute_death_metric(read_table(spark, data_dir, "states")), count
    )


def rank_worst_counties_by_state(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the counties in each state with the highest mean new deaths per report."""
    return trends.worst_counties_by_state(
        read_table(spark, data_dir, "counties"), count
    )
