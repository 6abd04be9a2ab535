"""Feature tables and labels for states and counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.labels import class_balance, metric_cuts
from epitally.sources.tables import read_table, read_tables
from epitally.study import facilities, features, labelling

_FEATURE_SOURCES = ("states", "counties", "masks", "colleges")


def county_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of county shares and mask responses per state."""
    return features.build_county_features(
        *read_tables(spark, data_dir, "counties", "masks", "states")
    )


def college_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of college case shares per state."""
    return features.build_college_features(
        *read_tables(spark, data_dir, "colleges", "states")
    )


def facility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of detention facility rates per state."""
    return facilities.facility_features(read_table(spark, data_dir, "facilities"))


def state_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 college, county and mask features and the death metric for each state."""
    return features.build_feature_table(
        *read_tables(spark, data_dir, *_FEATURE_SOURCES)
    )


def feature_table_with_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 22 features and the death metric for each state that also has facility data."""
    source_dfs = read_tables(spark, data_dir, *_FEATURE_SOURCES)
    return features.build_feature_table(*source_dfs, facility_features(spark, data_dir))


def labelled_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state classification dataset: features and a binary high-deaths label."""
    return labelling.labelled_states(state_feature_table(spark, data_dir))


def labelled_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county classification dataset: mask survey responses, death metric and label."""
    return labelling.labelled_counties(
        *read_tables(spark, data_dir, "counties", "masks")
    )


def label_thresholds(
    spark: SparkSession, data_dir: str, deviations: float = 0.5
) -> DataFrame:
    """Return the state death metric's low, mean and high thresholds with their class balance."""
    metric_df = state_feature_table(spark, data_dir).select("deaths")
    return class_balance(
        metric_df, "deaths", metric_cuts(metric_df, "deaths", deviations)
    )
