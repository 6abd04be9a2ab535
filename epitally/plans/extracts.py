"""Row-level views of the source tables: previews, extracts, joins, shares and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from epitally.operators.ranking import top_n
from epitally.sources.tables import prefix_count_columns, read_table, read_tables
from epitally.study import facilities, pairing


def preview_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the earliest ``count`` county rows in a deterministic order."""
    sort_cols = ("date", "state", "county", "fips", "cases", "deaths")
    sort_order = [asc_nulls_last(name) for name in sort_cols]
    return top_n(read_table(spark, data_dir, "counties"), sort_order, count, "position")


def state_extract(
    spark: SparkSession, data_dir: str, state: str = "Great Ossivar"
) -> DataFrame:
    """Filter the yearly county tables to rows whose state name exactly matches ``state``."""
    counties_df = read_table(spark, data_dir, "counties")
    return prefix_count_columns(
        counties_df.filter(col("state") == state).drop("state"), "county"
    )


def distinct_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of state, county name and FIPS code."""
    return (
        read_table(spark, data_dir, "counties")
        .select("state", "county", "fips")
        .distinct()
    )


def masks_for_known_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the mask survey responses to counties present in the time series."""
    return pairing.filter_masks_to_known_counties(
        *read_tables(spark, data_dir, "masks", "counties")
    )


def county_mask_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each county report with that county's mask survey responses."""
    return pairing.join_counties_with_masks(
        *read_tables(spark, data_dir, "counties", "masks")
    )


def state_county_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join county reports with same-day state totals and mask survey responses."""
    return pairing.join_counties_with_state(
        *read_tables(spark, data_dir, "counties", "masks", "states")
    )


def state_college_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join college reports with same-day state totals."""
    return pairing.join_colleges_with_state(
        *read_tables(spark, data_dir, "colleges", "states")
    )


def county_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's share of its state's cases and deaths per date."""
    return pairing.county_shares(
        *read_tables(spark, data_dir, "counties", "masks", "states")
    )


def college_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each college's share of its state's cases per report date."""
    return pairing.compute_college_shares(
        *read_tables(spark, data_dir, "colleges", "states")
    )


def facility_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case, death and case fatality rates for each detention facility."""
    return facilities.facility_rates(read_table(spark, data_dir, "facilities"))
