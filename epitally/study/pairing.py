"""Row-level joins of county and college reports to state totals, and the resulting shares.

All joins are inner equi-joins: null keys never match, unmatched rows are dropped, and duplicate
keys fan out. ``epitally.study.quality.audit_join_losses`` reports the effect on row counts.
Hot keys on either side are distributed across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit

from epitally.functions.arithmetic import finite_or_null, guarded_ratio, ratio
from epitally.functions.expressions import named_columns
from epitally.operators.joins import (
    IN_MEMORY_SIZE_FACTOR,
    many_to_many_join,
    lookup_join,
)
from epitally.operators.layout import PartitionLayout
from epitally.operators.skew import repartition_unless_skewed, fits_broadcast
from epitally.sources.tables import COUNT_COLUMNS, MASK_ANSWERS, prefix_count_columns

STATE_DATE_KEY = ["state", "date"]
COUNTY_FIPS_KEY = ["fips"]

SHARE_EXPRESSIONS = {
    "percent_of_cases": ratio("county_cases", "state_cases"),
    "percent_of_death": guarded_ratio("county_deaths", "state_deaths"),
}


def rename_mask_join_key(masks: DataFrame) -> DataFrame:
    """Select the mask answers, renaming ``countyfp`` to ``fips`` to match the county series."""
    return masks.select(*named_columns(fips="countyfp"), *MASK_ANSWERS)


def aggregate_masks_by_fips(masks: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the row count (``mask_rows``) and any extra aggregates per FIPS code."""
    return (
        rename_mask_join_key(masks)
        .groupBy("fips")
        .agg(*named_columns(mask_rows="count(*)"), *aggregates)
    )


def aggregate_by_state_date(states: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the row count (``state_rows``) and any extra aggregates per state and date.

    Adds a sort-merge join hint unless the table is small enough to broadcast: both it and the
    reports joined to it are about ten times larger in memory than Spark estimates from compressed
    files. Rows are shuffled before aggregation because they are narrower than the aggregated rows.
    """
    grouped = repartition_unless_skewed(states, STATE_DATE_KEY).groupBy(*STATE_DATE_KEY)
    state_days = grouped.agg(*named_columns(state_rows="count(*)"), *aggregates)
    return (
        state_days
        if fits_broadcast(states, IN_MEMORY_SIZE_FACTOR)
        else state_days.hint("merge")
    )


def select_joinable_reports(counties: DataFrame, *columns: str) -> DataFrame:
    """Select state, date, FIPS code and ``columns`` from county rows with no null join keys."""
    join_keys = [*STATE_DATE_KEY, *COUNTY_FIPS_KEY]
    return counties.select(*dict.fromkeys([*join_keys, *columns])).dropna(
        subset=join_keys
    )


def join_state_days(reports: DataFrame, state_days: DataFrame) -> DataFrame:
    """Join county reports to ``aggregate_by_state_date`` output, ready to aggregate by county."""
    if fits_broadcast(state_days, IN_MEMORY_SIZE_FACTOR):
        return reports.join(state_days, STATE_DATE_KEY)
    layout = PartitionLayout(reports, "state", "fips")
    return layout.join(layout.rows, state_days, STATE_DATE_KEY).drop(*layout.keys)


def filter_states_to_date_range(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Filter state rows to the date range of ``reports`` to reduce the join input."""
    min_day, max_day = reports.selectExpr(
        "unix_date(min(date))", "unix_date(max(date))"
    ).first()
    date_bounds = (date_from_unix_date(lit(day)) for day in (min_day, max_day))
    return states.filter(col("date").between(*date_bounds))


def filter_masks_to_known_counties(masks: DataFrame, counties: DataFrame) -> DataFrame:
    """Return mask rows whose FIPS code appears in the county series, preserving duplicates."""
    known_fips = counties.select("fips").distinct()
    return lookup_join(
        rename_mask_join_key(masks), known_fips, COUNTY_FIPS_KEY, "left_semi"
    )


def join_counties_with_masks(counties: DataFrame, masks: DataFrame) -> DataFrame:
    """Join county reports to mask answers on FIPS code."""
    reports = prefix_count_columns(
        counties.select("fips", "date", "county", "state", *COUNT_COLUMNS), "county"
    )
    return many_to_many_join(reports, rename_mask_join_key(masks), COUNTY_FIPS_KEY)


def join_counties_with_state(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Join county reports to their mask answers and to state totals for the same date."""
    reports = join_counties_with_masks(counties, masks)
    return many_to_many_join(
        _select_state_totals(states), reports, STATE_DATE_KEY, right_like=counties
    )


def join_colleges_with_state(colleges: DataFrame, states: DataFrame) -> DataFrame:
    """Join college reports to state totals on state and exact date."""
    reports = prefix_count_columns(
        colleges.select(*STATE_DATE_KEY, "college", "cases"), "college"
    )
    return many_to_many_join(_select_state_totals(states), reports, STATE_DATE_KEY)


def county_shares(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Return each county's share of its state's cumulative cases and deaths, with mask answers.

    The case share is null when the state has no cases. The death share is 0 when the state has
    zero deaths.
    """
    return join_counties_with_state(counties, masks, states).select(
        "date",
        "state",
        "county",
        *named_columns(
            **SHARE_EXPRESSIONS,
            **{answer: finite_or_null(answer) for answer in MASK_ANSWERS},
        ),
    )


def compute_college_shares(colleges: DataFrame, states: DataFrame) -> DataFrame:
    """Return each college's share of its state's cumulative cases; null if the state has none."""
    return join_colleges_with_state(colleges, states).select(
        "date",
        "state",
        "college",
        *named_columns(percent_of_cases=ratio("college_cases", "state_cases")),
    )


def _select_state_totals(states: DataFrame) -> DataFrame:
    return prefix_count_columns(states.select(*STATE_DATE_KEY, *COUNT_COLUMNS), "state")
