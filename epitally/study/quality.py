"""Data quality checks: join losses, county-to-state reconciliation and time series anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from epitally.functions.expressions import named_columns
from epitally.operators.joins import lookup_join
from epitally.operators.series import merge_reports, with_increments
from epitally.operators.skew import repartition_unless_skewed
from epitally.sources.tables import COUNT_COLUMNS, prefix_count_columns
from epitally.study.pairing import (
    COUNTY_FIPS_KEY,
    STATE_DATE_KEY,
    aggregate_masks_by_fips,
    aggregate_by_state_date,
)


def audit_join_losses(
    states: DataFrame, counties: DataFrame, masks: DataFrame, colleges: DataFrame
) -> DataFrame:
    """Count the input and output rows of the study's joins by source, state and outcome.

    A dropped county row gets the first reason that applies: ``no_code``, ``no_survey`` (no mask
    row for its FIPS code) or ``no_state_row`` (no state row for its date). Only the last applies
    to colleges. Output counts for ``kept`` rows multiply per-key counts to avoid the join fan-out.
    """
    counties_with_masks = lookup_join(
        counties.select(*STATE_DATE_KEY, "fips"),
        aggregate_masks_by_fips(masks),
        COUNTY_FIPS_KEY,
        "left",
    )
    drop_reason = "CASE WHEN fips IS NULL THEN 'no_code' WHEN mask_rows IS NULL THEN 'no_survey' END"
    county_rows = counties_with_masks.select(
        *STATE_DATE_KEY,
        *named_columns(source="'counties'", lost=drop_reason, copies="mask_rows"),
    )
    college_rows = colleges.select(
        *STATE_DATE_KEY, *named_columns(source="'colleges'", lost="NULL", copies="1")
    )
    outcome = "coalesce(lost, if(state_rows IS NULL, 'no_state_row', 'kept'))"
    return (
        county_rows.union(college_rows)
        .groupBy(*STATE_DATE_KEY, "source", "lost")
        .agg(*named_columns(day_rows="count(*)", copies="sum(copies)"))
        .join(aggregate_by_state_date(states), STATE_DATE_KEY, "left")
        .groupBy("source", "state", *named_columns(outcome=outcome))
        .agg(
            *named_columns(
                input_rows="sum(day_rows)",
                joined_rows="sum(ifnull(copies * state_rows, 0))",
            )
        )
    )


def reconcile_state_totals(states: DataFrame, counties: DataFrame) -> DataFrame:
    """Compare state totals with county sums for each state and date in either table.

    Reports are deduplicated by taking the maximum of each count. Null county names are grouped
    as a single county.
    """
    state_counts = prefix_count_columns(
        merge_reports(states, ["state"], COUNT_COLUMNS), "state"
    )
    county_sums = (
        repartition_unless_skewed(
            counties.dropna(subset=STATE_DATE_KEY), STATE_DATE_KEY
        )
        .groupBy(*STATE_DATE_KEY, "county")
        .agg(*named_columns(cases="max(cases)", deaths="max(deaths)"))
        .groupBy(*STATE_DATE_KEY)
        .agg(
            *named_columns(
                names="count(*)", county_cases="sum(cases)", county_deaths="sum(deaths)"
            )
        )
    )
    return state_counts.join(county_sums, STATE_DATE_KEY, "full").select(
        *STATE_DATE_KEY,
        "state_cases",
        "state_deaths",
        *named_columns(counties="coalesce(names, 0)"),
        "county_cases",
        "county_deaths",
        *named_columns(
            case_gap="state_cases - county_cases",
            death_gap="state_deaths - county_deaths",
        ),
    )


def check_series_quality(reports: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Profile each entity's row count, date coverage, nulls, conflicts and decreasing counts."""
    group_keys = [*entity, "date"]
    daily_stats = (
        repartition_unless_skewed(reports.dropna(subset=group_keys), entity)
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                day_rows="count(*)",
                incomplete="count_if(cases IS NULL OR deaths IS NULL)",
                conflict="min(cases) < max(cases) OR min(deaths) < max(deaths)",
                top_cases="max(cases)",
                top_deaths="max(deaths)",
            )
        )
    )
    return (
        with_increments(daily_stats, entity, ["top_cases", "top_deaths"])
        .groupBy(*entity)
        .agg(
            *named_columns(
                row_count="sum(day_rows)",
                date_count="count(*)",
                first_date="min(date)",
                last_date="max(date)",
                null_rows="sum(incomplete)",
                conflict_dates="count_if(conflict)",
                case_falls="count_if(new_top_cases < 0)",
                death_falls="count_if(new_top_deaths < 0)",
            )
        )
    )
