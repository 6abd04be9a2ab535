"""The distribution of county shares and mask answers over all joined reports.

Duplicate rows are collapsed into weights before joining, so a row that is duplicated in every
table does not fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from epitally.functions.expressions import named_columns
from epitally.operators.describe import approximate_quartiles, describe
from epitally.operators.joins import many_to_many_join, lookup_join
from epitally.operators.layout import PartitionLayout
from epitally.operators.skew import repartition_unless_skewed, find_hot_keys
from epitally.sources.tables import COUNT_COLUMNS, MASK_ANSWERS, prefix_count_columns
from epitally.study.pairing import (
    COUNTY_FIPS_KEY,
    SHARE_EXPRESSIONS,
    STATE_DATE_KEY,
    join_state_days,
    rename_mask_join_key,
    select_joinable_reports,
    aggregate_masks_by_fips,
    aggregate_by_state_date,
)


def describe_shares(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute exact statistics for each numeric column of ``pairing.county_shares``."""
    answers = _compute_weighted_answers(counties, masks, states)
    weighted_df = _compute_weighted_shares(counties, masks, states).unionByName(
        answers, allowMissingColumns=True
    )
    return describe(weighted_df, [*SHARE_EXPRESSIONS, *MASK_ANSWERS], weight="weight")


def compute_share_quartiles(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute approximate quartiles of the case and death shares, per state and overall."""
    return approximate_quartiles(
        _compute_weighted_shares(counties, masks, states),
        "state",
        SHARE_EXPRESSIONS,
        "weight",
        keyed_like=counties,
    )


def _compute_weighted_shares(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute weighted shares, shuffling reports once and co-partitioning masks and state totals."""
    counties = select_joinable_reports(counties, *COUNT_COLUMNS)
    layout = PartitionLayout(counties, "state", "fips")
    county_keys = counties.select("state", *COUNTY_FIPS_KEY).distinct()
    mask_counts = lookup_join(
        county_keys,
        aggregate_masks_by_fips(masks),
        COUNTY_FIPS_KEY,
        keyed_like=counties,
    )
    reports = (
        layout.join(layout.rows, mask_counts, county_keys.columns, hint="shuffle_hash")
        .groupBy(*layout.keys, *STATE_DATE_KEY, *COUNT_COLUMNS)
        .agg(*named_columns(reports="sum(mask_rows)"))
    )
    state_columns = [*STATE_DATE_KEY, *COUNT_COLUMNS]
    grouped_states = repartition_unless_skewed(states, state_columns).groupBy(
        *state_columns
    )
    state_totals = prefix_count_columns(
        grouped_states.agg(*named_columns(state_rows="count(*)")), "state"
    )
    reports = prefix_count_columns(reports, "county")
    if find_hot_keys(states.dropna(subset=STATE_DATE_KEY), ["state"]):
        joined_df = many_to_many_join(state_totals, reports, STATE_DATE_KEY, counties)
    else:
        joined_df = layout.join(reports, state_totals, STATE_DATE_KEY)
    return joined_df.select(
        "state", *named_columns(weight="state_rows * reports", **SHARE_EXPRESSIONS)
    )


def _compute_weighted_answers(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Weight each mask survey row by its county's row count in the county-to-state join."""
    joined_df = join_state_days(
        select_joinable_reports(counties), aggregate_by_state_date(states)
    )
    weights = joined_df.groupBy(*COUNTY_FIPS_KEY).agg(
        *named_columns(weight="sum(state_rows)")
    )
    return lookup_join(rename_mask_join_key(masks), weights, COUNTY_FIPS_KEY)
