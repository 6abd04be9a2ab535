"""State features: mean and standard deviation of county shares, college shares and mask answers.

Features are defined over the joins in ``epitally.study.pairing``, where duplicate keys fan out, but
those joined rows are never materialized here. States and masks are pre-aggregated to moments per
key, so the cost stays linear in the input even when a key is duplicated in every table. Mask
answers are joined once per county instead of once per report.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from epitally.functions.aggregates import is_constant
from epitally.functions.arithmetic import finite_or_null, guarded_ratio, ratio
from epitally.functions.expressions import named_columns
from epitally.functions.moments import Moments
from epitally.operators.joins import lookup_join
from epitally.operators.series import mean_of_increments, with_increments
from epitally.session import cached
from epitally.sources.storage import materialize
from epitally.sources.tables import COUNT_COLUMNS, MASK_ANSWERS
from epitally.study.pairing import (
    STATE_DATE_KEY,
    join_state_days,
    select_joinable_reports,
    aggregate_masks_by_fips,
    aggregate_by_state_date,
)
from epitally.study.trends import STATE_KEY

# Maps each measure to the feature names for its mean and standard deviation.
COUNTY_MEASURES = {
    "case_share": ("county_avg_cases", "county_stddev_cases"),
    "death_share": ("county_avg_death", "county_stddev_death"),
    "never": ("never_avg", "never_stddev"),
    "rarely": ("rarely_avg", "rarely_stddev"),
    "sometimes": ("sometimes_avg", "sometimes_stddev"),
    "frequently": ("freq_avg", "freq_stddev"),
    "always": ("always_avg", "always_stddev"),
}
COLLEGE_MEASURES = {"case_share": ("avg_cases_college", "stddev_cases_college")}

COUNTY_FEATURES = tuple(name for names in COUNTY_MEASURES.values() for name in names)
STATE_FEATURES = (*COLLEGE_MEASURES["case_share"], *COUNTY_FEATURES)


class _StateDenominator(NamedTuple):
    """A state total used as the denominator of shares, allowing for multiple rows per date.

    Dividing a numerator by several totals is the same as multiplying it by their reciprocals, so
    the moments of the shares are the moments of the reciprocals scaled by the numerator.
    """

    count: str
    zero_gives_zero: bool

    def summary(self) -> list[Column]:
        """Return the aggregate columns to compute per state and date."""
        total = self.count
        divide = guarded_ratio if self.zero_gives_zero else ratio
        columns = {f"{total}_agreed": f"if({is_constant(total)}, max({total}), NULL)"}
        if self.zero_gives_zero:
            columns[f"{total}_zeros"] = f"count_if({total} = 0)"
        return [
            *named_columns(**columns),
            *Moments.of(divide("1D", total)).to_columns(f"{total}_inverse"),
        ]

    def shares(self) -> Moments:
        """Return the share moments of a county or college row joined to ``summary``."""
        numerator = self.count
        reciprocal = Moments.from_columns(f"{numerator}_inverse")
        # A null numerator has no share, except 0 for each zero total if zero_gives_zero is set.
        zero_count = f"{numerator}_zeros" if self.zero_gives_zero else "0"
        # Divide directly when all totals match, so rounding cannot make equal shares differ.
        mean = f"coalesce({ratio(numerator, f'{numerator}_agreed')}, {numerator} * {reciprocal.mean})"
        return Moments(
            n=f"if({numerator} IS NULL, {zero_count}, {reciprocal.n})",
            mean=f"if({numerator} IS NULL AND {zero_count} > 0, 0D, {mean})",
            variance=f"if({numerator} IS NULL, 0D, {reciprocal.variance} * {numerator} * {numerator})",
        )


_CASE_DENOMINATOR = _StateDenominator("cases", zero_gives_zero=False)
_DEATH_DENOMINATOR = _StateDenominator("deaths", zero_gives_zero=True)


def compute_county_moments(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Return each county's state, joined row count (``pairs``) and moments of the seven measures.

    Mask answers count once per joined row, so counties are weighted by how often they report.
    """
    return _compute_county_moments(counties, masks, _summarise_state_days(states))


def _summarise_state_days(states: DataFrame) -> DataFrame:
    """Compute the aggregates per state and date needed by the features and the death metric."""
    return aggregate_by_state_date(
        states,
        *_CASE_DENOMINATOR.summary(),
        *_DEATH_DENOMINATOR.summary(),
        *named_columns(peak="max(deaths)"),
    )


def _compute_county_moments(
    counties: DataFrame, masks: DataFrame, state_days: DataFrame
) -> DataFrame:
    share_moments = (
        join_state_days(select_joinable_reports(counties, *COUNT_COLUMNS), state_days)
        .select(
            "state",
            "fips",
            "state_rows",
            *_CASE_DENOMINATOR.shares().to_columns("case_share"),
            *_DEATH_DENOMINATOR.shares().to_columns("death_share"),
        )
        .groupBy("state", "fips")
        .agg(
            *named_columns(reports="sum(state_rows)"),
            *_build_pooled_moment_columns("case_share", "death_share"),
        )
    )
    weighted_columns = named_columns(pairs="reports * mask_rows")
    for measure in COUNTY_MEASURES:
        weight_column = "reports" if measure in MASK_ANSWERS else "mask_rows"
        weighted_columns += (
            Moments.from_columns(measure).repeated(weight_column).to_columns(measure)
        )
    return share_moments.join(_compute_mask_moments(masks), "fips").select(
        "state", *weighted_columns
    )


def pool_moments_by_state(moments: DataFrame) -> DataFrame:
    """Pool moments by state from ``compute_county_moments``, earlier pooled results, or both."""
    return moments.groupBy("state").agg(
        *named_columns(pairs="sum(pairs)"),
        *_build_pooled_moment_columns(*COUNTY_MEASURES),
    )


def build_feature_columns(measures: Mapping[str, tuple[str, str]]) -> list[Column]:
    """Build each measure's mean and sample standard deviation columns from its moments."""
    features = {}
    for measure, (mean_name, std_name) in measures.items():
        moments = Moments.from_columns(measure)
        features |= {mean_name: moments.mean, std_name: moments.sample_std}
    return named_columns(**features)


def build_county_features(
    counties: DataFrame, masks: DataFrame, states: DataFrame
) -> DataFrame:
    """Build 14 features per state from county case shares, death shares and mask answers."""
    return _build_county_features(counties, masks, _summarise_state_days(states))


def _build_county_features(
    counties: DataFrame, masks: DataFrame, state_days: DataFrame
) -> DataFrame:
    moments = pool_moments_by_state(
        _compute_county_moments(counties, masks, state_days)
    )
    return moments.select("state", *build_feature_columns(COUNTY_MEASURES))


def build_college_features(colleges: DataFrame, states: DataFrame) -> DataFrame:
    """Build two features per state from college case shares."""
    return _build_college_features(colleges, _summarise_state_days(states))


def _build_college_features(colleges: DataFrame, state_days: DataFrame) -> DataFrame:
    reports = colleges.select(*STATE_DATE_KEY, "cases")
    return (
        lookup_join(reports, state_days, STATE_DATE_KEY)
        .select("state", *_CASE_DENOMINATOR.shares().to_columns("case_share"))
        .groupBy("state")
        .agg(*_build_pooled_moment_columns("case_share"))
        .select("state", *build_feature_columns(COLLEGE_MEASURES))
    )


def join_on_state(*tables: DataFrame) -> DataFrame:
    """Inner join tables that each have one row per state."""
    return reduce(lambda left, right: left.join(right, "state"), tables)


def build_feature_table(
    states: DataFrame,
    counties: DataFrame,
    masks: DataFrame,
    colleges: DataFrame,
    *extra_features: DataFrame,
) -> DataFrame:
    """Build a per-state table of the 16 features, any ``extra_features`` and the death metric.

    State rows are aggregated once, and both joins reuse their partitioning. The result is eagerly
    materialized to shared storage, so it is cheap to read again.
    """
    with cached(
        _summarise_state_days(states.dropna(subset=STATE_DATE_KEY))
    ) as state_days:
        reports = state_days.select(*STATE_DATE_KEY, *named_columns(deaths="peak"))
        feature_table = join_on_state(
            _build_college_features(colleges, state_days),
            _build_county_features(counties, masks, state_days),
            *extra_features,
            mean_of_increments(
                with_increments(reports, STATE_KEY, ["deaths"]), STATE_KEY, ["deaths"]
            ),
        )
        return materialize(feature_table)


def _compute_mask_moments(masks: DataFrame) -> DataFrame:
    """Compute ``mask_rows`` and each answer's moments per FIPS code, ignoring non-finite values."""
    moment_columns = (
        column
        for answer in MASK_ANSWERS
        for column in Moments.of(finite_or_null(answer)).to_columns(answer)
    )
    return aggregate_masks_by_fips(masks, *moment_columns)


def _build_pooled_moment_columns(*measures: str) -> list[Column]:
    return [
        column
        for measure in measures
        for column in Moments.from_columns(measure).pooled().to_columns(measure)
    ]
