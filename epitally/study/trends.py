"""The death metric (mean change in deaths between reports) and rankings based on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from epitally.functions.arithmetic import ratio
from epitally.functions.expressions import named_columns
from epitally.operators.ranking import top_n, top_n_per_group
from epitally.operators.series import mean_increments, per_calendar_day
from epitally.sources.tables import COUNT_COLUMNS

STATE_KEY = ("state",)

# County names are not unique across states, so the key must include the state.
COUNTY_KEY = ("state", "county")


def compute_death_metric(
    reports: DataFrame, entity: Sequence[str] = STATE_KEY
) -> DataFrame:
    """Compute the mean change in ``deaths`` per entity; null without two consecutive values."""
    return mean_increments(reports, entity, ["deaths"])


def compute_mean_changes(states: DataFrame) -> DataFrame:
    """Compute per-state mean changes in ``deaths`` and ``cases`` and their ``increment_ratio``."""
    means = mean_increments(states, STATE_KEY, ["deaths", "cases"])
    return means.select("*", *named_columns(increment_ratio=ratio("deaths", "cases")))


def epidemic_curves(states: DataFrame) -> DataFrame:
    """Compute new cases and deaths per calendar day, with trailing 7-day averages.

    Returns one curve per state (``scope`` 'state') and one for the national total ('all').
    """
    state_daily = per_calendar_day(states, STATE_KEY, COUNT_COLUMNS)
    sum_exprs = {f"new_{column}": f"sum(new_{column})" for column in COUNT_COLUMNS}
    national_daily = state_daily.groupBy("date").agg(
        *named_columns(scope="'all'", **sum_exprs)
    )
    rolling_window = (
        "OVER (PARTITION BY scope, state ORDER BY unix_date(date) RANGE 6 PRECEDING)"
    )
    return (
        state_daily.select(*named_columns(scope="'state'"), "*")
        .unionByName(national_daily, allowMissingColumns=True)
        .select(
            "*",
            *named_columns(
                **{
                    f"avg7_{column}": f"avg(new_{column}) {rolling_window}"
                    for column in COUNT_COLUMNS
                }
            ),
        )
    )


def best_states(metric: DataFrame, limit: int = 10) -> DataFrame:
    """Return the states with the lowest death metric, with nulls last and ties broken by name."""
    return top_n(metric, [asc_nulls_last("deaths"), "state"], limit)


def worst_states(metric: DataFrame, limit: int = 10) -> DataFrame:
    """Return the states with the highest death metric, with nulls last and ties broken by name."""
    return top_n(metric, [desc_nulls_last("deaths"), "state"], limit)


def worst_counties_by_state(counties: DataFrame, limit: int = 10) -> DataFrame:
    """Return the counties with the highest death metric in each state."""
    sort_order = [desc_nulls_last("deaths"), "county"]
    ranked = top_n_per_group(
        compute_death_metric(counties, COUNTY_KEY), STATE_KEY, sort_order, limit
    )
    return ranked.select("state", "rank", "county", "deaths")
