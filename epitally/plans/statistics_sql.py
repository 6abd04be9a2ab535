"""DuckDB reference queries for the statistics jobs with exact results."""

from collections.abc import Sequence

from epitally.plans.extracts_sql import (
    STATE_COLLEGE_JOIN_SQL,
    STATE_COUNTY_JOIN_SQL,
    COUNTY_ROWS_SQL,
    COUNTY_SHARES_SQL,
)
from epitally.plans.features_sql import (
    DEATH_METRIC_THRESHOLDS_SQL,
    LABELLED_COUNTIES_SQL,
    LABELLED_STATES_SQL,
    STATE_FEATURE_TABLE_SQL,
)
from epitally.sources.tables import MASK_ANSWERS
from epitally.study.features import STATE_FEATURES
from epitally.study.labelling import LABELLED_COUNTY_COLUMNS, LABELLED_STATE_COLUMNS


def _build_describe_sql(source_sql: str, columns: Sequence[str]) -> str:
    column_queries = (
        f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
                   min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
                   quantile_cont(x, 0.75) AS p75, max(x) AS max_value
            FROM (SELECT CAST({name} AS DOUBLE) AS x FROM described)"""
        for name in columns
    )
    return f"WITH described AS MATERIALIZED ({source_sql}) {' UNION ALL '.join(column_queries)}"


def _build_correlations_sql(source_sql: str, columns: Sequence[str]) -> str:
    names = list(columns)
    values = f"[{', '.join(columns)}]"
    return f"""
    WITH vectors AS (SELECT {values} AS cells FROM ({source_sql}) UNION ALL SELECT []),
         firsts AS (SELECT unnest({names}) AS col_a, unnest(cells) AS x, cells FROM vectors),
         pairs AS (SELECT col_a, x, unnest({names}) AS col_b, unnest(cells) AS y FROM firsts)
    SELECT col_a, col_b, count(x + y) AS n,
           CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1
                THEN corr(x, y) END AS "corr"
    FROM pairs
    GROUP BY col_a, col_b
    """


def _build_totals_sql(measure: str, column: str, relation: str) -> str:
    return f"""
    SELECT '{measure}' AS measure, count({column}) AS n, CAST(sum({column}) AS BIGINT) AS total,
           min({column}) AS min_value, max({column}) AS max_value,
           max({column}) - min({column}) AS value_range,
           avg({column}) AS mean, stddev_samp({column}) AS std
    FROM {relation}
    """


COUNT_TOTALS = " UNION ALL ".join(
    [
        _build_totals_sql("state_cases", "cases", "states"),
        _build_totals_sql("state_deaths", "deaths", "states"),
        _build_totals_sql("county_cases", "cases", f"({COUNTY_ROWS_SQL})"),
        _build_totals_sql("county_deaths", "deaths", f"({COUNTY_ROWS_SQL})"),
        _build_totals_sql("college_cases", "cases", "colleges"),
    ]
)

# The job approximates ``colleges``; this query returns the exact distinct count.
EXACT_COLLEGE_SUMMARY = f"""
SELECT if(grouping(state) = 1, 'all', 'state') AS scope, state,
       CAST(sum(college_cases) AS BIGINT) AS total_cases,
       CAST(printf('%.4f', total_cases / nullif(max(state_cases), 0)) AS DOUBLE) * 100
           AS percent_of_max_state_cases,
       count(DISTINCT college) AS colleges,
       avg(college_cases) AS avg_cases,
       max(college_cases) - min(college_cases) AS range_cases
FROM ({STATE_COLLEGE_JOIN_SQL})
GROUP BY ROLLUP (state)
"""

COUNTY_SUMMARY = f"""
SELECT state, county, max(county_cases) AS max_county_cases, max(state_cases) AS max_state_cases,
       CAST(printf('%.4f', max_county_cases / nullif(max_state_cases, 0)) AS DOUBLE) * 100
           AS percent_of_state_cases,
       avg(county_cases) AS avg_county_cases, avg(state_cases) AS avg_state_cases,
       stddev_samp(county_cases) AS stddev_county_cases,
       stddev_samp(state_cases) AS stddev_state_cases
FROM ({STATE_COUNTY_JOIN_SQL})
GROUP BY state, county
"""

STATE_FEATURE_DESCRIPTION = _build_describe_sql(
    LABELLED_STATES_SQL, LABELLED_STATE_COLUMNS
)

COUNTY_SHARE_DESCRIPTION = _build_describe_sql(
    COUNTY_SHARES_SQL, ["percent_of_cases", "percent_of_death", *MASK_ANSWERS]
)

STATE_CORRELATIONS = _build_correlations_sql(
    LABELLED_STATES_SQL, LABELLED_STATE_COLUMNS
)

COUNTY_CORRELATIONS = _build_correlations_sql(
    LABELLED_COUNTIES_SQL, LABELLED_COUNTY_COLUMNS
)

HIGH_DEATH_PROFILE = f"""
SELECT state, never_avg, rarely_avg, sometimes_avg, always_avg, avg_cases_college
FROM ({LABELLED_STATES_SQL})
WHERE label = 1
ORDER BY state
LIMIT 10
"""

CLASS_PROFILE = f"""
WITH cells AS (
    SELECT threshold, CAST(deaths > cut AS INTEGER) AS label,
           unnest({list(STATE_FEATURES)}) AS feature, unnest([{", ".join(STATE_FEATURES)}]) AS x
    FROM ({STATE_FEATURE_TABLE_SQL}) JOIN ({DEATH_METRIC_THRESHOLDS_SQL}) ON deaths + cut IS NOT NULL
)
SELECT threshold, label, feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std
FROM cells
GROUP BY threshold, label, feature
"""
