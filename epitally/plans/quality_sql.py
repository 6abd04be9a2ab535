"""DuckDB reference queries for the data quality jobs."""

from epitally.plans.extracts_sql import COUNTY_ROWS_SQL

JOIN_LOSS_AUDIT_SQL = f"""
WITH partners AS (
    SELECT 'counties' AS source, state, fips IS NULL AS lacks_code,
           (SELECT count(*) FROM masks m WHERE m.countyfp = c.fips) AS mask_rows,
           (SELECT count(*) FROM states s WHERE s.state = c.state AND s.date = c.date) AS state_rows
    FROM ({COUNTY_ROWS_SQL}) c
    UNION ALL
    SELECT 'colleges', state, false, 1,
           (SELECT count(*) FROM states s WHERE s.state = c.state AND s.date = c.date)
    FROM colleges c
)
SELECT source, state,
       CASE WHEN lacks_code THEN 'no_code' WHEN mask_rows = 0 THEN 'no_survey'
            WHEN state_rows = 0 THEN 'no_state_row' ELSE 'kept' END AS outcome,
       count(*) AS input_rows, CAST(sum(mask_rows * state_rows) AS BIGINT) AS joined_rows
FROM partners
GROUP BY ALL
"""

STATE_COUNTY_RECONCILIATION_SQL = f"""
WITH state_days AS (
    SELECT state, date, max(cases) AS state_cases, max(deaths) AS state_deaths
    FROM states GROUP BY ALL
), county_days AS (
    SELECT state, date, count(*) AS names,
           CAST(sum(cases) AS BIGINT) AS county_cases, CAST(sum(deaths) AS BIGINT) AS county_deaths
    FROM (SELECT state, date, county, max(cases) AS cases, max(deaths) AS deaths
          FROM ({COUNTY_ROWS_SQL}) GROUP BY ALL)
    GROUP BY ALL
)
SELECT state, date, state_cases, state_deaths, coalesce(names, 0) AS counties,
       county_cases, county_deaths,
       state_cases - county_cases AS case_gap, state_deaths - county_deaths AS death_gap
FROM state_days FULL JOIN county_days USING (state, date)
WHERE state IS NOT NULL AND date IS NOT NULL
"""


def _build_series_checks_sql(relation: str, entity: str) -> str:
    return f"""
    WITH days AS (
        SELECT {entity}, date, count(*) AS day_rows,
               count(*) FILTER (cases IS NULL OR deaths IS NULL) AS incomplete,
               count(DISTINCT cases) > 1 OR count(DISTINCT deaths) > 1 AS disagrees,
               max(cases) < lag(max(cases)) OVER in_order AS cases_fell,
               max(deaths) < lag(max(deaths)) OVER in_order AS deaths_fell
        FROM {relation}
        WHERE COLUMNS({[*entity.split(", "), "date"]}) IS NOT NULL
        GROUP BY {entity}, date
        WINDOW in_order AS (PARTITION BY {entity} ORDER BY date)
    )
    SELECT {entity}, CAST(sum(day_rows) AS BIGINT) AS row_count, count(*) AS date_count,
           min(date) AS first_date, max(date) AS last_date,
           CAST(sum(incomplete) AS BIGINT) AS null_rows,
           count(*) FILTER (disagrees) AS conflict_dates,
           count(*) FILTER (cases_fell) AS case_falls,
           count(*) FILTER (deaths_fell) AS death_falls
    FROM days
    GROUP BY {entity}
    """


COUNTY_SERIES_CHECKS_SQL = _build_series_checks_sql(
    f"({COUNTY_ROWS_SQL})", "state, county"
)

STATE_SERIES_QUALITY_CHECKS = _build_series_checks_sql("states", "state")
