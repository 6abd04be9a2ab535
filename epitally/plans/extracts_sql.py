"""DuckDB reference queries for the row-level jobs, over views named after the source tables."""

COUNTY_ROWS_SQL = """
SELECT date, county, state, fips, cases, deaths FROM counties_2020
UNION ALL SELECT date, county, state, fips, cases, deaths FROM counties_2021
UNION ALL SELECT date, county, state, fips, cases, deaths FROM counties_2022
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (
           ORDER BY date NULLS LAST, state NULLS LAST, county NULLS LAST,
                    fips NULLS LAST, cases NULLS LAST, deaths NULLS LAST
       ) AS INTEGER) AS "position", *
FROM ({COUNTY_ROWS_SQL})
QUALIFY "position" <= 10
"""

STATE_EXTRACT_SQL = f"""
SELECT date, county, fips, cases AS county_cases, deaths AS county_deaths
FROM ({COUNTY_ROWS_SQL})
WHERE state = 'Great Ossivar'
"""

DISTINCT_COUNTIES_SQL = f"SELECT DISTINCT state, county, fips FROM ({COUNTY_ROWS_SQL})"

MASKS_FOR_KNOWN_COUNTIES_SQL = f"""
SELECT countyfp AS fips, never, rarely, sometimes, frequently, always
FROM masks
WHERE countyfp IN (SELECT fips FROM ({COUNTY_ROWS_SQL}))
"""

COUNTY_MASK_JOIN_SQL = f"""
SELECT c.fips, c.date, c.county, c.state, c.cases AS county_cases, c.deaths AS county_deaths,
       m.never, m.rarely, m.sometimes, m.frequently, m.always
FROM ({COUNTY_ROWS_SQL}) c JOIN masks m ON m.countyfp = c.fips
"""

STATE_COUNTY_JOIN_SQL = f"""
SELECT c.state, c.date, s.cases AS state_cases, s.deaths AS state_deaths, c.* EXCLUDE (state, date)
FROM ({COUNTY_MASK_JOIN_SQL}) c JOIN states s ON s.state = c.state AND s.date = c.date
"""

STATE_COLLEGE_JOIN_SQL = """
SELECT c.state, c.date, s.cases AS state_cases, s.deaths AS state_deaths,
       c.college, c.cases AS college_cases
FROM colleges c JOIN states s ON s.state = c.state AND s.date = c.date
"""

COUNTY_SHARES_SQL = f"""
SELECT date, state, county,
       county_cases / nullif(state_cases, 0) AS percent_of_cases,
       CASE WHEN state_deaths = 0 THEN 0 ELSE county_deaths / state_deaths END AS percent_of_death,
       CASE WHEN isfinite(never) THEN never END AS never,
       CASE WHEN isfinite(rarely) THEN rarely END AS rarely,
       CASE WHEN isfinite(sometimes) THEN sometimes END AS sometimes,
       CASE WHEN isfinite(frequently) THEN frequently END AS frequently,
       CASE WHEN isfinite(always) THEN always END AS always
FROM ({STATE_COUNTY_JOIN_SQL})
"""

COLLEGE_SHARES_SQL = f"""
SELECT date, state, college, college_cases / nullif(state_cases, 0) AS percent_of_cases
FROM ({STATE_COLLEGE_JOIN_SQL})
"""

# printf applies half-even rounding to the exact binary value.
FACILITY_RATES_SQL = """
WITH exact AS (
    SELECT facility_state AS state,
           if(latest_inmate_population = 0, 0, total_inmate_cases / latest_inmate_population) AS a,
           if(latest_inmate_population = 0, 0, total_inmate_deaths / latest_inmate_population) AS b,
           if(total_inmate_cases = 0, 0, total_inmate_deaths / total_inmate_cases) AS c
    FROM facilities
)
SELECT state,
       CAST(printf('%.4f', a) AS DOUBLE) AS percent_of_population_cases,
       CAST(printf('%.4f', b) AS DOUBLE) AS percent_of_population_death,
       CAST(printf('%.4f', c) AS DOUBLE) AS percent_death_covid_inmate
FROM exact
WHERE state IS NOT NULL OR coalesce(a, b, c) IS NOT NULL
"""
