"""DuckDB reference queries for the increment and ranking jobs."""

from epitally.plans.extracts_sql import COUNTY_ROWS_SQL

STATE_INCREMENTS = """
SELECT state, date, cases, deaths,
       cases - lag(cases) OVER in_order AS new_cases,
       deaths - lag(deaths) OVER in_order AS new_deaths
FROM (SELECT state, date, max(cases) AS cases, max(deaths) AS deaths
      FROM states
      WHERE state IS NOT NULL AND date IS NOT NULL
      GROUP BY state, date)
WINDOW in_order AS (PARTITION BY state ORDER BY date)
"""

COUNTY_INCREMENTS = f"""
SELECT state, county, date,
       cases - lag(cases) OVER in_order AS new_cases,
       deaths - lag(deaths) OVER in_order AS new_deaths
FROM (SELECT state, county, date, max(cases) AS cases, max(deaths) AS deaths
      FROM ({COUNTY_ROWS_SQL})
      WHERE state IS NOT NULL AND county IS NOT NULL AND date IS NOT NULL
      GROUP BY state, county, date)
WINDOW in_order AS (PARTITION BY state, county ORDER BY date)
"""

STATE_MEAN_INCREMENTS = f"""
SELECT state, avg(new_deaths) AS deaths, avg(new_cases) AS cases,
       avg(new_deaths) / nullif(avg(new_cases), 0) AS increment_ratio
FROM ({STATE_INCREMENTS})
GROUP BY state
"""

LOWEST_DEATH_METRICS = f"""
SELECT CAST(row_number() OVER (ORDER BY deaths NULLS LAST, state) AS INTEGER) AS "rank",
       state, deaths
FROM ({STATE_MEAN_INCREMENTS})
QUALIFY "rank" <= 10
"""

HIGHEST_DEATH_METRICS = f"""
SELECT CAST(row_number() OVER (ORDER BY deaths DESC NULLS LAST, state) AS INTEGER) AS "rank",
       state, deaths
FROM ({STATE_MEAN_INCREMENTS})
QUALIFY "rank" <= 10
"""

HIGHEST_COUNTY_DEATH_METRICS = f"""
SELECT state,
       CAST(row_number() OVER (
           PARTITION BY state ORDER BY deaths DESC NULLS LAST, county
       ) AS INTEGER) AS "rank",
       county, deaths
FROM (SELECT state, county, avg(new_deaths) AS deaths FROM ({COUNTY_INCREMENTS}) GROUP BY ALL)
QUALIFY "rank" <= 10
"""

DAILY_CURVES = """
WITH reports AS (
    SELECT state, date, max(cases) AS cases, max(deaths) AS deaths
    FROM states WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY state, date
), steps AS (
    SELECT state, measure, lag(date) OVER in_order AS since, date AS until,
           (total - lag(total) OVER in_order) / (date - lag(date) OVER in_order) AS rate
    FROM (UNPIVOT reports ON cases, deaths INTO NAME measure VALUE total)
    WINDOW in_order AS (PARTITION BY state, measure ORDER BY date)
), days AS (
    SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM reports GROUP BY state
), per_state AS (
    SELECT 'state' AS scope, days.state, date,
           max(rate) FILTER (measure = 'cases') AS new_cases,
           max(rate) FILTER (measure = 'deaths') AS new_deaths
    FROM days LEFT JOIN steps ON days.state = steps.state AND date > since AND date <= until
    GROUP BY days.state, date
)
SELECT *, avg(new_cases) OVER week AS avg7_cases, avg(new_deaths) OVER week AS avg7_deaths
FROM (FROM per_state
      UNION ALL
      SELECT 'all', NULL, date, sum(new_cases), sum(new_deaths) FROM per_state GROUP BY date)
WINDOW week AS (PARTITION BY scope, state ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
"""
