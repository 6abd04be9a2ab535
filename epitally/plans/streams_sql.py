"""DuckDB reference queries for the streaming jobs' results after all input is processed.

The share and feature streams converge to their batch results, so they need no separate queries.
"""

from epitally.plans.ingest_sql import CSV_PARSE_RESULTS_SQL
from epitally.plans.trends_sql import STATE_INCREMENTS

FILE_ROW_COUNTS = f"""
SELECT file_name,
       count(line_no) FILTER (problem IS NULL) AS good_rows,
       count(*) FILTER (problem = 'bad_shape') AS bad_shape,
       count(*) FILTER (problem = 'bad_date') AS bad_date,
       count(*) FILTER (problem = 'bad_number') AS bad_number,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT file_name FROM county_csv_lines) LEFT JOIN ({CSV_PARSE_RESULTS_SQL}) USING (file_name)
GROUP BY file_name
"""

DEATH_METRIC_WITH_COVERAGE = f"""
SELECT state, count(*) AS date_count, max(date) AS last_date,
       count(new_deaths) AS changes, avg(new_deaths) AS deaths
FROM ({STATE_INCREMENTS})
GROUP BY state
"""

LATEST_COUNTY_COUNTS = """
SELECT state, county, update_id, date, fips, cases, deaths,
       count(DISTINCT update_id) OVER (PARTITION BY state, county) AS updates
FROM county_updates
WHERE state IS NOT NULL AND county IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, county ORDER BY date DESC, published_at DESC, update_id DESC
) = 1
"""
