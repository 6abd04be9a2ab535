"""DuckDB reference queries for the tables written by the load and update jobs."""

from epitally.plans.extracts_sql import COUNTY_ROWS_SQL, COUNTY_SHARES_SQL
from epitally.plans.features_sql import COUNTY_FEATURE_AGGREGATES
from epitally.sources.tables import YEARLY_COUNTY_TABLES

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 6)

CSV_PARSE_RESULTS_SQL = f"""
WITH split AS (
    SELECT file_name, line_no, regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AS well_formed,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', 1),
                          regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', 2),
                          regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', 3),
                          regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', 4),
                          regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', 5),
                          regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', 6)]] AS fields
    FROM county_csv_lines
    WHERE line_no != 1
), judged AS (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     OR starts_with(fields[1], '0000')
                     OR (fields[1] IS NOT NULL AND TRY_CAST(fields[1] AS DATE) IS NULL)
                THEN 'bad_date'
                WHEN NOT list_bool_and([regexp_full_match(number, '-?[0-9]{{1,18}}')
                                        FOR number IN fields[4:]])
                THEN 'bad_number' END AS problem,
           CASE WHEN problem IS NULL THEN fields END AS good
    FROM split
)
SELECT file_name, line_no, CAST(good[1] AS DATE) AS date, good[2] AS county, good[3] AS state,
       CAST(good[4] AS BIGINT) AS fips, CAST(good[5] AS BIGINT) AS cases,
       CAST(good[6] AS BIGINT) AS deaths, problem
FROM judged
"""

UPSERTED_COUNTY_ROWS_SQL = f"""
WITH winners AS (
    SELECT date, county, state, fips, cases, deaths, update_id
    FROM county_updates
    WHERE date IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, state, county ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM ({COUNTY_ROWS_SQL}) ANTI JOIN winners USING (date, state, county)
"""


def _build_cumulative_features_sql(last_year: int) -> str:
    cumulative_rows_sql = " UNION ALL ".join(
        f"FROM {table}"
        for year, table in YEARLY_COUNTY_TABLES.items()
        if year <= last_year
    )
    return f"""
    SELECT {last_year} AS through_year, state, count(*) AS pairs, {COUNTY_FEATURE_AGGREGATES}
    FROM ({COUNTY_SHARES_SQL.replace(COUNTY_ROWS_SQL, cumulative_rows_sql)})
    GROUP BY state
    """


COUNTY_FEATURES_BY_YEAR_SQL = " UNION ALL ".join(
    map(_build_cumulative_features_sql, YEARLY_COUNTY_TABLES)
)
