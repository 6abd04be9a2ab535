"""DuckDB reference queries for the feature and label jobs, over the fully joined rows."""

from epitally.plans.extracts_sql import (
    COLLEGE_SHARES_SQL,
    COUNTY_ROWS_SQL,
    COUNTY_SHARES_SQL,
    FACILITY_RATES_SQL,
)
from epitally.plans.trends_sql import STATE_MEAN_INCREMENTS

COUNTY_FEATURE_AGGREGATES = """
    avg(percent_of_cases) AS county_avg_cases, stddev_samp(percent_of_cases) AS county_stddev_cases,
    avg(percent_of_death) AS county_avg_death, stddev_samp(percent_of_death) AS county_stddev_death,
    avg(never) AS never_avg, stddev_samp(never) AS never_stddev,
    avg(rarely) AS rarely_avg, stddev_samp(rarely) AS rarely_stddev,
    avg(sometimes) AS sometimes_avg, stddev_samp(sometimes) AS sometimes_stddev,
    avg(frequently) AS freq_avg, stddev_samp(frequently) AS freq_stddev,
    avg(always) AS always_avg, stddev_samp(always) AS always_stddev
"""

COUNTY_FEATURES_SQL = f"SELECT state, {COUNTY_FEATURE_AGGREGATES} FROM ({COUNTY_SHARES_SQL}) GROUP BY state"

COLLEGE_FEATURES_SQL = f"""
SELECT state,
       avg(percent_of_cases) AS avg_cases_college,
       stddev_samp(percent_of_cases) AS stddev_cases_college
FROM ({COLLEGE_SHARES_SQL})
GROUP BY state
"""

FACILITY_FEATURES_SQL = f"""
SELECT state,
       avg(percent_of_population_cases) AS avg_perc_pop_cases,
       stddev_samp(percent_of_population_cases) AS stddev_perc_pop_cases,
       avg(percent_of_population_death) AS avg_perc_pop_deaths,
       stddev_samp(percent_of_population_death) AS stddev_perc_pop_deaths,
       avg(percent_death_covid_inmate) AS avg_perc_covid_deaths,
       stddev_samp(percent_death_covid_inmate) AS stddev_perc_covid_deaths
FROM ({FACILITY_RATES_SQL})
GROUP BY state
"""

STATE_FEATURE_TABLE_SQL = f"""
SELECT college.*, county.* EXCLUDE (state), metric.deaths
FROM ({COLLEGE_FEATURES_SQL}) college
JOIN ({COUNTY_FEATURES_SQL}) county ON county.state = college.state
JOIN ({STATE_MEAN_INCREMENTS}) metric ON metric.state = college.state
"""

FEATURE_TABLE_WITH_FACILITIES_SQL = f"""
SELECT base.* EXCLUDE (deaths), facility.* EXCLUDE (state), base.deaths
FROM ({STATE_FEATURE_TABLE_SQL}) base JOIN ({FACILITY_FEATURES_SQL}) facility ON facility.state = base.state
"""

LABELLED_STATES_SQL = f"""
SELECT * EXCLUDE (deaths), CAST(deaths > avg(deaths) OVER () AS INTEGER) AS label
FROM ({STATE_FEATURE_TABLE_SQL})
"""

LABELLED_COUNTIES_SQL = f"""
WITH changes AS (
    SELECT fips, max(deaths) - lag(max(deaths)) OVER (PARTITION BY fips ORDER BY date) AS change
    FROM ({COUNTY_ROWS_SQL})
    WHERE fips IS NOT NULL AND date IS NOT NULL
    GROUP BY fips, date
), answers AS (
    SELECT countyfp AS fips,
           avg(never) FILTER (isfinite(never)) AS never,
           avg(rarely) FILTER (isfinite(rarely)) AS rarely,
           avg(sometimes) FILTER (isfinite(sometimes)) AS sometimes,
           avg(frequently) FILTER (isfinite(frequently)) AS frequently,
           avg(always) FILTER (isfinite(always)) AS always
    FROM masks
    GROUP BY countyfp
)
SELECT *, CAST(deaths > avg(deaths) OVER () AS INTEGER) AS label
FROM answers JOIN (SELECT fips, avg(change) AS deaths FROM changes GROUP BY fips) USING (fips)
"""

DEATH_METRIC_THRESHOLDS_SQL = f"""
SELECT unnest(['low', 'mean', 'high']) AS threshold,
       unnest([center - spread / 2, center, center + spread / 2]) AS cut
FROM (SELECT avg(deaths) AS center, stddev_samp(deaths) AS spread FROM ({STATE_FEATURE_TABLE_SQL}))
"""

CLASS_BALANCE_SQL = f"""
SELECT threshold, cut,
       if(cut IS NULL, NULL, count(*) FILTER (deaths > cut)) AS positives,
       if(cut IS NULL, NULL, count(*) FILTER (deaths <= cut)) AS negatives
FROM ({DEATH_METRIC_THRESHOLDS_SQL}) LEFT JOIN ({STATE_FEATURE_TABLE_SQL}) ON deaths IS NOT NULL
GROUP BY threshold, cut
"""
