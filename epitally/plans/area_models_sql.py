"""DuckDB reference queries for the classifier jobs with exact results."""

from epitally.sources.tables import AREA_FEATURES

_COMPLETE_AREAS_SQL = f"""
SELECT area_id, [{", ".join(AREA_FEATURES)}] AS features, label
FROM area_samples
WHERE {" AND ".join(f"isfinite({name})" for name in AREA_FEATURES)}
"""

LABELLED_AREAS_SQL = f"SELECT * FROM ({_COMPLETE_AREAS_SQL}) WHERE label IN (0, 1)"

_SPLIT_SQL = f"""
SELECT *,
       CASE WHEN row_number() OVER (ORDER BY md5('42:' || area_id), area_id)
                 <= ceil(count(*) OVER () / 2)
            THEN 'test' ELSE 'train' END AS split
FROM ({LABELLED_AREAS_SQL})
"""
_TRAIN, _TEST = (
    f"SELECT * FROM ({_SPLIT_SQL}) WHERE split = '{split}'"
    for split in ("train", "test")
)

TRAIN_TEST_SPLIT_SQL = f"SELECT area_id, label, split FROM ({_SPLIT_SQL})"

KNN_CLASSIFIER_SQL = f"""
WITH train AS MATERIALIZED ({_TRAIN})
SELECT area_id, label, nearest[3].distance AS third_distance,
       nearest[1].label + nearest[2].label + nearest[3].label AS votes,
       CAST(votes >= 2 AS INTEGER) AS prediction
FROM (SELECT area_id, label,
             (SELECT min(struct_pack(distance := list_distance(train.features, test.features),
                                     area_id := train.area_id, label := train.label), 3)
              FROM train) AS nearest
      FROM ({_TEST}) test)
"""


def _build_naive_bayes_sql(train_sql: str, scoring_sql: str) -> str:
    unnest_features = (
        "unnest(features) AS x, generate_subscripts(features, 1) AS feature"
    )
    return f"""
    WITH train AS (SELECT label, {unnest_features} FROM ({train_sql})),
    smoothing AS (
        SELECT 1e-9 * nullif(max(overall), 0) AS extra
        FROM (SELECT var_pop(x) AS overall FROM train GROUP BY feature)
    ), model AS (
        SELECT feature,
               nullif(sum(label), 0) / nullif(sum(1 - label), 0) AS odds,
               avg(x) FILTER (label = 0) AS mean0, avg(x) FILTER (label = 1) AS mean1,
               var_pop(x) FILTER (label = 0) + (SELECT extra FROM smoothing) AS var0,
               var_pop(x) FILTER (label = 1) + (SELECT extra FROM smoothing) AS var1
        FROM train
        GROUP BY feature
    )
    SELECT area_id, label,
           sum(ln(var0 / var1) + (x - mean0) ** 2 / var0 - (x - mean1) ** 2 / var1) / 2
               + ln(min(odds)) AS log_odds,
           CAST(log_odds > 0 AS INTEGER) AS prediction
    FROM (SELECT area_id, label, {unnest_features} FROM ({scoring_sql})) LEFT JOIN model USING (feature)
    GROUP BY area_id, label
    """


HELD_OUT_LOG_ODDS_SQL = _build_naive_bayes_sql(_TRAIN, _TEST)

UNLABELLED_LOG_ODDS_SQL = f"""
SELECT area_id, log_odds, prediction
FROM ({_build_naive_bayes_sql(LABELLED_AREAS_SQL, f"SELECT * FROM ({_COMPLETE_AREAS_SQL}) WHERE label IS NULL")})
"""
