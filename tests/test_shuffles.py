"""Test shuffle volume and partition balance of the county jobs on synthetic reports."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, var_pop

from epitally.operators import skew
from epitally.operators.layout import PartitionLayout
from epitally.sources.tables import MASK_ANSWERS
from epitally.study import features, pairing, shares, trends
from tests.support import (
    assert_same_rows,
    get_final_plan,
    settings,
    count_shuffled_rows,
)

STATES, COUNTIES, DAYS = 4, 100, 200
REPORT_COUNT = COUNTIES * DAYS


@pytest.fixture(autouse=True)
def large_tables(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_ROWS", 1000)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield


@pytest.fixture
def sources(spark):
    """Return county, mask and state DataFrames; every state is a hot key in the county data."""

    def make_series(num_locations):
        return spark.range(num_locations * DAYS, numPartitions=2).selectExpr(
            f"date_from_unix_date(int(id div {num_locations})) AS date",
            f"string(id % {num_locations}) AS county",
            f"string(id % {STATES}) AS state",
            f"id % {num_locations} AS fips",
            "id + 1 AS cases",
            "id % 7 AS deaths",
        )

    masks_df = spark.range(COUNTIES + 10).selectExpr(
        f"id % {COUNTIES} AS countyfp",
        *(f"id % 11 / 10 AS {answer}" for answer in MASK_ANSWERS),
    )
    return make_series(COUNTIES), masks_df, make_series(STATES).drop("county", "fips")


@pytest.mark.parametrize(
    "keys", [["group", "day"], ["group", "member"]], ids=["day", "member"]
)
def test_partition_layout_distributes_hot_keys_and_preserves_join_results(spark, keys):
    df = spark.range(9000, numPartitions=8).selectExpr(
        "nullif(if(id < 8000, 0, id % 9), 5) AS group",
        "nullif(if(id < 4000, 0, id % 50), 7) AS member",
        "id % 13 AS day",
    )
    lookup_df = (
        df.select(keys).distinct().selectExpr("*", "explode(array(1, 2)) AS value")
    )
    layout = PartitionLayout(df, "group", "member")
    assert (
        max(dict(layout.rows.groupBy(spark_partition_id()).count().collect()).values())
        < 6000
    )
    joined_df = layout.join(layout.rows, lookup_df, keys).drop(*layout.keys)
    assert_same_rows(joined_df, df.join(lookup_df, keys))


def test_share_quartiles_shuffle_each_report_once(sources):
    quartiles_df = shares.compute_share_quartiles(*sources)
    # Exclude the final shuffle: its downsampled sketches are bounded regardless of input size.
    assert (
        count_shuffled_rows(quartiles_df) - count_shuffled_rows(quartiles_df, "scope")
        < 1.5 * REPORT_COUNT
    )
    shares_pdf = pairing.county_shares(*sources).toPandas()
    assert quartiles_df.count() == 2 * (STATES + 1)
    for row in quartiles_df.collect():
        values = (
            shares_pdf[shares_pdf.state == row.state] if row.state else shares_pdf
        )[row.column_name]
        assert row.n == values.count()
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (values == value).any()
            assert (
                (values < value).mean() - 0.001 <= quantile <= (values <= value).mean()
            )


def test_partition_count_scales_with_series_length(sources, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", REPORT_COUNT // 100)
    metric_df = trends.compute_death_metric(sources[0], ["fips"])
    partition_sizes = dict(metric_df.groupBy(spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == COUNTIES
    assert max(partition_sizes.values()) < COUNTIES / 12


def with_hot_county(counties_df):
    """Replicate each report for county 0 into 50 rows with varying death counts."""
    exploded_df = counties_df.selectExpr(
        "*", "explode(sequence(0, if(fips = 0, 49, 0))) AS copy"
    )
    return exploded_df.withColumn("deaths", expr("deaths + copy * (cases % 3)")).drop(
        "copy"
    )


def test_county_moments_are_fully_aggregated_before_shuffle(sources, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_ROWS", REPORT_COUNT)
    moments_df = features.compute_county_moments(*sources)
    assert count_shuffled_rows(moments_df, "ENSURE_REQUIREMENTS") < 4 * COUNTIES


def test_state_rows_are_shuffled_before_moment_aggregation(sources):
    plan = get_final_plan(pairing.aggregate_by_state_date(sources[2], var_pop("cases")))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_answer_weights_are_fully_aggregated_before_shuffle(sources):
    weighted_df = shares._compute_weighted_answers(*sources)
    assert count_shuffled_rows(weighted_df, "ENSURE_REQUIREMENTS") < 4 * COUNTIES
    assert (
        weighted_df.agg(F.sum("weight")).first()[0]
        == pairing.county_shares(*sources).count()
    )
