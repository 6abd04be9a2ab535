"""Test behavior that matters on a cluster: query plans, data skew and failure recovery."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from epitally.operators import joins, skew
from epitally.plans import (
    extracts,
    features,
    trends,
)
from epitally.sources.tables import MASK_ANSWERS
from epitally.study import pairing, shares
from epitally.study.features import compute_county_moments
from tests import made_up_tables
from tests.support import assert_same_rows, examples, get_final_plan, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def visible_feature_plan(monkeypatch):
    """Skip materializing the feature table so its query plan can be inspected."""
    monkeypatch.setattr("epitally.study.features.materialize", lambda df: df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        extract_plan = get_final_plan(extracts.state_extract(spark, small_dir))
        ranking_plan = get_final_plan(trends.worst_states(spark, small_dir))
    assert "EqualTo(state,Great Ossivar)" in extract_plan
    assert "ReadSchema: struct<date:date,state:string,deaths:bigint>" in ranking_plan
    assert "TakeOrderedAndProject" in ranking_plan


def test_feature_table_aggregates_states_once(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "epitally.study.features.materialize",
        lambda df: plans.append(get_final_plan(df)),
    )
    features.state_feature_table(spark, small_dir)
    exchange_ids = re.findall(
        r"Exchange hashpartitioning\(state#\d+, date#\d+, .*plan_id=(\d+)", *plans
    )
    assert "InMemoryTableScan" in plans[0] and len(set(exchange_ids)) == 1


def test_county_ranking_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_final_plan(trends.rank_worst_counties_by_state(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def make_sources_with_hot_key(spark, county_copies, state_copies, mask_copies):
    """Build sources with 50 single-row states and one whose key repeats with varying values."""

    def make_skewed_df(copies):
        keyed_df = spark.range(50 + copies, numPartitions=8).selectExpr(
            "id", "least(id, 50) AS key"
        )
        return keyed_df.selectExpr(
            "date_from_unix_date(int(key)) AS date",
            "string(key) AS state",
            "'Lake' AS county",
            "key AS fips",
            "key AS countyfp",
            "id + 1 AS cases",
            "id % 7 AS deaths",
            *(f"id % 10 / 10 AS {answer}" for answer in MASK_ANSWERS),
        )

    return (
        make_skewed_df(county_copies).select(
            "date", "county", "state", "fips", "cases", "deaths"
        ),
        make_skewed_df(mask_copies).select("countyfp", *MASK_ANSWERS),
        make_skewed_df(state_copies).select("date", "state", "cases", "deaths"),
    )


@pytest.fixture
def small_slices(spark, monkeypatch):
    """Lower the skew thresholds so every table is large and a few hundred rows make a key hot."""
    monkeypatch.setattr(skew, "SLICE_ROWS", 200)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.mark.parametrize(
    "copies", [(30_000, 1, 1), (1, 30_000, 1)], ids=["counties", "states"]
)
def test_hot_join_key_is_distributed_across_partitions(spark, small_slices, copies):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = pairing.county_shares(*make_sources_with_hot_key(spark, *copies))
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes.values()) == 30_050
    assert max(partition_sizes.values()) < 30_050 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_slices, how):
    # Hot keys are 0, 1 and NULL on the left (as exact duplicate rows), and 0 and 5 on the right.
    left = spark.range(1600, numPartitions=4).selectExpr(
        "array(0, 1, NULL, id)[id % 4] AS key"
    )
    right = spark.range(900).selectExpr(
        "int(array(0, 5, id)[id % 3]) AS key", "id % 2 AS value"
    )
    left_hot = skew.find_hot_keys(left, ["key"])
    right_hot = skew.find_hot_keys(right, ["key"])
    assert (len(left_hot), len(right_hot)) == (3, 2)
    right_hot = right_hot if how == "inner" else {}
    salted_df = joins.salted_join(left, right, ["key"], left_hot, right_hot, how)
    assert_same_rows(salted_df, left.join(right, "key", how))


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write the edge-case tables with heavily duplicated, fully populated rows to create skew."""
    tables = made_up_tables.make_edge_case_tables()
    day = date(2020, 12, 25)
    tables["counties_2021"] += [(day, "Lake", "Avon", 4, 3, 1)] * 900
    tables["colleges"] += [(day, "Avon", "Lake", 3)] * 500
    tables["states"] += [(day, "Avon", 50, 2), *[(day, "Zed", 60, 0)] * 500]
    tables["masks"] += [(14, 0.1, 0.1, 0.2, 0.2, 0.4)] * 500 + [
        (4, 0.1, 0.1, 0.2, 0.2, 0.4)
    ]
    return made_up_tables.write(tmp_path_factory.mktemp("skewed"), **tables)


def test_features_avoid_join_explosion_on_duplicate_keys(spark):
    copies = 100_000
    moments_df = compute_county_moments(
        *make_sources_with_hot_key(spark, copies, copies, copies)
    )
    hot_key_row = moments_df.filter("state = '50'").first()
    cases = np.arange(51, 51 + copies)
    assert hot_key_row.pairs == copies**3
    assert hot_key_row.case_share_mean == pytest.approx(
        cases.mean() * (1 / cases).mean()
    )


def test_quartiles_avoid_join_explosion_on_duplicate_rows(spark):
    copies = 100_000
    explode_template = f"explode(sequence(1, if({{}} = 50, {copies}, 1))) AS copy"
    tables = [
        df.selectExpr("*", explode_template.format(key)).drop("copy")
        for df, key in zip(
            make_sources_with_hot_key(spark, 1, 1, 1), ("fips", "countyfp", "state")
        )
    ]
    tables[0] = tables[0].withColumn("cases", lit(17))
    column_stats = {
        row.column_name: row for row in shares.describe_shares(*tables).collect()
    }
    approx_row = (
        shares.compute_share_quartiles(*tables)
        .filter("scope = 'all'")
        .orderBy("column_name")
        .first()
    )
    for row, value in (
        (column_stats["percent_of_cases"], 1 / 3),
        (column_stats["never"], 0),
        (approx_row, 1 / 3),
    ):
        assert (row.n, row.p25, row.p50, row.p75) == (
            copies**3 + 50,
            value,
            value,
            value,
        )
