"""Tests for the state-level experiments and for running, stopping and resuming the full study from CSV files."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from epitally.plans import features, features_sql, state_models
from epitally.sources.tables import MASK_ANSWERS
from epitally.study.features import STATE_FEATURES
from tests import by_hand
from tests.support import run_sql

FEATURES = list(STATE_FEATURES)


def split_states(data_dir):
    """Drop states with nulls and return the train set sorted by name and the test set sorted by hash."""
    states_df = (
        run_sql(features_sql.STATE_FEATURE_TABLE_SQL, data_dir).to_pandas().dropna()
    )
    digests = states_df["state"].map(
        lambda name: hashlib.md5(f"42:{name}".encode()).hexdigest()
    )
    shuffled_df = states_df.loc[digests.sort_values().index]
    test_size = (len(states_df) + 1) // 2
    return shuffled_df[test_size:].sort_values("state"), shuffled_df[:test_size]


@pytest.fixture(scope="module")
def halves(medium_dir):
    return split_states(medium_dir)


@pytest.fixture(scope="module")
def cuts(medium_dir):
    return dict(
        zip(
            *run_sql(features_sql.DEATH_METRIC_THRESHOLDS_SQL, medium_dir)
            .to_pydict()
            .values()
        )
    )


def test_importances_are_null_without_models(spark, empty_dir):
    rows = state_models.compute_state_feature_importance(spark, empty_dir).collect()
    assert [row[2:] for row in rows] == [(0, None, None, None, None)] * 160


def test_county_tree_fits_labelled_counties(spark, medium_dir):
    counties_df = (
        run_sql(features_sql.LABELLED_COUNTIES_SQL, medium_dir).to_pandas().dropna()
    )
    nodes = state_models.build_county_tree_report(spark, medium_dir).collect()
    mask_features = counties_df[list(MASK_ANSWERS)].to_numpy()
    labels = counties_df["label"].to_numpy()
    by_hand.assert_valid_tree(nodes, MASK_ANSWERS, mask_features, labels, max_depth=5)
