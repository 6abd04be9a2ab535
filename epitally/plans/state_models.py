"""End-to-end classifier evaluation and decision tree jobs for states and counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.plans.features import labelled_counties, state_feature_table
from epitally.study.models import StateExperiment, county_tree


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ten classifiers on predicting above-average deaths for held-out states."""
    return _build_experiment(spark, data_dir).comparison()


def sweep_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the ten classifiers at lower and higher thresholds for the high-deaths label."""
    return _build_experiment(spark, data_dir).sweep()


def build_state_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the state decision tree fitted at each label threshold."""
    return _build_experiment(spark, data_dir).trees()


def compute_state_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's permutation feature importance as the drop in accuracy."""
    return _build_experiment(spark, data_dir).feature_importance()


def build_county_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a tree that predicts high county deaths from mask survey responses."""
    return county_tree(labelled_counties(spark, data_dir))


def _build_experiment(spark: SparkSession, data_dir: str) -> StateExperiment:
    return StateExperiment(state_feature_table(spark, data_dir))
