"""Classification jobs on a large area table: data preparation, single models and model comparison.

The single-model jobs return the test split with each area's label and the model's outputs.
The outputs are null when the model cannot be fitted on the training split.
"""

from __future__ import annotations

import logging
import uuid
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from epitally.ml.base import Abstention, FitError, Classifier
from epitally.ml.boosting import STUMP_SCHEMA, AdaBoost
from epitally.ml.dataset import (
    IS_LABELLED,
    TrainingSet,
    assemble_dataset,
    is_complete,
    get_train_and_test,
)
from epitally.ml.gaussian_process import GaussianProcess
from epitally.ml.knn import NearestNeighbors
from epitally.ml.leaderboard import compare
from epitally.ml.metrics import binary_metrics
from epitally.ml.naive_bayes import SUMMARY_SCHEMA, GaussianNaiveBayes
from epitally.ml.neural_net import NeuralNet
from epitally.ml.persistence import ModelStore
from epitally.ml.qda import QuadraticDiscriminant
from epitally.ml.svm import LinearSVM, RbfSVM
from epitally.ml.trees import DEPTH_SCHEMA, DecisionTree, RandomForest
from epitally.ml.tuning import cross_validate
from epitally.operators.neighbors import NeighborIndex
from epitally.operators.sampling import with_split
from epitally.session import create_small_dataframe
from epitally.sources.storage import make_scratch_path
from epitally.sources.stored_tables import VersionedTable
from epitally.sources.tables import AREA_FEATURES, read_table

log = logging.getLogger(__name__)

_TUNING_SCHEMA = "gamma DOUBLE, c DOUBLE, n_train BIGINT, cv_accuracy DOUBLE, best BOOLEAN, test_accuracy DOUBLE"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each complete, labelled area and log the number dropped."""
    areas_df = read_table(spark, data_dir, "area_samples")
    valid_df = assemble_dataset(areas_df, "area_id", AREA_FEATURES).filter(IS_LABELLED)
    dropped_count_expr = (
        f"count(*) - count_if({is_complete(AREA_FEATURES)} AND {IS_LABELLED})"
    )
    total, dropped = areas_df.selectExpr("count(*)", dropped_count_expr).first()
    level = logging.WARNING if dropped else logging.INFO
    log.log(
        level, "dropped %d of %d areas for a missing label or feature", dropped, total
    )
    return _restore_area_id(valid_df)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete, labelled areas deterministically into train and test halves."""
    return _restore_area_id(_split_labelled_areas(spark, data_dir).drop("features"))


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test area by majority vote of its three nearest training areas."""
    predictions_df = _predict_held_out(spark, data_dir, NearestNeighbors(k=3))
    return predictions_df.withColumnRenamed("kth_distance", "third_distance")


def approx_nearest_neighbors(
    spark: SparkSession, data_dir: str, recall: float = 0.95
) -> DataFrame:
    """Find three approximate nearest training areas per test area at the target ``recall``."""
    train_df, test_df = get_train_and_test(_split_labelled_areas(spark, data_dir))
    index = NeighborIndex(train_df, k=3)
    return _restore_area_id(index.search(test_df, index.reach_for(test_df, recall)))


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test areas with a linear support vector classifier."""
    return _predict_held_out(spark, data_dir, LinearSVM())


def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test areas with an RBF-kernel support vector classifier."""
    return _predict_held_out(spark, data_dir, RbfSVM())


def gaussian_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for test areas with a Gaussian process and report its tuned kernel."""
    return _predict_held_out(spark, data_dir, GaussianProcess())


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test areas with a shallow decision tree that splits on Gini impurity."""
    return _predict_held_out(spark, data_dir, DecisionTree())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for test areas with a random forest of ten shallow trees."""
    return _predict_held_out(spark, data_dir, RandomForest())


def neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for test areas with a neural network of 100 hidden units."""
    return _predict_held_out(spark, data_dir, NeuralNet())


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test areas by the weighted vote of boosted decision stumps."""
    return _predict_held_out(spark, data_dir, AdaBoost())


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log odds for test areas with Gaussian naive Bayes."""
    return _predict_held_out(spark, data_dir, GaussianNaiveBayes())


def qda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log odds for test areas with quadratic discriminant analysis."""
    return _predict_held_out(spark, data_dir, QuadraticDiscriminant())


def area_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all ten classifiers on the same test split."""
    return compare(*get_train_and_test(_split_labelled_areas(spark, data_dir))).scores


def best_model_predictions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save the most accurate of the ten classifiers and apply it to test and unlabelled areas.

    Predictions use the model reloaded from ``store``.
    """
    train_df, test_df = get_train_and_test(_split_labelled_areas(spark, data_dir))
    comparison = compare(train_df, test_df)
    name, accuracy = comparison.winner() or (None, None)
    model_store = ModelStore(
        spark, store or make_scratch_path(spark, "best-area-model")
    )
    model_store.save(
        comparison.models.get(name, Abstention("no classifier could be fitted", {}))
    )
    unlabelled_df = _read_complete_areas(spark, data_dir).filter("label IS NULL")
    return (
        model_store.load()
        .transform(test_df.unionByName(unlabelled_df))
        .select(
            col("id").alias("area_id"),
            when(isnull("label"), "unlabelled").otherwise("test").alias("split"),
            "label",
            lit(name).cast("string").alias("clf"),
            lit(accuracy).cast("double").alias("accuracy"),
            "prediction",
        )
    )


def cross_validated_tuning(
    spark: SparkSession,
    data_dir: str,
    gammas: str = "1,2,4",
    costs: str = "0.25,1,4",
    folds: int = 3,
) -> DataFrame:
    """Tune the RBF SVM by cross-validated grid search and evaluate the best on the test split.

    Ties are broken by the smaller cost ``c``, then by the smaller gamma.
    """
    train_df, test_df = get_train_and_test(_split_labelled_areas(spark, data_dir))
    grid = sorted(
        product(*({*map(float, values.split(","))} for values in (costs, gammas)))
    )
    cv_result = cross_validate(
        train_df, [RbfSVM(gamma=gamma, cost=cost) for cost, gamma in grid], folds
    )
    test_accuracy = (
        cv_result.model
        and binary_metrics(cv_result.model.transform(test_df)).first().accuracy
    )
    rows = []
    for index, ((cost, gamma), cv_accuracy) in enumerate(
        zip(grid, cv_result.accuracies)
    ):
        is_best = index == cv_result.best
        rows.append(
            (
                gamma,
                cost,
                cv_result.n_train,
                cv_accuracy,
                is_best,
                test_accuracy if is_best else None,
            )
        )
    return create_small_dataframe(spark, rows, _TUNING_SCHEMA)


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stump's split, weighted error and vote weight, in boosting order."""
    train_df, _ = get_train_and_test(_split_labelled_areas(spark, data_dir))
    try:
        return AdaBoost().fit(train_df).stump_table(spark, AREA_FEATURES)
    except FitError:
        return create_small_dataframe(spark, [], STUMP_SCHEMA)


def tree_overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the decision tree's train and test accuracy by depth to detect overfitting."""
    train_df, test_df = get_train_and_test(_split_labelled_areas(spark, data_dir))
    tree = DecisionTree()
    try:
        return tree.fit(train_df).accuracy_by_depth(test_df, tree.max_depth)
    except FitError:
        return create_small_dataframe(spark, [], DEPTH_SCHEMA)


def score_unlabelled_areas(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit and save naive Bayes on all labelled areas, then reload it to score unlabelled areas."""
    areas_df = _read_complete_areas(spark, data_dir)
    classifier = GaussianNaiveBayes()
    summary_table = VersionedTable(
        spark, store or make_scratch_path(spark, "area-model"), SUMMARY_SCHEMA
    )
    summary_table.write(
        classifier.summarise(areas_df.filter(IS_LABELLED)), f"fit-{uuid.uuid4().hex}"
    )
    try:
        model = classifier.from_summary(summary_table.read())
    except FitError as exc:
        model = Abstention(str(exc), classifier.outputs)
    return _restore_area_id(
        model.transform(areas_df.filter("label IS NULL")).drop("features", "label")
    )


def _read_complete_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_dataset(
        read_table(spark, data_dir, "area_samples"), "area_id", AREA_FEATURES
    )


def _split_labelled_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(_read_complete_areas(spark, data_dir).filter(IS_LABELLED), "id")


def _predict_held_out(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    train_df, test_df = get_train_and_test(_split_labelled_areas(spark, data_dir))
    with TrainingSet(train_df) as training_set:
        model = classifier.learn_or_abstain(*training_set.targets)
    return _restore_area_id(model.transform(test_df).drop("features"))


def _restore_area_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "area_id")
