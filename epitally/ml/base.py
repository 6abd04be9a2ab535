"""Base classifier interfaces and handling of failed fits."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from itertools import batched, product
from typing import Any, ClassVar, TypeVar

import numpy as np
from pyspark import ml
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from epitally.functions.expressions import named_columns
from epitally.ml.dataset import Target, TrainingSet
from epitally.ml.shards import Statistic
from epitally.session import map_concurrently

Result = TypeVar("Result")


class FitError(ValueError):
    """Raised when the model cannot be fitted to the training data; the message gives the reason."""


@dataclass(eq=False)
class Model(ml.Model):
    """A fitted classifier. ``transform`` adds its output columns and a 0/1 ``prediction``."""

    def __post_init__(self):
        super().__init__()


@dataclass(eq=False)
class Abstention(Model):
    """Placeholder for a model that couldn't be fitted. Adds the same columns, filled with nulls."""

    reason: str
    outputs: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        column_types = self.outputs | {"prediction": "INT"}
        null_exprs = {
            name: f"CAST(NULL AS {sql_type})" for name, sql_type in column_types.items()
        }
        return df.select("*", *named_columns(**null_exprs))


@dataclass(eq=False)
class Classifier(ml.Estimator):
    """Base estimator. ``outputs`` declares the columns its model adds besides ``prediction``.

    Each hyperparameter is also a ``Param``, e.g. ``getParam("cost")``, for MLlib parameter grids.
    """

    outputs: ClassVar[dict[str, str]] = {}

    def __post_init__(self):
        super().__init__()

    @abstractmethod
    def learn(self, train: Target) -> Model:
        """Fit a new model to a shared training set, or raise ``FitError``."""

    def learn_or_abstain(self, train: Target) -> Model:
        """Call ``learn``, returning an ``Abstention`` if it raises ``FitError``."""
        try:
            return self.learn(train)
        except FitError as exc:
            return Abstention(str(exc), self.outputs)

    def learn_each(self, targets: Sequence[Target]) -> list[Model]:
        """Return a fitted model or an ``Abstention`` for each target of one training set."""
        return map_concurrently(targets[0].spark, self.learn_or_abstain, targets)

    def predict_each(self, models: Sequence[Model], df: DataFrame) -> DataFrame:
        """Add a ``predictions`` array column with one entry per model of this classifier."""
        input_cols = df.columns
        prediction_cols = [f"prediction_{i}" for i in range(len(models))]
        for name, model in zip(prediction_cols, models):
            df = model.transform(df).select(*df.columns, col("prediction").alias(name))
        return df.select(*input_cols, array(*prediction_cols).alias("predictions"))

    @property
    def params(self) -> list[Param]:
        return [
            Param(self, field.name, "see the class's description")
            for field in fields(self)
        ]

    def hasParam(self, name: str) -> bool:
        return any(param.name == name for param in self.params)

    def getParam(self, name: str) -> Param:
        return {param.name: param for param in self.params}[name]

    def copy(self, extra: Mapping[Param, Any] | None = None) -> Classifier:
        overrides = {
            param.name: value
            for param, value in (extra or {}).items()
            if param in self.params
        }
        clone = replace(self, **overrides)
        clone.uid = self.uid
        return clone

    def _fit(self, df: DataFrame) -> Model:
        with TrainingSet(df) as train:
            return self.learn(train.targets[0])


# A solver yields statistics and receives their sums over the training rows until it returns a
# model. For a ``CondensedStatistic``, it receives the condensed sums.
Solver = Generator[Statistic, Any, Model]


@dataclass(eq=False)
class AggregatingClassifier(Classifier):
    """A classifier fitted only from sums, so multiple fits can share each pass over the data."""

    @abstractmethod
    def solve(self, train: Target) -> Solver:
        """Yield statistics to aggregate until the model is fitted, or raise ``FitError``."""

    def learn(self, train: Target) -> Model:
        (model,) = _run_solvers([(self, train)])
        if isinstance(model, Abstention):
            raise FitError(model.reason)
        return model


def fit_all(
    classifiers: Sequence[Classifier],
    targets: Sequence[Target],
    then: Callable[[Classifier, list[Model]], Result],
) -> list[Result]:
    """Fit each classifier to every target, and return ``then(classifier, models)`` for each.

    Aggregating classifiers share one Spark job per solver step. The others run concurrently.
    """
    spark = targets[0].spark
    aggregating = [clf for clf in classifiers if isinstance(clf, AggregatingClassifier)]

    def fit_group(group: list[Classifier]) -> dict[Classifier, Result]:
        if group is aggregating:
            models = batched(_run_solvers(list(product(group, targets))), len(targets))
        else:
            models = [classifier.learn_each(targets) for classifier in group]
        results = map_concurrently(
            spark, lambda pair: then(pair[0], list(pair[1])), zip(group, models)
        )
        return dict(zip(group, results))

    groups = [aggregating, *([clf] for clf in classifiers if clf not in aggregating)]
    results = {}
    for group_results in map_concurrently(spark, fit_group, groups):
        results |= group_results
    return [results[classifier] for classifier in classifiers]


def _run_solvers(fits: Sequence[tuple[AggregatingClassifier, Target]]) -> list[Model]:
    """Run solvers in lockstep on targets of one training set, sharing one data pass per step."""
    solvers = [classifier.solve(target) for classifier, target in fits]
    models = {}
    responses = dict.fromkeys(range(len(fits)))
    while True:
        requests = {}
        for i, sums in responses.items():
            classifier, target = fits[i]
            try:
                if isinstance(sums, np.linalg.LinAlgError):
                    raise sums
                requests[i] = target.labelling, solvers[i].send(sums)
            except StopIteration as stop:
                models[i] = stop.value
            except FitError as exc:
                models[i] = Abstention(str(exc), classifier.outputs)
            except np.linalg.LinAlgError as exc:
                reason = f"the features are too extreme to solve for: {exc}"
                models[i] = Abstention(reason, classifier.outputs)
        if not requests:
            return [models[i] for i in range(len(fits))]
        responses = dict(
            zip(requests, target.source.shards.sum(list(requests.values())))
        )


def require_rows(train: Target, min_rows: int = 1) -> None:
    """Raise ``FitError`` if there are fewer than ``min_rows`` training rows."""
    if train.size < min_rows:
        raise FitError(f"too few training rows: {train.size}, of {min_rows} needed")


def require_both_classes(train: Target, min_rows: int = 1) -> None:
    """Raise ``FitError`` if either class has fewer than ``min_rows`` training rows."""
    for label, size in enumerate(train.class_sizes):
        if size < min_rows:
            raise FitError(
                f"too few training rows labelled {label}: {size}, of {min_rows} needed"
            )


def with_prediction(df: DataFrame, score_col: str, threshold: float) -> DataFrame:
    """Add a 0/1 ``prediction`` column: 1 where ``score_col`` is strictly above ``threshold``."""
    return df.select("*", *named_columns(prediction=f"int({score_col} > {threshold}D)"))


def with_vectors(df: DataFrame) -> DataFrame:
    """Add a ``vector`` column containing ``features`` as an MLlib vector."""
    return df.withColumn("vector", array_to_vector("features"))


@dataclass(eq=False)
class MLlibAdapter(Classifier):
    """Wraps any MLlib classifier, such as ``LogisticRegression()``, for use in a comparison."""

    estimator: ml.Predictor

    def learn(self, train: Target) -> Model:
        require_both_classes(train)
        estimator = self.estimator.copy().setFeaturesCol("vector").setLabelCol("label")
        return _MLlibModel(
            estimator.setPredictionCol("prediction").fit(with_vectors(train.rows))
        )


@dataclass(eq=False)
class _MLlibModel(Model):
    fitted: ml.Model

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.fitted.transform(with_vectors(df))
        return scored_df.select(
            *df.columns, *named_columns(prediction="int(prediction)")
        )
