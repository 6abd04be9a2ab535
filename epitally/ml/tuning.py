"""Hyperparameter tuning by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from epitally.functions.expressions import named_columns
from epitally.ml.base import Abstention, Classifier, Model, fit_all
from epitally.ml.dataset import TrainingSet
from epitally.operators.sampling import with_position
from epitally.sources.storage import materialize


class TuningResult(NamedTuple):
    """Cross-validated accuracies, the best candidate's index, and its model refitted on all rows.

    If any candidate cannot be fitted, every accuracy, ``best`` and ``model`` are ``None``.
    """

    n_train: int
    accuracies: list[float | None]
    best: int | None = None
    model: Model | None = None


def cross_validate(
    df: DataFrame, candidates: Sequence[Classifier], num_folds: int = 3
) -> TuningResult:
    """Run k-fold cross-validation, assigning rows to folds round-robin in the split's hash order.

    Ties go to the earlier candidate. Each fold is a label column of one cached training set, so
    all candidates and folds are fitted in shared passes over the data.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_labels = {
        f"without_{fold}": f"if(position % {num_folds} = {fold}, NULL, label)"
        for fold in range(num_folds)
    }
    folds_df = materialize(
        with_position(df, "id").select("*", *named_columns(**fold_labels))
    )
    out_of_fold_prediction = f"predictions[int(position % {num_folds})]"

    def count_correct(classifier: Classifier, models: list[Model]) -> int | None:
        if any(isinstance(model, Abstention) for model in models):
            return None
        return (
            classifier.predict_each(models, folds_df)
            .filter(f"{out_of_fold_prediction} = label")
            .count()
        )

    with TrainingSet(folds_df, [*fold_labels, "label"]) as training_set:
        *fold_targets, full_target = training_set.targets
        correct_counts = fit_all(candidates, fold_targets, then=count_correct)
        if None in correct_counts:
            return TuningResult(training_set.size, [None] * len(candidates))
        best_index = correct_counts.index(max(correct_counts))
        accuracies = [count / training_set.size for count in correct_counts]
        return TuningResult(
            training_set.size,
            accuracies,
            best_index,
            candidates[best_index].learn(full_target),
        )
