"""Build classifier training datasets from tables with one column per feature."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from epitally.functions.arithmetic import is_finite
from epitally.functions.expressions import named_columns, quoted
from epitally.functions.vectors import to_matrix
from epitally.ml.shards import EXCLUDED_LABEL, Shards
from epitally.operators.sampling import hash_sample
from epitally.sources.storage import materialize

IS_LABELLED = "label IN (0, 1)"

# Use one shard per core when there are enough rows, and cap the number of values per shard.
_SMALL_SHARD_ROWS = 2_500
_VALUES_PER_SHARD = 4_000_000

# Minimum sample size, so all classifiers can share one sample at their default settings.
_SAMPLE_ROWS = 4096


def is_complete(features: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether all the given features are finite."""
    return " AND ".join(is_finite(f"double({quoted(name)})") for name in features)


def assemble_dataset(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    keep_columns: Sequence[str] = ("label",),
) -> DataFrame:
    """Return ``id``, ``features`` and ``keep_columns`` for rows whose features are all finite.

    Features are neither scaled nor imputed.
    """
    features_sql = ", ".join(f"double({quoted(name)})" for name in features)
    complete_df = df.filter(is_complete(features))
    return complete_df.select(
        *named_columns(id=quoted(key), features=f"array({features_sql})"), *keep_columns
    )


def get_train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from the output of ``with_split``."""
    train_df, test_df = (
        split_df.filter(f"split = '{name}'").drop("split") for name in ("train", "test")
    )
    return train_df, test_df


class TrainingSet:
    """Training data cached once and shared by classifiers and targets. Use as a context manager.

    Each column in ``labels`` defines one of the ``targets``; a null label excludes the row from
    that target. Rows are partitioned and sorted by id hash, so fits are reproducible and the
    number of ``shards`` affects only floating-point rounding. The partitioned data is
    checkpointed, so losing an executor triggers a reread rather than a new shuffle.
    """

    def __init__(
        self, df: DataFrame, labels: Sequence[str] = ("label",), shards: int = 0
    ):
        self.spark = df.sparkSession
        labels = [quoted(name) for name in labels]
        self.size, self.width, *label_counts = df.selectExpr(
            "count(*)",
            "coalesce(max(size(features)), 0)",
            *(
                f"array(count({name}), count_if({name} = 0), count_if({name} = 1))"
                for name in labels
            ),
        ).first()
        if any(
            non_null_count != sum(class_sizes)
            for non_null_count, *class_sizes in label_counts
        ):
            raise ValueError("a training label is 0 or 1")
        shards = shards or max(
            min(
                self.size // _SMALL_SHARD_ROWS + 1,
                self.spark.sparkContext.defaultParallelism,
            ),
            math.ceil(self.size * self.width / _VALUES_PER_SHARD),
        )
        labels_sql = ", ".join(
            f"coalesce(int({name}), {EXCLUDED_LABEL})" for name in labels
        )
        training_df = df.select(
            "id", "features", *named_columns(labels=f"array({labels_sql})")
        )
        training_df = training_df.repartition(shards, "id").sortWithinPartitions(
            xxhash64("id"), "id"
        )
        self.rows = materialize(training_df).persist()
        self.shards = Shards(self.rows, shards)
        self.targets = [
            Target(self, index, tuple(counts[1:]))
            for index, counts in enumerate(label_counts)
        ]
        self._samples: dict[tuple[int, int], pa.Table] = {}

    def sample(self, size: int, seed: int) -> pa.Table:
        """Return at least the first ``size`` rows in hash order, or all rows if there are fewer."""
        cache_key = max(size, _SAMPLE_ROWS), seed
        if cache_key not in self._samples:
            self._samples[cache_key] = hash_sample(
                self.rows, "id", cache_key[0], self.size, seed
            ).toArrow()
        return self._samples[cache_key]

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self.shards.release()
        self.rows.unpersist()


class Target:
    """The training data for one model: a training set paired with one of its label columns."""

    def __init__(
        self, source: TrainingSet, label_index: int, class_sizes: tuple[int, int]
    ):
        self.source = source
        self.labelling = label_index
        self.class_sizes = class_sizes
        self.spark = source.spark
        self.width = source.width
        self.size = sum(class_sizes)

    @cached_property
    def rows(self) -> DataFrame:
        """The labelled rows: ``id``, ``features``, all ``labels`` and this target's ``label``."""
        labelled_df = self.source.rows.select(
            "*", *named_columns(label=f"labels[{self.labelling}]")
        )
        return labelled_df.filter(f"label != {EXCLUDED_LABEL}")

    def sample(self, size: int, seed: int = 42) -> np.ndarray:
        """Return the feature matrix of at most ``size`` rows, sampled by hash."""
        sampled = self.source.sample(size, seed)
        sampled = sampled.filter(
            to_matrix(sampled["labels"])[:, self.labelling] != EXCLUDED_LABEL
        )
        if len(sampled) < min(size, self.size):
            sampled = hash_sample(self.rows, "id", size, self.size, seed).toArrow()
        return to_matrix(sampled["features"][:size])
