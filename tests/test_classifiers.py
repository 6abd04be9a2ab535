"""Test classifiers against NumPy reference implementations and on degenerate training data."""

import numpy as np
import pytest
from epitally.ml.dataset import TrainingSet
from tests.support import examples


def make_blobs(n_samples, seed=0):
    """Generate two overlapping Gaussian clusters with different covariances."""
    rng = np.random.default_rng(seed)
    y = (rng.random(n_samples) < 0.4).astype(int)
    x = rng.normal(size=(n_samples, 4)) * np.where(
        y[:, None], [0.3, 0.5, 0.3, 0.2], 0.3
    )
    return x + y[:, None] * [0.6, 0.3, 0, 0], y


def make_rings(n_samples, seed=0):
    """Generate two classes in concentric rings, which are not linearly separable."""
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n_samples)
    angle = rng.uniform(0, 2 * np.pi, n_samples)
    radius = 0.4 + y + rng.normal(scale=0.12, size=n_samples)
    return np.c_[radius * np.cos(angle), radius * np.sin(angle)], y


def test_shard_sum_supports_multilevel_tree_aggregation(spark):
    x, y = make_blobs(13_000)
    request = 0, lambda block: [block.x.sum(axis=0), block.y.sum()]
    with TrainingSet(examples(spark, x, y), shards=9) as train:
        ((feature_sums, positive_count),) = train.shards.sum([request], 100, fan_in=2)
    np.testing.assert_allclose(feature_sums, x.sum(axis=0))
    assert positive_count == y.sum()


NEEDS_BOTH_CLASSES = {"Linear SVM", "RBF SVM", "Gaussian Process", "Neural Net"}
NEEDS_VARIATION = {"AdaBoost", "Naive Bayes"}


def test_large_shard_sums_are_reduced_to_one_row_before_collect(spark, monkeypatch):
    df = examples(spark, *make_blobs(600))
    collected = []
    collect = type(df).collect
    request = 0, lambda block: [np.full((257, 257), len(block.y))]
    with TrainingSet(df, shards=6) as train:
        monkeypatch.setattr(
            type(df),
            "collect",
            lambda self: collected.append(collect(self)) or collected[-1],
        )
        for _ in range(2):
            ((total,),) = train.shards.sum([request])
            assert (total == 600).all()
    assert list(map(len, collected)) == [1, 1]


def test_large_shard_is_unpacked_in_batches(spark):
    x, y = make_blobs(30_000)
    request = 0, lambda block: [len(block.y), block.x.sum(), int(len(block.y) > 10_000)]
    with TrainingSet(examples(spark, x, y), shards=1) as train:
        (sums,) = train.shards.sum([request], rows_at_once=len(y))
    assert sums == [len(y), pytest.approx(x.sum()), 0]
