"""Naive NumPy reference implementations used to validate the distributed models."""

import numpy as np
import pytest


def rbf_kernel(a, b, gamma):
    return np.exp(-gamma * np.square(a[:, None] - b[None]).sum(axis=2))


def predict_naive_bayes(x, y, x_test):
    """Return whether Gaussian naive Bayes predicts class 1 for each test row."""

    def log_joint(x_class):
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        nll_terms = np.log(variance) + (x_test - x_class.mean(axis=0)) ** 2 / variance
        return np.log(len(x_class)) - nll_terms.sum(axis=1) / 2

    return log_joint(x[y == 1]) > log_joint(x[y == 0])


def predict_knn(x, y, x_test):
    """Return whether class 1 is the majority among each test row's three nearest neighbors."""
    distances = np.linalg.norm(x_test[:, None] - x, axis=2)
    return y[np.argsort(distances, kind="stable")[:, :3]].sum(axis=1) >= 2


def solve_svm_dual(gram, y, cost):
    """Solve the SVM dual using SMO with maximal violating pair selection.

    Returns the optimal objective, each row's signed coefficient and the intercept.
    """
    signs = 2.0 * y - 1
    coefficients = np.zeros(len(y))
    lower = np.minimum(0, cost * signs)
    upper = np.maximum(0, cost * signs)
    gradient = signs.copy()
    while True:
        i = np.where(coefficients < upper, gradient, -np.inf).argmax()
        j = np.where(coefficients > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-5:
            objective = coefficients @ signs - coefficients @ gram @ coefficients / 2
            return objective, coefficients, (gradient[i] + gradient[j]) / 2
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        max_step = min(upper[i] - coefficients[i], coefficients[j] - lower[j])
        step = min(max_step, (gradient[i] - gradient[j]) / curvature)
        coefficients[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def fit_predict_laplace_gp(x, y, x_test, amplitude, length_scale):
    """Fit a full-kernel Laplace GP classifier and return its log evidence and predictions."""
    prior, cross = (
        amplitude * rbf_kernel(rows, x, 0.5 / length_scale**2) for rows in (x, x_test)
    )
    latent = np.zeros(len(y))
    for _ in range(50):
        probability = 1 / (1 + np.exp(-latent))
        weight = probability * (1 - probability)
        system = np.eye(len(y)) + weight[:, None] * prior
        alpha = np.linalg.solve(system, weight * latent + y - probability)
        latent = prior @ alpha
    log_posterior = (y * latent - np.logaddexp(0, latent)).sum() - alpha @ latent / 2
    variance = amplitude - np.diag(
        cross @ np.linalg.solve(system, weight[:, None] * cross.T)
    )
    predictions = 1 / (1 + np.exp(-cross @ alpha / np.sqrt(1 + np.pi * variance / 8)))
    return log_posterior - np.linalg.slogdet(system)[1] / 2, predictions


def split_impurity(left_mask, y, weights):
    """Return the Gini impurity of a split, weighting each side by its share of the total weight."""
    total = 0.0
    for mask in (left_mask, ~left_mask):
        if mask.any():
            positive_rate = np.average(y[mask], weights=weights[mask])
            total += weights[mask].sum() * 2 * positive_rate * (1 - positive_rate)
    return total / weights.sum()


def min_split_impurity(x, y, weights):
    """Return the minimum split impurity over all features and thresholds."""
    min_impurity = np.inf
    for values in x.T:
        left_masks = np.unique(values)[:, None] >= values
        impurity = 0
        for masks in (left_masks, ~left_masks):
            positive = masks @ (weights * y)
            total = masks @ weights
            impurity += 2 * positive * (total - positive) / np.maximum(total, 1e-300)
        min_impurity = min(min_impurity, impurity.min() / weights.sum())
    return min_impurity


def replay_boosting(stumps, x, y, tolerance):
    """Validate each stump against its boosting round's sample weights and return the scores."""
    weights = np.ones(len(y))
    scores = np.zeros(len(y))
    for feature, split_value, left_class, right_class, error, stump_weight in stumps:
        left_mask = x[:, feature] <= split_value
        assert (
            split_impurity(left_mask, y, weights)
            <= min_split_impurity(x, y, weights) + tolerance
        )
        for mask, label in ((left_mask, left_class), (~left_mask, right_class)):
            assert label == (np.average(y[mask], weights=weights[mask]) > 0.5 + 1e-12)
        predictions = np.where(left_mask, left_class, right_class)
        assert error == pytest.approx(np.average(predictions != y, weights=weights))
        if error:
            assert stump_weight == pytest.approx(np.log((1 - error) / error))
            weights[predictions != y] *= (1 - error) / error
        scores += stump_weight * (2 * predictions - 1)
    return scores


def assert_valid_tree(nodes, feature_names, x, y, max_depth):
    """Route the samples through the tree and validate each node's statistics and prediction."""
    masks_by_node = {1: np.ones(len(y), bool)}
    for node in sorted(nodes, key=lambda node: node.node_id):
        node_mask = masks_by_node.pop(node.node_id)
        positive_rate = y[node_mask].mean()
        assert node.depth == int(np.log2(node.node_id)) <= max_depth
        assert (node.n_class0, node.n_class1) == (
            (y[node_mask] == 0).sum(),
            y[node_mask].sum(),
        )
        assert node.impurity == pytest.approx(
            1 - positive_rate**2 - (1 - positive_rate) ** 2
        )
        assert node.prediction == (positive_rate > 0.5)
        left_mask = node_mask
        if node.feature is not None:
            assert 0 < positive_rate < 1
            left_mask = x[:, feature_names.index(node.feature)] <= node.split_value
            masks_by_node[2 * node.node_id] = node_mask & left_mask
            masks_by_node[2 * node.node_id + 1] = node_mask & ~left_mask
        if node.node_id == 1:
            weights = np.ones(len(y))
            assert (
                split_impurity(left_mask, y, weights)
                <= min_split_impurity(x, y, weights) + 0.02
            )
    assert not masks_by_node
