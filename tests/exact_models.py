"""Slow but exact NumPy reference implementations for validating MLlib results."""

import numpy as np

L1, L2 = 0.08, 0.02


def standardize(features, train_mask):
    std = features[train_mask].std(axis=0, ddof=1)
    return (features - features[train_mask].mean(axis=0)) / np.where(
        std > 0, std, np.inf
    )


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def elastic_net(features, labels, logistic, lasso=L1, ridge=L2):
    """Fit an elastic net by proximal gradient descent and return its coefficients and intercept."""
    ridge = ridge if logistic else ridge / labels.std()
    weights = np.zeros(features.shape[1])
    intercept = 0.0
    step_size = 1 / features.shape[1]
    for _ in range(5_000):
        margin = features @ weights + intercept
        errors = (sigmoid(margin) if logistic else margin) - labels
        new_weights = weights - step_size * (
            features.T @ errors / len(labels) + ridge * weights
        )
        weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * lasso, 0
        )
        intercept -= step_size * errors.mean()
    return weights, intercept


def fit_exact_tree(features, labels, train_mask, max_depth=5):
    """Fit a decision tree by exhaustive threshold search.

    Return the leaf-mean predictions for all rows and the feature importances. For 0/1 labels,
    variance and Gini impurity select the same splits.
    """
    predictions = np.zeros(len(labels))
    gains = np.zeros(features.shape[1])

    def iter_best_splits(node_mask):
        for column in range(features.shape[1]):
            order = np.argsort(features[node_mask, column])
            values = features[node_mask, column][order]
            centred = labels[node_mask][order] - labels[node_mask].mean()
            n_left = np.arange(1, len(values))
            gain = (
                np.cumsum(centred)[:-1] ** 2
                * len(values)
                / (n_left * (len(values) - n_left))
            )
            gain[values[:-1] == values[1:]] = 0
            if len(gain) and gain.max() > 1e-9:
                yield gain.max(), column, values[gain.argmax()]

    def grow_subtree(node_mask, remaining_depth):
        predictions[node_mask] = labels[node_mask & train_mask].mean()
        best_split = (
            max(iter_best_splits(node_mask & train_mask), default=None)
            if remaining_depth
            else None
        )
        if best_split:
            gain, column, threshold = best_split
            gains[column] += gain
            grow_subtree(
                node_mask & (features[:, column] <= threshold), remaining_depth - 1
            )
            grow_subtree(
                node_mask & (features[:, column] > threshold), remaining_depth - 1
            )

    grow_subtree(np.full(len(labels), True), max_depth)
    return predictions, gains / gains.sum()


def auc(labels, scores):
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return ((differences > 0) + (differences == 0) / 2).mean()


def r_squared(labels, predictions):
    return 1 - ((labels - predictions) ** 2).mean() / labels.var()
