"""A slow random forest with exhaustive split search, used as a reference for the distributed implementation."""

import numpy as np


def predict_forest_mortality(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_test: np.ndarray,
    n_trees: int,
    max_depth: int = 5,
    importances: list | None = None,
) -> np.ndarray:
    """Predict mortality probabilities for ``x_test``, splitting each node by Gini impurity over three random features.

    If ``importances`` is given, each tree's normalised impurity decrease per feature is appended to it.
    """
    rng = np.random.default_rng(0)
    prediction_sum = np.zeros(len(x_test))

    def grow_tree(train_idx: np.ndarray, test_idx: np.ndarray, depth: int) -> None:
        columns = rng.choice(x_train.shape[1], 3, replace=False)
        candidates = x_train[train_idx][:, columns]
        labels = y_train[train_idx]
        if (
            depth == max_depth
            or np.ptp(labels) == 0
            or not np.ptp(candidates, axis=0).any()
        ):
            prediction_sum[test_idx] += labels.mean()
            return
        split_col, threshold = _best_split(candidates, labels)
        train_left = candidates[:, split_col] <= threshold
        test_left = x_test[test_idx, columns[split_col]] <= threshold
        gains[columns[split_col]] += (
            _impurity(labels)
            - _impurity(labels[train_left])
            - _impurity(labels[~train_left])
        )
        grow_tree(train_idx[train_left], test_idx[test_left], depth + 1)
        grow_tree(train_idx[~train_left], test_idx[~test_left], depth + 1)

    for _ in range(n_trees):
        gains = np.zeros(x_train.shape[1])
        grow_tree(
            rng.integers(len(y_train), size=len(y_train)), np.arange(len(x_test)), 0
        )
        if importances is not None:
            importances.append(gains / gains.sum())
    return prediction_sum / n_trees


def auc(scores, labels) -> float:
    """Return the ROC AUC: the fraction of (deceased, survivor) pairs ranked correctly, with ties counting as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def _impurity(labels: np.ndarray) -> float:
    n_positive = np.count_nonzero(labels)
    return n_positive * (1 - n_positive / len(labels))


def _best_split(candidates: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    values = np.sort(candidates, axis=0)
    n_positive_left = labels[candidates.argsort(axis=0)].cumsum(axis=0)[:-1]
    n_left = np.arange(1, len(labels))[:, None]
    purity = n_positive_left**2 / n_left + (labels.sum() - n_positive_left) ** 2 / (
        len(labels) - n_left
    )
    row, col = np.unravel_index(
        np.where(values[1:] > values[:-1], purity, -1).argmax(), purity.shape
    )
    return col, min(
        values[row : row + 2, col].mean(), np.nextafter(values[row + 1, col], -np.inf)
    )
