"""Brute-force reference implementations of the numerical methods, written directly from their definitions."""

from functools import cache

import numpy as np


def lowess(
    x: np.ndarray, y: np.ndarray, anchors: np.ndarray | None = None
) -> np.ndarray:
    num_neighbours = max(2, 2 * len(x) // 3)
    robustness_weights = np.ones(len(x))

    def fit_at(position: float, fallback: float) -> float:
        distance = np.abs(x - position)
        bandwidth = np.partition(distance, num_neighbours - 1)[num_neighbours - 1]
        kernel = (
            np.where(distance < bandwidth, (1 - (distance / bandwidth) ** 3) ** 3, 0)
            if bandwidth
            else distance == 0
        )
        weight = robustness_weights * kernel
        if not weight.sum():
            return fallback
        weight = weight / weight.sum()
        mean_x, mean_y = weight @ x, weight @ y
        variance = weight @ (x - mean_x) ** 2
        slope = (
            0 if variance < 1e-12 else weight @ ((x - mean_x) * (y - mean_y)) / variance
        )
        return mean_y + slope * (position - mean_x)

    for _ in range(3):
        residual = np.abs(y - np.array(list(map(fit_at, x, y))))
        scale = 6 * np.median(residual)
        if scale < 6e-6:
            break
        robustness_weights = np.where(
            residual < scale, (1 - (residual / scale) ** 2) ** 2, 0
        )
    return np.array(
        list(map(fit_at, x, y))
        if anchors is None
        else [fit_at(anchor, np.nan) for anchor in anchors]
    )


def least_squares(x: np.ndarray, y: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the intercept and weights, solved by singular value decomposition directly on the design matrix."""
    num_features = x.shape[1]
    design_matrix = np.vstack(
        [x - x.mean(axis=0), np.sqrt(l2_penalty) * np.eye(num_features)]
    )
    weights = np.linalg.lstsq(
        design_matrix,
        np.concatenate([y - y.mean(), np.zeros(num_features)]),
        rcond=1e-9,
    )[0]
    return np.concatenate([[y.mean() - x.mean(axis=0) @ weights], weights])


def fit_regression_tree(
    x: np.ndarray,
    weight: np.ndarray,
    target_sum: np.ndarray,
    max_depth: int,
    min_leaf_weight: float = 0,
):
    """Fit a regression tree by exhaustive split search and return a function that predicts a single point."""
    x, weight, target_sum = x[weight > 0], weight[weight > 0], target_sum[weight > 0]
    best_score = target_sum.sum() ** 2 / weight.sum() + 1e-9
    best_split = None
    for feature in range(x.shape[1] if max_depth else 0):
        values = np.unique(x[:, feature]).astype(float)
        for threshold in (values[1:] + values[:-1]) / 2:
            masks = [x[:, feature] <= threshold, x[:, feature] > threshold]
            score = sum(
                target_sum[mask].sum() ** 2 / weight[mask].sum() for mask in masks
            )
            if (
                score > best_score
                and min(weight[mask].sum() for mask in masks) >= min_leaf_weight
            ):
                best_score = score
                best_split = (feature, threshold, masks)
    if best_split is None:
        return lambda point: target_sum.sum() / weight.sum()
    feature, threshold, masks = best_split
    left, right = (
        fit_regression_tree(
            x[mask], weight[mask], target_sum[mask], max_depth - 1, min_leaf_weight
        )
        for mask in masks
    )
    return lambda point: left(point) if point[feature] <= threshold else right(point)


def fit_leafwise_tree(
    x: np.ndarray, residual: np.ndarray, max_leaves: int, min_leaf_size: int
) -> dict[str, tuple]:
    """Grow a tree leaf-wise by exhaustive split search. Return (row indices, feature, threshold) keyed by node path."""
    nodes = {"T": (np.arange(len(x)), None, None)}

    @cache
    def find_best_split(path: str) -> tuple:
        rows, best = nodes[path][0], (1e-9,)
        for feature, column in enumerate(x[rows].T):
            values = np.unique(column)
            for threshold in (values[1:] + values[:-1]) / 2:
                children = rows[column <= threshold], rows[column > threshold]
                gain = len(rows) * residual[rows].var() - sum(
                    len(child) * residual[child].var() for child in children
                )
                if (
                    gain > best[0] * (1 + 1e-9)
                    and min(map(len, children)) >= min_leaf_size
                ):
                    best = gain, path, feature, threshold, children
        return best

    for _ in range(max_leaves - 1):
        _, *split = max(
            find_best_split(path) for path, node in nodes.items() if node[1] is None
        )
        if split:
            path, feature, threshold, (left, right) = split
            nodes |= {
                path: (nodes[path][0], feature, threshold),
                path + "L": (left, None, None),
            }
            nodes[path + "R"] = right, None, None
    return nodes


def kmeans_cost(x: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((x[labels == label] - x[labels == label].mean(axis=0)) ** 2).sum()
        for label in np.unique(labels)
    )


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres) ** 2).sum(axis=2).argmin(axis=1)


def best_kmeans_cost(x: np.ndarray, rng: np.random.Generator) -> float:
    costs = []
    for _ in range(10):
        labels = nearest_centre(x, x[rng.choice(len(x), 3, replace=False)])
        for _ in range(40):
            labels = nearest_centre(
                x,
                np.array(
                    [x[labels == label].mean(axis=0) for label in np.unique(labels)]
                ),
            )
        costs.append(kmeans_cost(x, labels))
    return min(costs)


def isolation_scores(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    sample_size = min(256, len(x))

    def average_path_length(num_rows: int) -> float:
        return (
            2 * (np.log(num_rows - 1) + 0.5772156649) - 2 * (num_rows - 1) / num_rows
            if num_rows > 2
            else num_rows - 1
        )

    def compute_path_lengths(
        sample: np.ndarray, points: np.ndarray, depth: int
    ) -> np.ndarray:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == np.ceil(np.log2(sample_size)) or not len(splittable_features):
            return np.full(len(points), depth + average_path_length(len(sample)))
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        result = np.empty(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, feature], threshold)
            result[mask] = compute_path_lengths(
                sample[compare(sample[:, feature], threshold)], points[mask], depth + 1
            )
        return result

    mean_path_lengths = np.mean(
        [
            compute_path_lengths(
                x[rng.choice(len(x), sample_size, replace=False)], x, 0
            )
            for _ in range(100)
        ],
        axis=0,
    )
    return 2 ** (-mean_path_lengths / average_path_length(sample_size))
