"""Shared model training utilities: fold assignment, per-class sampling, and logistic regression."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray

_NEWTON_STEPS = 100
# Coordinate descent runs full sweeps over all features, each followed by short sweeps over the non-zero weights.
_FULL_SWEEPS, _SHORT_SWEEPS = 4, 8


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_per_class(labels_df: DataFrame, max_per_class: int) -> DataFrame:
    """Deterministically sample up to `max_per_class` distinct (doc_id, label) rows for each of the labels 0 and 1."""
    valid_df = (
        labels_df.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .dropna()
        .distinct()
    )
    order = (F.xxhash64("doc_id"), "doc_id")
    samples = (
        valid_df.where(F.col("label") == label).orderBy(*order).limit(max_per_class)
        for label in (0, 1)
    )
    return reduce(DataFrame.union, samples)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method and return the weights.

    Minimizes the logistic loss plus `penalty` times half the squared L2 norm of the weights.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if step @ gradient < 1e-8:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def fit_sparse_logistic(
    row_indices: RaggedArray,
    values: RaggedArray,
    offsets: np.ndarray,
    targets: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit non-negative, L1-regularized logistic regression with coordinate descent and return the weights.

    Approximately minimizes the logistic loss plus `penalty` times the sum of the weights, so most weights are zero.
    Feature `i` has `values[i]` at the distinct `row_indices[i]` and is zero elsewhere. Each row's logit also includes
    its offset and a shared intercept, which is not returned. Among duplicate features, only the first can get a
    non-zero weight.
    """
    logits = offsets.astype(float)

    def update_coordinate(
        indices: np.ndarray | slice, x: np.ndarray, l1_penalty: float, min_step: float
    ) -> float:
        probs = sigmoid(logits[indices])
        gradient = x @ (probs - targets[indices]) + l1_penalty
        hessian = x**2 @ (probs * (1 - probs))
        # Clip the Newton step, since the Hessian vanishes when predictions are close to 0 or 1.
        step = min(max(-gradient / (hessian + 1e-3), -1, min_step), 1)
        logits[indices] += step * x
        return step

    unique_features = {}
    for feature, digests in enumerate(
        zip(row_indices.digests(), values.digests(), strict=True)
    ):
        unique_features.setdefault(digests, feature)
    weights = np.zeros(len(row_indices))
    ones = np.ones(len(targets))
    logits += np.log(targets.mean() / (1 - targets.mean()))
    for is_full_sweep in [True, *[False] * _SHORT_SWEEPS] * _FULL_SWEEPS:
        update_coordinate(slice(None), ones, 0, -1)
        for feature in (
            unique_features.values() if is_full_sweep else np.flatnonzero(weights)
        ):
            weights[feature] += update_coordinate(
                row_indices[feature], values[feature], penalty, -weights[feature]
            )
    return weights


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map `scores` to the log odds of label 1.

    Targets use add-one (Laplace) smoothing, which keeps the slope finite on separable data.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    slope, intercept = fit_logistic(
        np.stack([scores, np.ones(len(scores))], axis=1), targets, penalty=1e-3
    )
    return float(slope), float(intercept)
