"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
TRAINING_STEPS = 2_000
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 2e-3
# Every nth example of each class is held out to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 16, 241)


@dataclass(frozen=True)
class MlpClassifier:
    """An MLP with standardized inputs, a ReLU hidden layer and one logit. The last row of each layer is its bias."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _linear_layer(
            np.maximum(
                _linear_layer((features - self.centre) / self.scale, self.hidden), 0
            ),
            self.output,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int) -> MlpClassifier:
    """Train a classifier on 0/1 `labels` and calibrate it on a holdout set.

    If there is only one class, the model always predicts it. With no examples, it always predicts 1.
    """
    num_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        constant_logit = np.array([np.inf if labels.all() else -np.inf])
        return MlpClassifier(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros((num_features + 1, 0)),
            constant_logit,
        )
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    train_features = features[~is_holdout].astype(float)
    mean = train_features.mean(axis=0)
    scale = train_features.std(axis=0) + 1e-3
    model = MlpClassifier(
        mean,
        scale,
        *_train_with_adam(
            (train_features - mean) / scale,
            labels[~is_holdout],
            np.random.default_rng(seed),
        ),
    )
    if not is_holdout.any():
        return model
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes the log loss of the scaled `logits`.

    Labels are smoothed with a pseudo-count of one, so that a small, perfectly classified sample does not
    produce overconfident probabilities (Platt, 1999).
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Minimize L2-regularized log loss using Adam with linear learning rate decay. Return both layers' weights."""
    layers = [
        rng.normal(0, shape[0] ** -0.5, shape)
        for shape in ((inputs.shape[1] + 1, HIDDEN_UNITS), (HIDDEN_UNITS + 1,))
    ]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    weight_decay = WEIGHT_DECAY + 4 / len(inputs)
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=BATCH_SIZE)
        activations = np.maximum(_linear_layer(inputs[batch_indices], layers[0]), 0)
        logit_grad = (
            _sigmoid(_linear_layer(activations, layers[1])) - labels[batch_indices]
        ) / BATCH_SIZE
        hidden_grad = np.outer(logit_grad, layers[1][:-1]) * (activations > 0)
        gradients = [
            np.vstack([inputs[batch_indices].T @ hidden_grad, hidden_grad.sum(axis=0)]),
            np.append(activations.T @ logit_grad, logit_grad.sum()),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            layers, gradients, first_moments, second_moments
        ):
            gradient[:-1] += weight_decay * layer[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return layers


def _linear_layer(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
