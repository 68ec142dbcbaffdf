"""A two-layer network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.fitting import Adam

_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class TrainingConfig:
    hidden_units: int = 32
    steps: int = 3000
    batch_rows: int = 256
    learning_rate: float = 0.01
    weight_decay: float = 0.005
    # Hold out every Nth row from training to calibrate the temperature.
    calibrate_every: int = 5
    seed: int = 0


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
    ) -> Network:
        """Train on randomly ordered rows with labels in [0, 1]. With no rows, the model always predicts 0.5."""
        rng, (n_samples, n_features) = (
            np.random.default_rng(training.seed),
            features.shape,
        )
        weights = {
            "hidden": rng.normal(
                0, n_features**-0.5, (n_features, training.hidden_units)
            ),
            "hidden_bias": np.zeros(training.hidden_units),
            "output": np.zeros(training.hidden_units),
            "output_bias": np.zeros(1),
        }
        if not n_samples:
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
        held_out = np.arange(1, n_samples + 1) % training.calibrate_every == 0
        train_indices = np.flatnonzero(~held_out)
        optimiser = Adam(weights)
        for step in range(training.steps):
            batch_indices = rng.choice(train_indices, training.batch_rows)
            gradients = network.gradients(
                features[batch_indices], labels[batch_indices], training.weight_decay
            )
            optimiser.step(
                gradients, training.learning_rate * (1 - step / training.steps)
            )
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[held_out]), labels[held_out]
            ),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, weight_decay: float
    ) -> dict[str, np.ndarray]:
        """Return the gradients of mean cross-entropy plus the L2 penalty ``weight_decay / 2 * sum(weights**2)``."""
        inputs, hidden, logits = self._layers(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.weights["output"]) * (1 - hidden**2)
        return {
            "hidden": inputs.T @ hidden_errors + weight_decay * self.weights["hidden"],
            "hidden_bias": hidden_errors.sum(axis=0),
            "output": hidden.T @ errors + weight_decay * self.weights["output"],
            "output_bias": errors.sum(keepdims=True),
        }

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.tanh(inputs @ self.weights["hidden"] + self.weights["hidden_bias"])
        return (
            inputs,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the labels, or 1 if there are no labels.

    Labels are smoothed toward 0.5 with one pseudo-count per class (Laplace smoothing), so that a small, perfectly
    classified sample does not make the network overconfident.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
