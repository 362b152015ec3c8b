"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling), trained with Adam."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewtide.llm.words import offsets, ragged_indices

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.002


@dataclass(frozen=True)
class Bags:
    """Non-empty bags of instances, stored contiguously. Each instance's prior is added to its attention logit."""

    instances: np.ndarray
    priors: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        bag_indices, positions = ragged_indices(self.sizes[indices])
        row_indices = offsets(self.sizes)[indices][bag_indices] + positions
        return Bags(
            self.instances[row_indices], self.priors[row_indices], self.sizes[indices]
        )


class GatedAttention:
    """Bag classifier that encodes each instance, applies attention pooling and classifies the pooled encoding."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, rng: np.random.Generator):
        self.centre, self.scale = centre, scale
        shapes = {
            "encoder": (len(centre), _HIDDEN),
            "content": (_HIDDEN, _ATTENTION),
            "gate": (_HIDDEN, _ATTENTION),
            "attention": (_ATTENTION,),
        }
        self.weights = {
            name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
            for name, shape in shapes.items()
        }
        self.weights |= {
            "shift": np.zeros(_HIDDEN),
            "output": np.zeros(_HIDDEN),
            "bias": np.zeros(1),
        }

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, steps: int = 1_500, seed: int = 0
    ) -> GatedAttention:
        """Train on binary bag-level labels only. With no labels, the model predicts 0.5 for every bag."""
        rng = np.random.default_rng(seed)
        if not len(labels):
            return cls(
                np.zeros(bags.instances.shape[1]), np.ones(bags.instances.shape[1]), rng
            )
        model = cls(bags.instances.mean(axis=0), bags.instances.std(axis=0) + 0.05, rng)
        first_moments, second_moments = (
            {name: 0.0 for name in model.weights} for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BAGS_PER_STEP)
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                if name not in ("shift", "bias"):
                    gradient = gradient + _WEIGHT_DECAY * model.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                model.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight within its bag."""
        *_, attention_weights, _, probabilities = self._forward(bags)
        return probabilities, attention_weights

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each entry in ``weights``."""
        inputs, encoded, content, gate, attention_weights, pooled, probabilities = (
            self._forward(bags)
        )
        weights = self.weights
        bag_indices = np.repeat(np.arange(len(labels)), bags.sizes)
        error = (probabilities - labels) / len(labels)
        grad_logits = (
            attention_weights
            * error[bag_indices]
            * ((encoded - pooled[bag_indices]) @ weights["output"])
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(
            attention_weights * error[bag_indices], weights["output"]
        )
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encoder": inputs.T @ grad_encoded,
            "shift": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_logits @ (content * gate),
            "output": error @ pooled,
            "bias": error.sum(keepdims=True),
        }

    def _forward(self, bags: Bags) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_starts = offsets(bags.sizes)[:-1]
        inputs = (bags.instances - self.centre) / self.scale
        encoded = np.tanh(inputs @ weights["encoder"] + weights["shift"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"] + bags.priors
        attention_weights = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bags.sizes)
        )
        attention_weights /= np.repeat(
            np.add.reduceat(attention_weights, bag_starts), bags.sizes
        )
        pooled = np.add.reduceat(attention_weights[:, None] * encoded, bag_starts)
        return (
            inputs,
            encoded,
            content,
            gate,
            attention_weights,
            pooled,
            _sigmoid(pooled @ weights["output"] + weights["bias"]),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
