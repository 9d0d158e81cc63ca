"""A multiple-instance classifier with gated attention pooling.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A bag is a ragged
row of ``features`` and has at least one instance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wattledger.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)

_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Weights for the instance encoder, the attention layers (content, gate and readout), and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    readout: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        input_dim: int,
        rng: np.random.Generator,
        hidden: int = 32,
        attended: int = 16,
    ) -> GatedAttention:
        """Initialize random weights and a zero classifier, so every bag starts with probability 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(2 * shape[0])).astype(np.float32)

        return cls(
            encoder=init_weights(input_dim, hidden),
            encoder_bias=np.zeros(hidden, np.float32),
            content=init_weights(hidden, attended),
            gate=init_weights(hidden, attended),
            readout=init_weights(attended),
            classifier=np.zeros(hidden, np.float32),
            classifier_bias=np.zeros(1, np.float32),
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        starts = offsets[:-1]
        bag_ids = offsets_to_row_indices(offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.readout
        attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        logits = (pooled @ self.classifier + self.classifier_bias).astype(np.float64)
        return Activations(encoded, content, gate, attention, pooled, _sigmoid(logits))

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean bag-level cross-entropy with respect to every weight."""
        encoded, content, gate, attention, pooled, probability = self.forward(
            features, offsets
        )
        bag_ids = offsets_to_row_indices(offsets)
        d_logits = ((probability - labels) / len(labels)).astype(features.dtype)
        d_instance = d_logits[bag_ids] * attention
        d_scores = d_instance * ((encoded - pooled[bag_ids]) @ self.classifier)
        d_product = np.outer(d_scores, self.readout)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_instance, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            readout=d_scores @ (content * gate),
            classifier=d_logits @ pooled,
            classifier_bias=d_logits.sum(keepdims=True),
        )


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> GatedAttention:
    """Minimize bag-level cross-entropy using Adam with weight decay and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.initial(features.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    bag_sizes = np.diff(offsets)
    for step in range(1, steps + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_BATCH)
        instances = features[ranges(offsets[bag_ids], bag_sizes[bag_ids])].astype(
            np.float32
        )
        grads = network.gradient(
            instances, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
        )
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
