"""A multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* of instances has one label. Each instance is encoded, the encodings are averaged with
learned attention weights, and that average is scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from staymetrics.llm.batches import lengths_to_offsets, offsets_to_sequence_ids

ENCODING_SIZE = 16
ATTENTION_SIZE = 8

TRAINING_STEPS = 1_200
BAGS_PER_STEP = 64
LEARNING_RATE = 0.02

# Gaussian prior precisions (L2 penalties). A strong prior would reduce attention to mean pooling.
_PRECISIONS = {
    "encoder": 0.2,
    "scorer": 0.2,
    "signal": 0.005,
    "gate": 0.005,
    "attention": 0.005,
}

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.999


class Activations(NamedTuple):
    """Forward-pass outputs. ``pooled`` and ``score`` are per bag; the rest are per instance."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention(NamedTuple):
    """The weights of the gated attention model."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        features: int,
        seed: int = 0,
    ) -> GatedAttention:
        """Minimize cross-entropy under a Gaussian prior. If ``bags`` is empty, all scores are 0.5."""
        rng = np.random.default_rng(seed)
        model = cls(
            rng.normal(0, 1, (features, ENCODING_SIZE)),
            np.zeros(ENCODING_SIZE),
            *rng.normal(0, ENCODING_SIZE**-0.5, (2, ENCODING_SIZE, ATTENTION_SIZE)),
            rng.normal(0, ATTENTION_SIZE**-0.5, ATTENTION_SIZE),
            np.zeros(ENCODING_SIZE),
            np.zeros(1),
        )
        if not bags:
            return model
        feature_mean = np.mean([bag.mean(axis=0) for bag in bags], axis=0)
        weight_decays = [_PRECISIONS.get(name, 0) / len(bags) for name in cls._fields]
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in model
        ]
        for step in range(1, TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(bags), size=BAGS_PER_STEP)
            instances = np.concatenate([bags[i] for i in batch_indices]) - feature_mean
            offsets = lengths_to_offsets([len(bags[i]) for i in batch_indices])
            step_size = LEARNING_RATE * (1 - step / TRAINING_STEPS)
            step_size *= np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
            gradients = model.gradients(instances, offsets, labels[batch_indices])
            for weights, gradient, decay, (m, v) in zip(
                model, gradients, weight_decays, moments
            ):
                gradient += decay * weights
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _SMOOTHING) * (gradient**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)
        return model._replace(
            encoder_bias=model.encoder_bias - feature_mean @ model.encoder
        )

    def apply(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        """Run the forward pass. Every bag must contain at least one instance."""
        bag_ids = offsets_to_sequence_ids(offsets)
        starts = offsets[:-1]
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        signal = np.tanh(encoded @ self.signal)
        gate = _sigmoid(encoded @ self.gate)
        logits = (signal * gate) @ self.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(pooled @ self.scorer + self.scorer_bias)
        return Activations(encoded, signal, gate, attention, pooled, score)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the bags' mean cross-entropy with respect to each weight."""
        encoded, signal, gate, attention, pooled, score = self.apply(instances, offsets)
        bag_ids = offsets_to_sequence_ids(offsets)
        error = (score - labels) / len(labels)
        weighted_error = error[bag_ids] * attention
        grad_logits = weighted_error * ((encoded - pooled[bag_ids]) @ self.scorer)
        grad_product = np.outer(grad_logits, self.attention)
        grad_signal = grad_product * gate * (1 - signal**2)
        grad_gate = grad_product * signal * gate * (1 - gate)
        grad_via_attention = grad_signal @ self.signal.T + grad_gate @ self.gate.T
        grad_encoder = (1 - encoded**2) * (
            np.outer(weighted_error, self.scorer) + grad_via_attention
        )
        return GatedAttention(
            instances.T @ grad_encoder,
            grad_encoder.sum(axis=0),
            encoded.T @ grad_signal,
            encoded.T @ grad_gate,
            grad_logits @ (signal * gate),
            error @ pooled,
            error.sum(keepdims=True),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
