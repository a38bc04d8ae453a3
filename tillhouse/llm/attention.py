"""Gated attention over bags of instances.

Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018): each instance is encoded as
``h``, weighted by a softmax of ``w . (tanh(V h) * sigmoid(U h))`` over its bag, and the weighted sum is classified.
Only bags have labels; the attention weights learn which instances determine the label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import enumerate_groups, sizes_to_offsets

ENCODING_UNITS = 32
ATTENTION_UNITS = 16
TRAINING_STEPS = 1200

_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_WEIGHT_PENALTY = 1e-4
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.999

Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialise hidden layers randomly and the output layer to zero, so every bag starts at probability 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": init_layer(num_features, ENCODING_UNITS),
        "encoder_bias": np.zeros(ENCODING_UNITS, np.float32),
        "content": init_layer(ENCODING_UNITS, ATTENTION_UNITS),
        "gate": init_layer(ENCODING_UNITS, ATTENTION_UNITS),
        "attention": init_layer(ATTENTION_UNITS),
        "output": np.zeros(ENCODING_UNITS, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass. Bag ``i`` consists of the next ``bag_sizes[i]`` instances and must not be empty."""
    offsets = sizes_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    scores = (content * gate) @ weights["attention"]
    attention = np.exp(
        scores - np.repeat(np.maximum.reduceat(scores, offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, probability)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, probability = forward(
        weights, instances, bag_sizes
    )
    d_logit = (probability - labels) / len(bag_sizes)
    d_pooled = np.repeat(d_logit, bag_sizes)[:, None] * weights["output"]
    d_scores = attention * (
        d_pooled * (encoded - np.repeat(pooled, bag_sizes, axis=0))
    ).sum(axis=1)
    d_gated = d_scores[:, None] * weights["attention"]
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_scores @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def fit(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int = TRAINING_STEPS,
) -> Weights:
    """Train with Adam on random mini-batches, using a fixed seed. Return the initial weights if there are no bags."""
    rng = np.random.default_rng(0)
    weights = init_weights(instances.shape[1], rng)
    if not len(bag_sizes):
        return weights
    feature_means = instances.mean(axis=0)
    offsets = sizes_to_offsets(bag_sizes)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        bag_ids = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        bag_idx, positions = enumerate_groups(bag_sizes[bag_ids])
        batch = instances[offsets[bag_ids][bag_idx] + positions] - feature_means
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - _VARIANCE_MEMORY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, gradient in compute_gradients(
            weights, batch, bag_sizes[bag_ids], labels[bag_ids]
        ).items():
            gradient += _WEIGHT_PENALTY * weights[name]
            first_moments[name] = (
                _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * gradient
            )
            second_moments[name] = (
                _VARIANCE_MEMORY * second_moments[name]
                + (1 - _VARIANCE_MEMORY) * gradient**2
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    # Fold mean centring into the bias so that inputs need no centring at inference time.
    weights["encoder_bias"] -= feature_means @ weights["encoder"]
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
