"""Attention-based multiple instance learning (MIL) classifier, trained on bag-level labels only.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Each instance is encoded
as h = tanh(xE + e). Its attention weight is the softmax, within its bag, of w . (tanh(hV) * sigmoid(hU)). A logistic
output layer scores the attention-weighted sum of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stablemate.llm.arrays import counts_to_offsets, parent_indices, local_indices

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS, BAGS_PER_STEP = 800, 128
LEARNING_RATE, WEIGHT_PENALTY = 0.01, 0.003
# Floor on the standard deviation, so that standardisation does not amplify near-constant features.
MIN_STD = 0.1


class Weights(NamedTuple):
    """Model parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Outputs of a forward pass. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Trained weights, with the per-feature mean and standard deviation (``spread``) used to standardise inputs."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights

    def predict(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Score bags from their concatenated instances. Every bag must have at least one instance."""
        return forward(self.weights, (instances - self.mean) / self.spread, bag_sizes)


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run a forward pass on standardised instances."""
    offsets = counts_to_offsets(bag_sizes)[:-1]
    bag_ids = parent_indices(bag_sizes)
    encoded = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    attn_logits = (content * gate) @ weights.focus
    attention = np.exp(attn_logits - np.maximum.reduceat(attn_logits, offsets)[bag_ids])
    attention /= np.add.reduceat(attention, offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    score = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, instances, bag_sizes
    )
    bag_ids = parent_indices(bag_sizes)
    d_logits = (score - labels) / len(labels)
    d_weighted = d_logits[bag_ids] * attention
    d_attn_logits = d_weighted * ((encoded - pooled[bag_ids]) @ weights.output)
    d_gated = np.outer(d_attn_logits, weights.focus)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        np.outer(d_weighted, weights.output)
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    )
    d_encoded *= 1 - encoded**2
    return Weights(
        encoder=instances.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        focus=d_attn_logits @ (content * gate),
        output=d_logits @ pooled,
        output_bias=d_logits.sum(keepdims=True),
    )


def init_weights(features: int, rng: np.random.Generator) -> Weights:
    """Initialise weights that give random encodings, uniform attention and a score of exactly 0.5 for every bag."""
    return Weights(
        encoder=rng.normal(0, features**-0.5, (features, ENCODING_SIZE)),
        encoder_bias=np.zeros(ENCODING_SIZE),
        content=rng.normal(0, ENCODING_SIZE**-0.5, (ENCODING_SIZE, ATTENTION_SIZE)),
        gate=rng.normal(0, ENCODING_SIZE**-0.5, (ENCODING_SIZE, ATTENTION_SIZE)),
        focus=np.zeros(ATTENTION_SIZE),
        output=np.zeros(ENCODING_SIZE),
        output_bias=np.zeros(1),
    )


def fit(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train with Adam on seeded mini-batches of bags. Return an untrained model if there are no bags."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], rng)
    if not len(labels):
        return AttentionModel(
            np.zeros(instances.shape[1]), np.ones(instances.shape[1]), weights
        )

    mean = instances.mean(axis=0, dtype=float)
    variance = (
        np.einsum("ij,ij->j", instances, instances, dtype=float) / len(instances)
        - mean**2
    )
    std = np.sqrt(np.maximum(variance, MIN_STD**2))
    offsets = counts_to_offsets(bag_sizes)
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        batch = rng.choice(len(labels), min(len(labels), BAGS_PER_STEP), replace=False)
        rows = np.repeat(offsets[batch], bag_sizes[batch]) + local_indices(
            bag_sizes[batch]
        )
        grads = compute_gradients(
            weights, (instances[rows] - mean) / std, bag_sizes[batch], labels[batch]
        )
        grads = grads._replace(
            encoder=grads.encoder + WEIGHT_PENALTY * weights.encoder,
            output=grads.output + WEIGHT_PENALTY * weights.output,
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return AttentionModel(mean, std, weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
