"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Convolution filters are applied to each chunk's bytes and max-pooled, a
hidden layer maps the pooled features to a chunk logit, and the sigmoid of the mean logit is the text's probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 256
# The overlap exceeds the filter width, so every window is fully contained in at least one chunk.
OVERLAP_BYTES = 16
FILTER_WIDTH = 5
FILTERS = 16
HIDDEN_UNITS = 16

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_WINDOWS = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNK_BATCH_SIZE = 16


def chunks_of(text: bytes) -> np.ndarray:
    """Split the text into overlapping rows of ``CHUNK_BYTES`` bytes, with the last aligned to the end of the text."""
    padded = text.ljust(CHUNK_BYTES, _PADDING)
    last_start = len(padded) - CHUNK_BYTES
    starts = (*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start)
    joined = b"".join([padded[start : start + CHUNK_BYTES] for start in starts])
    return np.frombuffer(joined, np.uint8).reshape(-1, CHUNK_BYTES)


class Network(NamedTuple):
    """Network parameters. ``filters[k, b]`` holds each filter's weight for byte b at window offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialize a network that predicts 0.5 for every text."""
        filters = rng.normal(0, 0.2, (FILTER_WIDTH, 256, FILTERS)).astype(np.float32)
        hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS))
        return cls(
            filters,
            hidden - hidden.mean(axis=0),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for one or more texts, each given as an array of chunks."""
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._combine(pooled, chunk_counts)[1]

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean logistic loss with respect to each parameter."""
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        responses = self._responses(chunks)
        pooled = responses.max(axis=0)
        max_indices = responses.argmax(axis=0)
        activations, probabilities = self._combine(pooled, chunk_counts)

        grad_logits = np.repeat(
            (probabilities - labels) / (chunk_counts * len(texts)), chunk_counts
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = np.empty_like(self.filters)
        for offset in range(FILTER_WIDTH):
            weight_indices = np.take_along_axis(
                chunks, max_indices + offset, axis=1
            ).astype(np.intp) * FILTERS + np.arange(FILTERS)
            grad_filters[offset] = np.bincount(
                weight_indices.ravel(), grad_pooled, 256 * FILTERS
            ).reshape(256, FILTERS)
        grad_bias = grad_logits.sum(keepdims=True)
        return Network(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_bias,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution output, with shape (windows, chunks, filters)."""
        bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
        responses = self.filters[0].take(bytes_by_position[:_WINDOWS], axis=0)
        for offset in range(1, FILTER_WIDTH):
            responses += self.filters[offset].take(
                bytes_by_position[offset : offset + _WINDOWS], axis=0
            )
        return responses

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk and the probability per text, given each text's chunk count."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        logits = (
            np.add.reduceat(
                activations @ self.output, np.cumsum(chunk_counts) - chunk_counts
            )
            / chunk_counts
            + self.output_bias
        )
        return activations, (1 + np.tanh(logits / 2)) / 2


def train_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Network:
    """Train with Adam and linear learning rate decay, sampling a class-balanced batch at each step."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if class_indices else ():
        batch = np.concatenate(
            [
                rng.choice(indices, batch_size // len(class_indices))
                for indices in class_indices
            ]
        )
        gradients = network.gradients([texts[row] for row in batch], labels[batch])
        step_size = learning_rate * (1 - (step - 1) / steps)
        for parameter, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= (
                step_size
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network
