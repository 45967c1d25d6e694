"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. The bytes of a chunk are embedded, convolved, max-pooled
and passed through a hidden layer. The chunk representations are then mean- and max-pooled over the
text to produce one probability. Convolution filters cannot compare bytes with each other, so each
byte's embedding also encodes whether it ends an n-gram that occurred shortly before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from dialwright.llm.batches import byte_view, sizes_to_offsets

CHUNK_BYTES, CHUNK_STRIDE = 256, 232
_FILTER_BYTES = 4
_CHANNELS = 8
_FILTERS = 32
_HIDDEN = 16
_ECHO_BYTES, _ECHO_REACH = 6, 24
_PADDING, _SYMBOLS = 256, 257
# Small enough for the convolution outputs to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 32
# Gradients use many times the memory of their chunk, so backpropagate long texts in batches of chunks.
_CHUNKS_TRACED = 2048

_TEXTS_PER_CLASS = 12
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.99


class Network(NamedTuple):
    """The model weights, about 4,000 parameters in total."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def predict(network: Network, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text. Requires at least one text and no nulls."""
    starts, ends, offsets = chunk_spans(texts)
    feature_maps = (
        _convolve(network, windows) for windows in _iter_windows(texts, starts, ends)
    )
    pooled = np.concatenate([feature_map.max(axis=0) for feature_map in feature_maps])
    return _forward_head(network, pooled, offsets)[-1]


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Network:
    """Train the network with Adam on class-balanced mini-batches.

    If only one class is present, the model always predicts it. With no examples, it predicts label 1.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(len(indices) for indices in class_indices):
        constant_logit = -np.inf if len(class_indices[0]) else np.inf
        return network._replace(output_bias=np.array([constant_logit], np.float32))

    # Weight each class by its frequency, so balanced sampling does not bias the predicted probability.
    weights = np.repeat(
        [len(indices) / len(labels) for indices in class_indices], _TEXTS_PER_CLASS
    )
    means, variances = ([np.zeros_like(param) for param in network] for _ in range(2))
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        grads = compute_gradients(
            network, texts.take(batch), labels[batch], weights / _TEXTS_PER_CLASS
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (steps - step + 1) / steps)
        bias_correction = np.sqrt(1 - _VARIANCE_MEMORY**step) / (1 - _MOMENTUM**step)
        for param, grad, mean, variance in zip(
            network, grads, means, variances, strict=True
        ):
            mean += (1 - _MOMENTUM) * (grad - mean)
            variance += (1 - _VARIANCE_MEMORY) * (grad**2 - variance)
            update = bias_correction * mean / (np.sqrt(variance) + 1e-8)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return network


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights, scaled by fan-in to preserve activation variance across layers."""

    def init_weights(fan_in: int, *shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(fan_in)).astype(np.float32)

    filter_fan_in = _FILTER_BYTES * _CHANNELS
    return Network(
        embedding=init_weights(_CHANNELS, _SYMBOLS, _CHANNELS),
        echo=init_weights(1, _CHANNELS),
        filters=init_weights(filter_fan_in, filter_fan_in, _FILTERS),
        filter_bias=np.zeros(_FILTERS, np.float32),
        hidden=init_weights(_FILTERS, _FILTERS, _HIDDEN),
        hidden_bias=np.zeros(_HIDDEN, np.float32),
        output=init_weights(2 * _HIDDEN, 2 * _HIDDEN),
        output_bias=np.zeros(1, np.float32),
    )


def compute_gradients(
    network: Network, texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> Network:
    """Return the gradient of the weighted cross-entropy loss with respect to each parameter."""
    starts, ends, offsets = chunk_spans(texts)
    # With max pooling, only each filter's argmax window in a chunk contributes to the gradient.
    max_windows = np.concatenate(
        [
            windows[
                _convolve(network, windows).argmax(axis=0), np.c_[: windows.shape[1]]
            ]
            for windows in _iter_windows(texts, starts, ends)
        ]
    )
    batches = [
        slice(start, start + _CHUNKS_TRACED)
        for start in range(0, len(max_windows), _CHUNKS_TRACED)
    ]

    def embed_windows(batch: slice) -> np.ndarray:
        return _symbol_embeddings(network)[max_windows[batch]].reshape(
            len(max_windows[batch]), _FILTERS, -1
        )

    pooled = np.concatenate(
        [
            np.einsum("cfw,wf->cf", embed_windows(batch), network.filters)
            for batch in batches
        ]
    )
    features, chunk_vectors, text_vectors, probabilities = _forward_head(
        network, pooled, offsets
    )

    chunk_counts = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    grad_logits = weights * (probabilities - labels)
    grad_mean, grad_max = np.hsplit(np.outer(grad_logits, network.output), 2)
    is_maximum = chunk_vectors == text_vectors[text_indices, _HIDDEN:]
    grad_max /= np.add.reduceat(is_maximum, offsets[:-1])
    grad_chunks = (grad_mean / chunk_counts[:, None])[text_indices] + grad_max[
        text_indices
    ] * is_maximum
    grad_hidden = grad_chunks * (1 - chunk_vectors**2)
    grad_pooled = (grad_hidden @ network.hidden.T) * (features > 0)

    def compute_symbol_gradients(batch: slice) -> np.ndarray:
        grad_inputs = (grad_pooled[batch, :, None] * network.filters.T).reshape(
            -1, _CHANNELS
        )
        symbols = max_windows[batch].ravel()
        return np.stack(
            [np.bincount(symbols, grad, 2 * _SYMBOLS) for grad in grad_inputs.T], 1
        )

    grad_symbols = sum(map(compute_symbol_gradients, batches))
    return Network(
        embedding=grad_symbols[:_SYMBOLS] + grad_symbols[_SYMBOLS:],
        echo=grad_symbols[_SYMBOLS:].sum(axis=0),
        filters=sum(
            np.einsum("cfw,cf->wf", embed_windows(batch), grad_pooled[batch])
            for batch in batches
        ),
        filter_bias=grad_pooled.sum(axis=0),
        hidden=features.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=text_vectors.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def chunk_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's start and end in the concatenated bytes, and offsets that group chunks by text.

    The last chunk of a text is aligned to the end of that text. An empty text has one empty chunk.
    """
    _, text_offsets = byte_view(texts)
    last_start = np.maximum(np.diff(text_offsets) - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-last_start // CHUNK_STRIDE)
    offsets = sizes_to_offsets(chunk_counts)
    text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    relative_starts = (np.arange(offsets[-1]) - offsets[text_indices]) * CHUNK_STRIDE
    starts = text_offsets[text_indices] + np.minimum(
        relative_starts, last_start[text_indices]
    )
    return (
        starts,
        np.minimum(starts + CHUNK_BYTES, text_offsets[text_indices + 1]),
        offsets,
    )


def _iter_windows(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the sliding windows of symbols for each batch of chunks, indexed by position and chunk."""
    data = np.append(byte_view(texts)[0], np.uint16(_PADDING))
    for batch_start in range(0, len(starts), _CHUNK_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
        positions = np.c_[:CHUNK_BYTES] + starts[batch]
        in_bounds = positions < ends[batch]
        symbols = data[np.where(in_bounds, positions, -1)]
        flagged_symbols = symbols + _SYMBOLS * (_detect_repeats(symbols) & in_bounds)
        yield sliding_window_view(flagged_symbols, _FILTER_BYTES, 0)


def _detect_repeats(symbols: np.ndarray) -> np.ndarray:
    """Flag positions that end a byte n-gram that also occurs shortly before in the same chunk."""
    ngram_hashes = np.zeros(symbols.shape, np.uint32)
    for lag in range(_ECHO_BYTES):
        ngram_hashes *= _SYMBOLS
        ngram_hashes[lag:] += symbols[: len(symbols) - lag]
    is_repeat = np.zeros(symbols.shape, bool)
    for lag in range(1, _ECHO_REACH + 1):
        is_repeat[lag:] |= ngram_hashes[lag:] == ngram_hashes[:-lag]
    return is_repeat


def _symbol_embeddings(network: Network) -> np.ndarray:
    return np.concatenate([network.embedding, network.embedding + network.echo])


def _convolve(network: Network, windows: np.ndarray) -> np.ndarray:
    inputs = (
        _symbol_embeddings(network)
        .take(windows, axis=0)
        .reshape(*windows.shape[:2], -1)
    )
    # One matrix multiplication per position keeps each small enough to avoid BLAS threading overhead.
    return inputs @ network.filters


def _forward_head(
    network: Network, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the classifier head and return chunk features, chunk vectors, text vectors and probabilities."""
    features = np.maximum(pooled.astype(np.float64) + network.filter_bias, 0)
    # Unlike matmul, these sums round identically regardless of a text's position in the batch.
    chunk_vectors = np.tanh(
        np.einsum("cf,fh->ch", features, network.hidden) + network.hidden_bias
    )
    mean = np.add.reduceat(chunk_vectors, offsets[:-1]) / np.diff(offsets)[:, None]
    text_vectors = np.hstack([mean, np.maximum.reduceat(chunk_vectors, offsets[:-1])])
    logits = (text_vectors * network.output).sum(axis=1) + network.output_bias
    return features, chunk_vectors, text_vectors, (1 + np.tanh(logits / 2)) / 2
