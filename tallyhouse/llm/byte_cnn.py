"""A CNN classifier for byte windows: embedding, filters of several widths, max pooling and softmax."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import segment_ids, concat_ranges
from tallyhouse.llm.text import to_flat_bytes

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS, FILTERS_PER_WIDTH = (2, 3, 4), 16

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for each filter to be applied once at every byte position.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
# Number of windows per inference batch, sized so that the activations fit in the CPU cache.
_BATCH_SIZE = 16
_TRAINING_BATCH, _LEARNING_RATE = 64, 0.02


class Windows(NamedTuple):
    """Windows of ``WINDOW_BYTES`` bytes, each with its source text index and its size excluding overlap and padding."""

    data: np.ndarray
    text: np.ndarray
    sizes: np.ndarray


def split_into_windows(texts: pa.Array) -> Windows:
    """Split texts into overlapping windows that cover every byte. Empty texts produce no windows."""
    data, offsets = to_flat_bytes(texts)
    window_counts = -(-np.diff(offsets) // _STRIDE)
    text_idx = segment_ids(window_counts)
    starts = offsets[text_idx] + _STRIDE * concat_ranges(0, window_counts)
    remaining = offsets[text_idx + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    return Windows(
        _mask_with_padding(windows, remaining), text_idx, np.minimum(remaining, _STRIDE)
    )


class ByteCnn(NamedTuple):
    """Model parameters. All filters are stored in the ``kernels`` matrix, with narrower ones zero-padded at the end."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), self.kernels.shape[1]), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches, activations = self._convolve(windows)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        window_idx = np.arange(len(windows))
        grad_logits[window_idx, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights.T * (hidden > 0)

        # Max pooling backpropagates each filter's gradient only to the position of its largest activation.
        max_pos = activations.argmax(axis=0)
        grad_kernels = (
            np.einsum("wfk,wf->kf", patches[max_pos, window_idx[:, None]], grad_pooled)
            * _kernel_mask()
        )
        input_bytes = windows[
            window_idx[:, None, None],
            max_pos[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        flat_idx = input_bytes.astype(np.int64)[..., None] * EMBEDDING_SIZE + np.arange(
            EMBEDDING_SIZE
        )
        grad_embedding = np.bincount(
            flat_idx.ravel(),
            (grad_pooled[:, :, None] * self.kernels.T).ravel(),
            self.embedding.size,
        )
        return ByteCnn(
            grad_embedding.reshape(-1, EMBEDDING_SIZE),
            grad_kernels,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter outputs, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.kernels), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return patches, patches @ self.kernels

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.kernel_bias, 0)
        logits = hidden @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> ByteCnn:
    """Train with Adam on random mini-batches, truncating about half the windows so the model handles short texts."""
    rng = np.random.default_rng(seed)
    windows = split_into_windows(texts)
    network = _init_network(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = rng.choice(
        len(windows.data),
        (steps, _TRAINING_BATCH),
        p=windows.sizes / windows.sizes.sum(),
    )
    for step, batch in enumerate(batches, start=1):
        truncated = _mask_with_padding(
            windows.data[batch],
            rng.integers(_MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, len(batch)),
        )
        gradients = network.gradients(truncated, labels[windows.text[batch]])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _init_network(num_classes: int, rng: np.random.Generator) -> ByteCnn:
    mask = _kernel_mask()
    num_filters = mask.shape[1]
    params = (
        rng.normal(size=(256, EMBEDDING_SIZE)) / 4,
        rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(num_filters),
        rng.normal(size=(num_filters, num_classes)) / np.sqrt(num_filters),
        np.zeros(num_classes),
    )
    return ByteCnn(*(param.astype(np.float32) for param in params))


def _kernel_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


def _mask_with_padding(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], windows, np.uint8(_PAD_BYTE)
    )
