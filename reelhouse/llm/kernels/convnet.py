"""A byte-level convolutional text classifier over fixed-size windows (based on Kim, 2014)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelhouse.llm.kernels.arrays import expand_indices, flatten_bytes, start_offsets
from reelhouse.llm.kernels.descent import optimize_adam

WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 5)
NUM_FILTERS = 16

_PADDING_ID = 256
_WINDOWS_PER_BATCH = 96
# True for ASCII letters and for every byte of a non-ASCII character.
_IS_LETTER = np.array(
    [byte >= 128 or chr(byte).isalpha() for byte in range(256)] + [False]
)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return byte ranges as matrix columns, truncated or padded to ``WINDOW_BYTES`` rows."""
    offsets = np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        offsets < sizes, data.take(starts + offsets, mode="clip"), np.intp(_PADDING_ID)
    )


@dataclass(frozen=True)
class ByteConvNet:
    """A CNN with filters of several widths, max pooling over each window and a softmax output.

    Bytes are one-hot encoded, so a convolution is a sum of rows: ``filters[i][tap, byte]`` is the
    contribution of a byte at that tap to each filter of the i-th width.
    """

    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def trained(
        cls, texts: pa.Array, labels: np.ndarray, n_labels: int, steps: int
    ) -> ByteConvNet:
        """Train a network by minimizing cross-entropy on randomly truncated example windows."""
        rng = np.random.default_rng(0)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [
            init_weights(width, _PADDING_ID + 1, NUM_FILTERS) for width in FILTER_WIDTHS
        ]
        network = cls(
            filters,
            init_weights(len(FILTER_WIDTHS) * NUM_FILTERS, n_labels),
            init_weights(n_labels),
        )
        data, sizes = flatten_bytes(texts)
        starts = start_offsets(sizes)

        def compute_gradients() -> list[np.ndarray]:
            rows = rng.integers(len(labels), size=_WINDOWS_PER_BATCH)
            truncated_sizes = np.minimum(
                sizes[rows], rng.integers(8, 3 * WINDOW_BYTES, len(rows))
            )
            return network.gradients(
                extract_windows(data, starts[rows], truncated_sizes), labels[rows]
            )

        optimize_adam(
            [*filters, network.output, network.bias],
            compute_gradients,
            steps,
            rate=0.02,
        )
        return network

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Average each text's class probabilities over its windows, weighted by letter count."""
        data, sizes = flatten_bytes(texts)
        text_idx, window_idx = expand_indices(-(-sizes // WINDOW_BYTES))
        starts = start_offsets(sizes)[text_idx] + window_idx * WINDOW_BYTES
        remaining = sizes[text_idx] - window_idx * WINDOW_BYTES
        scores = np.full((len(sizes), len(self.bias)), 1e-12)
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = extract_windows(data, starts[batch], remaining[batch])
            letter_counts = _IS_LETTER.take(windows).sum(axis=0)
            np.add.at(
                scores,
                text_idx[batch],
                self.probabilities(windows) * letter_counts[:, None],
            )
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = [_convolve(windows, kernel).max(axis=0) for kernel in self.filters]
        return self._softmax(np.hstack(pooled))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for each width's filters, output weights and bias."""
        feature_maps = [_convolve(windows, kernel) for kernel in self.filters]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logit_grads = self._softmax(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        filter_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.filters,
            feature_maps,
            np.hsplit(logit_grads @ self.output.T, len(FILTER_WIDTHS)),
        ):
            # Max pooling propagates the gradient only to the bytes at a filter's peak activation.
            tap = np.arange(len(kernel))[:, None, None]
            peak_bytes = windows[
                feature_map.argmax(axis=0) + tap, np.arange(len(labels))[:, None]
            ]
            filter_grads.append(np.zeros(kernel.shape))
            np.add.at(
                filter_grads[-1], (tap, peak_bytes, np.arange(NUM_FILTERS)), pooled_grad
            )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled.astype(np.float64) @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(windows: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return the filter activations, with shape (position, window, filter)."""
    n_positions = len(windows) - len(kernel) + 1
    feature_map = kernel[0].take(windows[:n_positions], axis=0)
    for tap in range(1, len(kernel)):
        feature_map += kernel[tap].take(windows[tap : tap + n_positions], axis=0)
    return feature_map
