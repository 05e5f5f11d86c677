"""A small CNN classifier over byte windows: embedding, convolution, max pooling and softmax."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KERNEL_WIDTHS = (2, 3, 4)
EMBEDDING_SIZE = 8
# Windows start every STRIDE bytes and overlap just enough for the filters to cover every position in a text.
STRIDE = 64
WINDOW_SIZE = STRIDE + max(KERNEL_WIDTHS) - 1

_PAD_BYTE = ord(" ")
_BATCH_SIZE = 128


class ByteNetwork(NamedTuple):
    """Byte-level CNN parameters. `filters` has one column per filter, zero-padded to the maximum kernel width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = (
            windows[start : start + _BATCH_SIZE]
            for start in range(0, len(windows), _BATCH_SIZE)
        )
        return np.concatenate(
            [
                self._classify(self._convolve(batch)[1].max(axis=1))[1]
                for batch in batches
            ]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter array."""
        batch_idx = np.arange(len(windows))[:, None]
        patches, feature_maps = self._convolve(windows)
        pool_idx = feature_maps.argmax(axis=1)
        features, grad_logits = self._classify(feature_maps.max(axis=1))
        grad_logits[batch_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        pooled_bytes = sliding_window_view(windows, max(KERNEL_WIDTHS), axis=1)[
            batch_idx, pool_idx
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteNetwork(
            embedding=np.stack(
                [np.bincount(pooled_bytes, column, 256) for column in grad_embedded.T],
                axis=1,
            ),
            filters=np.einsum("wfp,wf->pf", patches[batch_idx, pool_idx], grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches at each position of each window, and the resulting feature maps."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        feature_maps = (
            np.ascontiguousarray(patches).reshape(-1, len(self.filters)) @ self.filters
        )
        return patches, feature_maps.reshape(len(windows), STRIDE, -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(text: bytes) -> np.ndarray:
    """Split `text` into overlapping windows that cover all of it, padding with spaces."""
    padded = (b" " + text).ljust(len(text) // STRIDE * STRIDE + WINDOW_SIZE)
    return np.ndarray(
        (len(text) // STRIDE + 1, WINDOW_SIZE), np.uint8, padded, strides=(STRIDE, 1)
    )


def train_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    *,
    filters_per_width: int,
    steps: int,
    learning_rate: float = 0.02
) -> ByteNetwork:
    """Train a network with Adam on class-balanced samples of windows from `texts`. `labels` are 0, 1, ..."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    kernel_mask = (
        np.arange(max(KERNEL_WIDTHS) * EMBEDDING_SIZE)[:, None]
        < np.repeat(KERNEL_WIDTHS, filters_per_width) * EMBEDDING_SIZE
    )
    initial_params = ByteNetwork(
        embedding=rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        filters=rng.normal(0, 0.2, kernel_mask.shape) * kernel_mask,
        filter_bias=np.zeros(kernel_mask.shape[1]),
        output=rng.normal(0, 0.1, (kernel_mask.shape[1], class_counts.size)),
        output_bias=np.zeros(class_counts.size),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]

    data = np.frombuffer(b" ".join([b"", *texts, b" " * WINDOW_SIZE]), np.uint8)
    sizes = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(sizes)
    batches = rng.choice(
        len(texts), (steps, _BATCH_SIZE), p=1 / class_counts[labels] / class_counts.size
    )
    for step, text_idx in enumerate(batches, start=1):
        starts = (
            ends[text_idx]
            - sizes[text_idx]
            + rng.integers(np.maximum(sizes[text_idx] - STRIDE, 1))
        )
        # Truncate about half of the windows to simulate short texts and the final windows of long ones.
        lengths = np.minimum(
            ends[text_idx] - starts, rng.integers(4, 2 * WINDOW_SIZE, _BATCH_SIZE)
        )
        windows = np.where(
            np.arange(WINDOW_SIZE) < lengths[:, None],
            sliding_window_view(data, WINDOW_SIZE)[starts],
            _PAD_BYTE,
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network, network.gradients(windows, labels[text_idx]), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        network.filters[~kernel_mask] = 0
    return network
