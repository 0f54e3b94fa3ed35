"""NumPy implementation of a small character-level convolutional network and its training loop."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.training import sigmoid

_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_TRAINING_BATCH, _SCORING_BATCH = 64, 512
# Adam hyperparameters: learning rate, beta1 and beta2.
_RATE = 0.02
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.99


class _Activations(NamedTuple):
    patches: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class CharacterCNN(NamedTuple):
    """Binary classifier: embedding, ReLU convolution, max and mean pooling, ReLU dense layer and a logit output."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, vocab_size: int, rng: np.random.Generator) -> CharacterCNN:
        def init_layer(
            fan_in: int, *output_shape: int
        ) -> tuple[np.ndarray, np.ndarray]:
            return rng.normal(
                0, (2 / fan_in) ** 0.5, (fan_in, *output_shape)
            ), np.zeros(output_shape or 1)

        layers = (
            *init_layer(_EMBEDDING * _KERNEL, _FILTERS),
            *init_layer(2 * _FILTERS, _HIDDEN),
            *init_layer(_HIDDEN),
        )
        return cls(
            *(
                param.astype(np.float32)
                for param in (rng.normal(0, 0.1, (vocab_size, _EMBEDDING)), *layers)
            )
        )

    @classmethod
    def trained(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        vocab_size: int,
        steps: int,
        seed: int,
    ) -> CharacterCNN:
        """Train a network by minimising logistic loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(vocab_size, rng)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH)
            lr = (
                _RATE
                * (1 - step / (steps + 1))
                * (1 - _SECOND_DECAY**step) ** 0.5
                / (1 - _FIRST_DECAY**step)
            )
            gradients = network.gradients(windows[batch_indices], labels[batch_indices])
            for param, gradient, (first_moment, second_moment) in zip(
                network, gradients, moments, strict=True
            ):
                first_moment += (1 - _FIRST_DECAY) * (gradient - first_moment)
                second_moment += (1 - _SECOND_DECAY) * (gradient**2 - second_moment)
                param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def logits(self, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(windows, 1 + len(windows) // _SCORING_BATCH)
        return np.concatenate(
            [self._forward(batch).logits for batch in batches]
        ).astype(np.float64)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> CharacterCNN:
        """Return the gradient of the mean logistic loss with respect to each parameter."""
        activations = self._forward(windows)
        batch_size, n_positions, _ = activations.responses.shape
        d_logits = ((sigmoid(activations.logits) - labels) / batch_size).astype(
            activations.logits.dtype
        )
        d_hidden = np.outer(d_logits, self.output) * (activations.hidden > 0)
        d_max, d_mean = np.split(d_hidden @ self.dense.T, 2, axis=1)
        d_conv = np.repeat(d_mean[:, None] / n_positions, n_positions, axis=1)
        d_conv[
            np.arange(batch_size)[:, None],
            activations.responses.argmax(axis=1),
            np.arange(_FILTERS),
        ] += d_max
        d_conv = (d_conv * (activations.responses > 0)).reshape(-1, _FILTERS)

        d_patches = (d_conv @ self.filters.T).reshape(
            batch_size, n_positions, _KERNEL, _EMBEDDING
        )
        d_embedded = np.zeros((*windows.shape, _EMBEDDING), dtype=d_patches.dtype)
        for offset in range(_KERNEL):
            d_embedded[:, offset : offset + n_positions] += d_patches[:, :, offset]
        d_channels = d_embedded.reshape(-1, _EMBEDDING).T
        return CharacterCNN(
            embedding=np.stack(
                [
                    np.bincount(windows.ravel(), grad, len(self.embedding))
                    for grad in d_channels
                ],
                axis=1,
            ),
            filters=activations.patches.T @ d_conv,
            filter_bias=d_conv.sum(axis=0),
            dense=activations.pooled.T @ d_hidden,
            dense_bias=d_hidden.sum(axis=0),
            output=activations.hidden.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _forward(self, windows: np.ndarray) -> _Activations:
        patch_ids = sliding_window_view(windows, _KERNEL, axis=1)
        patches = self.embedding.take(patch_ids, axis=0).reshape(
            -1, _KERNEL * _EMBEDDING
        )
        responses = np.maximum(patches @ self.filters + self.filter_bias, 0).reshape(
            *patch_ids.shape[:2], _FILTERS
        )
        pooled = np.concatenate([responses.max(axis=1), responses.mean(axis=1)], axis=1)
        hidden = np.maximum(pooled @ self.dense + self.dense_bias, 0)
        return _Activations(
            patches, responses, pooled, hidden, hidden @ self.output + self.output_bias
        )
