"""A small character-level convolutional network over a string and its context, in NumPy.

Characters are embedded and convolved, then pooled separately for the left context, the string and
the right context. Examples are concatenated rather than padded. Convolution runs in chunks and
pooling accumulates across them, so strings of any length are scored in full with bounded memory.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chequered.llm import arrays

Example = tuple[str, str, str]
Weights = dict[str, np.ndarray]

_ALPHABET, _PARTS = 128, 3
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_BATCH, _STRETCH, _RATE = 64, 1 << 14, 0.01

# Fraction of examples mined as hard. They fill a quarter of each batch in training's second half.
_HARD_EXAMPLE_FRACTION = 0.05


def logits(
    weights: Weights, examples: Sequence[Example], stretch: int = _STRETCH
) -> np.ndarray:
    """Return the log-odds for each (left context, string, right context) example.

    `stretch` is the convolution chunk size, which affects the result only through rounding.
    """
    batches = (
        examples[start : start + _BATCH] for start in range(0, len(examples), _BATCH)
    )
    return np.concatenate(
        [[], *(_ForwardPass(weights, batch, stretch).logits for batch in batches)]
    )


def train(
    examples: Sequence[Example], labels: np.ndarray, steps: int, seed: int = 0
) -> Weights:
    """Minimize the log loss using Adam, with the learning rate decaying linearly to zero.

    Halfway through, the hardest examples are mined and oversampled for the remaining steps.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    hard_indices = np.arange(len(examples))
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        if step == steps // 2:
            margins = logits(weights, examples) * (2 * labels - 1)
            hard_indices = np.argsort(margins)[
                : int(_HARD_EXAMPLE_FRACTION * len(examples)) + 1
            ]
        batch = rng.integers(len(examples), size=_BATCH)
        batch[: _BATCH // 4] = rng.choice(hard_indices, _BATCH // 4)
        lr = (
            _RATE * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, [examples[i] for i in batch], labels[batch]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    def init_layer(fan_in: int, *output_shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in + 1, *output_shape))

    weights = {
        "embedding": rng.normal(0, 0.5, (_ALPHABET, _EMBEDDING)),
        "convolution": init_layer(_KERNEL * _EMBEDDING, _FILTERS),
        "hidden": init_layer(2 * _PARTS * _FILTERS, _HIDDEN),
        "output": init_layer(_HIDDEN),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_gradients(
    weights: Weights,
    examples: Sequence[Example],
    labels: np.ndarray,
    stretch: int = _STRETCH,
) -> Weights:
    """Compute the gradient of the mean log loss with respect to each weight."""
    forward = _ForwardPass(weights, examples, stretch)
    grad_output = ((sigmoid(forward.logits) - labels) / len(labels)).astype(
        forward.logits.dtype
    )
    grad_hidden = np.outer(grad_output, weights["output"][:-1]) * (forward.hidden > 0)
    grad_pooled = (grad_hidden @ weights["hidden"][:-1].T).reshape(-1, 2 * _FILTERS)

    ties = np.zeros_like(forward.highest)
    for chunk in forward.stretches():
        is_max = chunk.active == chunk.spread(forward.highest)
        ties[chunk.parts] += np.add.reduceat(is_max, chunk.edges[:-1], dtype=ties.dtype)
    grad_max = grad_pooled[:, :_FILTERS] / ties
    grad_mean = grad_pooled[:, _FILTERS:] * forward.shares

    grad_embedding = grad_convolution = 0
    for chunk in forward.stretches():
        grad_filters = chunk.spread(grad_max) * (
            chunk.active == chunk.spread(forward.highest)
        )
        grad_filters += chunk.spread(grad_mean)
        grad_filters *= chunk.active > 0
        grad_convolution += _dense_gradient(chunk.patches, grad_filters)
        grad_embedding += _embedding_gradient(
            chunk.characters, grad_filters @ weights["convolution"][:-1].T
        )
    return {
        "embedding": grad_embedding,
        "convolution": grad_convolution,
        "hidden": _dense_gradient(forward.pooled, grad_hidden),
        "output": _dense_gradient(forward.hidden, grad_output),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class _ConvChunk(NamedTuple):
    """Convolution activations for one chunk. `edges` holds the offsets of the `parts` it covers."""

    characters: np.ndarray
    patches: np.ndarray
    active: np.ndarray
    parts: slice
    edges: np.ndarray

    def spread(self, part_values: np.ndarray) -> np.ndarray:
        return np.repeat(part_values[self.parts], np.diff(self.edges), axis=0)


class _ForwardPass:
    """The activations of one batch. The last row of each layer's weights is its bias."""

    def __init__(self, weights: Weights, examples: Sequence[Example], stretch: int):
        # Separators stop a kernel from spanning two examples and keep pooling regions non-empty.
        sep = "\0" * (_KERNEL // 2)
        parts = [
            part
            for left, text, right in examples
            for part in (sep + left, text or "\0", right + sep)
        ]
        self._text = "".join([sep, *parts, sep])
        self._weights = weights
        self._stretch = stretch
        self._bounds = arrays.sizes_to_offsets([len(part) for part in parts])
        self._first = self._convolve(0)

        self.highest, sums = np.zeros(
            (2, len(parts), _FILTERS), self._first.active.dtype
        )
        for chunk in self.stretches():
            chunk_max = np.maximum.reduceat(chunk.active, chunk.edges[:-1])
            self.highest[chunk.parts] = np.maximum(self.highest[chunk.parts], chunk_max)
            sums[chunk.parts] += np.add.reduceat(chunk.active, chunk.edges[:-1])
        self.shares = (1 / np.diff(self._bounds)[:, None]).astype(sums.dtype)
        self.pooled = np.hstack([self.highest, sums * self.shares]).reshape(
            len(examples), -1
        )
        self.hidden = np.maximum(_dense_forward(self.pooled, weights["hidden"]), 0)
        self.logits = _dense_forward(self.hidden, weights["output"])

    def stretches(self) -> Iterator[_ConvChunk]:
        """Yield the cached first chunk, then recompute the rest. Most batches have only one."""
        yield self._first
        yield from map(
            self._convolve, range(self._stretch, self._bounds[-1], self._stretch)
        )

    def _convolve(self, start: int) -> _ConvChunk:
        end = min(start + self._stretch, self._bounds[-1])
        code_points = np.frombuffer(
            self._text[start : end + _KERNEL - 1].encode("utf-32-le"), np.int32
        )
        char_ids = np.minimum(code_points, _ALPHABET - 1)
        embedded = self._weights["embedding"][char_ids].ravel()
        patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING)[
            ::_EMBEDDING
        ].copy()
        activations = np.maximum(
            _dense_forward(patches, self._weights["convolution"]), 0
        )
        first, last = np.searchsorted(self._bounds, [start + 1, end]) - [1, 0]
        offsets = self._bounds[first : last + 1].clip(start, end) - start
        return _ConvChunk(char_ids, patches, activations, slice(first, last), offsets)


def _dense_forward(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _dense_gradient(inputs: np.ndarray, grad_outputs: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [inputs.T @ grad_outputs, grad_outputs.sum(axis=0, keepdims=True)]
    )


def _embedding_gradient(char_ids: np.ndarray, grad_patches: np.ndarray) -> np.ndarray:
    grad_patches = grad_patches.reshape(-1, _KERNEL, _EMBEDDING)
    grad_chars = np.zeros((len(char_ids), _EMBEDDING), grad_patches.dtype)
    for offset in range(_KERNEL):
        grad_chars[offset : offset + len(grad_patches)] += grad_patches[:, offset]
    return np.column_stack(
        [np.bincount(char_ids, grad, _ALPHABET) for grad in grad_chars.T]
    )
