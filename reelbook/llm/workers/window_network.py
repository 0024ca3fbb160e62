"""A small neural network that predicts a masked word from its left and right context.

Words are identified by vocabulary rank. The output is a hierarchical softmax (Morin and Bengio,
2005): each rank is encoded as digits, fewer for frequent words, and each digit is predicted from
the context and the preceding digits. Any vocabulary size thus needs only a few small softmaxes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from reelbook.llm.workers.ragged import parent_indices

# Padding id for positions before and after a text. A word's id is its rank plus 1.
OUTSIDE = 0

_DIGIT_BITS = 5
_BASE = 2**_DIGIT_BITS
_MAX_DIGITS = 8

# The first digit also encodes the code length, so each length gets this many first-digit values.
_HEADS = _BASE // _MAX_DIGITS
_FIRST_RANKS = np.cumsum(
    [0, *(_HEADS * _BASE**length for length in range(_MAX_DIGITS))]
)

_STRIP_WORDS = 16
_MAX_STRIPS_PER_STEP = 128
_MIN_STEPS = 512
_DENSE_LEARNING_RATE = 0.008
_ROW_LEARNING_RATE = 0.3


def iter_rank_digits(ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (prefixes, digits) at each depth for the ranks whose prefix-free code is that long.
    A prefix is the number formed by the preceding digits. `ranks` must be in descending order.
    """
    n_extra_digits = _FIRST_RANKS.searchsorted(ranks, "right") - 1
    shifts = _DIGIT_BITS * n_extra_digits
    codes = (_HEADS * n_extra_digits << shifts) + ranks - _FIRST_RANKS[n_extra_digits]
    for depth, n_ranks in enumerate(np.bincount(n_extra_digits)[::-1].cumsum()[::-1]):
        partial_codes = codes[:n_ranks] >> shifts[:n_ranks] - _DIGIT_BITS * depth
        yield partial_codes >> _DIGIT_BITS, partial_codes & _BASE - 1


def build_context_windows(
    ranks: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Split texts into strips of `_STRIP_WORDS` words plus `radius` context words per side, so each
    word is embedded about once instead of once per window. Padding stops windows spanning texts.
    """
    n_positions = len(ranks) + radius * len(offsets)
    padded = np.full(n_positions + _STRIP_WORDS + radius, OUTSIDE, np.int64)
    padded[np.arange(len(ranks)) + radius * (parent_indices(offsets) + 1)] = ranks + 1
    rows = np.lib.stride_tricks.sliding_window_view(padded, _STRIP_WORDS + 2 * radius)
    return rows[::_STRIP_WORDS]


class LayerWeights(NamedTuple):
    """Per-layer views of the model weights, which are stored in a flat array for easy averaging."""

    words: np.ndarray
    prefixes: np.ndarray
    into_hidden: np.ndarray
    hidden_biases: np.ndarray
    into_digits: np.ndarray
    digit_biases: np.ndarray


class Gradient(NamedTuple):
    """Sparse (rows, gradients) for both embedding tables, and a dense gradient for the rest."""

    words: tuple[np.ndarray, np.ndarray]
    prefixes: tuple[np.ndarray, np.ndarray]
    dense: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of `reach` context words per side, one ReLU layer and a softmax per digit.

    Each of the `n_words` words has a unique quotient-remainder embedding (Shi et al., 2020): the
    sum of two rows indexed by the quotient and remainder of its id divided by `n_rows`. A digit's
    prefix selects a row of a separate embedding table, which is added to the hidden layer.
    """

    n_words: int
    n_rows: int
    reach: int
    embedding: int
    hidden: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights that predict a uniform distribution over digits."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        layers.words[:] = rng.normal(0, 0.1, layers.words.shape)
        std = len(layers.into_hidden) ** -0.5
        layers.into_hidden[:] = rng.normal(0, std, layers.into_hidden.shape)
        layers.hidden_biases[:] = 0.5
        return weights

    def layers(self, weights: np.ndarray) -> LayerWeights:
        """Split the flat `weights` array into per-layer views."""
        return LayerWeights(*_iter_weight_views(weights, self._shapes))

    def log_probabilities(self, weights: np.ndarray, strips: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word in `strips` given its context window."""
        layers, results = self.layers(weights), []
        for start in range(0, len(strips), _MAX_STRIPS_PER_STEP):
            batch = strips[start : start + _MAX_STRIPS_PER_STEP]
            positions, windows, ranks = self._windows(layers, batch)
            hidden = windows @ layers.into_hidden + layers.hidden_biases
            log_probs = np.zeros(len(ranks), weights.dtype)
            for _, _, logits, targets in self._digits(layers, hidden, ranks):
                log_probs[: len(targets)] += logits.take(targets) - np.log(
                    _clipped_exp_inplace(logits).sum(axis=0)
                )
            results.append(log_probs[np.argsort(positions)])
        return np.concatenate(results)

    def train(
        self, weights: np.ndarray, strips: np.ndarray, pace: float, seed: int
    ) -> np.ndarray:
        """Train for one epoch on shuffled `strips` and return the new weights. Uses sparse Adagrad
        for the embeddings and Adam for the dense weights; `pace` scales both learning rates.
        """
        weights = weights.copy()
        layers = self.layers(weights)
        dense_weights = weights[layers.words.size + layers.prefixes.size :]
        first_moment = np.zeros_like(dense_weights)
        second_moment = np.zeros_like(dense_weights)
        accumulators = [np.full(len(table), 0.1, np.float32) for table in layers[:2]]

        order = np.random.default_rng(seed).permutation(len(strips))
        batch_size = min(1 + len(order) // _MIN_STEPS, _MAX_STRIPS_PER_STEP)
        for step, start in enumerate(range(0, len(order), batch_size), start=1):
            gradient = self.gradient(layers, strips[order[start : start + batch_size]])
            for table, acc, (rows, grads) in zip(
                layers, accumulators, gradient, strict=False
            ):
                acc[rows] += np.einsum("ij,ij->i", grads, grads) / table.shape[1]
                table[rows] -= (
                    grads * (pace * _ROW_LEARNING_RATE / np.sqrt(acc[rows]))[:, None]
                )
            # The epsilons keep the moments of unused weights from decaying into slow denormals.
            first_moment += 0.1 * (gradient.dense - first_moment + 1e-20)
            second_moment += 0.01 * (gradient.dense**2 - second_moment + 1e-20)
            step_size = (
                pace
                * _DENSE_LEARNING_RATE
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            dense_weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
        return weights

    def gradient(self, layers: LayerWeights, strips: np.ndarray) -> Gradient:
        """Compute the gradient of the total negative log-likelihood of the words in `strips`."""
        positions, windows, ranks = self._windows(layers, strips)
        hidden = windows @ layers.into_hidden + layers.hidden_biases
        d_dense = np.zeros(sum(layer.size for layer in layers[2:]), hidden.dtype)
        d_hidden_weights, d_hidden_biases, d_digit_weights, d_digit_biases = (
            _iter_weight_views(d_dense, self._shapes[2:])
        )
        d_hidden = np.zeros_like(hidden)
        prefix_rows = [ranks[:0]]
        d_prefixes = [hidden[:0]]
        for depth, (rows, activations, logits, targets) in enumerate(
            self._digits(layers, hidden, ranks)
        ):
            d_logits = _clipped_exp_inplace(logits)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits.ravel()[targets] -= 1
            d_digit_weights[depth], d_digit_biases[depth, :, 0] = (
                d_logits @ activations,
                d_logits.sum(axis=1),
            )
            d_activations = d_logits.T @ layers.into_digits[depth]
            d_activations *= activations > 0
            if depth:
                d_hidden[: len(targets)] += d_activations
                prefix_rows.append(rows)
                d_prefixes.append(d_activations)
            else:
                d_hidden = d_activations
        d_hidden_weights[:], d_hidden_biases[:] = windows.T @ d_hidden, d_hidden.sum(
            axis=0
        )

        d_centres = np.zeros((len(strips) * _STRIP_WORDS, self.hidden), hidden.dtype)
        d_centres[positions] = d_hidden
        d_words = np.zeros((*strips.shape, self.embedding), hidden.dtype)
        weight_blocks = np.split(layers.into_hidden, 2 * self.reach)
        for d_context, block in zip(
            self._neighbours(d_words), weight_blocks, strict=True
        ):
            d_context += (d_centres @ block.T).reshape(d_context.shape)
        d_words = d_words.reshape(-1, self.embedding)
        sparse_grads = [
            _sum_gradients_by_row(rows.ravel(), d_words)
            for rows in self._word_rows(strips)
        ]
        return Gradient(
            tuple(map(np.concatenate, zip(*sparse_grads, strict=True))),
            _sum_gradients_by_row(
                np.concatenate(prefix_rows), np.concatenate(d_prefixes)
            ),
            d_dense,
        )

    def _windows(
        self, layers: LayerWeights, strips: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the positions, context embeddings and ranks of the words in `strips`. Words are
        sorted rarest first, so those with a digit at any given depth form a leading slice.
        """
        remainders, quotients = self._word_rows(strips)
        embedded = layers.words.take(remainders, axis=0) + layers.words.take(
            quotients, axis=0
        )
        centres = strips[:, self.reach : -self.reach].ravel()
        positions = np.argsort(-centres)[: np.count_nonzero(centres != OUTSIDE)]
        windows = np.concatenate(self._neighbours(embedded), axis=2).reshape(
            len(centres), -1
        )
        return positions, windows.take(positions, axis=0), centres[positions] - 1

    def _digits(
        self, layers: LayerWeights, hidden: np.ndarray, ranks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield, per depth: prefix embedding indices, activations (a row per word), logits (a
        column per word) and flat indices of the target logits. Out-of-vocabulary digits are masked.

        Prefixes of up to two digits have dedicated embedding rows; longer ones share the rest.
        """
        for depth, (prefixes, digits) in enumerate(iter_rank_digits(ranks)):
            rows = prefixes
            activations = hidden[: len(digits)]
            if depth > 2:
                rows = _BASE**2 + prefixes - prefixes // self.n_rows * self.n_rows
            if depth:
                activations = layers.prefixes.take(rows, axis=0) + activations
            activations = np.maximum(activations, 0)
            logits = layers.into_digits[depth] @ activations.T
            logits += layers.digit_biases[depth]
            last_prefix, last_digit = self._last_word[depth]
            logits[last_digit + 1 :, : np.count_nonzero(prefixes == last_prefix)] = (
                -np.inf
            )
            logits -= logits.max(axis=0)
            yield rows, activations, logits, digits * len(digits) + np.arange(
                len(digits)
            )

    def _neighbours(self, strips: np.ndarray) -> list[np.ndarray]:
        shifts = (shift for shift in range(2 * self.reach + 1) if shift != self.reach)
        return [strips[:, shift : shift + _STRIP_WORDS] for shift in shifts]

    def _word_rows(self, strips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        quotients = strips // self.n_rows
        return strips - quotients * self.n_rows, self.n_rows + quotients

    @cached_property
    def _last_word(self) -> list[tuple[int, int]]:
        return [
            (prefix[0], digit[0])
            for prefix, digit in iter_rank_digits(np.array([self.n_words - 1]))
        ]

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_rows + self.n_words // self.n_rows + 1, self.embedding),
            (_BASE**2 + self.n_rows, self.hidden),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (_MAX_DIGITS, _BASE, self.hidden),
            (_MAX_DIGITS, _BASE, 1),
        ]


def _iter_weight_views(
    flat: np.ndarray, shapes: list[tuple[int, ...]]
) -> Iterator[np.ndarray]:
    for shape in shapes:
        yield flat[: math.prod(shape)].reshape(shape)
        flat = flat[math.prod(shape) :]


def _clipped_exp_inplace(logits: np.ndarray) -> np.ndarray:
    """Exponentiate `logits` in place, clipping them from below to avoid slow denormals."""
    return np.exp(np.maximum(logits, -40, out=logits), out=logits)


def _sum_gradients_by_row(
    rows: np.ndarray, grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `rows` and the sum of `grads` for each. Avoids sorting, and scatter-adds
    only the gradients after a row's first occurrence."""
    indices = np.arange(len(rows))
    row_to_idx = np.full(rows.max(initial=0) + 1, len(rows))
    np.minimum.at(row_to_idx, rows, indices)
    is_first = row_to_idx[rows] == indices
    distinct = rows[is_first]
    totals = grads.compress(is_first, axis=0)
    row_to_idx[distinct] = indices[: len(distinct)]
    # View pairs of floats as complex numbers to add two values at a time.
    view_dtype = (
        grads.dtype if grads.shape[1] % 2 else np.result_type(grads, np.complex64)
    )
    sums = totals.view(view_dtype)
    updates = grads.compress(~is_first, axis=0).view(view_dtype)
    flat_idx = (
        np.arange(sums.size)
        .reshape(sums.shape)
        .take(row_to_idx[rows[~is_first]], axis=0)
    )
    np.add.at(sums.ravel(), flat_idx.ravel(), updates.ravel())
    return distinct, totals
