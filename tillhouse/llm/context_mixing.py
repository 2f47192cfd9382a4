"""A bitwise language model using online logistic context mixing (Mahoney, 2005).

Each text has its own mixer, which learns to weight the corpus's bit predictors during encoding, with one weight set
per combination of known contexts. An adaptive map then calibrates the mixer's output.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from tillhouse.llm.hashed_contexts import (
    LOGIT_STEPS,
    NUM_PREDICTORS,
    MAX_CONTEXT_LENGTH,
    ContextModel,
)

# A text's weights are updated after each block. Blocks start small for fast initial adaptation and double up to a limit.
_FIRST_BLOCK, _LONGEST_BLOCK = 64, 1024
_MIXER_RATE, _MAP_RATE = 0.08, 0.04
_MAP_KNOTS = np.array([1, 3, 12], np.float32)
_MAX_LOGIT = np.float32(16)

_MATRIX_BYTES, _MIN_ROWS = 1 << 15, 3


def symbol_costs(model: ContextModel, texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the cost in bits of each symbol in each symbol-encoded text. Texts are scored independently."""
    costs = {}
    for indices, matrix in _batch_by_length(texts):
        costs.update(zip(indices, _compute_batch_costs(model, matrix), strict=True))
    return [costs[index][: len(text)] for index, text in enumerate(texts)]


class _AdaGradOptimiser:
    """Parameters updated with AdaGrad, whose decaying step size suits blocks of any length."""

    def __init__(self, values: np.ndarray, learning_rate: float) -> None:
        self.values = values.astype(np.float32)
        self._squares = np.ones(values.shape)
        self._rate = learning_rate

    def follow(self, gradient: np.ndarray) -> None:
        self._squares += gradient * gradient
        self.values += self._rate * gradient / np.sqrt(self._squares)


class _Mixer:
    """Gated weights and calibration maps for a batch of texts encoded in parallel."""

    def __init__(self, n_texts: int) -> None:
        self._texts = np.arange(n_texts)[:, None]
        self._is_open = np.tile(_initial_weights() > 0, n_texts)
        self._weights = _AdaGradOptimiser(
            np.tile(_initial_weights(), n_texts), _MIXER_RATE
        )
        self._slopes = _AdaGradOptimiser(
            np.tile(_MAP_KNOTS[:, None] == _MAP_KNOTS[-1], n_texts), _MAP_RATE
        )

    def code(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Compute the cost in bits of each symbol in the next block, then update the parameters.

        All logits are for the observed bit. Every step is an odd function of them, so the probabilities of the
        observed bit and its complement sum to exactly one.
        """
        packed = (
            np.ascontiguousarray(inputs).view(np.int8).reshape(NUM_PREDICTORS, -1, 4)
        )
        logits = packed.transpose(0, 2, 1).astype(np.float32, order="C")
        weight_set_ids = (gates + (self._texts << NUM_PREDICTORS)).ravel()
        mixed_logits = np.einsum(
            "pbn,pn->bn",
            logits,
            (self._weights.values / LOGIT_STEPS).take(weight_set_ids, axis=1),
        )

        # The calibration map is piecewise linear: a weighted sum of the mixed logits clipped at each knot.
        ramps = np.empty((len(_MAP_KNOTS), 4, *gates.shape), np.float32)
        for ramp, knot in zip(ramps, _MAP_KNOTS, strict=True):
            mixed_logits.clip(-knot, knot, out=ramp.reshape(mixed_logits.shape))
        negated_logits = np.einsum("kbtn,kt->btn", ramps, -self._slopes.values).clip(
            -_MAX_LOGIT, _MAX_LOGIT
        )
        inverse_probs = 1 + np.exp(negated_logits, out=negated_logits)

        error = np.divide(negated_logits, inverse_probs, out=negated_logits)
        gradients = np.einsum("pbn,bn->pn", logits, error.reshape(mixed_logits.shape))
        n_weight_sets = self._weights.values.shape[1]
        self._weights.follow(
            self._is_open
            / LOGIT_STEPS
            * [
                np.bincount(weight_set_ids, gradient, n_weight_sets)
                for gradient in gradients
            ]
        )
        self._slopes.follow(np.einsum("kbtn,btn->kt", ramps, error))
        return np.log2(inverse_probs.prod(axis=0))


@cache
def _initial_weights() -> np.ndarray:
    """Return a (predictors, gates) matrix. Each known context gets 1/4 of the weight of the next more specific one."""
    known_mask = (
        np.arange(1 << NUM_PREDICTORS) >> np.arange(NUM_PREDICTORS)[:, None] & 1
    )
    weights = known_mask * 4.0 ** known_mask.cumsum(axis=0)
    return weights / np.maximum(weights.sum(axis=0), 1)


def _batch_by_length(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar-length texts as their indices and a matrix with one text per row, padded on both sides."""
    lengths = np.array([len(text) for text in texts])
    remaining = np.argsort(-lengths)
    while len(remaining):
        width = lengths[remaining[0]]
        candidate_lengths = lengths[
            remaining[: max(_MIN_ROWS, _MATRIX_BYTES // (MAX_CONTEXT_LENGTH + width))]
        ]
        indices, remaining = np.split(
            remaining,
            [np.count_nonzero(candidate_lengths >= 0.75 * width - MAX_CONTEXT_LENGTH)],
        )
        padded = b"".join(
            bytes(MAX_CONTEXT_LENGTH) + texts[index].ljust(width, b"\0")
            for index in indices
        )
        yield indices, np.frombuffer(padded, np.uint8).reshape(len(indices), -1)


def _compute_batch_costs(model: ContextModel, matrix: np.ndarray) -> np.ndarray:
    """Compute symbol costs for all rows at once, fetching predictions for a bounded number of columns at a time."""
    mixer, costs = _Mixer(len(matrix)), []
    chunk_width = _LONGEST_BLOCK * math.ceil(
        _MATRIX_BYTES / len(matrix) / _LONGEST_BLOCK
    )
    for offset in range(0, matrix.shape[1] - MAX_CONTEXT_LENGTH, chunk_width):
        (inputs, gates), start = (
            model.predict(
                matrix[:, offset : offset + MAX_CONTEXT_LENGTH + chunk_width]
            ),
            0,
        )
        while start < gates.shape[-1]:
            stop = start + min(max(offset + start, _FIRST_BLOCK), _LONGEST_BLOCK)
            costs.append(mixer.code(inputs[..., start:stop], gates[..., start:stop]))
            start = stop
    return np.hstack(costs)
