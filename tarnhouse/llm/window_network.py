"""Small neural network that predicts a masked symbol from its left and right context.

Context embeddings feed a single hidden layer. The output is a two-level hierarchical softmax, first over symbol
classes and then within the target class, so prediction cost scales with the square root of the vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tarnhouse.llm.arrays import RaggedArray, sizes_to_offsets

N_CLASSES, CLASS_SIZE = 32, 32
N_SYMBOLS = N_CLASSES * CLASS_SIZE
# Number of context symbols on each side. Positions outside the text are filled with `_PADDING_SYMBOL`.
CONTEXT_RADIUS = 2

_PADDING_SYMBOL = N_SYMBOLS
_EMBEDDING_SIZE, _HIDDEN_SIZE = 8, 32
_PARAMETER_SHAPES = {
    "embeddings": (N_SYMBOLS + 1, _EMBEDDING_SIZE),
    "hidden": (_HIDDEN_SIZE, 2 * CONTEXT_RADIUS * _EMBEDDING_SIZE),
    "hidden_bias": (_HIDDEN_SIZE, 1),
    "classes": (N_CLASSES, _HIDDEN_SIZE),
    "class_bias": (N_CLASSES, 1),
    "members": (N_CLASSES, CLASS_SIZE, _HIDDEN_SIZE),
    "member_bias": (N_CLASSES, CLASS_SIZE, 1),
}
N_PARAMETERS = sum(int(np.prod(shape)) for shape in _PARAMETER_SHAPES.values())


def build_context_windows(symbols: RaggedArray) -> np.ndarray:
    """Return one row per symbol with its neighbours in the same text, excluding the symbol itself."""
    indices = np.arange(len(symbols.values)) + CONTEXT_RADIUS * (symbols.owners() + 1)
    padded = np.full(
        len(symbols.values) + CONTEXT_RADIUS * (len(symbols) + 1),
        _PADDING_SYMBOL,
        np.int16,
    )
    padded[indices] = symbols.values
    return np.column_stack(
        [
            padded[indices + shift]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if shift
        ]
    )


@dataclass(frozen=True)
class WindowNetwork:
    """Network with all parameters in one flat vector for easy averaging. Activations have one column per example."""

    vector: np.ndarray

    @classmethod
    def untrained(cls, symbol_counts: np.ndarray) -> WindowNetwork:
        """Initialise a network that predicts smoothed unigram frequencies regardless of context."""
        network = cls(np.zeros(N_PARAMETERS, np.float32))
        rng = np.random.default_rng(0)
        weights = _parameter_views(network.vector)
        counts = (symbol_counts + 1.0).reshape(N_CLASSES, CLASS_SIZE, 1)
        weights["embeddings"][:] = rng.normal(0, 0.1, _PARAMETER_SHAPES["embeddings"])
        weights["hidden"][:] = rng.normal(0, 0.25, _PARAMETER_SHAPES["hidden"])
        weights["class_bias"][:] = np.log(counts.sum(axis=1) / counts.sum())
        weights["member_bias"][:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(targets, kind="stable")
        _, _, class_probs, member_probs = self._forward(contexts[order], targets[order])
        (classes, members), examples = np.divmod(targets[order], CLASS_SIZE), np.arange(
            len(targets)
        )
        log_probs = np.empty(len(targets))
        log_probs[order] = np.log(class_probs[classes, examples]) + np.log(
            member_probs[members, examples]
        )
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of the targets."""
        order = np.argsort(targets, kind="stable")
        contexts, targets, examples = (
            contexts[order],
            targets[order],
            np.arange(len(targets)),
        )
        embedded, hidden, d_class_logits, d_member_logits = self._forward(
            contexts, targets
        )
        d_class_logits[targets // CLASS_SIZE, examples] -= 1
        d_member_logits[targets % CLASS_SIZE, examples] -= 1

        gradient = np.zeros_like(self.vector)
        weights = _parameter_views(self.vector)
        d_weights = _parameter_views(gradient)
        d_hidden = np.empty_like(hidden)
        for class_id, columns in _class_column_slices(targets):
            d_weights["members"][class_id] = (
                d_member_logits[:, columns] @ hidden[:, columns].T
            )
            d_weights["member_bias"][class_id] = d_member_logits[:, columns].sum(
                axis=1, keepdims=True
            )
            d_hidden[:, columns] = (
                weights["members"][class_id].T @ d_member_logits[:, columns]
            )
        d_weights["classes"][:] = d_class_logits @ hidden.T
        d_weights["class_bias"][:] = d_class_logits.sum(axis=1, keepdims=True)
        d_hidden += weights["classes"].T @ d_class_logits
        d_hidden *= hidden > 0
        d_weights["hidden"][:] = d_hidden @ embedded
        d_weights["hidden_bias"][:] = d_hidden.sum(axis=1, keepdims=True)
        d_embedded = (weights["hidden"].T @ d_hidden).reshape(
            2 * CONTEXT_RADIUS, _EMBEDDING_SIZE, -1
        )
        context_ids = contexts.T.astype(np.int64).ravel()
        for dim in range(_EMBEDDING_SIZE):
            d_weights["embeddings"][:, dim] = np.bincount(
                context_ids, d_embedded[:, dim].ravel(), _PADDING_SYMBOL + 1
            )
        return gradient / len(targets)

    def _forward(
        self, contexts: np.ndarray, sorted_targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = _parameter_views(self.vector)
        embedded = (
            weights["embeddings"].take(contexts, axis=0).reshape(len(contexts), -1)
        )
        hidden = np.maximum(weights["hidden"] @ embedded.T + weights["hidden_bias"], 0)
        logits = np.empty((CLASS_SIZE, len(contexts)), self.vector.dtype)
        for class_id, columns in _class_column_slices(sorted_targets):
            logits[:, columns] = (
                weights["members"][class_id] @ hidden[:, columns]
                + weights["member_bias"][class_id]
            )
        return (
            embedded,
            hidden,
            _softmax(weights["classes"] @ hidden + weights["class_bias"]),
            _softmax(logits),
        )


def _parameter_views(vector: np.ndarray) -> dict[str, np.ndarray]:
    views, offset = {}, 0
    for name, shape in _PARAMETER_SHAPES.items():
        views[name] = np.ndarray(shape, vector.dtype, vector, offset)
        offset += views[name].nbytes
    return views


def _class_column_slices(sorted_targets: np.ndarray) -> list[tuple[int, slice]]:
    offsets = sizes_to_offsets(np.bincount(sorted_targets // CLASS_SIZE)).tolist()
    return [
        (class_id, slice(start, end))
        for class_id, (start, end) in enumerate(pairwise(offsets))
        if start < end
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place. Logits are clipped from below to keep every probability positive."""
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -40, out=logits), out=logits)
    logits /= logits.sum(axis=0)
    return logits
