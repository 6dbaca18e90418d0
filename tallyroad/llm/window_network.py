"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is factored
into the token's group and its index within the group (Goodman, "Classes for fast maximum
entropy training", 2001), so an exact probability costs two small softmaxes instead of a large one.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallyroad.llm.arrays import lengths_to_offsets, concat_ranges

_LEARNING_RATE = 0.08
_MAX_BATCH_SIZE = 8192
_MIN_STEPS = 300
_MAX_LOGIT = 60


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: a vocabulary of ``groups * group_size`` tokens and ``reach`` context tokens per side."""

    groups: int = 64
    group_size: int = 64
    reach: int = 2
    embedding: int = 12
    hidden: int = 32

    @property
    def tokens(self) -> int:
        """The vocabulary size, also used as the padding token id for positions outside a document."""
        return self.groups * self.group_size

    def layers(self, weights: np.ndarray | None = None) -> "Layers":
        """Return per-layer views of a flat weight array, which defaults to zeros."""
        shapes = (
            (self.tokens + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden, self.groups),
            (self.groups, self.hidden, self.group_size),
        )
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        flat = np.zeros(offsets[-1], np.float32) if weights is None else weights
        return Layers(
            flat,
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(flat, offsets[1:-1]), shapes)
            )
        )


@dataclass(frozen=True)
class Layers:
    """Per-layer views of ``flat``. The first hidden unit is fixed at 1, so its output weights act as biases."""

    flat: np.ndarray
    embeddings: np.ndarray
    mixing: np.ndarray
    mixing_bias: np.ndarray
    to_group: np.ndarray
    to_member: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A network's shape and weights. Documents are passed as concatenated token ids with per-document offsets."""

    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int = 0
    ) -> "WindowNetwork":
        """Initialize a network that ignores context and predicts smoothed unigram frequencies."""
        rng = np.random.default_rng(seed)
        layers = shape.layers()
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.mixing[:] = rng.normal(
            0, len(layers.mixing) ** -0.5, layers.mixing.shape
        )
        smoothed_counts = (counts + 0.5).reshape(shape.groups, shape.group_size)
        layers.to_group[0] = np.log(smoothed_counts.sum(axis=1) / smoothed_counts.sum())
        layers.to_member[:, 0] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return cls(shape, layers.flat)

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's probability given its context."""
        layers, (padded, positions) = self.shape.layers(self.weights), self._padded(
            tokens, offsets
        )
        log_probs = np.empty(len(positions), np.float32)
        # Sort by group so that each batch spans few groups and needs few matrix multiplications.
        order = np.argsort(
            (tokens // self.shape.group_size).astype(np.uint16), kind="stable"
        )
        for start in range(0, len(order), _MAX_BATCH_SIZE // 4):
            batch = order[start : start + _MAX_BATCH_SIZE // 4]
            log_probs[batch] = _ForwardPass(
                self.shape, layers, padded, positions[batch]
            ).log_probabilities()
        return log_probs

    def trained_on(self, documents, seed: int) -> tuple["WindowNetwork", int]:
        """Train a copy for one AdaGrad epoch on ``(tokens, offsets)`` batches; return it and the token count."""
        layers = self.shape.layers(self.weights.copy())
        gradient = self.shape.layers()
        squared_grad_sum = np.ones_like(layers.flat)
        rng, tokens_seen = np.random.default_rng(seed), 0
        for tokens, offsets in documents:
            padded, positions = self._padded(tokens, offsets)
            # Start with small batches so that a task with little text still takes many gradient steps.
            batch_size = min(
                _MAX_BATCH_SIZE, 32 + (tokens_seen + len(positions)) // _MIN_STEPS
            )
            num_batches = math.ceil(len(positions) / batch_size)
            for batch_idx in rng.permutation(num_batches):
                batch = positions[batch_idx::num_batches]
                groups = (padded[batch] // self.shape.group_size).astype(np.uint16)
                _ForwardPass(
                    self.shape, layers, padded, batch[np.argsort(groups, kind="stable")]
                ).gradient(gradient)
                squared_grad_sum += np.square(gradient.flat)
                np.divide(gradient.flat, np.sqrt(squared_grad_sum), out=gradient.flat)
                np.subtract(
                    layers.flat, _LEARNING_RATE * gradient.flat, out=layers.flat
                )
            tokens_seen += len(positions)
        return WindowNetwork(self.shape, layers.flat), tokens_seen

    def _padded(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad so that no context window spans two documents; return the padded array and the token positions."""
        context_radius = self.shape.reach
        padded = np.full(
            len(tokens) + context_radius * len(offsets), self.shape.tokens, np.int32
        )
        positions = concat_ranges(
            offsets[:-1] + context_radius * np.arange(1, len(offsets)), np.diff(offsets)
        )
        padded[positions] = tokens
        return padded, positions


class _ForwardPass:
    """The forward pass for a batch of masked positions, which must be sorted by token group."""

    def __init__(
        self,
        shape: NetworkShape,
        layers: Layers,
        padded: np.ndarray,
        positions: np.ndarray,
    ):
        self._layers = layers
        groups, members = np.divmod(padded[positions], shape.group_size)
        group_offsets = np.searchsorted(groups, np.arange(shape.groups + 1)).tolist()
        self._runs = [
            (group, slice(*run))
            for group, run in enumerate(zip(group_offsets, group_offsets[1:]))
            if run[0] < run[1]
        ]

        self._neighbours = padded[
            positions[:, None] + [*range(-shape.reach, 0), *range(1, shape.reach + 1)]
        ]
        self._inputs = layers.embeddings.take(self._neighbours, axis=0).reshape(
            len(positions), -1
        )
        self._hidden = self._inputs @ layers.mixing
        self._hidden += layers.mixing_bias
        np.tanh(self._hidden, out=self._hidden)
        self._hidden[:, 0] = 1

        member_logits = np.empty((len(positions), shape.group_size), layers.flat.dtype)
        for group, run in self._runs:
            np.matmul(
                self._hidden[run], layers.to_member[group], out=member_logits[run]
            )
        self._outputs = _Softmax(self._hidden @ layers.to_group, groups), _Softmax(
            member_logits, members
        )

    def log_probabilities(self) -> np.ndarray:
        return sum(output.log_probabilities() for output in self._outputs)

    def gradient(self, out: Layers) -> None:
        """Overwrite ``out`` with the gradient of the total negative log-likelihood."""
        layers, hidden = self._layers, self._hidden
        group_grad, member_grad = (output.errors() for output in self._outputs)
        np.matmul(hidden.T, group_grad, out=out.to_group)
        out.to_member[:] = 0
        hidden_grad = group_grad @ layers.to_group.T
        for group, run in self._runs:
            np.matmul(hidden[run].T, member_grad[run], out=out.to_member[group])
            hidden_grad[run] += member_grad[run] @ layers.to_member[group].T
        hidden_grad *= 1 - np.square(hidden)
        np.matmul(self._inputs.T, hidden_grad, out=out.mixing)
        np.matmul(hidden[:, 0].copy(), hidden_grad, out=out.mixing_bias)

        embedding_dim = layers.embeddings.shape[1]
        input_grad = (layers.mixing @ hidden_grad.T).reshape(
            -1, embedding_dim, len(hidden)
        )
        context_ids = self._neighbours.T.astype(np.intp, order="C").reshape(-1)
        for dim in range(embedding_dim):
            out.embeddings[:, dim] = np.bincount(
                context_ids, input_grad[:, dim].reshape(-1), len(out.embeddings)
            )


class _Softmax:
    """Row-wise softmax with one target class per row. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._outcomes = np.arange(len(logits)) * logits.shape[1] + targets
        if max(logits.max(), -logits.min()) > _MAX_LOGIT:
            logits -= logits.max(axis=1, keepdims=True)
        self._chosen = logits.take(self._outcomes)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)

    def log_probabilities(self) -> np.ndarray:
        return self._chosen - np.log(self._totals)

    def errors(self) -> np.ndarray:
        self._odds *= (1 / self._totals)[:, None]
        self._odds.reshape(-1)[self._outcomes] -= 1
        return self._odds
