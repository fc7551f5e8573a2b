"""A GRU language model implemented in NumPy (Cho et al., 2014).

The output is factored as P(class | state) * P(symbol | class, state), with symbols binned into
classes by frequency (Mikolov et al., 2011), so a token costs two small softmaxes instead of one
large one. Activations have shape (features, batch), which keeps every gate contiguous in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from formloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    slices_by_weight,
)

# End-of-document symbol. As an input it starts the next document and resets the hidden state.
END = 0

_MAX_LANES = 512
_MIN_UPDATES = 48
_LR_DECAY_START_TOKENS = 100_000
_SCORED_AT_ONCE = 1 << 14
_FLOATS_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Class ``k`` holds symbols in ``[class_bounds[k], class_bounds[k + 1])``."""

    class_bounds: tuple[int, ...]
    embedding_size: int
    hidden_size: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, embedding_size: int, hidden_size: int
    ) -> Architecture:
        """Build classes of equal total sqrt frequency, so frequent symbols get small classes."""
        mass = np.cumsum(np.sqrt(counts))
        n_classes = max(1, math.isqrt(len(counts) // 2))
        splits = (
            np.searchsorted(mass, mass[-1] * np.arange(1, n_classes) / n_classes) + 1
        )
        return cls(
            tuple(sorted({0, *splits.tolist(), len(counts)})),
            embedding_size,
            hidden_size,
        )

    def shapes(self) -> list[tuple[int, int]]:
        """Return the shape of each weight matrix in :class:`Layers`."""
        n_symbols = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        hidden_dim = self.hidden_size
        embed_dim = self.embedding_size
        gate_shapes = [
            (3 * hidden_dim, embed_dim),
            (3 * hidden_dim, hidden_dim),
            (3 * hidden_dim, 1),
        ]
        return [
            (n_symbols, embed_dim),
            *gate_shapes,
            (n_classes, hidden_dim + 1),
            (n_symbols, hidden_dim + 1),
        ]


class Layers(NamedTuple):
    """Per-layer views into a flat parameter vector.

    Gate rows are ordered update, reset, candidate. The last column of an output layer is its bias.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray, architecture: Architecture) -> Layers:
        shapes = architecture.shapes()
        parts = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return cls(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )


class _Softmax:
    """An output layer with a separate softmax over each range between consecutive ``bounds``."""

    def __init__(self, weights: np.ndarray, bounds: Sequence[int]) -> None:
        self._weights = weights
        self._bounds = np.array(bounds)
        self._ones = np.ones(len(weights), weights.dtype)
        # Work in base 2, since exp2 is twice as fast as exp.
        self._in_bits = weights * (1 / math.log(2))
        # States are in [-1, 1], so the exponential cannot overflow if the weights are small enough.
        self._may_overflow = (np.abs(weights) @ np.ones_like(weights[0])).max() > 60

    def _blocks(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split targets into blocks whose logits fit in cache; return their sizes and range ids."""
        max_sizes = np.maximum(_FLOATS_IN_CACHE // np.diff(self._bounds), 1)
        n_blocks = -(-counts // max_sizes)
        range_ids = lengths_to_row_indices(n_blocks)
        starts = concat_ranges(np.zeros_like(n_blocks), n_blocks) * max_sizes[range_ids]
        return np.minimum(max_sizes[range_ids], counts[range_ids] - starts), range_ids

    def log_probabilities(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        counts: np.ndarray,
        gradient: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probabilities of ``targets``, which must be sorted by range.

        ``counts`` is the number of targets per range, and ``states`` has one column per target.
        If ``gradient`` is given, accumulate the weight gradient into it and also return the
        gradient with respect to the states.
        """
        sizes, range_ids = self._blocks(counts)
        offsets = lengths_to_offsets(sizes)
        lows = self._bounds[range_ids]
        highs = self._bounds[range_ids + 1]
        flat_indices = targets * np.repeat(sizes, sizes) + concat_ranges(
            -lows * sizes, sizes
        )
        logits, totals = np.empty((2, len(targets)), states.dtype)
        d_states = None if gradient is None else np.empty_like(states)
        for start, end, low, high in np.stack(
            [offsets[:-1], offsets[1:], lows, highs], 1
        ).tolist():
            block = states[:, start:end]
            target_indices = flat_indices[start:end]
            scores = self._in_bits[low:high] @ block
            if self._may_overflow:
                scores -= scores.max(axis=0)
            logits[start:end] = scores.take(target_indices)
            total = np.dot(
                self._ones[low:high], np.exp2(scores, out=scores), out=totals[start:end]
            )
            if gradient is not None:
                scores *= 1 / total
                scores.ravel()[target_indices] -= 1
                gradient[low:high] += scores @ block.T
                np.matmul(self._weights[low:high].T, scores, out=d_states[:, start:end])
        return logits * math.log(2) - np.log(totals), d_states


class _ClassFactoredOutput:
    """The class-factored output layer for a fixed set of weights."""

    def __init__(self, layers: Layers, class_bounds: Sequence[int]) -> None:
        self._classes = _Softmax(layers.to_class, (0, len(layers.to_class)))
        self._symbols = _Softmax(layers.to_symbol, class_bounds)
        self._class_of = lengths_to_row_indices(np.diff(class_bounds)).astype(np.int16)

    def predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Layers | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities, plus state gradients if given a ``gradient`` to add to.

        ``states`` has one row per target, with a trailing constant 1 for the bias term.
        """
        classes = self._class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        counts = np.bincount(classes, minlength=self._class_of[-1] + 1)
        states = states.take(order, axis=0).T
        class_log_probs, d_states = self._classes.log_probabilities(
            states,
            classes[order],
            counts.sum(keepdims=True),
            gradient and gradient.to_class,
        )
        symbol_log_probs, d_states_from_symbols = self._symbols.log_probabilities(
            states, targets[order], counts, gradient and gradient.to_symbol
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if gradient:
            d_states += d_states_from_symbols
            d_states = d_states.T.take(inverse_order, axis=0)
        return (class_log_probs + symbol_log_probs)[inverse_order], d_states


class _GRUCell:
    """A GRU cell for a fixed set of weights.

    Each step reads a ``stacked`` input whose rows are the embedding, a constant 1 and the hidden
    state, so one matrix product computes both gates including their biases.
    """

    def __init__(self, layers: Layers) -> None:
        self.hidden = layers.from_state.shape[1]
        self.driven = layers.from_input.shape[1] + 1
        fused_weights = np.hstack(
            [layers.from_input, layers.gate_bias, layers.from_state]
        )
        self._to_gates, candidate_weights = np.split(fused_weights, [2 * self.hidden])
        self._to_half_gates = self._to_gates / 2
        self._drive, self._recall = np.split(candidate_weights, [self.driven], axis=1)

    def forward(self, stacked: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the next hidden state and the activations needed by the backward pass."""
        # Compute the sigmoid via tanh, which is faster and cannot overflow.
        gates = self._to_half_gates @ stacked
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        recurrent = self._recall @ stacked[self.driven :]
        recurrent *= gates[self.hidden :]
        candidate = self._drive @ stacked[: self.driven]
        candidate += recurrent
        np.tanh(candidate, out=candidate)
        gated_delta = stacked[self.driven :] - candidate
        gated_delta *= gates[: self.hidden]
        return candidate + gated_delta, (
            stacked,
            gates,
            recurrent,
            candidate,
            gated_delta,
        )

    def backward(
        self,
        error: np.ndarray,
        activations: tuple[np.ndarray, ...],
        d_weights: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate the output gradient to the stacked input, accumulating ``d_weights``."""
        stacked, gates, recurrent, candidate, gated_delta = activations
        hidden_dim, input_dim = self.hidden, self.driven
        d_gates = 1 - gates
        d_update = d_gates[:hidden_dim]
        d_reset = d_gates[hidden_dim:]
        d_update *= error
        d_candidate = 1 - np.square(candidate)
        d_candidate *= d_update
        d_update *= gated_delta
        d_reset *= recurrent
        d_reset *= d_candidate
        d_recurrent = d_candidate * gates[hidden_dim:]
        d_weights[: 2 * hidden_dim] += d_gates @ stacked.T
        d_weights[2 * hidden_dim :, :input_dim] += d_candidate @ stacked[:input_dim].T
        d_weights[2 * hidden_dim :, input_dim:] += d_recurrent @ stacked[input_dim:].T
        d_stacked = self._to_gates.T @ d_gates
        d_stacked[:input_dim] += self._drive.T @ d_candidate
        d_stacked[input_dim:] += self._recall.T @ d_recurrent
        d_stacked[input_dim:] += error * gates[:hidden_dim]
        return d_stacked

    def stack(self, embeddings: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Build a step's input from ``embeddings`` (batch, dim) and ``state`` (dim, batch)."""
        stacked = np.empty((self.driven + self.hidden, len(embeddings)), state.dtype)
        stacked[: self.driven - 1], stacked[self.driven - 1] = embeddings.T, 1
        stacked[self.driven :] = state
        return stacked


class Network:
    """A GRU network whose ``weights`` are one flat vector, updated in place during training."""

    def __init__(self, architecture: Architecture, weights: np.ndarray) -> None:
        self.architecture = architecture
        self.weights = weights
        self._layers = Layers.of(weights, architecture)

    @classmethod
    def untrained(cls, architecture: Architecture, counts: np.ndarray) -> Network:
        """Initialise a network that predicts the unigram distribution given by ``counts``."""
        n_params = sum(math.prod(shape) for shape in architecture.shapes())
        network = cls(architecture, np.zeros(n_params, np.float32))
        layers = network._layers
        rng = np.random.default_rng(0)
        for matrix in (layers.embedding, layers.from_input, layers.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(matrix.shape[1]), matrix.shape)
        # Spread the update gate biases so units start with a mix of short and long time scales.
        hidden_dim = architecture.hidden_size
        layers.gate_bias[:hidden_dim, 0] = np.linspace(-2, 3, hidden_dim)
        layers.to_class[:, -1] = np.log(
            np.add.reduceat(counts, architecture.class_bounds[:-1])
        )
        layers.to_symbol[:, -1] = np.log(counts)
        return network

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed loss, its gradient and the final state for a (steps, batch) window.

        The gradient is truncated at the start of the window; ``state`` is treated as a constant.
        """
        layers = self._layers
        cell = _GRUCell(self._layers)
        flat_gradient = np.zeros_like(self.weights)
        gradient = Layers.of(flat_gradient, self.architecture)
        reset_indices = [np.flatnonzero(symbols == END) for symbols in inputs]
        states = np.ones((*inputs.shape, cell.hidden + 1), state.dtype)
        saved_activations = []
        for step, symbols in enumerate(inputs):
            stacked = cell.stack(layers.embedding.take(symbols, axis=0), state)
            stacked[cell.driven :, reset_indices[step]] = 0
            state, activations = cell.forward(stacked)
            states[step, :, :-1] = state.T
            saved_activations.append(activations)

        output = _ClassFactoredOutput(layers, self.architecture.class_bounds)
        log_probs, d_states = output.predict(
            states.reshape(inputs.size, -1), targets.ravel(), gradient
        )
        d_states = d_states.reshape(states.shape)
        d_state = np.zeros_like(state)
        d_embeddings = np.empty((cell.driven - 1, *inputs.shape), state.dtype)
        d_weights = np.zeros((3 * cell.hidden, cell.driven + cell.hidden), state.dtype)
        for step in reversed(range(len(inputs))):
            d_state += d_states[step, :, :-1].T
            d_stacked = cell.backward(d_state, saved_activations.pop(), d_weights)
            d_embeddings[:, step], d_state = (
                d_stacked[: cell.driven - 1],
                d_stacked[cell.driven :],
            )
            d_state[:, reset_indices[step]] = 0
        parts = np.split(d_weights, [cell.driven - 1, cell.driven], axis=1)
        gradient.from_input[:], gradient.gate_bias[:], gradient.from_state[:] = parts
        symbols, n_symbols = inputs.ravel().astype(np.intp), len(layers.embedding)
        for feature, values in enumerate(d_embeddings):
            gradient.embedding[:, feature] = np.bincount(
                symbols, values.ravel(), n_symbols
            )
        return -float(log_probs.sum(dtype=np.float64)), flat_gradient, state

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, including its final :data:`END`.

        Documents are batched longest first, so the active sequences are always a prefix of the
        batch. Outputs are evaluated one window of steps at a time, carrying state across windows.
        """
        layers, lengths = self._layers, np.diff(offsets)
        cell = _GRUCell(layers)
        output = _ClassFactoredOutput(layers, self.architecture.class_bounds)
        doc_starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        inputs = np.roll(symbols, 1)
        log_probs = np.empty(len(symbols), self.weights.dtype)
        state = np.zeros(
            (self.architecture.hidden_size, len(lengths)), self.weights.dtype
        )
        for window in slices_by_weight(n_active, _SCORED_AT_ONCE):
            batch_sizes = n_active[window]
            positions = (
                doc_starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
                + window.start
                + lengths_to_row_indices(batch_sizes)
            )
            embeddings = layers.embedding.take(inputs[positions], axis=0)
            states = np.ones((len(positions), len(state) + 1), state.dtype)
            for start, count in zip(
                lengths_to_offsets(batch_sizes).tolist(),
                batch_sizes.tolist(),
                strict=False,
            ):
                stacked = cell.stack(
                    embeddings[start : start + count], state[:, :count]
                )
                state = cell.forward(stacked)[0]
                states[start : start + count, :-1] = state.T
            log_probs[positions] = output.predict(states, symbols[positions])[0]
        return row_sums(log_probs, offsets, np.float64)


class Trainer:
    """Trains a network using truncated backpropagation through time and RMSProp.

    The learning rate decays with the inverse square root of the number of tokens trained on.
    ``experience`` is the token count from earlier training, used to resume the schedule.
    """

    def __init__(
        self, network: Network, rate: float, window: int, experience: float = 0
    ) -> None:
        self.network, self.tokens_seen = network, 0
        self._rate = rate
        self._window = window
        self._experience = experience
        self._mean_square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train one pass over concatenated documents, split into a batch of stateful sequences."""
        batch_size = min(
            max(len(symbols) // (self._window * _MIN_UPDATES), 1), _MAX_LANES
        )
        # Pad the last sequence by wrapping around to the start, so that no token is dropped.
        stream = np.resize(symbols, batch_size * math.ceil(len(symbols) / batch_size))
        targets = stream.reshape(batch_size, -1).T
        inputs = np.insert(stream[:-1], 0, END).reshape(batch_size, -1).T
        state = np.zeros(
            (self.network.architecture.hidden_size, batch_size), np.float32
        )
        for start in range(0, len(targets), self._window):
            steps = slice(start, start + self._window)
            _, gradient, state = self.network.backpropagate(
                inputs[steps], targets[steps], state
            )
            self._update(gradient)
            self._experience += targets[steps].size
        self.tokens_seen += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        rate = self._rate / math.sqrt(1 + self._experience / _LR_DECAY_START_TOKENS)
        for start in range(0, len(gradient), _FLOATS_IN_CACHE):
            block = slice(start, start + _FLOATS_IN_CACHE)
            step = gradient[block]
            mean_square = self._mean_square[block]
            # The gradient is summed over tokens. Add 1 to damp steps based on only a few tokens.
            buffer = np.square(step)
            buffer += 1
            buffer -= mean_square
            buffer *= max(1 / self._updates, 0.05)
            mean_square += buffer
            step /= np.sqrt(mean_square, out=buffer)
            step *= rate
            self.network.weights[block] -= step
