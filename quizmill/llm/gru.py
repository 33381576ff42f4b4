"""A NumPy gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

This module holds the computation that each task runs on its own documents. A batch of symbol
sequences is processed one window of time steps at a time, and the hidden state carries over between
windows. ``END_SYMBOL`` terminates a document: it resets the hidden state to zero and is the first
input of the next document.
"""

import heapq
from typing import NamedTuple

import numpy as np

from quizmill.llm.words import positions_within_groups

END_SYMBOL = 0

Weights = dict[str, np.ndarray]

_LOG10_E = np.log10(np.e)


def init_weights(probabilities: np.ndarray, hidden_size: int, seed: int) -> Weights:
    """Initialize weights that predict the given symbol probabilities, shaped (classes, members)."""
    rng = np.random.default_rng(seed)
    n_classes, n_members = probabilities.shape
    class_probs = probabilities.sum(axis=1, keepdims=True)
    weights = {
        "embedding": rng.normal(0, 0.5, (3, probabilities.size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.3 / np.sqrt(hidden_size), (3, hidden_size, hidden_size)
        ),
        "classes": np.zeros((n_classes, hidden_size)),
        "class_bias": np.log(class_probs),
        "members": np.zeros((n_classes, n_members, hidden_size)),
        "member_bias": np.log(probabilities / class_probs)[..., None],
    }
    # Spread the update gates from nearly closed to mostly open, for long- and short-term memory.
    weights["embedding"][0] = np.linspace(-1.5, 1, hidden_size)
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _StepActivations(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class ForwardPass:
    """A forward pass from a given state over inputs and targets of shape (steps, batch_size)."""

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self.weights, self.inputs = weights, inputs
        self._steps: list[_StepActivations] = []
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step, symbols in enumerate(inputs):
            prev_state = state.copy()
            prev_state[symbols == END_SYMBOL] = 0
            input_proj = weights["embedding"].take(symbols, axis=1)
            hidden_proj = prev_state @ weights["recurrent"]
            gates = np.tanh(input_proj[:2] + hidden_proj[:2])
            gates *= 0.5
            gates += 0.5
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            state = np.add(
                prev_state, gates[0] * (candidate - prev_state), out=states[step]
            )
            self._steps.append(
                _StepActivations(prev_state, gates, hidden_proj[2], candidate)
            )
        self.state = state

        # Sort tokens by class so that each class's softmax needs only one matrix multiplication.
        n_classes, n_members, _ = weights["members"].shape
        self._order = np.argsort(targets.ravel(), kind="stable")
        self._class, self._member = np.divmod(targets.ravel()[self._order], n_members)
        self._hidden = states.reshape(targets.size, -1).take(self._order, axis=0)
        bounds = np.searchsorted(self._class, np.arange(n_classes + 1))
        self._spans = [slice(bounds[i], bounds[i + 1]) for i in range(n_classes)]
        self._by_class = _softmax(
            weights["classes"] @ self._hidden.T + weights["class_bias"]
        )
        logits = np.empty((n_members, targets.size), state.dtype)
        for members, bias, span in zip(
            weights["members"], weights["member_bias"], self._spans
        ):
            np.add(members @ self._hidden[span].T, bias, out=logits[:, span])
        self._by_member = _softmax(logits)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        token_idx = np.arange(len(self._order))
        class_probs = self._by_class[self._class, token_idx].astype(np.float64)
        log_probs = np.empty(len(token_idx))
        log_probs[self._order] = np.log(
            class_probs * self._by_member[self._member, token_idx]
        )
        return log_probs.reshape(self.inputs.shape)

    def gradients(self) -> Weights:
        """Return the gradients of the window's summed loss, truncated at its first step."""
        weights = self.weights
        token_idx = np.arange(len(self._order))
        class_grad = self._by_class.copy()
        member_grad = self._by_member.copy()
        class_grad[self._class, token_idx] -= 1
        member_grad[self._member, token_idx] -= 1
        hidden_grad = class_grad.T @ weights["classes"]
        for members, span in zip(weights["members"], self._spans):
            hidden_grad[span] += member_grad[:, span].T @ members
        inverse_order = np.empty_like(token_idx)
        inverse_order[self._order] = token_idx
        state_grads = hidden_grad.take(inverse_order, axis=0).reshape(
            *self.inputs.shape, -1
        )
        return {
            **self._through_time(state_grads),
            "classes": class_grad @ self._hidden,
            "class_bias": class_grad.sum(axis=1, keepdims=True),
            "members": np.stack(
                [member_grad[:, s] @ self._hidden[s] for s in self._spans]
            ),
            "member_bias": np.stack(
                [member_grad[:, s].sum(1)[:, None] for s in self._spans]
            ),
        }

    def _through_time(self, state_grads: np.ndarray) -> Weights:
        recurrent_transposed = self.weights["recurrent"].transpose(0, 2, 1).copy()
        recurrent_grad = np.zeros_like(recurrent_transposed)
        input_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
        carry_grad = np.zeros_like(self.state)
        for step, (prev_state, gates, hidden_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            state_grad = state_grads[step] + carry_grad
            gated_grad = state_grad * gates[0]
            candidate_grad = np.multiply(
                gated_grad, 1 - candidate * candidate, out=input_grads[2, step]
            )
            proj_grads = np.empty((3, *state_grad.shape), state_grad.dtype)
            np.multiply(gated_grad, candidate - prev_state, out=proj_grads[0])
            np.multiply(candidate_grad, gates[1], out=proj_grads[2])
            np.multiply(proj_grads[2], hidden_proj, out=proj_grads[1])
            proj_grads[:2] *= 2 - 2 * gates
            input_grads[:2, step] = proj_grads[:2]
            recurrent_grad += prev_state.T @ proj_grads
            carry_grad = (
                state_grad
                - gated_grad
                + (proj_grads @ recurrent_transposed).sum(axis=0)
            )
            carry_grad[self.inputs[step] == END_SYMBOL] = 0

        order = np.argsort(self.inputs.ravel(), kind="stable")
        symbols, group_starts = np.unique(self.inputs.ravel()[order], return_index=True)
        sorted_grads = input_grads.reshape(3, len(order), -1).take(order, axis=1)
        embedding_grad = np.zeros_like(self.weights["embedding"])
        embedding_grad[:, symbols] = np.add.reduceat(sorted_grads, group_starts, axis=1)
        return {"embedding": embedding_grad, "recurrent": recurrent_grad}


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class Trainer:
    """Train a copy of the weights with truncated backpropagation and Adam (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._rate, self._updates = rate, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def learn(self, symbols: np.ndarray, batch_size: int, window_size: int) -> None:
        """Train for one epoch on concatenated documents, split into ``batch_size`` sequences.

        The weights are updated once per window.
        """
        shape = batch_size, -(-len(symbols) // batch_size)
        inputs = np.resize(np.roll(symbols, 1), shape).T
        targets = np.resize(symbols, shape).T
        state = _zero_state(self.weights, batch_size)
        for start in range(0, len(inputs), window_size):
            span = slice(start, start + window_size)
            forward = ForwardPass(
                self.weights, state, inputs[span].copy(), targets[span].copy()
            )
            self._update(forward.gradients())
            state = forward.state

    def _update(self, gradients: Weights) -> None:
        self._updates += 1
        rate = self._rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            self.weights[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-3)
            )


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros((batch_size, weights["classes"].shape[1]), weights["classes"].dtype)


def log10_likelihoods(
    weights: Weights,
    symbols: np.ndarray,
    lengths: np.ndarray,
    batch_size: int,
    window_size: int,
) -> np.ndarray:
    """Return the log10 likelihood of each document in a concatenated symbol stream.

    Documents are packed into at most ``batch_size`` sequences and never split across them.
    """
    batch_size = int(min(batch_size, len(symbols) // lengths.max()))
    length_heap = [(0, seq_id) for seq_id in range(batch_size)]
    starts = np.empty_like(lengths)
    seq_ids = np.empty_like(lengths)
    for doc_idx in np.argsort(-lengths):
        seq_len, seq_id = starts[doc_idx], seq_ids[doc_idx] = length_heap[0]
        heapq.heapreplace(length_heap, (seq_len + int(lengths[doc_idx]), seq_id))
    flat_idx = (
        np.repeat((starts + 1) * batch_size + seq_ids, lengths)
        + positions_within_groups(lengths) * batch_size
    )
    packed = np.full((max(length_heap)[0] + 1, batch_size), END_SYMBOL, symbols.dtype)
    doc_indices = np.full(packed.shape, len(lengths), np.int32)
    packed.reshape(-1)[flat_idx] = symbols
    doc_indices.reshape(-1)[flat_idx] = np.repeat(
        np.arange(len(lengths), dtype=np.int32), lengths
    )

    totals = np.zeros(len(lengths) + 1)
    state = _zero_state(weights, batch_size)
    for start in range(0, len(packed) - 1, window_size):
        span = slice(start, start + window_size)
        forward = ForwardPass(weights, state, packed[:-1][span], packed[1:][span])
        np.add.at(
            totals, doc_indices[1:][span].ravel(), forward.log_probabilities().ravel()
        )
        state = forward.state
    return totals[:-1] * _LOG10_E
