"""A small bidirectional recurrent network with attention pooling, in numpy.

It reads windows of word inputs and gives each window a logit."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    """For each direction the input, recurrent and constant part of two gates and the new
    state; then the attention and the output."""
    draw = lambda *shape: (rng.normal(size=shape) / shape[0] ** 0.5).astype(np.float32)
    weights = {}
    for side in "fb":
        weights |= {f"x{side}": draw(inputs, 3 * hidden), f"h{side}": draw(hidden, 3 * hidden), f"c{side}": np.zeros(3 * hidden, np.float32)}
    return weights | {"attention": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}


def _read(weights: Weights, side: str, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """The state after each word, in the order read, and what the way back needs."""
    steps, n, _ = inputs.shape
    across, own = weights[f"h{side}"], len(weights[f"h{side}"])
    state, states, kept = np.zeros((n, own), np.float32), np.empty((steps, n, own), np.float32), []
    for t in range(steps):
        given = inputs[t] @ weights[f"x{side}"] + weights[f"c{side}"]
        gates = sigmoid(given[:, : 2 * own] + state @ across[:, : 2 * own])
        hold, reset = gates[:, :own] * mask[t] + (1 - mask[t]), gates[:, own:]
        new = np.tanh(given[:, 2 * own :] + (reset * state) @ across[:, 2 * own :])
        kept.append((state, gates[:, :own], reset, new))
        state = new + hold * (state - new)
        states[t] = state
    return states, kept


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
    """``inputs`` are (window, word, input); mask is 0 where a window has no word."""
    x, m = np.ascontiguousarray(inputs.transpose(1, 0, 2)), np.ascontiguousarray(mask.T)[:, :, None]
    forth, kept_forth = _read(weights, "f", x, m)
    back, kept_back = _read(weights, "b", x[::-1], m[::-1])
    states = np.concatenate([forth, back[::-1]], 2)
    share = np.where(m[:, :, 0] > 0, states @ weights["attention"], -1e9)
    share = np.exp(share - share.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    return pooled @ weights["out"] + weights["bias"][0], (x, m, states, share, pooled, kept_forth, kept_back)


def gradients(weights: Weights, kept: tuple, error: np.ndarray) -> Weights:
    """The gradient of every weight, from that of the logits."""
    x, m, states, share, pooled, *sides = kept
    own = states.shape[2] // 2
    to_pooled = error[:, None] * weights["out"]
    to_share = np.einsum("nh,tnh->tn", to_pooled, states)
    to_score = share * (to_share - (share * to_share).sum(0))
    grads = {"out": error @ pooled, "bias": error.sum(keepdims=True), "attention": np.einsum("tn,tnh->h", to_score, states)}
    to_states = share[:, :, None] * to_pooled + to_score[:, :, None] * weights["attention"]
    for side, kept_side, xs, ms, outer in (("f", sides[0], x, m, to_states[:, :, :own]), ("b", sides[1], x[::-1], m[::-1], to_states[::-1, :, own:])):
        across = weights[f"h{side}"]
        to_x, to_h, to_c = (np.zeros_like(weights[f"{k}{side}"]) for k in "xhc")
        carry = np.zeros_like(outer[0])
        for t in range(len(xs) - 1, -1, -1):
            state, gate, reset, new = kept_side[t]
            total = carry + outer[t]
            hold = gate * ms[t] + (1 - ms[t])
            into_new = total * (1 - hold) * (1 - new**2)
            through = into_new @ across[:, 2 * own :].T
            into_gates = np.concatenate([total * (state - new) * ms[t] * gate * (1 - gate), through * state * reset * (1 - reset)], 1)
            given = np.concatenate([into_gates, into_new], 1)
            to_x += xs[t].T @ given
            to_c += given.sum(0)
            to_h[:, : 2 * own] += state.T @ into_gates
            to_h[:, 2 * own :] += (reset * state).T @ into_new
            carry = total * hold + through * reset + into_gates @ across[:, : 2 * own].T
        grads |= {f"x{side}": to_x, f"h{side}": to_h, f"c{side}": to_c}
    return grads


def fit(inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, hidden: int, steps: int, seed: int = 0, batch: int = 256, rate: float = 0.01) -> Weights:
    """Weights that minimise the logistic loss, by Adam with a falling rate."""
    rng = np.random.default_rng(seed)
    weights = new_weights(inputs.shape[2], hidden, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, len(labels), min(batch, len(labels)))
        found, kept = logits(weights, inputs[some], mask[some])
        grads = gradients(weights, kept, ((sigmoid(found) - labels[some]) / len(some)).astype(np.float32))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
            weights[k] = (weights[k] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return weights
