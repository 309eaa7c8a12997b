"""The autoencoder network and its NumPy arithmetic, run inside Spark tasks.

The network is d -> 64 -> 32 -> 64 -> d with ReLU after the first three
layers and a linear output. Parameters are four ``(W, b)`` pairs with ``W``
of shape (out, in). The forward and backward passes work on one dense batch
of rows at a time; the callers stream Arrow batches through them with
``mapInArrow`` and never hold more than one batch per task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN_DIM = 64


def layer_sizes(input_dim: int, hidden_dim: int = HIDDEN_DIM) -> list[tuple[int, int]]:
    """(fan_in, fan_out) of the four layers."""
    bottleneck = hidden_dim // 2
    return [(input_dim, hidden_dim), (hidden_dim, bottleneck), (bottleneck, hidden_dim), (hidden_dim, input_dim)]


def parameter_count(input_dim: int, hidden_dim: int = HIDDEN_DIM) -> int:
    return sum(fi * fo + fo for fi, fo in layer_sizes(input_dim, hidden_dim))


def init_params(input_dim: int, hidden_dim: int = HIDDEN_DIM, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and biases uniform in +-1/sqrt(fan_in), drawn from ``seed``."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in layer_sizes(input_dim, hidden_dim):
        bound = 1.0 / np.sqrt(fan_in)
        w = rng.uniform(-bound, bound, size=(fan_out, fan_in))
        b = rng.uniform(-bound, bound, size=fan_out)
        params.append((w, b))
    return params


def flatten_params(params) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in params])


def unflatten_params(flat: np.ndarray, input_dim: int, hidden_dim: int = HIDDEN_DIM):
    params, pos = [], 0
    for fan_in, fan_out in layer_sizes(input_dim, hidden_dim):
        w = flat[pos:pos + fan_in * fan_out].reshape(fan_out, fan_in)
        pos += fan_in * fan_out
        b = flat[pos:pos + fan_out]
        pos += fan_out
        params.append((w, b))
    return params


def forward(params, x: np.ndarray):
    """Pre-activations and activations of every layer for a batch ``x`` (n, d)."""
    acts, pres = [x], []
    h = x
    for i, (w, b) in enumerate(params):
        z = h @ w.T + b
        pres.append(z)
        h = np.maximum(z, 0.0) if i < 3 else z
        acts.append(h)
    return pres, acts


def reconstruct(params, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bottleneck code (n, hidden/2) and reconstruction (n, d)."""
    _, acts = forward(params, x)
    return acts[2], acts[4]


def row_errors(params, x: np.ndarray) -> np.ndarray:
    """Per-row mean squared difference between ``x`` and its reconstruction."""
    _, acts = forward(params, x)
    diff = acts[4] - x
    return np.einsum("ij,ij->i", diff, diff) / x.shape[1]


def gradient_sums(params, x: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of squared errors over the batch and the gradient of that sum.

    Dividing both by N*d once, after all partial sums are added, gives the
    loss and gradient of the mean squared error over the whole data set.
    """
    pres, acts = forward(params, x)
    diff = acts[4] - x
    sse = float(np.einsum("ij,ij->", diff, diff))
    delta = 2.0 * diff
    grads = [None] * 4
    for i in range(3, -1, -1):
        w, _ = params[i]
        grads[i] = (delta.T @ acts[i], delta.sum(axis=0))
        if i > 0:
            delta = (delta @ w) * (pres[i - 1] > 0)
    return sse, flatten_params(grads)


@dataclass
class AdamState:
    """Adam moment estimates and step count for a flat parameter vector."""

    m: np.ndarray
    v: np.ndarray
    step: int = 0

    @classmethod
    def zeros(cls, size: int) -> "AdamState":
        return cls(np.zeros(size), np.zeros(size), 0)


def adam_step(theta: np.ndarray, grad: np.ndarray, state: AdamState, lr: float = 1e-3,
              beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> tuple[np.ndarray, AdamState]:
    """One bias-corrected Adam update without weight decay."""
    step = state.step + 1
    m = beta1 * state.m + (1.0 - beta1) * grad
    v = beta2 * state.v + (1.0 - beta2) * grad * grad
    m_hat = m / (1.0 - beta1 ** step)
    v_hat = v / (1.0 - beta2 ** step)
    return theta - lr * m_hat / (np.sqrt(v_hat) + eps), AdamState(m, v, step)
