"""Sparse multinomial logistic regression for models that fit in memory."""

from __future__ import annotations

import numpy as np

#: FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
EPOCHS = 3


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, features: int, l1: float = L1) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature x class) and biases from rows of (feature numbers, values) and their classes.

    Follow-the-regularised-leader with elastic-net penalties on four fifths of
    the rows; the temperature that suits the other fifth best is in the result.
    """
    order = np.random.default_rng(0).permutation(len(x))
    held, chosen = order[: len(x) // 5], order[len(x) // 5 :]
    z, squares = np.zeros((features + 1, classes)), np.zeros((features + 1, classes))

    def weights(f: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[f]) * np.maximum(0, np.abs(z[f]) - l1)
        return -shrunk / ((BETA + np.sqrt(squares[f])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i in chosen:
            f, v = np.append(x[i][0], features), np.append(x[i][1], 1.0)  # the last feature is the bias
            w = weights(f)
            error = softmax(v @ w)
            error[y[i]] -= 1
            gradient = v[:, None] * error
            step = (np.sqrt(squares[f] + gradient**2) - np.sqrt(squares[f])) / ALPHA
            z[f] += gradient - step * w
            squares[f] += gradient**2
    w = weights(np.arange(features + 1))
    if not len(held):
        return w[:-1], w[-1]
    scores = np.array([x[i][1] @ w[x[i][0]] + w[features] for i in held])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return w[:-1] / temperature, w[-1] / temperature
