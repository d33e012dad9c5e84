"""Linear-chain conditional random fields over long sequences, in numpy.

A sequence is cut into about sqrt(n) pieces. The label-to-label products of all pieces
are formed side by side, joined at the piece borders, and then filled in, which is the
exact forward-backward result without a Python loop over every position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A label never gets less than this beside the best one, so a few steps between scalings cannot underflow.
LEAST = 1e-12
SCALE_EVERY = 8


@dataclass
class Chain:
    """Forward and backward messages of every position, up to a factor."""

    forward: np.ndarray
    backward: np.ndarray
    potentials: np.ndarray
    first: np.ndarray
    transitions: np.ndarray

    def marginals(self) -> np.ndarray:
        """The probability of each label at each position."""
        joint = self.forward * self.backward
        joint /= joint.sum(axis=1, keepdims=True)
        return joint

    def pair_counts(self) -> np.ndarray:
        """Expected number of times each label follows each label."""
        at = np.flatnonzero(~self.first[1:]) + 1
        left, right = self.forward[at - 1], self.potentials[at] * self.backward[at]
        norm = np.einsum("na,ab,nb->n", left, self.transitions, right)
        return self.transitions * ((left / norm[:, None]).T @ right)


def run_chain(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> Chain:
    """Forward-backward over positions with log ``scores`` (position by label).

    ``first`` marks the positions that begin a sequence; ``transitions`` holds log
    weights from the previous label (row) to the next (column).
    """
    count, labels = scores.shape
    weights = np.exp(transitions - transitions.max())
    potentials = np.maximum(np.exp(scores - scores.max(axis=1, keepdims=True)), LEAST)
    width = max(1, int(np.sqrt(count)))
    pieces = -(-count // width)
    # By place within the piece first, so that each step works on adjacent memory.
    padded, starts = np.ones((pieces * width, labels)), np.ones(pieces * width, bool)
    padded[:count], starts[:count] = potentials, first
    padded = np.ascontiguousarray(padded.reshape(pieces, width, labels).transpose(1, 0, 2))
    restarts = [np.flatnonzero(row) for row in starts.reshape(pieces, width).T]

    product = np.tile(np.eye(labels), (pieces, 1, 1))
    for at in range(width):
        following = product.reshape(-1, labels) @ weights
        following = following.reshape(pieces, labels, labels)
        following[restarts[at]] = product[restarts[at]].sum(axis=2, keepdims=True)
        product = following
        product *= padded[at][:, None, :]
        if at % SCALE_EVERY == 0:
            product /= product.max(axis=(1, 2), keepdims=True)

    into, out_of = np.empty((pieces, labels)), np.empty((pieces, labels))
    message = np.full(labels, 1 / labels)
    for piece in range(pieces):
        into[piece] = message
        message = message @ product[piece]
        message /= message.sum()
    message = np.full(labels, 1 / labels)
    for piece in range(pieces - 1, -1, -1):
        out_of[piece] = message
        message = product[piece] @ message
        message /= message.sum()

    forward, backward = np.empty_like(padded), np.empty_like(padded)
    message = into
    for at in range(width):
        following = np.matmul(message, weights, out=forward[at])
        following[restarts[at]] = message[restarts[at]].sum(axis=1, keepdims=True)
        following *= padded[at]
        if at % SCALE_EVERY == 0:
            following /= following.max(axis=1, keepdims=True)
        message = following
    message = out_of
    for at in range(width - 1, -1, -1):
        backward[at] = message
        arriving = padded[at] * message
        message = arriving @ weights.T
        message[restarts[at]] = arriving[restarts[at]].sum(axis=1, keepdims=True)
        if at % SCALE_EVERY == 0:
            message /= message.max(axis=1, keepdims=True)
    flat = lambda x: x.transpose(1, 0, 2).reshape(-1, labels)[:count]
    return Chain(flat(forward), flat(backward), potentials, np.asarray(first, bool), weights)


class Adam:
    """Gradient ascent with per-weight step sizes."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.moments = rate, 0, {}

    def step(self, name: str, weights: np.ndarray, gradient: np.ndarray) -> None:
        mean, square = self.moments.setdefault(name, (np.zeros_like(weights), np.zeros_like(weights)))
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights += self.rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)
