"""A character tagger in numpy: a bidirectional LSTM with CRF transitions."""

from __future__ import annotations

import numpy as np

INPUTS = 130  # ASCII characters, other letters, everything else
PAD = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags each character of fixed-size windows; arrays run over time, then window."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": draw(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags),
                        "step": np.zeros((tags, tags))}
        for side in "fb":  # forward, backward
            self.weights["in" + side] = draw(0, 0.3, (INPUTS, 4 * hidden))
            self.weights["re" + side] = draw(0, 0.3, (hidden, 4 * hidden))
            self.weights["in" + side][:, hidden:2 * hidden] += 1  # remember at first
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, chars: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``keep`` gets what the gradient needs."""
        h = self.hidden
        state = cell = np.zeros((chars.shape[1], h), np.float32)
        states = np.empty((*chars.shape, h), np.float32)
        into, again = self.weights["in" + side], self.weights["re" + side]
        for t in range(len(chars)) if side == "f" else reversed(range(len(chars))):
            z = into[chars[t]] + state @ again
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, last = cell, state
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * h:] * squashed
            states[t] = state
            if keep is not None:
                keep.append((t, gates, new, before, squashed, last))
        return states

    def scores(self, chars: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of every tag at every character."""
        both = np.concatenate([self._run(chars, side, None if keep is None else keep[side])
                               for side in "fb"], axis=2)
        if keep is not None:
            keep["states"] = both
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (a row each)."""
        return self.best_tags(self.scores(windows.T))

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence for ``scores`` (over time, then sequence), by Viterbi's algorithm."""
        step, best, back = self.weights["step"], scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + step
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[1::-1], np.int8)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(tags))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = back[t][rows, tags[:, t]]
        return tags

    def _crf_slopes(self, scores: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the negative log-likelihood by tag scores and transitions."""
        step, n = self.weights["step"], len(scores)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, n):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(n - 2, -1, -1):
            behind[t] = _log_sum(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        by_tag = np.exp(ahead + behind - whole[None, :, None])
        np.put_along_axis(by_tag, gold[:, :, None],
                          np.take_along_axis(by_tag, gold[:, :, None], 2) - 1, 2)
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores + behind)[1:, :, None, :]
                       - whole[None, :, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        return by_tag, pairs

    def _slopes(self, chars: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        h, keep = self.hidden, {"f": [], "b": []}
        by_tag, pairs = self._crf_slopes(self.scores(chars, keep), gold)
        slopes = {"step": pairs, "bias": by_tag.sum(axis=(0, 1)),
                  "out": np.tensordot(keep["states"], by_tag, ([0, 1], [0, 1]))}
        by_state = by_tag @ self.weights["out"].T
        for k, side in enumerate("fb"):
            again = self.weights["re" + side]
            into, over = np.zeros_like(self.weights["in" + side]), np.zeros_like(again)
            d_state = d_cell = np.zeros((chars.shape[1], h), np.float32)
            for t, gates, new, before, squashed, last in reversed(keep[side]):
                d_state = d_state + by_state[t, :, k * h:(k + 1) * h]
                d_cell = d_cell + d_state * gates[:, 2 * h:] * (1 - squashed ** 2)
                d_gates = np.concatenate([d_cell * new, d_cell * before, d_state * squashed], 1)
                dz = np.concatenate([d_gates * gates * (1 - gates),
                                     d_cell * gates[:, :h] * (1 - new ** 2)], 1)
                np.add.at(into, chars[t], dz)
                over += last.T @ dz
                d_state, d_cell = dz @ again.T, d_cell * gates[:, h:2 * h]
            slopes["in" + side], slopes["re" + side] = into, over
        return slopes

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 10, batch: int = 64,
            rate: float = 0.01, seed: int = 1) -> None:
        """Trains on labelled windows with Adam."""
        order, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            shuffled = order.permutation(len(windows))
            for at in range(0, len(windows), batch):
                part, step = shuffled[at:at + batch], step + 1
                slopes = self._slopes(windows[part].T, tags[part].T.astype(np.int64))
                for k, slope in slopes.items():
                    slope = np.clip(slope / len(part), -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                    self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
