"""A small character tagger: bidirectional LSTM emissions and CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SequenceTagger:
    """Tags equally long windows of character classes (windows by places, small integers)."""

    def __init__(self, classes: int, tags: int, hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.params = {"out_b": np.zeros(tags), "trans": np.zeros((tags, tags))}
        self.params["out_w"] = rng.normal(0, 0.2, (2 * hidden, tags))
        for way in "fb":
            self.params[f"in_{way}"] = rng.normal(0, 0.3, (classes, 4 * hidden))
            self.params[f"rec_{way}"] = rng.normal(0, 0.2, (hidden, 4 * hidden))

    def _read(self, x: np.ndarray, way: str) -> dict[str, np.ndarray]:
        """One direction of the LSTM over windows x (places first); gates i, f, o, g."""
        places, n, h = len(x), x.shape[1], self.hidden
        gates, cells, outs = np.empty((places, n, 4 * h)), np.zeros((places + 1, n, h)), np.zeros((places + 1, n, h))
        inputs = self.params[f"in_{way}"][x]
        for t in range(places):
            z = inputs[t] + outs[t] @ self.params[f"rec_{way}"]
            z[:, h : 2 * h] += 1  # remembers at first
            gates[t, :, : 3 * h] = _sigmoid(z[:, : 3 * h])
            gates[t, :, 3 * h :] = np.tanh(z[:, 3 * h :])
            i, f, o, g = np.split(gates[t], 4, axis=1)
            cells[t + 1] = f * cells[t] + i * g
            outs[t + 1] = o * np.tanh(cells[t + 1])
        return {"x": x, "gates": gates, "cells": cells, "outs": outs}

    def _learn(self, tape: dict[str, np.ndarray], pull: np.ndarray, way: str, grads: dict[str, np.ndarray]) -> None:
        """Gradients of one direction from those of its outputs."""
        h, recurrent = self.hidden, self.params[f"rec_{way}"]
        back, carry = np.zeros(pull.shape[1:]), np.zeros(pull.shape[1:])
        slopes = np.empty_like(tape["gates"])
        for t in range(len(pull) - 1, -1, -1):
            i, f, o, g = np.split(tape["gates"][t], 4, axis=1)
            squashed, out = np.tanh(tape["cells"][t + 1]), pull[t] + back
            carry = carry + out * o * (1 - squashed**2)
            slopes[t] = np.concatenate(
                [carry * g * i * (1 - i), carry * tape["cells"][t] * f * (1 - f), out * squashed * o * (1 - o), carry * i * (1 - g**2)],
                axis=1,
            )
            carry, back = carry * f, slopes[t] @ recurrent.T
        flat = slopes.reshape(-1, 4 * h)
        grads[f"rec_{way}"] = tape["outs"][:-1].reshape(-1, h).T @ flat
        seen = tape["x"].ravel()[:, None] == np.arange(len(self.params[f"in_{way}"]))
        grads[f"in_{way}"] = seen.T.astype(float) @ flat

    def _emit(self, windows: np.ndarray) -> tuple[np.ndarray, dict, dict, np.ndarray]:
        x = windows.T.astype(np.int64)
        ahead, behind = self._read(x, "f"), self._read(x[::-1], "b")
        both = np.concatenate([ahead["outs"][1:], behind["outs"][1:][::-1]], axis=2)
        return both @ self.params["out_w"] + self.params["out_b"], ahead, behind, both

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        scores, ahead, behind, both = self._emit(windows)
        trans, y, n = self.params["trans"], tags.T.astype(np.int64), len(windows)
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, len(scores)):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + trans, 1)
        for t in range(len(scores) - 2, -1, -1):
            beta[t] = _log_sum(trans + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        own = np.take_along_axis(scores, y[:, :, None], 2).sum() + trans[y[:-1], y[1:]].sum()
        pull = np.exp(alpha + beta - total[:, None])
        np.put_along_axis(pull, y[:, :, None], np.take_along_axis(pull, y[:, :, None], 2) - 1, 2)
        pairs = alpha[:-1, :, :, None] + trans + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]
        expected = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(expected, (y[:-1].ravel(), y[1:].ravel()), 1)
        pull, h = pull / n, self.hidden
        grads = {"trans": expected / n, "out_b": pull.sum(axis=(0, 1)), "out_w": np.tensordot(both, pull, ((0, 1), (0, 1)))}
        down = pull @ self.params["out_w"].T
        self._learn(ahead, down[:, :, :h], "f", grads)
        self._learn(behind, down[::-1, :, h:], "b", grads)
        return float((total.sum() - own) / n), grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int, batch: int = 96, rate: float = 0.02, seed: int = 3) -> None:
        """Adam on random mini-batches; the rate falls to a tenth towards the end."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        for step in range(1, steps + 1 if len(windows) else 0):
            chosen = rng.integers(0, len(windows), batch)
            _, grads = self.gradients(windows[chosen], tags[chosen])
            scale = min(1.0, 5 / (1e-9 + float(np.sqrt(sum((g**2).sum() for g in grads.values())))))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g * scale
                second[k] = 0.99 * second[k] + 0.01 * (g * scale) ** 2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.params[k] -= rate * (1 - 0.9 * step / steps) * move

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (Viterbi)."""
        if not len(windows):
            return np.zeros(windows.shape, np.int64)
        scores, trans = self._emit(windows)[0], self.params["trans"]
        best, froms = scores[0], []
        for own in scores[1:]:
            paths = best[:, :, None] + trans
            froms.append(paths.argmax(axis=1))
            best = own + paths.max(axis=1)
        tags = [best.argmax(axis=1)]
        for back in reversed(froms):
            tags.append(np.take_along_axis(back, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], axis=1)
