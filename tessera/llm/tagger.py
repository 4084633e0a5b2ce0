"""A small character tagger in numpy: bidirectional LSTM with a CRF on top."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Characters by kind: digits, letters of either case, white space and everything else stand for
# themselves as a class; the punctuation that occurs in addresses and numbers has classes of its own.
MARKS = "@.-+()_%:/\"'=,"
DIGIT, LOWER, UPPER, SPACE, OTHER, PAD = range(len(MARKS), len(MARKS) + 6)
SYMBOLS = PAD + 1


def symbols(text: str) -> np.ndarray:
    """The class of each character."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.full(len(code), OTHER)
    out[(code >= 97) & (code <= 122) | (code > 191)] = LOWER
    out[(code >= 65) & (code <= 90)] = UPPER
    out[(code >= 48) & (code <= 57)] = DIGIT
    out[(code == 32) | (code >= 9) & (code <= 13)] = SPACE
    for i, mark in enumerate(MARKS):
        out[code == ord(mark)] = i
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lstm(x: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (time, rows, hidden) of symbols (rows, time)."""
    hidden = recurrent.shape[0]
    h = c = np.zeros((len(x), hidden), np.float32)
    states, trace = np.empty((x.shape[1], len(x), hidden), np.float32), []
    for t in range(x.shape[1]):
        real = (x[:, t] != PAD)[:, None]  # nothing is remembered of padding
        z = inputs[x[:, t]] + h @ recurrent
        gates, g = _sigmoid(z[:, :3 * hidden]), np.tanh(z[:, 3 * hidden:])
        i, f, o = gates[:, :hidden], gates[:, hidden:2 * hidden], gates[:, 2 * hidden:]
        before, last = c, h
        c = (f * c + i * g) * real
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if keep:
            trace.append((i, f, o, g, before, last, squashed))
    return states, trace


def _lstm_gradient(x, trace, up, inputs, recurrent) -> tuple[np.ndarray, np.ndarray]:
    d_inputs, d_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    one_hot = np.eye(SYMBOLS, dtype=np.float32)
    dh = dc = np.zeros_like(up[0])
    for t in range(len(trace) - 1, -1, -1):
        i, f, o, g, before, last, squashed = trace[t]
        real = (x[:, t] != PAD)[:, None]
        dh = (dh + up[t]) * real
        dc = dc * real + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - g ** 2)], axis=1)
        d_inputs += one_hot[x[:, t]].T @ dz
        d_recurrent += last.T @ dz
        dh, dc = dz @ recurrent.T, dc * f
    return d_inputs, d_recurrent


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Parameters: inputs and recurrences of both directions, output layer, tag transitions."""

    parameters: list[np.ndarray]

    @classmethod
    def fresh(cls, tags: int, hidden: int = 12, seed: int = 1) -> Tagger:
        draw = np.random.default_rng(seed)
        shapes = [(SYMBOLS, 4 * hidden), (hidden, 4 * hidden)] * 2 + [(2 * hidden, tags), (tags,), (tags, tags)]
        p = [(draw.standard_normal(s) * 0.3).astype(np.float32) for s in shapes]
        for k in (0, 2):
            p[k][:, hidden:2 * hidden] += 1  # remember at first
        return cls(p)

    def _scores(self, x: np.ndarray, keep: bool = False):
        forward, one = _lstm(x, *self.parameters[:2], keep)
        backward, two = _lstm(x[:, ::-1], *self.parameters[2:4], keep)
        both = np.concatenate([forward, backward[::-1]], axis=2)
        return both @ self.parameters[4] + self.parameters[5], both, one, two

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence (rows, time), by Viterbi."""
        scores, *_ = self._scores(x)
        best, back = scores[0], []
        for t in range(1, len(scores)):
            step = best[:, :, None] + self.parameters[6][None]
            back.append(step.argmax(1))
            best = step.max(1) + scores[t]
        tags = [best.argmax(1)]
        for choice in reversed(back):
            tags.append(choice[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean negative log-likelihood of tags ``y``."""
        scores, both, one, two = self._scores(x, keep=True)
        moves, steps, rows = self.parameters[6], len(scores), np.arange(len(x))
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            ahead.append(_logsumexp(ahead[-1][:, :, None] + moves[None], 1) + scores[t])
            behind.append(_logsumexp(moves[None] + (scores[steps - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _logsumexp(ahead[-1], 1)
        d_scores = np.exp(np.stack(ahead) + np.stack(behind) - total[None, :, None])
        d_moves = np.zeros_like(moves)
        for t in range(steps):
            d_scores[t, rows, y[:, t]] -= 1
            if t:
                pair = ahead[t - 1][:, :, None] + moves[None] + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
                d_moves += np.exp(pair).sum(0)
                np.add.at(d_moves, (y[:, t - 1], y[:, t]), -1)
        d_scores = (d_scores / len(x)).astype(np.float32)
        up = d_scores @ self.parameters[4].T
        hidden = up.shape[2] // 2
        first = _lstm_gradient(x, one, up[:, :, :hidden], *self.parameters[:2])
        second = _lstm_gradient(x[:, ::-1], two, up[::-1, :, hidden:], *self.parameters[2:4])
        output = np.tensordot(both, d_scores, axes=([0, 1], [0, 1]))
        return [*first, *second, output, d_scores.sum((0, 1)), d_moves / len(x)]

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.03, seed: int = 1) -> Tagger:
        """Adam on random batches of labelled windows."""
        draw, mean, square = np.random.default_rng(seed), [0.0] * 7, [0.0] * 7
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(x), min(batch, len(x)))
            for k, g in enumerate(self._gradient(x[rows], y[rows])):
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                size = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
                self.parameters[k] = (self.parameters[k] - size * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self
