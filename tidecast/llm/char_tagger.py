"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Each character of a window gets a state: 0 outside, 2k + 1 the first character of a span
of kind k, 2k + 2 a further one.  The CRF's transitions keep spans well formed and score
whole windows; training maximises the likelihood of the labelled state sequences.
"""

from __future__ import annotations

import numpy as np

CODES = 131  # ASCII as it is, other letters, other characters, padding
PADDING = 130
FORBIDDEN = np.float32(-1e4)


def to_codes(text: str, size: int) -> np.ndarray:
    """The network's character codes of ``text``, filled up to ``size``."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    codes = np.full(size, PADDING, dtype=np.int64)
    codes[:len(points)] = np.where(points < 128, points, np.where(points < 0x2000, 128, 129))
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _gates(z: np.ndarray) -> tuple[np.ndarray, ...]:
    n = z.shape[1] // 4
    return z[:, :n], z[:, n:2 * n], z[:, 2 * n:3 * n], z[:, 3 * n:]


def _lstm(x: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Outputs, cells (both from the step before the first on) and gates for inputs of shape (steps, windows, 4 units)."""
    steps, windows, width = x.shape
    n = width // 4
    out, cell = (np.zeros((steps + 1, windows, n), dtype=np.float32) for _ in range(2))
    gates = np.empty_like(x)
    for t in range(steps):
        z = x[t] + out[t] @ recurrent
        gates[t, :, :3 * n], gates[t, :, 3 * n:] = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
        enter, keep, show, new = _gates(gates[t])
        cell[t + 1] = keep * cell[t] + enter * new
        out[t + 1] = show * np.tanh(cell[t + 1])
    return out, cell, gates


def _lstm_gradient(grad: np.ndarray, out: np.ndarray, cell: np.ndarray, gates: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights from those of the outputs."""
    inputs = np.empty_like(gates)
    later, carried = np.zeros_like(grad[0]), np.zeros_like(grad[0])
    for t in range(len(grad) - 1, -1, -1):
        enter, keep, show, new = _gates(gates[t])
        total, shown = grad[t] + later, np.tanh(cell[t + 1])
        carried = carried + total * show * (1 - shown * shown)
        inputs[t] = np.concatenate([carried * new * enter * (1 - enter), carried * cell[t] * keep * (1 - keep),
                                    total * shown * show * (1 - show), carried * enter * (1 - new * new)], axis=1)
        later, carried = inputs[t] @ recurrent.T, carried * keep
    return inputs, out[:-1].reshape(-1, out.shape[2]).T @ inputs.reshape(-1, inputs.shape[2])


class CharTagger:
    """The model; ``weights`` holds all that was learnt."""

    def __init__(self, kinds: int, units: int = 24, seed: int = 0):
        rng, states = np.random.default_rng(seed), 2 * kinds + 1
        shapes = {"in0": (CODES, 4 * units), "in1": (CODES, 4 * units), "rec0": (units, 4 * units), "rec1": (units, 4 * units),
                  "emit": (2 * units, states), "bias": (states,), "step": (states, states)}
        self.weights = {name: (rng.standard_normal(shape) * 0.2 * (name not in ("bias", "step"))).astype(np.float32) for name, shape in shapes.items()}
        inside = np.arange(2, states, 2)
        self._barred = np.zeros((states, states), dtype=np.float32)  # from row to column
        self._barred[:, inside] = FORBIDDEN
        self._barred[inside, inside] = self._barred[inside - 1, inside] = 0

    def _read(self, codes: np.ndarray):
        """Emission scores (steps, windows, states) and what the gradient needs."""
        passes = [_lstm(self.weights[f"in{i}"][seen], self.weights[f"rec{i}"]) for i, seen in enumerate((codes.T, codes.T[::-1]))]
        both = np.concatenate([passes[0][0][1:], passes[1][0][:0:-1]], axis=2)
        return both @ self.weights["emit"] + self.weights["bias"], both, passes

    def _gradients(self, codes: np.ndarray, states: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the labelled states, and its gradients."""
        scores, both, passes = self._read(codes)
        step, gold = self.weights["step"] + self._barred, states.T
        steps, windows, n = scores.shape
        # Forward and backward sums of probabilities, brought to a total of one at each step.
        top, moved = scores.max(axis=2, keepdims=True), np.exp(step)
        seen = np.exp(scores - top)
        ahead, behind, total = np.empty_like(scores), np.ones_like(scores), np.empty((steps, windows, 1), dtype=np.float32)
        for t in range(steps):
            ahead[t] = seen[t] * (ahead[t - 1] @ moved if t else np.arange(n) % 2 + (np.arange(n) == 0))
            total[t] = ahead[t].sum(axis=1, keepdims=True)
            ahead[t] /= total[t]
        for t in range(steps - 1, 0, -1):
            behind[t - 1] = (seen[t] * behind[t] / total[t]) @ moved.T
        moves = moved * (ahead[:-1].reshape(-1, n).T @ (seen * behind / total)[1:].reshape(-1, n))
        labelled = np.eye(n, dtype=np.float32)[gold]
        np.subtract.at(moves, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        loss = np.log(total).sum() + top.sum() - (scores * labelled).sum() - step[gold[:-1], gold[1:]].sum()
        wrong = (ahead * behind - labelled) / windows
        grads = {"step": moves / windows, "bias": wrong.sum(axis=(0, 1)), "emit": both.reshape(-1, both.shape[2]).T @ wrong.reshape(-1, n)}
        outputs = wrong @ self.weights["emit"].T
        units = outputs.shape[2] // 2
        for i, (read, grad) in enumerate(((codes.T, outputs[:, :, :units]), (codes.T[::-1], outputs[::-1, :, units:]))):
            inputs, grads[f"rec{i}"] = _lstm_gradient(grad, *passes[i], self.weights[f"rec{i}"])
            grads[f"in{i}"] = np.eye(CODES, dtype=np.float32)[read.ravel()].T @ inputs.reshape(-1, inputs.shape[2])
        return float(loss) / windows, grads

    def train(self, codes: np.ndarray, states: np.ndarray, rounds: int = 500, batch: int = 32, rate: float = 0.01, seed: int = 0) -> list[float]:
        """Learn from windows and their states (Adam, with a falling rate); returns the losses."""
        rng, losses = np.random.default_rng(seed), []
        mean, square = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        for k in range(1, rounds + 1):
            picked = rng.integers(0, len(codes), batch)
            loss, grads = self._gradients(codes[picked], states[picked])
            losses.append(loss)
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for name, grad in grads.items():
                grad = grad * min(1.0, 5 / size)
                mean[name] += (grad - mean[name]) * 0.1
                square[name] += (grad * grad - square[name]) * 0.01
                pace = rate * min(1.0, 2 * (1 - k / (rounds + 1)))
                self.weights[name] -= (pace * (mean[name] / (1 - 0.9 ** k)) / (np.sqrt(square[name] / (1 - 0.99 ** k)) + 1e-8)).astype(np.float32)
        return losses

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best state sequence of each window, and each character's lead over being outside."""
        scores, _, _ = self._read(codes)
        step, best = self.weights["step"] + self._barred, scores[0].copy()
        best[:, 2::2] += FORBIDDEN
        back = np.zeros(scores.shape, dtype=np.int64)
        for t in range(1, len(scores)):
            moved = best[:, :, None] + step
            back[t] = moved.argmax(axis=1)
            best = moved.max(axis=1) + scores[t]
        rows = np.arange(len(codes))
        states = np.empty(codes.shape, dtype=np.int64)
        states[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            states[:, t - 1] = back[t][rows, states[:, t]]
        lead = np.take_along_axis(scores, states.T[:, :, None], axis=2)[:, :, 0] - scores[:, :, 0]
        return states, lead.T
