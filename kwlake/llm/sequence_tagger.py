"""A bidirectional LSTM with a conditional random field on top, in numpy.

It labels the characters of equally long windows. Both directions are held in
arrays with a first axis of two, the second direction reading windows
backwards.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SequenceTagger:
    """Weights: symbol and recurrent input of the gates, output per state, and tag transitions."""

    def __init__(self, symbols: int, tags: int, states: int = 20, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(states)).astype(np.float32)
        self.states, self.tags = states, tags
        self.weights = {
            "symbol": draw(2, symbols, 4 * states),
            "recurrent": draw(2, states, 4 * states),
            "output": draw(2, states, tags),
            "bias": np.zeros(tags, np.float32),
            "transition": np.zeros((tags, tags), np.float32),
        }
        # Remember by default: the forget gate starts open.
        self.weights["symbol"][:, :, states : 2 * states] += 1

    def _run(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """The states after every symbol, each direction in its own reading order."""
        w, n = self.weights, self.states
        both = np.stack([windows, windows[:, ::-1]])
        direction = np.arange(2)[:, None]
        hidden = np.zeros((2, len(windows), n), np.float32)
        cell = np.zeros_like(hidden)
        outputs, steps = np.empty((windows.shape[1], *hidden.shape), np.float32), []
        for t in range(windows.shape[1]):
            gates = w["symbol"][direction, both[:, :, t]] + hidden @ w["recurrent"]
            gates[..., : 3 * n] = _sigmoid(gates[..., : 3 * n])
            gates[..., 3 * n :] = np.tanh(gates[..., 3 * n :])
            take, hold, give, new = (gates[..., i * n : (i + 1) * n] for i in range(4))
            before = (hidden, cell)
            cell = hold * cell + take * new
            level = np.tanh(cell)
            hidden = give * level
            outputs[t] = hidden
            if keep:
                steps.append((gates, before, level))
        return outputs, steps

    def _emissions(self, outputs: np.ndarray) -> np.ndarray:
        """Scores by place, window and tag."""
        w = self.weights
        return outputs[:, 0] @ w["output"][0] + outputs[::-1, 1] @ w["output"][1] + w["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every window."""
        scores = self._emissions(self._run(windows)[0])
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + self.weights["transition"]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + score
        path = [best.argmax(axis=1)]
        for choice in reversed(back):
            path.append(choice[np.arange(len(choice)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of the tags and its slope for every weight."""
        w, n, (count, length) = self.weights, self.states, windows.shape
        outputs, steps = self._run(windows, keep=True)
        scores = self._emissions(outputs).astype(np.float64)
        moves = w["transition"].astype(np.float64)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, length):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        slope = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        place, window = np.arange(length)[:, None], np.arange(count)
        right = scores[place, window, tags.T].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        slope[place, window, tags.T] -= 1
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        loss = (total.sum() - right) / count

        slope = (slope / count).astype(np.float32)
        by_direction = np.stack([slope, slope[::-1]], axis=1)
        found = {"bias": slope.sum(axis=(0, 1)), "transition": (pairs / count).astype(np.float32), "output": np.einsum("tdws,tdwk->dsk", outputs, by_direction)}
        to_states = by_direction @ w["output"].transpose(0, 2, 1)
        found["recurrent"], found["symbol"] = np.zeros_like(w["recurrent"]), np.zeros_like(w["symbol"])
        both, symbols = np.stack([windows, windows[:, ::-1]]), np.eye(w["symbol"].shape[1], dtype=np.float32)
        back_hidden, back_cell = np.zeros((2, count, n), np.float32), np.zeros((2, count, n), np.float32)
        for t in range(length - 1, -1, -1):
            gates, (hidden, cell), level = steps[t]
            take, hold, give, new = (gates[..., i * n : (i + 1) * n] for i in range(4))
            back_hidden = back_hidden + to_states[t]
            back_cell = back_cell + back_hidden * give * (1 - level**2)
            back = np.concatenate(
                [back_cell * new * take * (1 - take), back_cell * cell * hold * (1 - hold), back_hidden * level * give * (1 - give), back_cell * take * (1 - new**2)], axis=-1
            )
            found["recurrent"] += hidden.transpose(0, 2, 1) @ back
            found["symbol"] += symbols[both[:, :, t]].transpose(0, 2, 1) @ back
            back_hidden, back_cell = back @ w["recurrent"].transpose(0, 2, 1), back_cell * hold
        return float(loss), found

    def fit(self, windows: np.ndarray, tags: np.ndarray, rounds: int = 200, batch: int = 96, rate: float = 0.015, seed: int = 2) -> float:
        """Follow the slopes of random batches with Adam; returns the last loss."""
        random, loss = np.random.default_rng(seed), 0.0
        mean, square = ({name: np.zeros_like(v) for name, v in self.weights.items()} for _ in range(2))
        for step in range(1, rounds + 1):
            chosen = random.integers(0, len(windows), batch)
            loss, slopes = self.gradients(windows[chosen], tags[chosen])
            norm = np.sqrt(sum(float((slope**2).sum()) for slope in slopes.values()))
            pace = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            for name, slope in slopes.items():
                slope = slope * min(1.0, 5 / max(norm, 1e-9))
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                self.weights[name] -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        return loss
