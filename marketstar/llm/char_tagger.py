"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Both directions run as one batched matrix product.  Training minimises the
negative log likelihood of whole tag sequences with Adam; tagging takes the
best sequence.  The weights are a few thousand numbers that travel with a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_OWN = "@.-_+():/%, \n'\""
CLASSES = len(_OWN) + 5  # and digits, lower case, upper case, other ASCII, everything else
_CLASS_OF = np.full(129, CLASSES - 2, np.int64)
_CLASS_OF[48:58], _CLASS_OF[97:123], _CLASS_OF[65:91], _CLASS_OF[128] = (CLASSES - k for k in (5, 4, 3, 1))
_CLASS_OF[[ord(c) for c in _OWN]] = np.arange(len(_OWN))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def char_classes(points: np.ndarray) -> np.ndarray:
    return _CLASS_OF[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def _both(chars: np.ndarray) -> np.ndarray:
    """The sequences as read forwards and backwards: (time, direction, batch)."""
    return np.stack([chars.T, chars.T[::-1]], axis=1)


@dataclass
class CharTagger:
    """``tags`` includes the tag 0 for plain text."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, hidden: int = 16, seed: int = 7) -> CharTagger:
        rng = np.random.default_rng(seed)
        bias = np.zeros((2, 1, 4 * hidden))
        bias[:, :, hidden : 2 * hidden] = 1  # start by remembering
        return cls(
            {
                "read": rng.normal(0, 0.3, (2, CLASSES, 4 * hidden)),
                "keep": rng.normal(0, 0.2, (2, hidden, 4 * hidden)),
                "bias": bias,
                "out": rng.normal(0, 0.2, (2 * hidden, tags)),
                "base": np.zeros(tags),
                "next": np.zeros((tags, tags)),
            }
        )

    def _run(self, chars: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores (time, batch, tag) and what the backward pass needs."""
        w, steps = self.weights, _both(chars)
        hidden, batch = w["keep"].shape[1], chars.shape[0]
        h = c = np.zeros((2, batch, hidden))
        direction, trace, states = np.arange(2)[:, None], [], []
        for step in steps:
            gates = w["read"][direction, step] + h @ w["keep"] + w["bias"]
            i, f, o = (_sigmoid(gates[..., k * hidden : (k + 1) * hidden]) for k in (0, 1, 2))
            g = np.tanh(gates[..., 3 * hidden :])
            before, c = (h, c), f * c + i * g
            t = np.tanh(c)
            h = o * t
            trace.append((step, before, i, f, o, g, t))
            states.append(h)
        all_states = np.stack(states)
        joined = np.concatenate([all_states[:, 0], all_states[::-1, 1]], axis=-1)
        return joined @ w["out"] + w["base"], [joined, trace]

    def tag(self, chars: np.ndarray) -> np.ndarray:
        """Best tag sequence for each row of character classes."""
        scores, _ = self._run(chars)
        best, back = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + self.weights["next"]
            back.append(paths.argmax(1))
            best = paths.max(1) + now
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        scores, (joined, trace) = self._run(chars)
        length, batch, kinds = scores.shape
        ahead, behind = [scores[0]], [np.zeros((batch, kinds))]
        for now in scores[1:]:
            ahead.append(now + _log_sum(ahead[-1][:, :, None] + w["next"], 1))
        for now in scores[:0:-1]:
            behind.append(_log_sum(w["next"] + (now + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        gold = np.eye(kinds)[tags.T]
        d_scores = (np.exp(np.stack(ahead) + np.stack(behind) - total) - gold) / batch
        pairs = np.stack(ahead[:-1])[..., None] + w["next"] + (scores[1:] + np.stack(behind[1:]))[:, :, None, :]
        d_next = np.exp(pairs - total[..., None]).sum((0, 1)) - np.einsum("tbi,tbj->ij", gold[:-1], gold[1:])
        d = {name: np.zeros_like(value) for name, value in w.items()}
        d["next"] = d_next / batch
        d["out"] = np.einsum("tbh,tbk->hk", joined, d_scores)
        d["base"] = d_scores.sum((0, 1))
        d_joined, hidden = d_scores @ w["out"].T, w["keep"].shape[1]
        d_states = np.stack([d_joined[..., :hidden], d_joined[::-1, :, hidden:]], axis=1)
        d_h = d_c = np.zeros((2, batch, hidden))
        for now, (step, (h, c), i, f, o, g, t) in zip(d_states[::-1], reversed(trace)):
            d_h = d_h + now
            d_c = d_c + d_h * o * (1 - t * t)
            d_gates = np.concatenate(
                [d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * t * o * (1 - o), d_c * i * (1 - g * g)], axis=-1
            )
            for side in (0, 1):
                d["read"][side] += np.eye(CLASSES)[step[side]].T @ d_gates[side]
            d["keep"] += h.transpose(0, 2, 1) @ d_gates
            d["bias"] += d_gates.sum(1, keepdims=True)
            d_h, d_c = d_gates @ w["keep"].transpose(0, 2, 1), d_c * f
        return d

    def fit(self, chars: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 100, rate: float = 0.02) -> CharTagger:
        """Train on rows of character classes with their tags; the same rows give the same weights."""
        rng = np.random.default_rng(3)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(chars))
            for low in range(0, len(order), batch):
                step += 1
                rows = order[low : low + batch]
                for name, slope in self._gradients(chars[rows], tags[rows]).items():
                    slope = np.clip(slope, -1, 1)
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope * slope
                    scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                    self.weights[name] = self.weights[name] - rate * mean[name] / (1 - 0.9**step) / scale
        return self
