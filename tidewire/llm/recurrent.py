"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Arrays are (time, inputs, batch), so that each step is a few dense operations over
the whole batch. Both directions run in one step, as a leading axis of two.

Words enter as learned vectors: one of the word itself, and the mean of those of its runs of characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Length of a learned vector.
VECTOR = 4
#: Share of the words in a training batch that are read without their own vector, so that their characters count too.
HIDDEN_WORDS = 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
#: Learned vectors change this much slower than other weights, and lose this share of their length in each training step.
TABLE_RATE, DECAY = 0.1, 0.01
_TABLES = ("words", "runs")


@dataclass
class Spelled:
    """Words as rows of the tables of vectors: one row of "words" each, and those of "runs" from its place in `firsts` on."""

    words: np.ndarray
    runs: np.ndarray
    firsts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.firsts, len(self.runs)))

    def some(self, which: np.ndarray) -> Spelled:
        sizes = self.sizes[which]
        firsts = np.cumsum(sizes) - sizes
        return Spelled(self.words[which], self.runs[np.arange(int(sizes.sum())) + np.repeat(self.firsts[which] - firsts, sizes)], firsts)


def joined(parts: list[Spelled]) -> Spelled:
    before = np.cumsum([0] + [len(p.runs) for p in parts])
    return Spelled(np.concatenate([p.words for p in parts]), np.concatenate([p.runs for p in parts]),
                   np.concatenate([p.firsts + b for p, b in zip(parts, before, strict=False)]))


def _sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(rows, v, count) for v in values], 1).astype(np.float32)


class Network:
    """One score for each sequence of input vectors; `real` marks the steps that a sequence has.

    With `words` and `runs`, the sizes of the tables of learned vectors, the network reads words besides its `inputs`. Row 0 of "words" is
    for all that have no vector of their own and stays zero.
    """

    def __init__(self, inputs: int, hidden: int = 6, seed: int = 5, words: int = 0, runs: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            "input": start(2, 3 * hidden, inputs), "state": start(2, 3 * hidden, hidden),
            "bias": np.zeros((2, 3 * hidden, 1), np.float32), "attend": start(2, hidden), "out": start(2, hidden),
            "level": np.zeros(1, np.float32)}
        if words:
            self.weights["input"] = np.concatenate([self.weights["input"], start(2, 3 * hidden, 2 * VECTOR)], 2)
            self.weights["words"], self.weights["runs"] = np.zeros((words, VECTOR), np.float32), np.zeros((runs, VECTOR), np.float32)

    def vectors(self, spelled: Spelled) -> np.ndarray:
        """(2 x VECTOR, words): each word's own vector and the mean of its runs' vectors."""
        if not len(spelled.words):
            return np.zeros((2 * VECTOR, 0), np.float32)
        runs = np.add.reduceat(self.weights["runs"][spelled.runs], spelled.firsts) / spelled.sizes[:, None]
        return np.concatenate([self.weights["words"][spelled.words], runs], 1).T.astype(np.float32)

    def _steps(self, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        w, h = self.weights, self.hidden
        steps, _, batch = x.shape
        state, states, kept = np.zeros((2, h, batch), np.float32), np.empty((steps, 2, h, batch), np.float32), []
        for t in range(steps):
            seen = np.stack([x[t], x[steps - 1 - t]])
            given = w["input"] @ seen + w["bias"]
            back = w["state"] @ state
            gates = _sigmoid(given[:, :2 * h] + back[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * back[:, 2 * h:])
            if keep:
                kept.append((seen, state, update, reset, new, back[:, 2 * h:]))
            state = new + update * (state - new)
            states[t, 0], states[steps - 1 - t, 1] = state
        return states, kept

    def _pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        energy = np.where(real, np.einsum("tdhb,dh->tb", states, self.weights["attend"], optimize=True), -1e9)
        share = np.exp(energy - energy.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tdhb,tb->dhb", states, share, optimize=True)
        return share, pooled, np.einsum("dhb,dh->b", pooled, self.weights["out"]) + self.weights["level"]

    def logits(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        return self._pool(self._steps(x, False)[0], real)[2]

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray, spelled: Spelled | None = None,
                  at: np.ndarray | None = None) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss of a batch, and its gradient for each weight.

        `at` (time, batch) says which word of `spelled` each step has; its vectors are read after the inputs x.
        """
        w, h, (steps, given, batch) = self.weights, self.hidden, x.shape
        if spelled is not None:
            x = np.concatenate([x, self.vectors(spelled)[:, at].transpose(1, 0, 2) * real[:, None]], 1)
        to_x = np.zeros((steps, x.shape[1] - given, batch), np.float32)
        states, kept = self._steps(x, True)
        share, pooled, logit = self._pool(states, real)
        loss = float(np.mean(np.logaddexp(0, logit) - label * logit))
        wrong = ((_sigmoid(logit) - label) / batch).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["level"][0], grad["out"][:] = wrong.sum(), pooled @ wrong
        to_pooled = w["out"][:, :, None] * wrong
        to_share = np.einsum("tdhb,dhb->tb", states, to_pooled, optimize=True)
        to_energy = share * (to_share - (share * to_share).sum(0))
        grad["attend"][:] = np.einsum("tdhb,tb->dh", states, to_energy, optimize=True)
        to_states = share[:, None, None] * to_pooled + to_energy[:, None, None] * w["attend"][:, :, None]
        carried = np.zeros((2, h, batch), np.float32)
        for t in reversed(range(steps)):
            seen, before, update, reset, new, back = kept[t]
            carried = carried + np.stack([to_states[t, 0], to_states[steps - 1 - t, 1]])
            to_new = carried * (1 - update) * (1 - new * new)
            to_update = carried * (before - new) * update * (1 - update)
            to_reset = to_new * back * reset * (1 - reset)
            to_given = np.concatenate([to_update, to_reset, to_new], 1)
            to_back = np.concatenate([to_update, to_reset, to_new * reset], 1)
            grad["input"] += to_given @ seen.transpose(0, 2, 1)
            grad["bias"] += to_given.sum(2, keepdims=True)
            grad["state"] += to_back @ before.transpose(0, 2, 1)
            if spelled is not None:
                to_seen = w["input"][:, :, given:].transpose(0, 2, 1) @ to_given
                to_x[t] += to_seen[0]
                to_x[steps - 1 - t] += to_seen[1]
            carried = carried * update + w["state"].transpose(0, 2, 1) @ to_back
        if spelled is not None:
            to_x *= real[:, None]
            to_word = _sums(at.ravel(), to_x.transpose(1, 0, 2).reshape(2 * VECTOR, -1), len(spelled.words))
            grad["words"][:] = _sums(spelled.words, to_word[:, :VECTOR].T, len(w["words"]))
            grad["words"][0] = 0
            grad["runs"][:] = _sums(spelled.runs, np.repeat(to_word[:, VECTOR:] / spelled.sizes[:, None], spelled.sizes, 0).T, len(w["runs"]))
        return loss, grad

    def train(self, x: np.ndarray, real: np.ndarray, label: np.ndarray, spelled: Spelled, words: np.ndarray, steps: int = 200,
              batch: int = 256, rate: float = 0.02, seed: int = 3) -> None:
        """Adam over random batches of sequences; the last axis of x, real and words (each step's word in `spelled`) counts them."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            at = rng.integers(0, len(label), batch)
            seen, place = np.unique(words[:, at], return_inverse=True)
            read = spelled.some(seen)
            read.words = np.where(rng.random(len(seen)) < HIDDEN_WORDS, 0, read.words)
            _, grad = self.gradients(x[:, :, at], real[:, at], label[at], read, place.reshape(len(words), -1))
            norm = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
            for k, g in grad.items():
                g = g / max(1.0, norm)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                now = rate * min(1.0, 2 * (1 - step / steps) + 0.02)
                if k in _TABLES:  # a row that few sequences hold must not learn them by heart
                    self.weights[k] *= 1 - DECAY
                    now *= TABLE_RATE
                self.weights[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
