"""A small gated recurrent language model in numpy.

The next word is predicted in two steps: its class, then the word inside the
class (a class-factored softmax). Documents run side by side in lanes. Training
backpropagates through windows of a fixed number of steps; the state is carried
from window to window, so a document is always scored as a whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

STEPS = 32
LANES = 256
#: Rows of a window whose class probabilities are computed at a time, so that they fit in a core's cache.
BLOCK = 2048


def lanes(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents laid out in lanes: the document's number and the place in it for every (step, lane).

    Free places have document -1. There are as many lanes as keep them about
    equally long, up to ``LANES``.
    """
    sizes = [len(d) for d in documents]
    count = max(1, min(LANES, len(sizes), sum(sizes) // max(sizes)))
    heap, content = [(0, k) for k in range(count)], [[] for _ in range(count)]
    for number in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        length, lane = heapq.heappop(heap)
        content[lane].append(number)
        heapq.heappush(heap, (length + sizes[number], lane))
    longest = max(length for length, _ in heap)
    document, place = np.full((longest, count), -1, np.int32), np.zeros((longest, count), np.int32)
    for lane, numbers in enumerate(content):
        own = [sizes[n] for n in numbers]
        used = sum(own)
        document[:used, lane] = np.repeat(numbers, own)
        place[:used, lane] = np.arange(used) - np.repeat(np.cumsum(own) - own, own)
    return document, place


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _log_softmax(wide: np.ndarray, weights: np.ndarray, targets: np.ndarray, learn: bool):
    """Log-probability of one target to a row; with ``learn`` also its gradient by the logits.

    ``wide`` holds states and a one for the bias, all from -1 to 1, so the
    weights bound the logits and no row has to be searched for its largest one.
    """
    shifted, rows = weights.copy(), np.arange(len(wide))
    shifted[-1] -= (np.abs(weights[:-1]).sum(axis=0) + weights[-1]).max()
    logits = wide @ shifted
    chosen = logits[rows, targets]
    sums = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    if sums.min() < 1e-30:  # a row far below the bound
        logits = wide @ weights
        logits -= logits.max(axis=1, keepdims=True)
        chosen = logits[rows, targets]
        sums = np.exp(logits, out=logits).sum(axis=1)
    result = chosen - np.log(sums)
    if not learn:
        return result, None
    logits *= (-1 / sums)[:, None]
    logits[rows, targets] += 1
    return result, logits


class GatedModel:
    """Predicts classes, and the words of the first ``word_classes`` classes.

    Symbols below ``word_classes * class_size`` are single words, ``class_size``
    to a class; every further symbol is a class of its own. One more input
    symbol opens a document.
    """

    def __init__(self, word_classes: int, class_size: int, other_classes: int, hidden: int = 24, seed: int = 5):
        self.word_classes, self.class_size, self.hidden = word_classes, class_size, hidden
        self.words = word_classes * class_size
        self.start = self.words + other_classes
        random = np.random.default_rng(seed)
        shapes = {
            "inputs": (self.start + 1, 3 * hidden),
            "state": (hidden, 3 * hidden),
            "classes": (hidden + 1, word_classes + other_classes),
            "members": (word_classes, hidden + 1, class_size),
        }
        self.weights = {k: random.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
        self.squares = {k: np.full(s, 1e-3, np.float32) for k, s in shapes.items()}

    def vector(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, vector: np.ndarray) -> GatedModel:
        at = 0
        for name, old in self.weights.items():
            self.weights[name] = np.array(vector[at : at + old.size], np.float32).reshape(old.shape)
            at += old.size
        return self

    def start_from_counts(self, counts: np.ndarray) -> GatedModel:
        """Set the output biases to the log frequencies of all symbols."""
        smooth = np.log(counts + 0.5)
        members = smooth[: self.words].reshape(self.word_classes, self.class_size)
        self.weights["members"][:, -1, :] = members
        self.weights["classes"][-1] = np.concatenate([np.logaddexp.reduce(members, axis=1), smooth[self.words :]])
        self.weights["classes"][-1] -= self.weights["classes"][-1].max()
        return self

    def _states(self, inputs: np.ndarray, keep: np.ndarray, state: np.ndarray, learn: bool):
        """All states of a window as (step, unit, lane); with ``learn`` also what backpropagation needs of each step."""
        n, trace = self.hidden, []
        every = np.ascontiguousarray(self.weights["inputs"][inputs].transpose(0, 2, 1))
        weights = np.ascontiguousarray(self.weights["state"].T)
        out = np.empty((len(inputs), *state.shape), np.float32)
        for t in range(len(inputs)):
            before = state * keep[t]
            given, own = every[t], weights @ before
            own[: 2 * n] += given[: 2 * n]
            update, reset, inner = _sigmoid(own[: 2 * n])[:n], own[n : 2 * n], own[2 * n :]
            new = reset * inner
            new += given[2 * n :]
            np.tanh(new, out=new)
            state = out[t] = new + update * (before - new)
            if learn:
                trace.append((before, update, reset, new, inner))
        return out, trace

    def _outputs(self, states: np.ndarray, targets: np.ndarray, learn: bool):
        """Log-probabilities of ``targets``; with ``learn`` also the gradients of their sum."""
        wide = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)
        is_word = targets < self.words
        of = np.where(is_word, targets // self.class_size, targets - self.words + self.word_classes)
        result, back = np.empty(len(wide), np.float32), np.empty_like(wide)
        gradient = {name: np.zeros_like(self.weights[name]) for name in ("classes", "members")}
        for at in range(0, len(wide), BLOCK):
            part, weights = slice(at, at + BLOCK), self.weights["classes"]
            result[part], error = _log_softmax(wide[part], weights, of[part], learn)
            if learn:
                gradient["classes"] += wide[part].T @ error
                back[part] = error @ weights.T
        group = np.minimum(of, self.word_classes).astype(np.min_scalar_type(self.word_classes))
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(self.word_classes + 1))
        for c in np.flatnonzero(np.diff(ends)):
            own = order[ends[c] : ends[c + 1]]
            rows, members = wide[own], self.weights["members"][c]
            logs, error = _log_softmax(rows, members, targets[own] - c * self.class_size, learn)
            result[own] += logs
            if learn:
                gradient["members"][c] = rows.T @ error
                back[own] += error @ members.T
        return result, gradient, back[:, :-1]

    def _learn(self, inputs, keep, trace, back, gradient, rate: float) -> None:
        """Truncated backpropagation through one window, then an Adagrad step."""
        n, weights = self.hidden, self.weights["state"]
        for_input = np.empty((*inputs.shape, 3 * n), np.float32)
        given = np.empty((3 * n, inputs.shape[1]), np.float32)
        later, by_state = np.zeros_like(trace[0][0]), np.zeros((3 * n, n), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            before, update, reset, new, own = trace[t]
            here = back[t] + later
            raw = here * (1 - update) * (1 - new * new)
            kept = here * update
            given[:n] = kept * (before - new) * (1 - update)
            given[n : 2 * n] = raw * own * reset * (1 - reset)
            given[2 * n :] = raw
            for_input[t] = given.T
            given[2 * n :] *= reset
            by_state += given @ before.T
            later = (kept + weights @ given) * keep[t]
        gradient["state"] = by_state.T
        symbols = inputs.ravel().astype(np.min_scalar_type(self.start))
        order = np.argsort(symbols, kind="stable")
        seen, first = np.unique(symbols[order], return_index=True)
        rows = np.add.reduceat(for_input.reshape(-1, 3 * n)[order], first)
        for name, value, at in [("inputs", rows, seen), *((k, v, slice(None)) for k, v in gradient.items())]:
            value = value / inputs.size
            self.squares[name][at] += value * value
            self.weights[name][at] += rate * value / np.sqrt(self.squares[name][at])

    def run(self, documents: list[np.ndarray], rate: float = 0.0) -> np.ndarray:
        """Log-probability of each document; with a ``rate`` the model learns as it goes."""
        document, place = lanes(documents)
        joined = np.concatenate(documents)
        offsets = np.cumsum([0, *(len(d) for d in documents[:-1])])
        totals = np.zeros(len(documents))
        state = np.zeros((self.hidden, document.shape[1]), np.float32)
        for window in self._windows(len(document)):
            numbers, places = document[window], place[window]
            used = numbers >= 0
            at = offsets[numbers] + places
            targets = np.where(used, joined[at], 0)
            inputs = np.where(used & (places > 0), joined[at - 1], self.start)
            keep = (places > 0).astype(np.float32)
            states, trace = self._states(inputs, keep, state, rate > 0)
            state = states[-1]
            logs, gradient, flat = self._outputs(states.transpose(0, 2, 1).reshape(-1, self.hidden)[np.flatnonzero(used)], targets[used], rate > 0)
            totals += np.bincount(numbers[used], weights=logs, minlength=len(documents))
            if rate:
                back = np.zeros((*used.shape, self.hidden), np.float32)
                back[used] = flat
                self._learn(inputs, keep, trace, np.ascontiguousarray(back.transpose(0, 2, 1)), gradient, rate)
        return totals

    @staticmethod
    def _windows(length: int) -> Iterator[slice]:
        return (slice(at, min(at + STEPS, length)) for at in range(0, length, STEPS))
