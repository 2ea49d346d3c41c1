"""A small gated recurrent language model in numpy, with a class-factored output."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
#: Steps that slopes are carried back, and streams read side by side in training.
WINDOW, LANES = 24, 512


def frequency_classes(counts: np.ndarray, number: int) -> np.ndarray:
    """Class of every symbol: symbols in order of frequency, cut where the roots of their counts add up equally.

    Common symbols so get small classes, which costs the fewest comparisons for a token on average.
    """
    order = np.argsort(-counts, kind="stable")
    roots = np.sqrt(counts[order] + 1.0)
    share = np.cumsum(roots)
    classes = np.empty(len(counts), np.int64)
    classes[order] = ((share - roots) / share[-1] * number).astype(np.int64)
    return np.unique(classes, return_inverse=True)[1]


class RecurrentModel:
    """Probability of the next symbol from all before it: P(class | state) * P(symbol | class, state).

    ``weights`` holds, in this order: input projections of every symbol (also its embedding), recurrent
    weights, and the output layers of classes and of symbols, each with a last row of offsets.
    """

    def __init__(self, classes: np.ndarray, counts: np.ndarray, seed: int = 0, weights: list[np.ndarray] | None = None):
        self.classes = classes
        # Output columns stand in order of classes, so that each class is a slice.
        order = np.argsort(classes, kind="stable")
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        self.ends = np.cumsum(np.bincount(classes))
        self.starts = np.append(0, self.ends[:-1])
        if weights is None:
            rng, size = np.random.default_rng(seed), len(classes)
            weights = [rng.normal(0, 0.1, (size, 3 * HIDDEN)), rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
                       rng.normal(0, 0.05, (HIDDEN + 1, len(self.ends))), rng.normal(0, 0.05, (HIDDEN + 1, size))]
            weights[2][-1] = np.log(np.bincount(classes, counts + 1.0))
            weights[3][-1] = np.log(counts[order] + 1.0)
        self.weights = [w.astype(np.float32) for w in weights]

    def steps(self, state: np.ndarray, before: np.ndarray, fresh: np.ndarray | None = None):
        """States after each of the symbols ``before`` (step, lane), and what the way back needs."""
        inputs, recurrent = self.weights[0][before], self.weights[1]
        states, trace = np.empty((*before.shape, HIDDEN), np.float32), []
        for t, own in enumerate(inputs):
            if fresh is not None:
                state = state * fresh[t][:, None]
            carried = state @ recurrent
            # Gates are logistic curves of twice their signal.
            gates = np.tanh(own[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
            gates += 1
            gates *= 0.5
            reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = reset * carried[:, 2 * HIDDEN:]
            new += own[:, 2 * HIDDEN:]
            np.tanh(new, out=new)
            if fresh is not None:
                trace.append((state, carried[:, 2 * HIDDEN:], reset, keep, new))
            state = new + keep * (state - new)
            states[t] = state
        return states, trace

    def _picked(self, states: np.ndarray, layer: np.ndarray, which: np.ndarray, errors: bool):
        """Log-probability of one output in each state, and if wanted the slope of its loss by every output's signal."""
        signal = states @ layer[:-1]
        signal += layer[-1]
        np.minimum(signal, 80, out=signal)  # keeps the exponential finite
        at = np.arange(len(which)), which
        found = signal[at]
        np.exp(signal, out=signal)
        total = signal @ np.ones(signal.shape[1], np.float32)
        found -= np.log(total)
        if not errors:
            return found, None
        signal /= total[:, None]
        signal[at] -= 1
        return found, signal

    def log_likelihood(self, states: np.ndarray, symbols: np.ndarray, slopes: list | None = None):
        """Natural log-probability of each symbol in its state; adds output slopes to ``slopes`` if given.

        With slopes it also returns the slope of the summed loss by each state.
        """
        picked = self.classes[symbols]
        found, error = self._picked(states, self.weights[2], picked, slopes is not None)
        order = np.argsort(picked, kind="stable")
        ends = np.cumsum(np.bincount(picked, minlength=len(self.ends)))
        places = self.places[symbols] - self.starts[picked]
        back = None
        if slopes is not None:
            slopes[2][:-1] += states.T @ error
            slopes[2][-1] += error.sum(0)
            back = error @ self.weights[2][:-1].T
        for first, last, start, end in zip(self.starts, self.ends, [0, *ends[:-1]], ends):
            if start == end or last - first == 1:
                continue
            rows, columns = order[start:end], slice(first, last)
            own = states[rows]
            inner, error = self._picked(own, self.weights[3][:, columns], places[rows], slopes is not None)
            found[rows] += inner
            if slopes is not None:
                slopes[3][:-1, columns] += own.T @ error
                slopes[3][-1, columns] += error.sum(0)
                back[rows] += error @ self.weights[3][:-1, columns].T
        return found, back

    def train(self, symbols: np.ndarray, end: int, memory: list[np.ndarray], rate: float) -> None:
        """One pass over a stream of documents, each closed by ``end``, by truncated backpropagation.

        The stream is cut into lanes read side by side; a lane's state goes on from window to window
        and starts afresh with each document. ``memory`` keeps the size of past slopes per weight.
        """
        lanes = max(1, min(LANES, len(symbols) // WINDOW))
        length = -(-len(symbols) // lanes)
        # Lanes start so that together they cover every symbol; neighbours may share one.
        starts = np.arange(lanes) * (len(symbols) - length) // max(lanes - 1, 1)
        after = symbols[starts + np.arange(length)[:, None]]
        before = np.vstack([np.where(starts > 0, symbols[starts - 1], end), after[:-1]])
        state = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            inputs, targets = before[at:at + WINDOW], after[at:at + WINDOW]
            states, trace = self.steps(state, inputs, (inputs != end).astype(np.float32))
            slopes = [None, *(np.zeros_like(w) for w in self.weights[1:])]
            _, back = self.log_likelihood(states.reshape(-1, HIDDEN), targets.ravel(), slopes)
            back, onward = back.reshape(states.shape), np.zeros_like(state)
            into = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
            for t in range(len(inputs) - 1, -1, -1):
                held, carried, reset, keep, new = trace[t]
                total = back[t] + onward
                candidate = total * (1 - keep) * (1 - new * new)
                into[t, :, :HIDDEN] = 2 * candidate * carried * reset * (1 - reset)
                into[t, :, HIDDEN:2 * HIDDEN] = 2 * total * (held - new) * keep * (1 - keep)
                into[t, :, 2 * HIDDEN:] = candidate * reset
                slopes[1] += held.T @ into[t]
                onward = (total * keep + into[t] @ self.weights[1].T) * (inputs[t] != end)[:, None]
                into[t, :, 2 * HIDDEN:] = candidate
            flat, order = inputs.ravel(), np.argsort(inputs.ravel(), kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(flat[order]) != 0))
            slopes[0] = np.add.reduceat(into.reshape(-1, 3 * HIDDEN)[order], starts)
            # Of the input projections only those of symbols in this window move.
            for weight, slope, past, rows in zip(self.weights, slopes, memory, [flat[order][starts], *[slice(None)] * 3]):
                slope /= inputs.size
                size = past[rows] * np.float32(0.99) + np.float32(0.01) * slope * slope
                past[rows] = size
                weight[rows] -= rate * slope / (np.sqrt(size) + np.float32(1e-5))
            state = states[-1]

    def score(self, documents: list[np.ndarray], end: int) -> np.ndarray:
        """Natural log-likelihood of whole documents; states are carried from window to window to their ends."""
        sizes = np.array([len(d) for d in documents])
        order = np.argsort(-sizes, kind="stable")
        totals, state = np.zeros(len(documents)), np.zeros((len(documents), HIDDEN), np.float32)
        last = np.full(len(documents), end)
        for at in range(0, int(sizes.max(initial=0)), WINDOW):
            going = int((sizes > at).sum())
            inside = np.minimum(sizes[order[:going]] - at, WINDOW)
            after = np.full((going, WINDOW), end)
            after[np.arange(WINDOW) < inside[:, None]] = np.concatenate([documents[i][at:at + WINDOW] for i in order[:going]])
            before = np.column_stack([last[:going], after[:, :-1]])
            states, _ = self.steps(state[:going], before.T)
            where = np.arange(WINDOW)[:, None] < inside
            found, _ = self.log_likelihood(states[where], after.T[where])
            totals[order[:going]] += np.bincount(np.nonzero(where)[1], found, going)
            state, last = states[-1], after[:, -1]
        return totals
