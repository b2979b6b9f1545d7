"""A small convolutional network over bytes, trained and applied in NumPy.

Filters of several widths slide over fixed-length windows; the largest response
of each filter in a window feeds one dense layer and a softmax. A filter holds
one weight per position and symbol, so a response is a sum of table rows. Only
the position of the largest response gets a gradient, which keeps training
sparse.
"""

from __future__ import annotations

import numpy as np

#: Filter widths, all even: two neighbouring symbols are looked up together.
WIDTHS = (2, 4, 6)
FILTERS = 8
#: The most frequent bytes have a symbol of their own; symbol 0 is padding and 1 any other byte.
SYMBOLS = 64
#: Bytes of a window.
WINDOW = 256

_ROWS = 64


def cut_windows(raw: np.ndarray, offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts every ``step`` bytes over each whole text, their lengths, and n + 1 positions per text.

    The last window of a text reaches its end. An empty text has no window.
    """
    size = np.diff(offsets)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // step)), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    at = (np.arange(first[-1]) - np.repeat(first[:-1], count)) * step
    return at + np.repeat(offsets[:-1], count), np.minimum(WINDOW, np.repeat(size, count) - at), first


class ByteCnn:
    """Filters, dense layer and symbol table of a fitted network."""

    def __init__(self, symbols: np.ndarray, classes: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.symbols = symbols
        self.filters = [rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)

    def read(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The symbols of windows, padded at the end."""
        padded = np.concatenate([self.symbols[raw], np.zeros(WINDOW, np.uint8)])
        out = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
        short = np.flatnonzero(lengths < WINDOW)
        out[short] = np.where(np.arange(WINDOW) < lengths[short, None], out[short], 0)
        return out

    def _pair_tables(self) -> list[list[np.ndarray]]:
        return [[(f[k][:, None] + f[k + 1][None]).reshape(-1, FILTERS) for k in range(0, len(f), 2)]
                for f in self.filters]

    def _respond(self, windows: np.ndarray, tables) -> list[np.ndarray]:
        """Each width's responses at every position: positions x windows x filters."""
        across = np.ascontiguousarray(windows.T)
        pair = across[:-1].astype(np.intp) * SYMBOLS + across[1:]
        out = []
        for parts in tables:
            n = len(pair) - 2 * (len(parts) - 1)
            total = parts[0].take(pair[:n], axis=0, mode="clip")
            for k, part in enumerate(parts[1:], 1):
                total += part.take(pair[2 * k:2 * k + n], axis=0, mode="clip")
            out.append(total)
        return out

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Class scores of each window, before the softmax."""
        tables = self._pair_tables()
        out = np.zeros((len(windows), len(self.bias)), np.float32)
        for a in range(0, len(windows), _ROWS):
            pooled = [r.max(axis=0) for r in self._respond(windows[a:a + _ROWS], tables)]
            out[a:a + _ROWS] = np.tanh(np.concatenate(pooled, axis=1)) @ self.dense + self.bias
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 6) -> None:
        """Minimise cross-entropy with Adam over shuffled batches."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.dense, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for a in range(0, len(order), _ROWS):
                rows = order[a:a + _ROWS]
                step += 1
                for w, g, m, v in zip(weights, self._gradients(windows[rows], labels[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        n = len(windows)
        responses = self._respond(windows, self._pair_tables())
        best = [r.argmax(axis=0) for r in responses]
        pooled = np.tanh(np.concatenate(
            [np.take_along_axis(r, b[None], axis=0)[0] for r, b in zip(responses, best)], axis=1))
        error = softmax(pooled @ self.dense + self.bias)
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ self.dense.T) * (1 - pooled ** 2)
        out = []
        for k, (f, at) in enumerate(zip(self.filters, best)):
            grad, own = np.zeros_like(f), back[:, k * FILTERS:(k + 1) * FILTERS]
            for j in range(len(f)):
                np.add.at(grad[j], (windows[np.arange(n)[:, None], at + j], np.arange(FILTERS)), own)
            out.append(grad)
        return [*out, pooled.T @ error, error.sum(axis=0)]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def frequent_symbols(raw: np.ndarray) -> np.ndarray:
    """A byte-to-symbol table in which the most frequent bytes of ``raw`` have symbols 2 and up."""
    order = np.argsort(-np.bincount(raw, minlength=256), kind="stable")[:SYMBOLS - 2]
    table = np.ones(256, np.uint8)
    table[order] = np.arange(2, 2 + len(order))
    return table
