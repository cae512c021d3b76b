"""A character tagger: bidirectional LSTM with CRF transitions, in NumPy.

Characters are reduced to a few classes (digit, lower case, separators that
occur in addresses and numbers, ...). Both LSTM directions read fixed-width
windows; a linear layer turns their states into tag scores, and a transition
matrix scores neighbouring tags. Training minimises the negative log-likelihood
of whole tag sequences with Adam.
"""

from __future__ import annotations

import numpy as np

#: Separators with a class of their own; letters, digits and all other characters share five more.
_OWN = " @.-+()_%:/=\"'\n"
N_CLASSES = len(_OWN) + 6
_PAD, _DIGIT, _LOWER, _UPPER, _OTHER = range(len(_OWN), len(_OWN) + 5)
_WIDE = N_CLASSES - 1
_TABLE = np.full(128, _OTHER)
_TABLE[48:58], _TABLE[97:123], _TABLE[65:91] = _DIGIT, _LOWER, _UPPER
for _i, _c in enumerate(_OWN):
    _TABLE[ord(_c)] = _i


def char_classes(text: str) -> np.ndarray:
    """The class of each code point."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], _WIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class CharTagger:
    """Weights and the forward, backward and decoding passes; tag 0 means no span."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.hidden, self.n_tags = hidden, n_tags
        self.weights = {"trans": np.zeros((n_tags, n_tags)), "bias": np.zeros(n_tags),
                        "out": rng.normal(0, 0.2, (2 * hidden, n_tags))}
        for side in "fb":
            self.weights |= {f"{side}x": rng.normal(0, 0.3, (N_CLASSES, 4 * hidden)),
                             f"{side}h": rng.normal(0, 0.2, (hidden, 4 * hidden)),
                             f"{side}c": np.repeat([0.0, 1.0, 0.0, 0.0], hidden)}

    def _lstm(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(x), self.hidden))
        wx, wh = self.weights[f"{side}x"] + self.weights[f"{side}c"], self.weights[f"{side}h"]
        states, saved = np.empty((x.shape[1], len(x), self.hidden)), []
        for t in range(x.shape[1]):
            z = wx[x[:, t]] + h @ wh
            i, f, o = np.split(_sigmoid(z[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(z[:, 3 * self.hidden :])
            before, c = (h, c), f * c + i * g
            wide = np.tanh(c)
            h = states[t] = o * wide
            if keep:
                saved.append((i, f, o, g, wide, *before))
        return states, saved

    def _lstm_back(self, x: np.ndarray, side: str, grad: np.ndarray, saved: list) -> dict[str, np.ndarray]:
        wh = self.weights[f"{side}h"]
        dx, dh = np.zeros((N_CLASSES, 4 * self.hidden)), np.zeros_like(wh)
        next_h = next_c = np.zeros((len(x), self.hidden))
        for t in reversed(range(x.shape[1])):
            i, f, o, g, wide, h, c = saved[t]
            down = grad[t] + next_h
            dc = next_c + down * o * (1 - wide**2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), down * wide * o * (1 - o), dc * i * (1 - g**2)], 1)
            dx += np.eye(N_CLASSES)[x[:, t]].T @ dz
            dh += h.T @ dz
            next_h, next_c = dz @ wh.T, dc * f
        return {f"{side}x": dx, f"{side}h": dh, f"{side}c": dx.sum(axis=0)}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores of windows of character classes: (windows, width) to (windows, width, tags)."""
        ahead, _ = self._lstm(x, "f", False)
        back, _ = self._lstm(x[:, ::-1], "b", False)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return (both @ self.weights["out"] + self.weights["bias"]).transpose(1, 0, 2)

    def loss(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences per window, and its gradients."""
        w, (n, width) = self.weights, x.shape
        ahead, kept_f = self._lstm(x, "f", True)
        back, kept_b = self._lstm(x[:, ::-1], "b", True)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        emit = both @ w["out"] + w["bias"]
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, width):
            alpha[t] = emit[t] + _log_sum(alpha[t - 1][:, :, None] + w["trans"], 1)
        for t in range(width - 2, -1, -1):
            beta[t] = _log_sum(w["trans"] + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        demit = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + w["trans"] + (emit + beta)[1:, :, None, :] - total[:, None, None])
        dtrans = pairs.sum(axis=(0, 1))
        steps, rows = np.arange(width)[:, None], np.arange(n)
        gold = emit[steps, rows, tags.T].sum() + w["trans"][tags[:, :-1], tags[:, 1:]].sum()
        demit[steps, rows, tags.T] -= 1
        np.subtract.at(dtrans, (tags[:, :-1], tags[:, 1:]), 1)
        down = demit @ w["out"].T
        grads = {"trans": dtrans, "bias": demit.sum(axis=(0, 1)),
                 "out": both.reshape(-1, 2 * self.hidden).T @ demit.reshape(-1, self.n_tags)}
        grads |= self._lstm_back(x, "f", down[:, :, : self.hidden], kept_f)
        grads |= self._lstm_back(x[:, ::-1], "b", down[::-1, :, self.hidden :], kept_b)
        return float(total.sum() - gold) / n, {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.01,
            seed: int = 7) -> list[float]:
        """Adam on random batches; returns the loss of each step."""
        rng, losses = np.random.default_rng(seed), []
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            value, grads = self.loss(x[rows], tags[rows])
            norm = max(1.0, np.sqrt(sum((g**2).sum() for g in grads.values())) / 5)
            for k, g in grads.items():
                g = g / norm
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g**2
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
            losses.append(value)
        return losses

    def decode(self, emit: np.ndarray) -> np.ndarray:
        """The best tag sequence of one text of any length from its scores (length, tags)."""
        trans, best = self.weights["trans"], emit[0]
        back = np.empty(emit.shape, np.int8)
        for t in range(1, len(emit)):
            ways = best[:, None] + trans
            back[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + emit[t]
        tags = np.empty(len(emit), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(emit) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t]]
        return tags

    def tag(self, texts: list[str], width: int = 96, chunk: int = 1024) -> list[np.ndarray]:
        """Tags of every character of ``texts``.

        Each text is read in windows that overlap by half. A character's scores
        are averaged over its windows, and one decoding pass over the whole
        text settles where the windows disagree.
        """
        step, rows, owners = width // 2, [], []
        padded = []
        for number, text in enumerate(texts):
            classes = char_classes(text)
            n = max(1, -(-(len(classes) - step) // step))
            full = np.full((n + 1) * step, _PAD)
            full[: len(classes)] = classes
            padded.append(np.zeros((len(full), self.n_tags + 1)))
            for i in range(n):
                rows.append(full[i * step : i * step + width])
                owners.append((number, i * step))
        for low in range(0, len(rows), chunk):
            found = self.scores(np.stack(rows[low : low + chunk]))
            for (number, at), own in zip(owners[low : low + chunk], found, strict=True):
                padded[number][at : at + width, :-1] += own
                padded[number][at : at + width, -1] += 1
        return [self.decode((p[:, :-1] / p[:, -1:])[: len(t)]) if t else np.empty(0, np.int64)
                for p, t in zip(padded, texts, strict=True)]
