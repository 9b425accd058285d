"""Hashed terms of texts and small models over them.

A text's terms are its words, with the first and last few bytes of longer words, hashed to a fixed number of
places. A term counts once per text, however often it occurs. A model keeps only terms that differ between
the classes of its training texts beyond chance, alone or together with another term, so long texts do not
gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardstat.llm.words import WHITE_SPACE, text_blocks, words_of

PLACES = 1 << 20
#: How many terms are tried in pairs, the most frequent ones of the training texts.
PAIRED = 4096


@dataclass(frozen=True)
class Terms:
    """Which terms are taken: bytes between words, and lengths of word beginnings and endings."""

    separators: bytes = WHITE_SPACE
    beginnings: tuple[int, ...] = ()
    endings: tuple[int, ...] = ()
    #: Whether a word three times in a row is a term, the same for all words.
    runs: bool = False

    def of(self, texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, rows, row, place) of each block's distinct terms, only those ``wanted`` marks if given."""
        for block in text_blocks(texts):
            words = words_of(block, self.separators)
            length = words.end - words.start
            values = [words.value] + [words.prefix(n) for n in self.beginnings]
            values += [words.suffix(n) for n in self.endings]
            chosen = [np.ones(len(length), bool)] + [length > n for n in (*self.beginnings, *self.endings)]
            rows, places = [], []
            for i, (value, use) in enumerate(zip(values, chosen)):
                place = ((value + np.uint64(i * 0x51ED27)) % np.uint64(PLACES)).astype(np.int64)
                use = use if wanted is None else use & wanted[place]
                rows.append(words.row[use])
                places.append(place[use])
            if self.runs:
                same = (words.value[2:] == words.value[1:-1]) & (words.value[2:] == words.value[:-2]) & (words.row[2:] == words.row[:-2])
                rows.append(words.row[2:][same])
                places.append(np.zeros(len(rows[-1]), dtype=np.int64))
            pairs = np.unique(np.concatenate(rows) * PLACES + np.concatenate(places))
            yield block.first_row, len(block), pairs // PLACES, pairs % PLACES


def counted(places: np.ndarray, size: int, of: np.ndarray | None = None, weights: np.ndarray | None = None, step: int = 1 << 19) -> np.ndarray:
    """How often each of ``size`` places occurs, or the sum of ``weights[of]`` there, without long copies of the input."""
    total = np.zeros(size, np.int64 if weights is None else np.float64)
    for i in range(0, len(places), step):
        part = slice(i, i + step)
        total += np.bincount(places[part], None if weights is None else weights[of[part]], size)
    return total


def positions(chosen: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``places`` are among the sorted ``chosen`` ones, and the positions there of those that are."""
    position = np.full(PLACES, -1, dtype=np.int32)
    position[chosen] = np.arange(len(chosen))
    known = position[places] >= 0
    return known, position[places[known]]


def telling_terms(rows: np.ndarray, places: np.ndarray, labels: np.ndarray, least: int = 3, z: float = 4.0) -> np.ndarray:
    """Places whose share of texts differs between the classes by ``z`` standard errors or more."""
    n1, n0 = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
    with_1 = counted(places, PLACES, rows, labels)
    with_any = counted(places, PLACES)
    share = with_any / (n1 + n0)
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-9
    difference = with_1 / n1 - (with_any - with_1) / n0
    return np.flatnonzero((with_any >= least) & (np.abs(difference) >= z * error))


def telling_pairs(
    rows: np.ndarray, places: np.ndarray, labels: np.ndarray, most: int = PAIRED, least: int = 5, z: float = 6.0, block: int = 256
) -> np.ndarray:
    """Places of terms that tell the classes apart together with another term, though perhaps not alone.

    A pair counts if each of its terms shifts the share of class 1 among the texts that hold the other one, by
    ``z`` standard errors or more. A strong term alone makes no pairs, as its partners shift nothing beside it.
    """
    frequency = counted(places, PLACES)
    tried = np.flatnonzero(frequency >= 2 * least)
    tried = np.sort(tried[np.argsort(-frequency[tried], kind="stable")[:most]])
    if len(tried) < 2:
        return tried[:0]
    known, at = positions(tried, places)
    rows = rows[known]
    holds = np.zeros((len(labels), len(tried)), dtype=bool)
    holds[rows, at] = True
    n, n1 = counted(at, len(tried)).astype(float), counted(at, len(tried), rows, labels)

    def shift(both, both1, n, n1):
        """Standard errors between texts with and without the partner, among the ``n`` texts with a term."""
        apart, share = n - both, n1 / n
        with np.errstate(divide="ignore", invalid="ignore"):
            error = np.sqrt(share * (1 - share) * (1 / both + 1 / apart))
            steps = np.abs(both1 / both - (n1 - both1) / apart) / error
        return np.where((both >= least) & (apart >= least) & (error > 0), steps, 0)

    found = np.zeros(len(tried), dtype=bool)
    for i in range(0, len(tried), block):
        a = slice(i, i + block)
        left = holds[:, a].astype(np.float32)
        left1 = left * labels[:, None].astype(np.float32)
        for j in range(i, len(tried), block):
            b = slice(j, j + block)
            right = holds[:, b].astype(np.float32)
            both, both1 = (left.T @ right).astype(float), (left1.T @ right).astype(float)
            tell = np.minimum(shift(both, both1, n[a, None], n1[a, None]), shift(both, both1, n[None, b], n1[None, b])) >= z
            found[a] |= tell.any(axis=1)
            found[b] |= tell.any(axis=0)
    return tried[found]


@dataclass
class FactorizationMachine:
    """A bias, a weight per term, and a vector per term whose products weigh pairs of terms."""

    places: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def mask(self) -> np.ndarray:
        wanted = np.zeros(PLACES, dtype=bool)
        wanted[self.places] = True
        return wanted

    def logits(self, rows: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """A logit for each of ``n`` texts from their terms; other places than the model's are ignored."""
        if not len(self.places):
            return np.full(n, self.bias)
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        known = self.places[at] == places
        return self._forward(rows[known], at[known], n)[0]

    def _forward(self, rows: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(rows, v[at], n) for v in self.vectors.T], axis=1) if self.vectors.size else np.zeros((n, 0))
        squares = np.bincount(rows, (self.vectors**2).sum(axis=1)[at], n)
        return self.bias + np.bincount(rows, self.weights[at], n) + ((sums**2).sum(axis=1) - squares) / 2, sums


def fit(
    rows: np.ndarray,
    places: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    factors: int = 4,
    steps: int = 300,
    decay: float = 1e-3,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the weighted log loss plus ``decay`` times the squared parameters, by Adam on all rows.

    ``labels`` may be any numbers from 0 to 1. Without ``factors`` this is logistic regression.
    """
    chosen = telling_terms(rows, places, labels)
    if factors:
        chosen = np.union1d(chosen, telling_pairs(rows, places, labels))
    known, at = positions(chosen, places)
    rows, at, n, k = rows[known].astype(np.int64), at.astype(np.int64), len(labels), len(chosen)
    rng = np.random.default_rng(seed)
    weights = weights / weights.sum()
    mean = float(np.clip((weights * labels).sum(), 1e-3, 1 - 1e-3))
    if not k:
        return FactorizationMachine(chosen, float(np.log(mean / (1 - mean))), np.zeros(0), np.zeros((0, factors)))
    values = np.concatenate(([np.log(mean / (1 - mean))], np.zeros(k), rng.normal(0, 0.05, k * factors)))
    first, second = np.zeros_like(values), np.zeros_like(values)

    def model() -> FactorizationMachine:
        return FactorizationMachine(chosen, float(values[0]), values[1 : k + 1], values[k + 1 :].reshape(k, factors))

    for step in range(1, steps + 1):
        now = model()
        logits, sums = now._forward(rows, at, n)
        slope = weights * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels)
        each = slope[rows]
        by_term = np.bincount(at, each, k)
        pulled = [np.bincount(at, each * sums[rows, f], k) - by_term * now.vectors[:, f] for f in range(factors)]
        gradient = np.concatenate(([slope.sum()], by_term, np.stack(pulled, axis=1).ravel() if factors else []))
        gradient[1:] += decay * values[1:] / max(1, k)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values = values - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
