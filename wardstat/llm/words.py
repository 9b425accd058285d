"""Words and word sequences of whole texts as 64-bit numbers, computed over Arrow columns.

The functions work on blocks of a few megabytes of UTF-8 bytes, so their memory does not depend on
the number of rows. A longer text makes a block of its own. Missing texts count as empty.

A word's number is a polynomial over its bytes modulo 2**64, scrambled at the end. Equal words have
equal numbers in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Bytes between words where words are separated by white space only.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes between words where words hold ASCII letters, digits and all characters beyond ASCII.
PUNCTUATION = bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mapping of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))
_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64; kept for blocks of the usual size."""
    if n > len(_tables.get("up", ())):
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        if size > 4 * BLOCK_BYTES:
            return up, down
        _tables.update(up=up, down=down)
    return _tables["up"], _tables["down"]


@dataclass
class TextBlock:
    """Consecutive rows' bytes. ``edges`` has the offset of each row's text and the end of the last."""

    first_row: int
    data: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1


def text_blocks(texts: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts' bytes in blocks of up to ``most`` bytes, or of one row where that is longer."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    edges = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + most, side="right")) - 1)
        yield TextBlock(first, data[edges[first] : edges[last]], edges[first : last + 1] - edges[first])
        first = last


@dataclass
class Words:
    """Words of a block in order: row within the block, byte range and number."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    #: Running sums that :meth:`prefix` needs.
    sums: np.ndarray
    rows: int

    def counts(self) -> np.ndarray:
        """Words in each row."""
        return np.bincount(self.row, minlength=self.rows)

    def prefix(self, n: int) -> np.ndarray:
        """Numbers of each word's first ``n`` bytes (the whole word where it is shorter)."""
        return _values(self.sums, self.start, np.minimum(self.end, self.start + n))

    def suffix(self, n: int) -> np.ndarray:
        """Numbers of each word's last ``n`` bytes (the whole word where it is shorter)."""
        return _values(self.sums, np.maximum(self.start, self.end - n), self.end)


def _values(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = _power_tables(len(sums))
    return scramble((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words_of(block: TextBlock, separators: bytes) -> Words:
    """Words of a block with A-Z in lower case."""
    n = len(block.data)
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[block.data]
    filled = block.edges[:-1][np.diff(block.edges) > 0]
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    before[filled] = False
    start = np.flatnonzero(inside & ~before[:n])
    after = np.zeros(n + 1, dtype=bool)
    after[:n] = inside
    after[filled] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    up, _ = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[block.data]] * up[:n], out=sums[1:])
    row = np.searchsorted(block.edges, start, side="right") - 1
    return Words(row, start, end, _values(sums, start, end), sums, len(block))


def sequences(values: np.ndarray, length: int) -> np.ndarray:
    """A number for every run of ``length`` consecutive words; the caller drops runs across rows."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    n = len(values) - length + 1
    out = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + values[i : i + n]
    return scramble(out)


def gram_hashes(block: TextBlock, length: int) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """A number for each run of ``length`` bytes of a block as written, and a function numbering byte ranges."""
    n = len(block.data)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[block.data] * up[:n], out=sums[1:])
    return scramble((sums[length:] - sums[:-length]) * down[: n + 1 - length]), lambda start, end: _values(sums, start, end)
