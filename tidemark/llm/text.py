"""Words and hashes of UTF-8 text, computed for whole Arrow columns at once.

A word is a run of bytes other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20240506).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20


def utf8_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """Rows of a text column as bytes, in slices of bounded size: (start, stop, texts).

    Null counts as empty. A single text above ``max_bytes`` is a slice of its own.
    """
    texts, size, start = [], 0, 0
    for row, value in enumerate(column.cast(pa.binary())):
        text = value.as_py() or b""
        if texts and size + len(text) > max_bytes:
            yield start, row, texts
            texts, size, start = [], 0, row
        texts.append(text)
        size += len(text)
    if texts:
        yield start, start + len(texts), texts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self._up = np.ones(1, dtype=np.uint64)
        self._down = np.ones(1, dtype=np.uint64)

    def take(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            inverse = pow(_BASE, -1, 2**64)
            self._up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, dtype=np.uint64)],
                                  dtype=np.uint64)
            self._down = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse, dtype=np.uint64)],
                                    dtype=np.uint64)
        return self._up[:n], self._down[:n]


def word_hashes(texts: list[bytes], powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and each text's word count."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.diff(np.r_[False, inside, False].view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = powers.take(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up[:-1], dtype=np.uint64)]
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.r_[0, np.searchsorted(starts, text_ends)])
    return hashes, counts


def window_hashes(words: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words (none if there are fewer)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(base) + words[k:k + n]
    return mix(out)
