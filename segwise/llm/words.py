"""Words and word shingles of texts as 64-bit hashes, computed with NumPy over their UTF-8 bytes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A text's
shingles are its distinct runs of ``width`` words; a text with fewer words has its whole
word sequence as its one shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_U = np.uint64
_RNG = np.random.default_rng(20240229)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_SLOT = _RNG.integers(0, 2**64, 64, dtype=np.uint64) | _U(1)
_BASE = 0x9E3779B97F4A7C15
#: Texts are hashed together up to about this many bytes, which keeps the working arrays small.
CHUNK_BYTES = 1 << 18


class _Powers:
    """Powers of an odd number modulo 2**64, kept as far as the longest chunk needed so far."""

    def __init__(self, base: int):
        self.base, self.values = _U(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * CHUNK_BYTES), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal only when the inputs are)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _hash_chunk(chunk: list[bytes]) -> list[np.ndarray]:
    data = _LOWER[np.frombuffer(b"\n".join([*chunk, b""]), dtype=np.uint8)]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _POWERS.upto(len(data)), out=sums[1:])
    words = mix((sums[end] - sums[start]) * _INVERSES.upto(len(data))[start])
    texts_end = np.cumsum([len(text) + 1 for text in chunk])
    return np.split(words, np.searchsorted(start, texts_end)[:-1])


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, one hash per word, in order (null: none)."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield from _hash_chunk(chunk)
            chunk, size = [], 0
    if chunk:
        yield from _hash_chunk(chunk)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def shingles(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes, sorted."""
    for words in word_hashes(texts):
        n = min(width, len(words))
        if not n:
            yield words
            continue
        runs = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for k in range(n):
            runs += words[k : len(words) - n + 1 + k] * _SLOT[k]
        yield distinct(mix(runs))
