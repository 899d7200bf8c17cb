"""Words of text columns as 64-bit hashes, computed on whole Arrow buffers instead of word by word.

A word is a maximal run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), which for UTF-8
text is also a run of such characters.  A word's hash is a polynomial of its bytes modulo 2**64 followed
by a bit mixer, so equal words hash equally in every batch, task and job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 18
SLICE_BYTES = 2 << 20

_powers: list[np.ndarray] = []


def white(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data - np.uint8(65)) < 26) * np.uint8(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for at least ``n`` exponents."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK)
        up, down = np.ones(size, np.uint64), np.ones(size, np.uint64)
        up[1:], down[1:] = BASE, pow(BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(up), np.cumprod(down)]
    return _powers[0], _powers[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``s`` with ``s[j] - s[i]`` = the polynomial of bytes i to j, times BASE**i."""
    s = np.zeros(len(data) + 1, np.uint64)
    codes = data.astype(np.uint64)
    codes += np.uint64(1)
    codes *= powers(len(data))[0][: len(data)]
    np.cumsum(codes, out=s[1:])
    return s


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, end to end, and the n + 1 bounds of its texts; a null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes of text each, or one longer text."""
    _, bounds = buffers(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, min(to, len(texts))
        at = to


def _block_end(data: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """Where a block that starts at ``at`` can end without cutting a word."""
    end = at + BLOCK
    if end >= len(data):
        return len(data)
    between = int(bounds[np.searchsorted(bounds, end, "right") - 1])
    if between > at:
        return between
    gaps = np.flatnonzero(white(data[at:end]))
    if len(gaps):
        return at + int(gaps[-1]) + 1
    while end < len(data) and not white(data[end: end + 1])[0]:
        end += 1
    return min(end, int(bounds[np.searchsorted(bounds, at, "right")]))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, the n + 1 word bounds of the texts, and each word's first byte."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = _block_end(data, bounds, at)
        part = data[at:end]
        edge = bounds[np.searchsorted(bounds, at): np.searchsorted(bounds, end)] - at
        inside = ~white(part)
        opens, closes = inside.copy(), inside.copy()
        before = inside[:-1].copy()
        before[edge[edge > 0] - 1] = False
        opens[1:] &= ~before
        after = inside[1:].copy()
        after[edge[edge > 0] - 1] = False
        closes[:-1] &= ~after
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        s = prefix_hashes(part)
        hashes.append(mix((s[last] - s[first]) * powers(len(part))[1][first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), np.zeros(0, np.int64)
    first = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(first, bounds), first


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one text, and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + hashes[k: k + n]) * np.uint64(BASE)
    whole = np.ones(n, bool)
    for k in range(1, size):
        cut = bounds[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range, 0 for empty ranges."""
    if not len(values):
        return np.zeros(len(bounds) - 1, np.int64)
    out = np.add.reduceat(values, np.minimum(bounds[:-1], len(values) - 1), dtype=np.int64 if values.dtype != float else float)
    out[bounds[1:] == bounds[:-1]] = 0
    return out
