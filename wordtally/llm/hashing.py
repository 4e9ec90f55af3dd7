"""Hashes of words, shingles and byte ranges for whole columns of text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
_RANDOM = np.random.default_rng(20240229)
#: A random odd 64-bit number for each byte value.
BYTE_VALUE = _RANDOM.integers(0, 1 << 63, 256, dtype=U) * U(2) + U(1)
#: The base of the polynomial, odd so that it has an inverse modulo 2**64.
BASE = U(0x9E3779B97F4A7C15)
INVERSE = U(pow(int(BASE), -1, 1 << 64))
#: Bytes of text worked on at once, so that the intermediate numbers stay in the processor's cache.
CACHE_BYTES = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256)
LOWER[ord("A") : ord("Z") + 1] += 32
PLACES = _RANDOM.integers(0, 1 << 63, 16, dtype=U) * U(2) + U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2**64; the longest row asked for is kept."""
    kept = _POWERS.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(n + n // 4 + 1, base, U)
        kept[0] = 1
        _POWERS[int(base)] = kept = np.multiply.accumulate(kept)
    return kept[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in a row, and where each text starts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def parts_by_bytes(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about ``most`` bytes of text, at least one row each."""
    lengths = np.diff(text_bytes(batch[column])[1])
    part = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Sums of value * BASE ** position over every prefix; one longer than ``values``."""
    out = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of ``words`` words of each text.

    Words stand between white space and are compared with A-Z lower-cased. A text with fewer
    words has one shingle of them all, and one without words has none.
    """
    rows = pa.RecordBatch.from_arrays([texts], names=["text"])
    return [s for part in parts_by_bytes(rows, "text", CACHE_BYTES) for s in _shingle_sets(part["text"], words)]


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    data, at = text_bytes(texts)
    if not len(data):
        return [np.zeros(0, U)] * len(texts)
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    sums = prefix_hashes(BYTE_VALUE[LOWER][data])
    word = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts] + (ends - starts).astype(U))
    first = np.searchsorted(starts, at)
    padded = np.concatenate([word, np.zeros(words, U)])
    total = np.zeros(len(word), U)
    for k in range(words):
        total += padded[k : k + len(word)] * PLACES[k]
    last = first[1:] - words + 1
    short = np.flatnonzero((first[:-1] < first[1:]) & (last <= first[:-1]))
    for a, b in zip(first[short], first[short + 1], strict=True):
        total[a] = np.sum(word[a:b] * PLACES[: b - a])
    last[short] = first[short] + 1
    last = np.maximum(first[:-1], last)
    total = mix(total)
    return [distinct(total[a:b]) for a, b in zip(first, last, strict=False)]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; faster than NumPy's own for short arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]
