"""Word and shingle hashes of whole texts, computed on byte arrays.

Texts are UTF-8; only A-Z are lower-cased. A word is a maximal run of bytes
that the given table marks, so hashing never builds a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes of words that white space separates.
BLANK_SEPARATED = np.ones(256, dtype=bool)
BLANK_SEPARATED[[9, 10, 11, 12, 13, 32]] = False

# Bytes of words made of ASCII letters, ASCII digits and every other character outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = np.uint64(0x5851F42D4C957F2D)
_BASE_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, up to ``size`` of them."""
    global _powers
    if len(_powers[0]) < size:
        steps = np.full(max(size, 1 << 16), 1, np.uint64)
        tables = []
        for factor in (_BASE, _BASE_INVERSE):
            steps[1:] = factor
            tables.append(np.cumprod(steps))
        _powers = tuple(tables)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start byte and end byte of each word of ``text``."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    bounds = np.flatnonzero(np.diff(inside))
    starts, ends = bounds[0::2], bounds[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[_LOWER[data]] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : len(words) - size + 1 + k]
    return mix(total)


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """The distinct runs of ``shingle`` blank-separated words of a text, as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(text or b"", BLANK_SEPARATED)[0], shingle))


def set_id(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of hashes."""
    return b"".join(int(np.sum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)).to_bytes(8, "big")
                    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344))


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes, one at a time."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (value.as_py() for value in column.cast(kind))
