"""Words of texts as arrays of 64-bit hashes, computed for whole Arrow columns at once.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
No Python object is made per word: hashes come from prefix sums over the column's
byte buffer, so a task's cost is a few passes over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Bytes hashed at a time: the temporary arrays hold eight bytes for each of them.
PIECE = 1 << 19
# Longer words are hashed one by one.
LONG_WORD = 1 << 15

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(a * _ODD + b)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_POWER = _powers(_BASE, PIECE + LONG_WORD)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE + LONG_WORD)


def byte_values(classes: np.ndarray | None = None) -> np.ndarray:
    """The value that each byte adds to a word's hash; bytes of one class add the same."""
    return _BYTE if classes is None else _BYTE[classes]


def _folded() -> np.ndarray:
    classes = np.arange(256)
    classes[65:91] += 32
    return classes


EXACT = byte_values()
FOLDED = byte_values(_folded())  # A-Z count as a-z


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins (one more for the end); null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(at[0]), int(at[-1])) if len(at) else (0, 0)
    bytes_ = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.empty(0, np.uint8)
    return bytes_, at.astype(np.int64) - first


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends in ``data``, and the first word of each text.

    ``at`` has the texts' beginnings and, last, the end of the last text."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(WHITE_SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = at[:-1][at[:-1] < at[1:]]  # a text begins here: so does its word, if it has one here
    begins[edges] = inside[edges]
    stops = inside[:-1] & ~inside[1:]
    last = edges[1:] - 1
    stops[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return start, end, np.searchsorted(start, at)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A hash of the bytes from each ``start`` to its ``end``; spans are in order and apart."""
    out = np.empty(len(start), np.uint64)
    long = end - start > LONG_WORD
    i = 0
    while i < len(start):
        if long[i]:
            word = values[data[start[i] : end[i]]].tobytes()
            out[i] = xxhash.xxh3_64_intdigest(word)
            i += 1
            continue
        j = max(i + 1, int(np.searchsorted(start, start[i] + PIECE)))
        if long[i:j].any():
            j = i + int(np.argmax(long[i:j]))
        low = start[i]
        piece = values[data[low : end[j - 1]]]
        piece *= _POWER[: len(piece)]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=total[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * _INVERSE[a])
        i = j
    return out


def word_hashes(texts: pa.Array, values: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and the first word of each text (and the end)."""
    data, at = text_bytes(texts)
    start, end, first = word_spans(data, at)
    return hash_spans(data, start, end, values), first


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` consecutive words: ``len(hashes) - n + 1`` of them.

    Runs double in length; the last step joins two that overlap."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    size, out = 1, hashes
    while size * 2 <= n:
        out = chain(out[: len(out) - size], out[size:])
        size *= 2
    return out if size == n else chain(out[: len(hashes) - n + 1], out[n - size :][: len(hashes) - n + 1])
