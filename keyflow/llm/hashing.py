"""Vectorised hashing of the words and word shingles of an Arrow string column.

Words are hashed straight from the column's bytes with a prefix polynomial, so no
Python string is made per word. A word is a run of bytes of one class, given as a
256-entry table; ``A``-``Z`` count as ``a``-``z``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_STEPS = np.random.default_rng(11).integers(1, 1 << 63, 5, dtype=np.uint64) | np.uint64(1)

#: Word bytes when words are separated by ASCII white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: Word bytes when only letters count: ASCII letters and every non-ASCII byte.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about ``most`` bytes together, and one row at least."""
    sizes = np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64)
    ends = np.cumsum(sizes)
    row = 0
    while row < len(column):
        past = ends[row - 1] if row else 0
        last = max(row + 1, int(np.searchsorted(ends, past + most, side="right")))
        yield row, last
        row = last


def word_hashes(column: pa.Array, word_bytes: np.ndarray, stem_bytes: int = 0) -> tuple[np.ndarray, ...]:
    """The hash of every word in order, and the number of words of each text (null: none).

    With ``stem_bytes`` the hashes of every word's first bytes, so many at most, come third.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(np.asarray(pc.binary_length(column), dtype=np.int64))
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8)
    if not len(data):
        return (np.empty(0, np.uint64), np.zeros(len(column), np.int64), *[np.empty(0, np.uint64)] * bool(stem_bytes))
    inside = word_bytes[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[0] = True
    breaks[ends] = True
    starts = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate(([False], inside[:-1]))))
    stops = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers, dtype=np.uint64)))
    backs = np.full(len(data), _BASE_INVERSE)
    backs[0] = 1
    np.multiply.accumulate(backs, out=backs)

    def hashed(stops: np.ndarray) -> np.ndarray:
        return mix((sums[stops] - sums[starts]) * backs[starts] + (stops - starts).astype(np.uint64))

    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return (hashed(stops), counts, *([hashed(np.minimum(stops, starts + stem_bytes))] if stem_bytes else []))


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word shingles.

    A text of one to four words has one shingle, its whole word sequence; a null
    text or one without words has none.
    """
    words, counts = word_hashes(column, NOT_SPACE)
    runs = np.zeros(max(0, len(words) - 4), np.uint64)
    for k in range(5):
        runs += words[k:k + len(runs)] * _STEPS[k]
    runs = mix(runs)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= 5:
            sets.append(np.unique(runs[at:at + n - 4]))
        elif n:
            short = (words[at:at + n] * _STEPS[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
        at += n
    return sets
