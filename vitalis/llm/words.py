"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A column of texts arrives from Arrow as one byte buffer. Word borders and word
hashes are computed over the whole buffer with array operations, so the cost
per text is small and nothing is decoded into Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone, whole.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(71).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Word hashes of consecutive texts; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``data``; ``offsets`` are
    those of the texts.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def byte_classes(fold_case: bool = True, punctuation: bool = True) -> np.ndarray:
    """What each byte counts as: 0 separates words, other values are word characters.

    White space (0x20 and 0x09-0x0D) always separates. ``fold_case`` reads A-Z
    as a-z. Without ``punctuation``, ASCII punctuation separates as well.
    """
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[65:91] += 32
    if not punctuation:
        table[[b for b in range(128) if not chr(b).isalnum()]] = 0
    table[[0x20, *range(0x09, 0x0E)]] = 0
    if punctuation:
        table[0] = 255  # a NUL is a word character here; byte 255 never occurs in UTF-8
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    kept = _POWERS.get(base)
    if kept is not None and len(kept) >= n:
        return kept
    made = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
    made[0] = 1
    np.multiply.accumulate(made, out=made)
    if len(made) <= 2 * CHUNK_BYTES:
        _POWERS[base] = made
    return made


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes together, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def span_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any stretches of ``values`` (bytes), given their starts and ends."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[values] * _powers(_BASE, n)[:n], out=total[1:])
    back = _powers(pow(_BASE, -1, 2**64), n)
    return lambda starts, ends: mix((total[ends] - total[starts]) * back[starts])


def hashed_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    """Hash every word of the texts that ``offsets`` mark in ``data``."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    n = len(data)
    if not n:
        none = np.empty(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64), data, offsets)
    folded = classes[data]
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = folded != 0
    fresh = np.ones(n + 1, dtype=bool)  # no word character of the same text stands before
    fresh[1:] = ~inside[:n]
    fresh[offsets[:-1]] = True
    starts = np.flatnonzero(inside & fresh)
    ends = np.flatnonzero(inside[:n] & (fresh[1:] | ~inside[1:])) + 1
    return Words(span_hashes(folded)(starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def words_of(column: pa.Array, classes: np.ndarray) -> Iterator[tuple[int, Words]]:
    """Chunks of a text column: the row of the first text, and the words of all its texts."""
    data, offsets = text_buffer(column)
    for first, last in chunks(offsets):
        yield first, hashed_words(data, offsets[first : last + 1], classes)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring words; the last ``length - 1`` words start none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)
