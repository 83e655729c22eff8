"""Vectorised word and shingle hashing over Arrow text columns.

Texts stay in their UTF-8 Arrow buffers: words are found and hashed for many
documents at once with numpy, without a Python object per word. Words are
maximal runs of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# ASCII characters other than letters and digits: cuts words free of their punctuation.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range, from one running sum."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class TextSlice(NamedTuple):
    """Neighbouring texts of one column: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order; text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Whole texts of a string column, cut into slices of about ``max_bytes``; null counts as empty."""
    column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def find_words(part: TextSlice, between: np.ndarray = SPACE) -> Words:
    """Word positions (bytes within the slice) and 64-bit word hashes; ``between`` marks bytes outside words."""
    inside = np.zeros(len(part.data) + 1, bool)
    inside[:-1] = ~between[part.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = part.bounds[:-1]
    starts[cuts] = inside[cuts]
    starts[-1] = False
    at = np.flatnonzero(starts)
    stops = inside[:-1] & ~inside[1:]
    inner = part.bounds[1:][np.diff(part.bounds) > 0] - 1
    stops[inner] = inside[inner]
    ends = np.flatnonzero(stops) + 1
    return Words(range_hashes(_VALUES[part.data], at, ends), np.searchsorted(at, part.bounds), at, ends)


def beginnings(part: TextSlice, words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of every word; of a shorter word, its own hash."""
    return range_hashes(_VALUES[part.data], words.starts, np.minimum(words.starts + size, words.ends))


def shingle_hashes(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the bounds of each text's runs.

    A text with fewer words has one run of all its words; one without words has none.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], runs))
    return range_hashes(words.hashes, starts, ends), bounds


def shingle_sets(part: TextSlice, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and their bounds."""
    hashes, bounds = shingle_hashes(find_words(part), size)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


class TextWords(NamedTuple):
    """Words of a column of texts as numbers into ``distinct``; text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.StringArray


def text_words(column: pa.Array) -> TextWords:
    """Every maximal run of characters other than ASCII white space, as it is written; null counts as empty."""
    split = pc.ascii_split_whitespace(column.fill_null(""))
    words = split.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    real = codes != pc.index(words.dictionary, "").as_py()
    bounds = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy()]
    return TextWords(codes[real].astype(np.int64), bounds, words.dictionary)


def column_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First text and number of texts of each slice of about ``max_bytes``; texts are never cut."""
    for part in text_slices(column, max_bytes):
        yield part.first, len(part.bounds) - 1
