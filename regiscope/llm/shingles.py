"""Words and word shingles of many texts at a time, as 64-bit hashes in NumPy arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A text's shingles are
its distinct runs of ``width`` words; a text with fewer words has one shingle, all of it; a text
without words, or NULL, has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Byte classes: white space separates, everything else belongs to a word.
WORD = np.ones(256, np.uint8)
WORD[[9, 10, 11, 12, 13, 32]] = 0
#: What a byte adds to a hash, as written and with A-Z lower-cased.
AS_WRITTEN = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWERED = AS_WRITTEN.copy()
LOWERED[65:91] = LOWERED[97:123]


@lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and where each row starts (one entry more than rows)."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    column = column.fill_null("") if column.null_count else column
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def run_bounds(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of bytes of one class; class 0 separates runs, and no run crosses rows."""
    kinds = classes[data]
    cut = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=cut[1:-1])
    cut[bounds] = True
    return np.flatnonzero(cut[:-1] & (kinds > 0)), np.flatnonzero(cut[1:] & (kinds > 0)) + 1


def hash_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(int(BASE), max(21, len(data).bit_length()))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    shift = powers(int(BASE_INVERSE), max(21, (len(sums) - 1).bit_length()))[starts]
    return mixed((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


def word_hashes(
    column: pa.Array, classes: np.ndarray = WORD, values: np.ndarray = LOWERED
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each row's words start (one entry more than rows)."""
    data, bounds = text_buffer(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts, ends = run_bounds(data, bounds, classes)
    return span_hashes(hash_sums(data, values), starts, ends), np.searchsorted(starts, bounds)


def runs_of_words(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` neighbouring words."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        total = total * BASE + words[k : len(words) - width + 1 + k]
    return mixed(total + np.uint64(width))


def shingle_positions(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """The shingle hashes of each row in text order, repeats kept."""
    runs = runs_of_words(words, width) if len(words) >= width else np.zeros(0, np.uint64)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(runs[a : b - width + 1])
        else:
            out.append(runs_of_words(words[a:b], b - a) if b > a else runs[:0])
    return out


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    return [distinct_sorted(x) for x in shingle_positions(*word_hashes(column), width)]
