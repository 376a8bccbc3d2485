"""Words and word sequences of Arrow text columns, hashed in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are handled as UTF-8 bytes, many at a
time, so no Python loop runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Whole texts are handled together up to about this many bytes; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _ensure_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def release_memory() -> None:
    """Give freed memory back to the system where its C library can; later stages use the same worker process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


@dataclass
class Texts:
    """The bytes of some texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts: byte range, hash, and ``bounds[i]:bounds[i + 1]`` for those of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of whole texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        high = min(high, len(column))
        yield Texts(low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Words of the texts; ``lower`` hashes A-Z as a-z."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    space = _SPACE[data]
    edge = np.ones(n + 1, bool)
    edge[1:] = np.concatenate([space[:-1], [True]]) if n else True
    edge[offsets] = True
    start = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[n] = True
    edge[offsets] = True
    end = np.flatnonzero(~space & edge[1:]) + 1
    _ensure_powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_BYTE[_LOWER] if lower else _BYTE)[data] * _powers[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * _inverses[start] + (end - start).astype(np.uint64))
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def _combine(x: np.ndarray, n: int, join) -> np.ndarray:
    """``join`` over every n consecutive values, by doubling; join(a, b, length of b)."""
    done, width, part, size = None, 0, x, 1
    while True:
        if n & size:
            done, width = (part, size) if done is None else (join(part[:len(part) - width], done[size:], width), width + size)
        size *= 2
        if size > n:
            return done
        half = size // 2
        part = join(part[:len(part) - half], part[half:], half) if len(part) > half else part[:0]
        if not len(part):
            return part


def sequence_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``n`` consecutive words, over text ends too (see ``inside``)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    base = (0xD1342543DE82EF95 + 2 * seed * 0x5851F42D4C957F2D) % (1 << 64)
    own = mix(hashes + np.uint64((seed * _BASE + 1) % (1 << 64)))
    return mix(_combine(own, n, lambda a, b, k: a * np.uint64(pow(base, k, 1 << 64)) + b))


def lowest(x: np.ndarray, n: int) -> np.ndarray:
    """Least of every n consecutive values."""
    return _combine(x, n, lambda a, b, _: np.minimum(a, b)) if len(x) >= n else x[:0]


def highest(x: np.ndarray, n: int) -> np.ndarray:
    """Greatest of every n consecutive values."""
    return _combine(x, n, lambda a, b, _: np.maximum(a, b)) if len(x) >= n else x[:0]


def inside(bounds: np.ndarray, n: int) -> np.ndarray:
    """For each start of n consecutive words: whether they all lie in one text."""
    total = int(bounds[-1])
    if total < n:
        return np.zeros(0, bool)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(total - n + 1) + n <= ends[:total - n + 1]


@dataclass
class ShingleSets:
    """Shingle hashes of some texts; those of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    commonness: np.ndarray | None = None


def word_cells(hashes: np.ndarray, bits: int = 16) -> np.ndarray:
    """A cell of a table of ``2 ** bits`` for each word."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def shingle_sets(column: pa.Array, size: int, word_commonness: np.ndarray | None = None) -> Iterator[ShingleSets]:
    """Hashed shingles of ``size`` words (A-Z read as a-z) of every text, in runs of texts.

    A text of fewer words has its whole word sequence as its one shingle.  The
    hashes of a text are sorted and distinct.  With a table of word
    commonness by cell, a shingle's commonness is the sum over its words.
    """
    # Sorting the shingles takes several times the memory of the words alone.
    for texts in text_slices(column, SLICE_BYTES // 2):
        words = split_words(texts, lower=True)
        counts = np.diff(words.bounds)
        real = inside(words.bounds, size)
        hashes = sequence_hashes(words.hash, size)[real]
        text = words.text_of()[:len(real)][real]
        for n in range(1, size):
            short = np.flatnonzero(counts == n)
            if len(short):
                hashes = np.append(hashes, sequence_hashes(words.hash, n, seed=100 + n)[words.bounds[short]])
                text = np.append(text, short)
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        text, hashes = text[new], hashes[new]
        common = None
        if word_commonness is not None:
            own = np.concatenate([np.zeros(1, np.int64), np.cumsum(word_commonness[word_cells(words.hash)], dtype=np.int64)])
            sums = (own[size:] - own[:-size])[:len(real)][real] if len(real) else own[:0]
            common = np.append(sums, np.zeros(len(order) - len(sums), np.int64))[order][new]
        yield ShingleSets(texts.first_row, hashes, np.searchsorted(text, np.arange(len(texts) + 1)), common)
