"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased first.  Texts are handled in
slabs of bounded size, so the work arrays stay small however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 19

_WHITE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_separators = np.zeros(256, dtype=bool)
_separators[list(_WHITE)] = True
# Everything in ASCII that is neither letter nor digit also ends a term.
_term_separators = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection, so different values stay different)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letter_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_codes = _letter_codes()
_powers = np.ones((1, 2), dtype=np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the base and of its inverse for positions 0 to size - 1."""
    global _powers
    if len(_powers) < size:
        table = np.empty((max(size, SLAB_BYTES + 1), 2), dtype=np.uint64)
        table[0] = 1
        table[1:, 0] = _BASE
        table[1:, 1] = _BASE_INVERSE
        grown = np.cumprod(table, axis=0, dtype=np.uint64)
        if size > 8 * SLAB_BYTES:     # one very long text: don't keep its table
            return grown
        _powers = grown
    return _powers


def slabs(texts: Iterable[bytes | None], limit: int = SLAB_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``limit`` bytes; a longer text comes alone."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text) + 1
    if part:
        yield part


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, the same wherever it stands; A-Z count as a-z."""
    powers = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_codes[data] * powers[:len(data), 0], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[starts, 1])


def slab_words(texts: list[bytes], terms: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slab in order, and the bounds of each text's words in them.

    ``terms``: cut at every ASCII character other than letters and digits, so that
    "word," and "(word)" count as "word".
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    gap = (_term_separators if terms else _separators)[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    hashes = span_hashes(data, starts, ends)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.concatenate(([0], np.searchsorted(starts, np.cumsum(lengths))))
    return hashes, bounds


def shingle_sets(texts: Iterable[bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words (or a null) has none.
    """
    factors = mix(np.arange(11, 11 + width, dtype=np.uint64))  | np.uint64(1)
    for part in slabs(texts):
        hashes, bounds = slab_words(part)
        if len(hashes) >= width:
            joined = hashes[:len(hashes) - width + 1] * factors[0]
            for i in range(1, width):
                joined += hashes[i:len(hashes) - width + 1 + i] * factors[i]
            joined = mix(joined)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            count = last - first
            if count >= width:
                found = np.sort(joined[first:last - width + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found if keep.all() else found[keep]
            elif count:
                # The number of words takes part: a short sequence never equals a full shingle.
                yield mix((hashes[first:last] * factors[:count]).sum(keepdims=True, dtype=np.uint64)
                          + np.uint64(count))
            else:
                yield np.empty(0, dtype=np.uint64)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A string column's texts as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type)
                       else pa.binary()).to_pylist()
