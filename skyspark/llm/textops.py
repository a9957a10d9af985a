"""Hashes of the words and shingles in Arrow text columns, computed for whole batches at once.

All texts of a batch lie in one byte buffer. A running sum of byte values,
each weighted by a power of an odd number, gives the hash of any byte range
from two of its entries, so every word of the batch is hashed without a loop
over words. Words are separated by the ASCII white space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000  # text handled at once; a longer single text is handled alone
_BASE = 0x9E3779B97F4A7C15  # odd, so powers can be divided out again


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)  # weights of positions
BYTE_VALUES = mix(np.arange(1000, 1256, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()  # A-Z count as a-z
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
SHORT_WORD = 64  # bytes
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` positions."""
    return _powers(1 << max(21, int(n).bit_length()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the ``n + 1`` offsets of its texts; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each; one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


class Words(NamedTuple):
    """Words of a batch in order: hash, byte range, and the index of each text's first word (``n + 1`` entries)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def running_hash(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0][: len(data)], out=total[1:])
    return total


def range_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; equal bytes give equal hashes wherever they lie."""
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts])


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    solid = (data != 32) & (data - np.uint8(9) > 4)  # as IS_SPACE has it, without a lookup for each byte
    n = len(data)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """Words of all texts; with ``fold_case`` A-Z hash like a-z."""
    starts, ends, first = word_ranges(data, offsets)
    total = running_hash(data, FOLDED_VALUES if fold_case else BYTE_VALUES)
    return Words(range_hash(total, starts, ends), starts, ends, first)


def short_word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words, A-Z as a-z, from eight bytes at a time: several times as fast as ``words``, with other values.

    Long words are hashed by running sums, so a text without white space takes no longer.
    """
    folded = np.frombuffer(data.tobytes().translate(_FOLD) + bytes(8), np.uint8)
    eights = np.ndarray(len(data) + 1, np.uint64, folded, strides=(1,))  # the eight bytes from each place on
    sizes = ends - starts
    hashes = mix((eights[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * ODD[0])
    for done in range(8, SHORT_WORD, 8):
        more = np.flatnonzero(sizes > done)
        hashes[more] = mix(hashes[more] ^ (eights[starts[more] + done] & _FIRST_BYTES[np.minimum(sizes[more] - done, 8)]))
    long = np.flatnonzero(sizes > SHORT_WORD)
    if len(long):
        to = np.cumsum(sizes[long])
        hashes[long] = range_hash(running_hash(folded[ragged(starts[long], sizes[long])], BYTE_VALUES), to - sizes[long], to)
    return hashes


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and each text's first run.

    A text with fewer words, but at least one, has its whole word sequence as
    its only run; a text without words has none.
    """
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    begin = np.zeros(len(first), np.int64)
    np.cumsum(counts, out=begin[1:])
    out = np.zeros(begin[-1], np.uint64)
    if len(hashes) >= size:
        runs = np.zeros(len(hashes) - size + 1, np.uint64)
        for k in range(size):
            runs += hashes[k : len(runs) + k] * ODD[k]
        long = n_words >= size
        at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], counts)
        whole = np.repeat(long, counts)
        out[whole] = runs[at[whole]]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    for k in range(size - 1):
        on = short[n_words[short] > k]
        out[begin[on]] += hashes[first[on] + k] * ODD[k]
    out[begin[short]] += n_words[short].astype(np.uint64) * ODD[size]
    return mix(out), begin


def stable_order(values: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of integers, several times as fast where their range leaves room for the index."""
    n = len(values)
    low, high = (int(values.min()), int(values.max())) if n else (0, 0)
    bits = np.uint64(n.bit_length())
    if (high - low) >> (64 - int(bits)):
        return np.argsort(values, kind="stable")
    key = (values - values.dtype.type(low)).astype(np.uint64) << bits | np.arange(n, dtype=np.uint64)
    key.sort()
    return (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def sorted_within(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order by group, then by unsigned value, of rows that already lie group by group.

    One sort of the group, the upper bits of the value and the index does it, unless two
    values of a group agree in those bits.
    """
    n = len(values)
    last, index = int(group[-1]).bit_length() if n else 0, n.bit_length()
    if last + index > 48:
        return np.lexsort((values, group))
    upper, index = np.uint64(last), np.uint64(index)
    key = values >> (upper + index) << index | np.arange(n, dtype=np.uint64)
    if last:
        key |= group.astype(np.uint64) << (np.uint64(64) - upper)
    key.sort()
    order = (key & ((np.uint64(1) << index) - np.uint64(1))).astype(np.int64)
    key >>= index
    ordered = values[order]
    if np.any((key[1:] == key[:-1]) & (ordered[1:] != ordered[:-1])):
        return np.lexsort((values, group))
    return order


def first_places(hashes: np.ndarray) -> np.ndarray:
    """Where each distinct hash comes first, ascending."""
    order = sorted_within(np.zeros(len(hashes), np.int64), hashes)
    ordered = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.sort(order[new])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + counts[i] - 1`` of every i, in order."""
    ends = np.cumsum(counts)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - counts), counts)
