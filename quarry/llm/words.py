"""Words of many texts at once: byte ranges in an Arrow column, and hashes of words and word runs.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything works on the column's own UTF-8 buffer
with numpy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20_240)
_BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64)
#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Values hashed at once; bounds the working arrays whatever the length of a text.
_BLOCK = 1 << 20


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts: word i is ``data[starts[i]:ends[i]]``; text t holds the
    words ``first[t]`` to ``first[t + 1]`` and the bytes ``texts[t]`` to ``texts[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    texts: np.ndarray


def words_of(column: pa.Array) -> Words:
    """The words of a string column; a NULL text has none."""
    column = column.cast(pa.large_string()).fill_null("")
    texts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[texts[0] : texts[-1]]
    texts = texts - texts[0]
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    begins, stops = space[:-1] & ~space[1:], ~space[:-1] & space[1:]
    cuts = texts[(texts > 0) & (texts < len(data))]  # a word ends where its text ends
    begins[cuts] |= ~space[cuts + 1]
    stops[cuts] |= ~space[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, texts), texts)


def slices(batch: pa.RecordBatch, column: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``most`` bytes of text; a longer text is a piece of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin = size = 0
    for row, length in enumerate(lengths.tolist()):
        if size and size + length > most:
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length
    if len(batch) > begin:
        yield batch.slice(begin)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over all others, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of values: equal ranges, equal hashes, wherever they lie.

    Polynomials modulo 2**64, read off running sums: the cost does not depend on how much
    ranges overlap.  Starts and ends must ascend.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        piece = values[base : ends[upto - 1]]
        if piece.dtype == np.uint8:
            piece = _BYTE_VALUES[piece]
        powers = _powers(_BASE, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * powers[:-1], out=sums[1:])
        here = starts[at:upto] - base
        out[at:upto] = (sums[ends[at:upto] - base] - sums[here]) * _powers(_INVERSE, len(piece))[here]
        at = upto
    return mixed(out)


def hash_words(words: Words) -> np.ndarray:
    return hash_ranges(words.data, words.starts, words.ends)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` neighbouring words, by its first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return hash_ranges(hashes, starts, starts + length)
