"""Removal of passages that repeat across documents, with a count-min prefilter.

A window is a run of neighbouring words.  Most windows of a corpus occur once,
and shuffling them all to find the few that repeat would cost several times
the text.  So a first pass counts windows in a sketch: each partition sends its
sparse counts, which are summed cell by cell.  A count-min sketch never counts
too few, so a window that it puts at one document is dropped at once, and none
that repeats is lost.  A second pass groups the rest exactly, by a 128-bit hash
of the words, and finds the first document of each.

The sketch counts a window by the smallest hash among its shorter runs of
words.  Equal windows have equal ones, so this too can only count too many, and
neighbouring windows mostly share it, which leaves a quarter of the entries.

The sketch has a fixed number of cells, so what is broadcast does not grow with
the corpus.  Results do not depend on that number: a sketch that is too small
lets more windows through to the exact pass.  With the default, few unrepeated
windows pass in a gigabyte of text, a quarter in two, and most in five or more:
from there on take a larger ``cells``, as far as executors can hold the sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import carried, restored, with_carried
from quarry.llm.words import Words, hash_ranges, hash_runs, hash_words, mixed, slices, words_of

#: Cells of one sketch row as a power of two: two rows of 2**27 bits are 32 MB to broadcast.
CELLS = 27
_ROWS = 2
#: Shares in which the sketch is summed.
_SHARES = 64
#: Entries that a partition gathers before it sends them.
_FLUSH = 1 << 22
_SECOND = np.uint64(0xA5A5A5A55A5A5A5A)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 13, cells: int = CELLS) -> DataFrame:
    """The documents without passages that an earlier document holds.

    A word goes if a window of ``window`` words that covers it also starts in a document
    with a smaller id.  Windows are judged on the input, so a passage stays exactly where
    its smallest id is.  The text keeps its white space; a removed word takes what follows
    it along.  Adds ``n_words`` (of the input) and ``n_removed``; columns of those names are
    replaced.

    A NULL text stays NULL and has no words; one shorter than a window loses nothing.  Rows
    that share an id do not remove each other's words.  A row with a NULL id keeps its text
    and removes nothing elsewhere.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_cells(docs.select(F.col(text).alias("text")), window, cells))

    def repeated(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, text and hashes of the words of each window that the sketch puts in two places or more."""
        hashes = hash_words(words)
        starts, texts, keys = _windows(words, hashes, window)
        bits, found = shared.value, np.ones(len(keys), bool)
        for cell in _cells(keys, cells):
            found &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return starts[found], texts[found], hashes

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                starts, texts, hashes = repeated(words_of(part.column(1)))
                one = hash_ranges(hashes, starts, starts + window)
                two = hash_ranges(mixed(hashes ^ _SECOND), starts, starts + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), part.column(0).take(pa.array(texts))],
                    ["one", "two", "id"],
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words = words_of(part.column(1))
                starts, texts, hashes = repeated(words)
                own = part.column(3)
                lengths = pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False)
                first_here = _within(np.repeat(np.arange(len(part)), lengths), own.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                gone = ~np.isin(_within(texts, hash_ranges(hashes, starts, starts + window)), first_here)
                gone &= part.column(2).is_valid().to_numpy(zero_copy_only=False)[texts]
                covered = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(covered, starts[gone], 1)
                np.add.at(covered, starts[gone] + window, -1)
                covered = np.cumsum(covered[:-1]) > 0
                removed = np.concatenate([[0], np.cumsum(covered)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        _without(words, covered, np.diff(removed), part.column(1)),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(np.diff(removed), pa.int64()),
                    ],
                    ["carried", "text", "n_words", "n_removed"],
                )

    rows = carried(docs, text, id=id)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.where("id IS NOT NULL").select("id", "text").mapInArrow(candidates, f"one long, two long, id {kind}")
    firsts = found.groupBy("one", "two").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("one").alias("own"))
    joined = rows.join(firsts, "id", "left").select("carried", "text", "id", "own")
    shape = with_carried(rows, "text string, n_words long, n_removed long")
    return restored(joined.mapInArrow(cut, shape), docs.columns, text, ["n_words", "n_removed"])


def _within(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes told apart by the text that they are in."""
    return mixed(texts.astype(np.uint64) + np.uint64(1)) ^ hashes


def _windows(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and sketch key of every window that lies in one text."""
    short = max(1, window - 5)
    runs = hash_runs(hashes, short)
    n = max(0, len(hashes) - window + 1)
    keys = runs[:n].copy()
    for k in range(1, window - short + 1):
        np.minimum(keys, runs[k : k + n], out=keys)
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.flatnonzero(texts[:n] == texts[window - 1 :])
    return starts, texts[starts], keys[starts]


def _cells(keys: np.ndarray, cells: int) -> list[np.ndarray]:
    """Each key's cell in each row of the sketch; the rows lie one after another."""
    keys = mixed(keys)  # a smallest hash is a small number: spread it again
    mask = np.uint64((1 << cells) - 1)
    return [((keys >> np.uint64(32 * row)) & mask).astype(np.int64) + (row << cells) for row in range(_ROWS)]


def _repeated_cells(texts: DataFrame, window: int, cells: int) -> np.ndarray:
    """A bit for each cell of the summed sketch: whether it counted two or more."""
    width = (_ROWS << cells) // _SHARES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, 0):
                words = words_of(part.column(0))
                _, inside, keys = _windows(words, hash_words(words), window)
                anew = np.ones(len(keys), bool)
                anew[1:] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
                held += _cells(keys[anew], cells)
                if sum(map(len, held)) >= _FLUSH:
                    yield share(held)
                    held = []
        if held:
            yield share(held)

    def share(held: list[np.ndarray]) -> pa.RecordBatch:
        cell, times = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(cell, np.arange(_SHARES + 1) * width)
        rows = [
            (i, (cell[a:b][times[a:b] == 1] - i * width).astype(np.uint32).tobytes(), (cell[a:b][times[a:b] > 1] - i * width).astype(np.uint32).tobytes())
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]
        return pa.RecordBatch.from_pylist([{"share": i, "once": x, "more": y} for i, x, y in rows], schema=sent)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, once, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                count = counts.setdefault(i, np.zeros(width, np.uint8))
                once = np.frombuffer(once, np.uint32)
                count[once] = np.minimum(count[once] + 1, 2)
                count[np.frombuffer(more, np.uint32)] = 2
        for i, count in counts.items():
            yield pa.RecordBatch.from_pydict({"share": pa.array([i], pa.int32()), "bits": [np.packbits(count > 1, bitorder="little").tobytes()]})

    sent = pa.schema([("share", pa.int32()), ("once", pa.binary()), ("more", pa.binary())])
    counted = texts.mapInArrow(count, "share int, once binary, more binary")
    summed = counted.repartition(_SHARES, "share").mapInArrow(add, "share int, bits binary")
    bits = np.zeros(_SHARES * width // 8, np.uint8)
    for row in summed.collect():
        bits[row["share"] * width // 8 : (row["share"] + 1) * width // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _without(words: Words, covered: np.ndarray, removed: np.ndarray, texts: pa.Array) -> pa.Array:
    """The texts without their covered words."""
    out = texts.to_pylist()
    raw = words.data.tobytes()
    for t in np.flatnonzero(removed).tolist():
        at, first, last = int(words.texts[t]), int(words.first[t]), int(words.first[t + 1])
        edges = np.flatnonzero(np.diff(covered[first:last].astype(np.int8), prepend=0, append=0)) + first
        pieces = []
        for begin, end in edges.reshape(-1, 2).tolist():
            pieces.append(raw[at : words.starts[begin]])
            at = int(words.starts[end]) if end < last else int(words.texts[t + 1])
        pieces.append(raw[at : words.texts[t + 1]])
        out[t] = b"".join(pieces).decode()
    return pa.array(out, pa.string())
