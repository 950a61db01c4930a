"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  A run of three
letters is bound into one vector by multiplying the letters' vectors, each
rotated by its place in the run, and a text is the sum of its runs' vectors.
Vectors of different runs are nearly orthogonal, so texts that use the same
runs point the same way whatever their length.  A language is the mean
direction of sample texts; a new text gets the language at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import carried, column, restored, with_carried
from quarry.operators.integrate import checked_broadcast
from quarry.session import stored

UNKNOWN = "und"
#: Texts per language that the profiles are learned from, on average.
SAMPLE = 3_000
_WIDTH = 512
#: Vectors of letter runs that a worker remembers.
_REMEMBERED = 1 << 15


@dataclass(frozen=True)
class Profiles:
    """Names of the learned languages and, row by row, their unit vectors."""

    names: list[str]
    vectors: np.ndarray


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Profiles:
    """Profiles of every value of ``lang`` but NULL and ``und``, which name no language.

    A language with more than ``sample`` texts is learned from about that many, drawn row by
    row, so copies of one text count as often as any others.  Texts without a letter teach nothing.
    """
    rows = labelled.select(column(text).alias("text"), column(lang).cast("string").alias("lang")).where(
        F.col("text").isNotNull() & (F.col("lang") != UNKNOWN)
    )
    sizes = checked_broadcast(stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages"))
    drawn = rows.withColumn("draw", F.rand(11)).join(sizes, "lang").where(F.col("draw") * F.col("n") < sample).select("lang", "text")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for name, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                vector = text_vector(value)
                if vector is not None:
                    sums[name] = sums.get(name, 0) + vector
            vectors = pa.array([v.astype(np.float32) for v in sums.values()], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], ["lang", "vector"])

    summed = drawn.mapInArrow(profile, "lang string, vector array<float>").select("lang", F.posexplode("vector").alias("at", "x"))
    totals: dict[str, np.ndarray] = {}
    for name, at, x in summed.groupBy("lang", "at").agg(F.sum("x")).collect():  # as many rows for each language as vectors are wide
        totals.setdefault(name, np.zeros(_WIDTH))[at] = x
    names = sorted(totals)
    vectors = np.array([totals[n] / np.linalg.norm(totals[n]) for n in names]).reshape(-1, _WIDTH)
    return Profiles(names, vectors.astype(np.float32))


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the cosine to that language's profile (0 if negative).

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text when
    nothing was learned.  Of equally near languages the first by name is taken.  Columns with
    the results' names are replaced.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch.column(1).to_pylist():
                vector = text_vector(value or "") if profiles.names else None
                if vector is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    cosines = profiles.vectors @ vector
                    best = int(np.argmax(cosines))
                    names.append(profiles.names[best])
                    scores.append(float(np.clip(cosines[best], 0, 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["carried", "text", "lang_pred", "score"]
            )

    rows = carried(docs, text)
    shape = with_carried(rows, "text string, lang_pred string, score double")
    return restored(rows.mapInArrow(predict, shape), docs.columns, text, ["lang_pred", "score"])


def text_vector(text: str) -> np.ndarray | None:
    """The unit vector of a text, or None if it has no letter."""
    letters = _folding()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    if not letters.any():
        return None
    gap = letters == 0
    letters = letters[~(gap & np.concatenate([[False], gap[:-1]]))]  # one gap between words, whatever stood there
    letters = np.concatenate([[0], letters, [0]]).astype(np.int64)
    runs, times = np.unique((letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:], return_counts=True)
    vector = np.zeros(_WIDTH, np.float32)
    for at in range(0, len(runs), _REMEMBERED // 2):  # a text can have any number of different runs
        piece = slice(at, at + _REMEMBERED // 2)
        vector += times[piece].astype(np.float32) @ _run_vectors(runs[piece])
    length = np.linalg.norm(vector)
    return vector / length if length else None


@lru_cache(1)
def _folding() -> np.ndarray:
    """By code point: the lower-case letter's code point, or 0 if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


@lru_cache(1 << 15)
def _letter(code: int) -> np.ndarray:
    return np.random.Generator(np.random.Philox(key=code)).choice(np.array([-1, 1], np.float32), _WIDTH)


_known = np.empty(0, np.int64)
_vectors = np.empty((0, _WIDTH), np.float32)


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vectors of sorted runs of three letters."""
    global _known, _vectors
    new = np.setdiff1d(runs, _known, assume_unique=True)
    if len(new):
        if len(_known) + len(new) > _REMEMBERED:
            _known, _vectors, new = _known[:0], _vectors[:0], runs
        mask = (1 << 21) - 1
        letters, at = np.unique(np.concatenate([new >> 42, new >> 21 & mask, new & mask]), return_inverse=True)
        table = np.array([_letter(c) for c in letters.tolist()])
        first, second, third = at.reshape(3, -1)
        bound = np.roll(table, 2, axis=1)[first] * np.roll(table, 1, axis=1)[second] * table[third]
        at = np.searchsorted(_known, new)
        _known, _vectors = np.insert(_known, at, new), np.insert(_vectors, at, bound, axis=0)
    return _vectors[np.searchsorted(_known, runs)]
