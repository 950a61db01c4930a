"""Quality rules for texts: a table of thresholds compiled into one projection.

Every measure is a Spark expression over the text, its words and its lines, and
every rule is a row of a table: a measure and the range that it may have.  All
rules are evaluated in the same pass, without user functions and without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import carried, restored

_SPACES = r"[\x20\x09-\x0D]+"
_WINDOW = 5

#: Very frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "on", "with", "as", "be", "at", "by", "this", "or", "an",
    "der", "die", "das", "und", "von", "zu", "den", "mit", "ein", "ist", "für", "auf", "des", "im",
    "le", "la", "les", "de", "et", "en", "un", "une", "du", "est", "pour", "que", "au", "dans", "sur",
    "el", "los", "y", "del", "se", "las", "por", "con", "para", "su", "una", "al",
)


class Threshold(NamedTuple):
    """A text fails if the measure is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Texts too short to judge, and texts that mostly repeat themselves.
BASE = (Threshold("n_words", least=10), Threshold("repeat_ratio", most=0.2))
#: Length, symbols, stop words and lines.
THRESHOLDS = (
    Threshold("mean_word_chars", least=2, most=15),
    Threshold("symbol_ratio", most=0.5),
    Threshold("stop_word_ratio", least=0.01),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(
    docs: DataFrame, text: str = "text", base: Sequence[Threshold] = BASE, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """The documents with their counts, ``base_failed``, ``kept`` and ``failed`` (the measures out of range).

    ``kept`` is true if neither a base rule nor another one fails.  A NULL text counts as
    empty: it has no words and fails the base rules.  Columns with the results' names are
    replaced.

    Counts: ``n_words`` (runs without white space), ``word_chars`` (their characters),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier one) and ``n_repeat_words`` (words inside a run of five that the text holds twice
    or more).
    """
    rows = carried(docs, text)
    # Each step uses results of the one before several times; Spark then computes them once.
    rows = rows.select(
        "*",
        F.array_remove(F.split(F.coalesce("text", F.lit("")), _SPACES), "").alias("words"),
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    rows = rows.withColumn("runs", _run_hashes("words"))
    rows = rows.withColumn("places", _places("runs"))
    rows = rows.withColumn("repeats", _repeats("places"))
    rows = rows.select(
        "carried", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered("repeats").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-*•]\s"))).alias("n_bullet_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"),
    )
    failed, base_failed = _failures([*base, *thresholds]), reduce(or_, map(_fails, base), F.lit(False))
    rows = rows.withColumns({"base_failed": base_failed, "failed": failed}).withColumn("kept", F.size("failed") == 0)
    return restored(rows, docs.columns, text, [*COUNTS, "base_failed", "kept", "failed"])


# --- measures and rules


def _measure(name: str) -> Column:
    ratios = {
        "mean_word_chars": ("word_chars", "n_words"),
        "repeat_ratio": ("n_repeat_words", "n_words"),
        "symbol_ratio": ("n_symbols", "word_chars"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    if name not in ratios:
        return F.col(name)
    part, whole = ratios[name]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def _fails(rule: Threshold) -> Column:
    value = _measure(rule.measure)
    low = value < rule.least if rule.least is not None else F.lit(False)
    return low | (value > rule.most) if rule.most is not None else low


def _failures(rules: Sequence[Threshold]) -> Column:
    """The measures that are out of range."""
    return F.array_compact(F.array(*[F.when(_fails(r), F.lit(r.measure)) for r in rules]))


# --- words in repeated runs


def _run_hashes(words: str) -> Column:
    """A hash of each run of five words, by its first word."""
    run = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW), lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(_WINDOW)])
    )
    return F.when(F.size(words) > _WINDOW, run).otherwise(F.array().cast("array<long>"))


def _places(runs: str) -> Column:
    """The runs' hashes and places in the order of the hashes, if any two are equal; else nothing."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    some = F.size(F.array_distinct(runs)) < F.size(runs)
    return F.when(some, placed).otherwise(F.array().cast("array<struct<hash:long,place:int>>"))


def _repeats(places: str) -> Column:
    """Where runs begin that the text holds twice or more, ascending."""
    placed = F.col(places)
    same = F.filter(
        places,
        lambda p, i: F.coalesce(p["hash"] == F.get(placed, i - 1)["hash"], F.lit(False))
        | F.coalesce(p["hash"] == F.get(placed, i + 1)["hash"], F.lit(False)),
    )
    return F.sort_array(F.transform(same, lambda p: p["place"]))


def _covered(repeats: str) -> Column:
    """The number of words in runs that begin at these places."""
    begins = F.col(repeats)
    new = F.transform(repeats, lambda at, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(begins, i + 1) - at, F.lit(_WINDOW))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)
