"""Audit of how the sources of a language differ in the words that they use.

Every pair of sources is compared over all terms of their language.  Most terms
occur in few sources, so a source is held as sorted arrays of term ids and
counts, without the terms that it lacks.  For each unordered pair the two
sources' arrays meet and are merged: each id of the shorter array is searched in
the longer one from where the last one was, which prices the terms that both
have; then those that one side has, and all that neither has at once.  The value
is the same seen from either side.

Terms are dealt to blocks of bounded size.  Arrays are made and merged per block
and their values added up, so neither a large vocabulary nor a source with a
third of all texts falls to one task.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import floordiv

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import column
from quarry.llm.words import slices
from quarry.session import stored

#: Shares are counted in billionths.
_FINE = 100_000
_COARSE = 10_000
#: Terms of a block, on average.
_BLOCK = 1 << 13

#: By byte, the lower-case byte of a term, or 0: terms are runs of the letters A to Z and of all that is not ASCII.
_FOLDED = np.zeros(256, np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[128:] = np.arange(128, 256)


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = 10, top: int = 10, block: int = _BLOCK
) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source of a language is from the others, and why.

    A language's terms are those in ``least`` of its documents or more.  The share of a term in
    a source is ``1 + 1e9 * (count + 2) // (total + 2 * terms)``, where ``total`` counts all
    terms there; two shares p and q differ by ``(p - q)**2 // (p + q)``.

    Rows of part ``pair`` name another source of the same language, with the sum over all its
    terms.  Rows of part ``term`` name the ``top`` terms that the source has more of than the
    whole language, with their differences.  ``rank`` counts from 1 by falling value, ties by
    item.  NULL in any column counts as an empty text; a source without terms has all its
    pairs; a language without terms has pairs of value 0; an empty table gives no rows.  Totals
    up to 9e13 terms are exact.
    """
    texts = docs.select(*[F.coalesce(column(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = texts.mapInArrow(_counted, "lang string, source string, term string, count long, docs long")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "source-terms")
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("all")).where(F.col("docs") >= least)
    terms = stored(terms.select("lang", "term", "all"), "language-terms")
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("lang_total"))
    kept = stored(counts.select("lang", "source", "term", "count").join(terms, ["lang", "term"]), "kept-terms")

    groups = texts.select("lang", "source").distinct().join(sizes, "lang", "left").join(
        kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left"
    )
    groups = stored(groups.na.fill(0, ["terms", "lang_total", "total"]), "sources")
    pairs = _pairs(_arrays(kept, terms, groups, block), groups)
    ranked = _top_terms(kept, groups, top).unionByName(_ranked(pairs, "pair"))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in a source, and in how many documents, slice by slice.

    A slice takes some twenty times its size, as every letter and every term has entries in several arrays.
    """
    for batch in batches:
        for part in slices(batch, 2):
            found, texts = terms_of(part.column(2))
            words = found.dictionary_encode()
            names = [part.column(c).dictionary_encode() for c in (0, 1)]
            langs, sources = (n.indices.to_numpy().astype(np.int64) for n in names)
            groups, own = np.unique(langs * len(part) + sources, return_inverse=True)
            width = max(1, len(words.dictionary))
            codes = words.indices.to_numpy().astype(np.int64)
            places, times = np.unique(texts * width + codes, return_counts=True)  # a term in a document
            at, term = np.divmod(places, width)
            keys, into = np.unique(own[at] * width + term, return_inverse=True)
            group, term = np.divmod(keys, width)
            lang, source = np.divmod(groups[group], max(1, len(part)))
            sums = np.bincount(into, times, len(keys)).astype(np.int64), np.bincount(into, minlength=len(keys))
            yield pa.RecordBatch.from_arrays(
                [
                    names[0].dictionary.take(pa.array(lang)), names[1].dictionary.take(pa.array(source)),
                    words.dictionary.take(pa.array(term)).cast(pa.string()), *map(pa.array, sums),
                ],
                ["lang", "source", "term", "count", "docs"],
            )


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a string column without NULL, in their order, and the row of each."""
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    folded = _FOLDED[np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = folded > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[bounds < len(folded)]
    begins[edges] = inside[edges]  # a term ends with its text
    starts = np.flatnonzero(begins)
    ends = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(folded[inside])])
    return terms, np.searchsorted(bounds, starts, "right") - 1


def _share(count, total, terms, div: Callable = floordiv):
    """A term's share in billionths, for numpy arrays or, with their ``div``, for columns."""
    most = total + terms * 2
    rest = count + 2
    whole = div(rest, most)
    rest = (rest - whole * most) * _FINE  # in two steps, so that no product leaves 64 bits
    high = div(rest, most)
    return (whole * _FINE + high) * _COARSE + div((rest - high * most) * _COARSE, most) + 1


def _difference(p, q, div: Callable = floordiv):
    return div((p - q) * (p - q), p + q)


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _arrays(kept: DataFrame, terms: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """Of every source and block of terms: ``ids``, ascending, and ``counts``; both empty where it has none."""
    blocks = F.floor(F.col("terms") / block).cast("int") + 1
    sizes = groups.select("lang", blocks.alias("blocks")).distinct()
    placed = terms.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    placed = placed.select("lang", "term", "block", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")).alias("id"))
    held = kept.join(placed, ["lang", "term"]).groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("held"))
    every = groups.select("lang", "source", "terms", "total", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    return stored(
        every.join(held, ["lang", "source", "block"], "left").select(
            "lang", "source", "block", "terms", "total",
            F.coalesce("held.id", F.array().cast("array<int>")).alias("ids"),
            F.coalesce("held.count", F.array().cast("array<long>")).alias("counts"),
        ),
        "source-arrays",
    )


def _pairs(arrays: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, total_a, total_b = (batch.column(c).to_numpy() for c in (3, 4, 5))
            lists = [_pieces(batch.column(c)) for c in (6, 7, 8, 9)]
            found = [merged(*own, n, a, b) for *own, n, a, b in zip(*lists, terms.tolist(), total_a.tolist(), total_b.tolist(), strict=True)]
            values, seen = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(values, pa.int64()), pa.array(seen, pa.int64())],
                ["lang", "one", "two", "terms", "total_one", "total_two", "value", "seen"],
            )

    a, b = arrays.alias("a"), arrays.alias("b")
    met = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.block") == F.col("b.block")) & (F.col("a.source") < F.col("b.source")))
    met = met.select(
        "a.lang", F.col("a.source").alias("one"), F.col("b.source").alias("two"), "a.terms", F.col("a.total").alias("total_one"),
        F.col("b.total").alias("total_two"), F.col("a.ids"), F.col("a.counts"), F.col("b.ids").alias("ids_two"), F.col("b.counts").alias("counts_two"),
    )
    keys = "lang string, one string, two string, terms long, total_one long, total_two long"
    sums = met.mapInArrow(merge, f"{keys}, value long, seen long").groupBy("lang", "one", "two", "terms", "total_one", "total_two").agg(
        F.sum("value").alias("value"), F.sum("seen").alias("seen")
    )
    none = [_share(F.lit(0).cast("long"), F.col(t), F.col("terms"), _whole) for t in ("total_one", "total_two")]
    absent = F.when(F.col("terms") > F.col("seen"), (F.col("terms") - F.col("seen")) * _difference(*none, _whole)).otherwise(0)
    sums = stored(sums.select("lang", "one", "two", (F.col("value") + absent).alias("value")), "source-pairs")
    return sums.select("lang", F.col("one").alias("source"), F.col("two").alias("item"), "value").unionByName(
        sums.select("lang", F.col("two").alias("source"), F.col("one").alias("item"), "value")
    )


def merged(
    ids: np.ndarray, counts: np.ndarray, other_ids: np.ndarray, other_counts: np.ndarray, terms: int, total: int, other_total: int
) -> tuple[int, int]:
    """The differences of all terms that one of two sources has, added up, and how many these are."""
    if len(ids) > len(other_ids):
        return merged(other_ids, other_counts, ids, counts, terms, other_total, total)
    if not len(other_ids):
        return 0, 0
    own, other = _share(counts, total, terms), _share(other_counts, other_total, terms)
    none, other_none = _share(0, total, terms), _share(0, other_total, terms)
    at = np.searchsorted(other_ids, ids)
    both = other_ids[np.minimum(at, len(other_ids) - 1)] == ids
    alone = np.ones(len(other_ids), bool)
    alone[at[both]] = False
    value = _difference(own[both], other[at[both]]).sum() + _difference(own[~both], other_none).sum() + _difference(other[alone], none).sum()
    return int(value), len(ids) + int(alone.sum())


def _pieces(lists: pa.Array) -> list[np.ndarray]:
    return np.split(lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]) if len(lists) else []


def _top_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    own = kept.join(groups, ["lang", "source"])
    shares = own.select(
        "lang", "source", F.col("term").alias("item"),
        _share(F.col("count"), F.col("total"), F.col("terms"), _whole).alias("p"),
        _share(F.col("all"), F.col("lang_total"), F.col("terms"), _whole).alias("q"),
    )
    return _ranked(shares.where("p > q").withColumn("value", _difference(F.col("p"), F.col("q"), _whole)), "term").where(F.col("rank") <= top)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
