"""What a table's values say about its structure: keys, references, formats and misspellings.

Nothing about the tables is given beforehand.  All searches count values first, with
partial aggregates, and go on with distinct values only, so a value held by a third of
all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.keys import row_hash
from quarry.session import stored

MISSING = ("NULL", "")
#: A leading word and ``#``, as in ``Learner#``.
ID_PREFIX = r"^[A-Za-z]+#"
#: Share of a column's values that one shape must cover to be the usual one.
USUAL = 0.9
_SAMPLE = 1_000


# --- keys


def candidate_keys(rows: DataFrame, most: int = 3) -> list[tuple[tuple[str, ...], int]]:
    """Every smallest set of up to ``most`` columns that tells all distinct rows apart, with its
    number of rows that have a NULL in one of these columns.

    The search goes from single columns up.  A set that holds a key is passed over.  So is one
    within the columns in which two rows of a bounded sample agree: these two rows already
    show that it is no key.  Only the sets left over are counted, all of a size in one job.
    NULL equals NULL.
    """
    rows = stored(rows.distinct(), "distinct-rows")
    agreeing = _agreeing(rows)
    keys: list[frozenset[str]] = []
    for size in range(1, most + 1):
        open_sets = [
            s for s in map(frozenset, combinations(sorted(rows.columns), size))
            if not any(k <= s for k in keys) and not any(s <= a for a in agreeing)
        ]
        if not open_sets:
            continue
        # Sets without a repeated hash are keys.  Of the others, one repeated hash each is looked at: its rows
        # agree in the set, but for the rare case that two values share a hash, when all are compared.
        repeated = [
            rows.groupBy(row_hash(sorted(s)).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).select(F.lit(i).alias("i"), "hash")
            for i, s in enumerate(open_sets)
        ]
        hashes = {row["i"]: row["hash"] for row in reduce(DataFrame.unionByName, repeated).collect()}
        refuted = _repeating(rows, {i: (sorted(open_sets[i]), row_hash(sorted(open_sets[i])) == h) for i, h in hashes.items()})
        refuted |= _repeating(rows, {i: (sorted(open_sets[i]), F.lit(True)) for i in hashes.keys() - refuted})
        keys += [s for i, s in enumerate(open_sets) if i not in refuted]
    if not keys:
        return []
    with_null = [F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in k])).alias(str(i)) for i, k in enumerate(keys)]
    return [(tuple(sorted(k)), n) for k, n in zip(keys, rows.agg(*with_null).first(), strict=True)]


def _repeating(rows: DataFrame, sets: Mapping[int, tuple[list[str], Column]]) -> set[int]:
    """The numbers of the sets of columns in which two of the rows that meet the set's condition are equal."""
    if not sets:
        return set()
    found = [
        rows.where(condition).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).select(F.lit(i).alias("i"))
        for i, (columns, condition) in sets.items()
    ]
    return {row["i"] for row in reduce(DataFrame.unionByName, found).collect()}


def _agreeing(rows: DataFrame) -> list[frozenset[str]]:
    """The largest sets of columns in which two different rows of a sample are equal."""
    sample = rows.limit(_SAMPLE).collect()
    if len(sample) < 2:
        return []
    codes = np.array([np.unique([repr(v) for v in column], return_inverse=True)[1] for column in zip(*sample, strict=True)])
    one, two = np.triu_indices(len(sample), 1)
    masks = np.zeros(len(one), np.int64)
    for i, column in enumerate(codes):
        masks |= (column[one] == column[two]).astype(np.int64) << i
    found = [frozenset(c for i, c in enumerate(rows.columns) if m >> i & 1) for m in np.unique(masks).tolist()]
    return [s for s in found if not any(s < other for other in found)]


# --- texts of many tables


def text_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value) of every cell of a text column but NULL, ``NULL`` and ``''``."""
    parts = []
    for name, table in tables.items():
        texts = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts]))
        parts.append(table.select(F.lit(name).alias("table_name"), cells.alias("cell")).select("table_name", "cell.*"))
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull() & ~F.col("value").isin(*MISSING))


def table_references(tables: Mapping[str, DataFrame], prefix: str = ID_PREFIX, least: float = 0.5) -> DataFrame:
    """Columns whose values are found in a column of another table that holds each of its values once.

    (child_table, child_column, parent_table, parent_column, child_rows, orphans, orphan_share):
    at least the share ``least`` of the child's rows with a value find it in the parent.
    ``prefix`` is taken off values first.  An index from each value to the columns that hold
    it brings parents and children together.
    """
    cells = text_cells(tables).withColumn("value", F.regexp_replace("value", prefix, "")).where(~F.col("value").isin(*MISSING))
    held = stored(cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")), "value-index")
    columns = held.groupBy("table_name", "column_name").agg(F.sum("rows").alias("child_rows"), F.max("rows").alias("most"))
    columns = F.broadcast(stored(columns, "text-columns"))  # a row for each column
    parents = held.join(columns.where("most = 1").select("table_name", "column_name"), ["table_name", "column_name"]).select(
        "value", F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column")
    )
    met = held.join(parents, "value").where("table_name <> parent_table")
    found = met.groupBy("table_name", "column_name", "parent_table", "parent_column").agg(F.sum("rows").alias("found"))
    found = found.join(columns, ["table_name", "column_name"]).where(F.col("found") >= F.col("child_rows") * least)
    orphans = F.col("child_rows") - F.col("found")
    return found.select(
        F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"), "parent_table", "parent_column",
        "child_rows", orphans.alias("orphans"), (orphans / F.col("child_rows")).alias("orphan_share"),
    )


def column_formats(tables: Mapping[str, DataFrame], usual: float = USUAL) -> DataFrame:
    """The shapes of each text column's values, at the finest grain at which one shape covers the share ``usual``.

    ``exact`` writes 9 for a digit, A for a capital and a for another letter; ``length`` writes x
    for all of them; ``runs`` is ``exact`` with each run written once.  All else stays as it is.
    Columns without a usual shape are left out.  Coarser shapes are made from the exact ones,
    so values are read and grouped once.
    """
    exact = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", r"\p{Nd}", "9"), r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]", "a"), r"\p{Lu}", "A")
    shapes = text_cells(tables).groupBy("table_name", "column_name", exact.alias("exact")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("example")
    )
    grains = {
        "exact": F.col("exact"),
        "length": F.regexp_replace("exact", "[9Aa]", "x"),
        "runs": F.regexp_replace(F.regexp_replace(F.regexp_replace("exact", "9+", "9"), "A+", "A"), "a+", "a"),
    }
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("order"), F.lit(g).alias("grain"), s.alias("shape")) for i, (g, s) in enumerate(grains.items())]))
    shapes = shapes.select("table_name", "column_name", "rows", "example", each.alias("at")).groupBy(
        "table_name", "column_name", "at.order", "at.grain", "at.shape"
    ).agg(F.sum("rows").alias("shape_rows"), F.min("example").alias("example"))
    shapes = stored(shapes, "value-shapes")
    covered = shapes.groupBy("table_name", "column_name", "order").agg(F.sum("shape_rows").alias("all"), F.max("shape_rows").alias("most"))
    chosen = covered.where(F.col("most") >= F.col("all") * usual).groupBy("table_name", "column_name").agg(F.min(F.struct("order", "most")).alias("best"))
    chosen = F.broadcast(chosen.select("table_name", "column_name", "best.order", "best.most"))  # a row for each column
    return shapes.join(chosen, ["table_name", "column_name", "order"]).select(
        "table_name", "column_name", "grain", "shape", "shape_rows", (F.col("shape_rows") == F.col("most")).alias("usual"), "example"
    )


# --- misspellings


def near_spellings(values: DataFrame) -> DataFrame:
    """Values of one column that differ by one character inserted, removed or replaced.

    ``values`` has ``column_name`` and ``value``, a row for each use; NULL and ``''`` are no
    values.  Returns (column_name, value, suggestion, value_rows, suggestion_rows), where the
    suggestion is what more rows hold, or the smaller text.

    Each value is listed under itself and under all that is left when one character goes.  Two
    near values always meet in one of these places, and few others do, so no value is
    compared with all.
    """
    held = values.where("value IS NOT NULL AND value <> ''").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    held = stored(held, "spellings")
    left = F.transform(
        F.sequence(F.lit(1), F.char_length("value")),
        lambda i: F.xxhash64(F.concat(F.substring("value", F.lit(1), i - 1), F.substring("value", i + 1, F.char_length("value")))),
    )
    listed = held.select("*", F.explode(F.array_distinct(F.array_append(left, F.xxhash64("value")))).alias("place"))
    a, b = listed.alias("a"), listed.alias("b")
    same = (F.col("a.column_name") == F.col("b.column_name")) & (F.col("a.place") == F.col("b.place")) & (F.col("a.value") < F.col("b.value"))
    pairs = a.join(b, same).where(F.levenshtein("a.value", "b.value", 1) == 1)
    pairs = pairs.select("a.column_name", F.struct("a.value", "a.rows").alias("one"), F.struct("b.value", "b.rows").alias("two")).distinct()
    first: Column = F.col("one.rows") >= F.col("two.rows")
    better, worse = F.when(first, F.col("one")).otherwise(F.col("two")), F.when(first, F.col("two")).otherwise(F.col("one"))
    return pairs.select(
        "column_name", worse["value"].alias("value"), better["value"].alias("suggestion"), worse["rows"].alias("value_rows"), better["rows"].alias("suggestion_rows")
    )


def keys_of_tables(tables: Mapping[str, DataFrame], most: int = 3) -> Iterable[tuple[str, list[str], int]]:
    return ((name, list(columns), nulls) for name, table in tables.items() for columns, nulls in candidate_keys(table, most))
