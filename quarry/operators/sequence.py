"""Changes between consecutive rows of ordered groups, without a per-group window.

A window over a group sorts the whole group in one task, so a group holding a
third of all rows would stall the job.  Here the rows are first range-partitioned
on (group, order): the boundaries come from a sample, so a large group is
spread over many ranges.  Each row is tagged with its range, and the window
runs per (group, range): every piece of a hot group is its own small task.
Consecutive pieces of one group are stitched together from their first and
last rows only (two rows per piece), with a second, tiny window per group.
Everything stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def value_changes(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """(from_value, to_value, changes): how often ``value`` changes between consecutive rows
    of the same group, rows ordered by ``order`` ascending with NULLs first.

    NULL is a value different from any text; NULL group parts compare equal.
    """
    group, order = list(group), list(order)
    sort = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    needed = list(dict.fromkeys([*group, *order, value]))
    # Stored, since both the pieces and their ends are read from it and must agree on the boundaries.
    ranged = stored(df.select(*needed).repartitionByRange(*sort).withColumn("__piece", F.spark_partition_id()), "ranges")
    piece = Window.partitionBy(*group, "__piece").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    whole_piece = Window.partitionBy(*group, "__piece")
    numbered = ranged.select(
        *group,
        "__piece",
        F.col(value).alias("__v"),
        F.lag(value).over(piece).alias("__before"),
        F.row_number().over(piece).alias("__n"),
        F.count(F.lit(1)).over(whole_piece).alias("__size"),
    )
    inner = numbered.where((F.col("__n") > 1) & ~F.col("__v").eqNullSafe(F.col("__before"))).select(
        F.col("__before").alias("from_value"), F.col("__v").alias("to_value")
    )
    ends = numbered.where((F.col("__n") == 1) | (F.col("__n") == F.col("__size"))).select(
        *group, "__piece", "__n", "__size", "__v"
    )
    along = Window.partitionBy(*group).orderBy("__piece", "__n")
    stitched = ends.select(
        "__piece", "__n", "__size", "__v",
        F.lead("__v").over(along).alias("__next"),
        F.lead("__n").over(along).alias("__next_n"),
        F.lead("__piece").over(along).alias("__next_piece"),
    )
    across = stitched.where(
        (F.col("__n") == F.col("__size"))
        & (F.col("__next_piece") > F.col("__piece"))
        & (F.col("__next_n") == 1)
        & ~F.col("__v").eqNullSafe(F.col("__next"))
    ).select(F.col("__v").alias("from_value"), F.col("__next").alias("to_value"))
    return inner.unionByName(across).groupBy("from_value", "to_value").agg(F.count(F.lit(1)).alias("changes"))


def in_force(rows: DataFrame, versions: DataFrame, group: str, at: str, version: str, large: int = 1_000_000) -> DataFrame:
    """``rows`` with a further column ``version``: what was in force in their ``group`` at the time ``at``.

    ``versions`` has ``group`` and the struct ``version``, whose first field is the time it
    begins; NULL is earlier than any time.  In force is the latest version that begins no
    later than ``at``, or the earliest where all begin later.  Rows and versions meet in one
    shuffle by group.  A group with more than ``large`` of them is cut into slices of time, which
    take what the slices before them leave in force, so no such group falls to one task.
    """
    begins = versions.select(version).schema[0].dataType.names[0]
    rows = rows.where(F.col(group).isNotNull())
    versions = stored(versions.where(F.col(group).isNotNull()).withColumn("__at", F.col(f"{version}.{begins}")), "versions")
    cuts = F.broadcast(_time_cuts(versions.select(group, "__at").unionByName(rows.select(group, F.col(at).alias("__at"))), group, large))

    def sliced(df: DataFrame, how: str) -> DataFrame:
        earlier = F.array_size(F.filter("__cuts", lambda c: c <= F.col("__at")))
        return df.join(cuts, F.xxhash64(group) == F.col("__hash"), how).withColumn("__slice", F.coalesce(earlier, F.lit(0))).drop("__hash")

    events = versions.select(group, "__at", version, F.lit(None).cast(rows.schema).alias("__row")).unionByName(
        rows.select(
            group, F.col(at).alias("__at"), F.lit(None).cast(versions.schema[version].dataType).alias(version),
            F.struct(*rows.columns).alias("__row"),
        )
    )
    events = sliced(events, "left").drop("__cuts").withColumn("__is_row", F.col("__row").isNotNull())
    whole = Window.partitionBy(group, "__slice")
    so_far = whole.orderBy(F.col("__at").asc_nulls_first(), F.col("__is_row").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.select(
        group, "__slice", "__row", "__is_row",
        F.last(version, ignorenulls=True).over(so_far).alias("__within"),
        F.min(version).over(whole).alias("__earliest"),
    ).where("__is_row")

    # What earlier slices leave in force; only large groups have rows here.
    ends = sliced(versions, "inner").groupBy(group, "__slice").agg(
        F.max(version).alias("__latest"), F.min(version).alias("__least"), F.first("__cuts").alias("__cuts")
    )
    slices = ends.groupBy(group).agg(F.first("__cuts").alias("__cuts")).select(
        group, F.explode(F.sequence(F.lit(0), F.array_size("__cuts"))).alias("__slice")
    )
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    left = slices.join(ends, [group, "__slice"], "left").select(
        group, "__slice",
        F.last("__latest", ignorenulls=True).over(before).alias("__before"),
        F.min("__least").over(Window.partitionBy(group)).alias("__first"),
    )
    return within.join(left, [group, "__slice"], "left").select(
        "__row.*", F.coalesce("__within", "__before", "__first", "__earliest").alias(version)
    )


def _time_cuts(times: DataFrame, group: str, large: int, slices: int = 256) -> DataFrame:
    """Times that cut each group of more than ``large`` rows into slices of about equal size, by a hash of the group."""
    hashed = times.select(F.xxhash64(group).alias("__hash"), "__at")
    many = stored(hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large).select("__hash"), "large-groups")
    shares = [i / slices for i in range(1, slices)]
    cuts = hashed.join(F.broadcast(many), "__hash").groupBy("__hash").agg(F.percentile_approx("__at", shares).alias("__cuts"))
    return stored(cuts.withColumn("__cuts", F.coalesce("__cuts", F.array().cast(cuts.schema["__cuts"].dataType))), "time-cuts")
