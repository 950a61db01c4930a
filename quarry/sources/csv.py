"""CSV import and export that lose no value.

Raw spreadsheet exports carry a byte-order mark, CRLF line ends, quoted commas
and doubled quotes, a blank header name, and three different "missing" values
(SQL NULL, ``NULL`` and ``''``) that must stay distinct.  Columns are taken by
position under a declared schema; nothing is inferred.

On read, an unquoted empty field is SQL NULL and a quoted empty field ``""`` is
the empty text: the reader's null marker is set to a character that never
occurs, so only truly empty fields become NULL.  Leading and trailing spaces,
tabs, ``#`` and non-ASCII characters are kept.  Typed columns (timestamps,
dates, numbers) are read as text and cast afterwards, so their text forms are
parsed by Spark's own casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker no export contains, so that only unquoted empty fields read as NULL.
_UNUSED_NULL_MARKER = "\u0001"


def load_csv(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, multiline: bool = True
) -> DataFrame:
    """Read CSV files by column position under ``schema``.

    ``multiline`` allows quoted values spanning lines.  Only if there are any is each file read
    in one task; otherwise large files are split.
    """
    multiline = multiline and (len(schema) == 1 or _spans_lines(spark, path))  # a blank line can be a row of one column
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    text = (
        spark.read.schema(as_text)
        .option("header", header)
        .option("enforceSchema", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _UNUSED_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return text.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value may go over a line's end: the line where the first one begins has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.max(quotes % 2)).first()[0])


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header and ISO dates; values read back unchanged with ``load_csv``.

    NULL is written as an empty unquoted field and ``''`` as ``""``; quotes are
    doubled and no value is trimmed.  Each task writes its own part file.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both hold the same rows as multisets (NULLs equal)."""
    return rows_compared(left, right)[1]


def rows_compared(left: DataFrame, right: DataFrame) -> tuple[int, bool]:
    """The rows of ``left``, and whether ``right`` holds the same as a multiset (NULLs equal); each is read once."""
    columns = [f"c{i}" for i in range(len(left.columns))]
    sides = [df.toDF(*columns).withColumns({"l": F.lit(l), "r": F.lit(1 - l)}) for df, l in ((left, 1), (right, 0))]
    copies = sides[0].union(sides[1]).groupBy(*columns).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    found = copies.agg(F.coalesce(F.sum("l"), F.lit(0)), F.count_if(F.col("l") != F.col("r"))).first()
    return found[0], found[1] == 0
