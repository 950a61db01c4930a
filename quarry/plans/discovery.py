"""Keys, references and formats of the raw exports, found from their values alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.discover import column_formats, keys_of_tables, table_references
from quarry.schemas import ALL_RAW_TABLES, RAW_SCHEMAS
from quarry.session import prepare
from quarry.sources.raw import read_raw


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(prepare(spark), data_dir, t) for t in ALL_RAW_TABLES}


def discover_candidate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of up to three columns that tells the rows of a raw table apart."""
    found = list(keys_of_tables(_tables(spark, data_dir)))  # a few rows for each table
    return spark.createDataFrame(found, "table_name string, key_columns array<string>, null_rows long")


def discover_table_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns refer to rows of another raw table, and how many rows find no parent there."""
    return table_references(_tables(spark, data_dir))


def learn_column_formats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual format of each raw column, and what departs from it."""
    return column_formats(_tables(spark, data_dir))


_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, \"{f.name}\" AS value FROM {t} WHERE \"{f.name}\" NOT IN ('NULL', '')"
    for t in ALL_RAW_TABLES
    for f in RAW_SCHEMAS[t].fields
    if f.dataType.typeName() == "string"
)
DISCOVER_TABLE_REFERENCES_SQL = f"""
WITH v AS (SELECT table_name, column_name, regexp_replace(value, '^[A-Za-z]+#', '') AS value FROM ({_CELLS_SQL})),
h AS (SELECT table_name AS t, column_name AS c, value, count(*) AS n FROM v WHERE value NOT IN ('NULL', '') GROUP BY ALL),
s AS (SELECT t, c, sum(n) AS child_rows, max(n) AS most FROM h GROUP BY ALL),
m AS (SELECT h.t, h.c, p.t AS pt, p.c AS pc, sum(h.n) AS found FROM h JOIN h p USING (value) JOIN s ON s.t = p.t AND s.c = p.c
  WHERE s.most = 1 AND h.t <> p.t GROUP BY ALL)
SELECT t, c, pt, pc, child_rows, child_rows - found, (child_rows - found) / child_rows FROM m JOIN s USING (t, c) WHERE found * 2 >= child_rows
"""
LEARN_COLUMN_FORMATS_SQL = f"""
WITH e AS (SELECT table_name AS t, column_name AS c, value, regexp_replace(regexp_replace(regexp_replace(value, '\\p{{Nd}}', '9', 'g'),
    '[\\p{{Ll}}\\p{{Lt}}\\p{{Lm}}\\p{{Lo}}]', 'a', 'g'), '\\p{{Lu}}', 'A', 'g') AS exact FROM ({_CELLS_SQL})),
g AS (SELECT t, c, value, 0 AS o, 'exact' AS grain, exact AS shape FROM e
  UNION ALL SELECT t, c, value, 1, 'length', regexp_replace(exact, '[9Aa]', 'x', 'g') FROM e
  UNION ALL SELECT t, c, value, 2, 'runs', regexp_replace(regexp_replace(regexp_replace(exact, '9+', '9', 'g'), 'A+', 'A', 'g'), 'a+', 'a', 'g') FROM e),
n AS (SELECT t, c, o, grain, shape, count(*) AS n, min(value) AS example FROM g GROUP BY ALL),
b AS (SELECT t, c, min(o) AS o FROM (SELECT t, c, o FROM n GROUP BY ALL HAVING max(n) >= 0.9 * sum(n)) GROUP BY ALL)
SELECT t, c, grain, shape, n, n = max(n) OVER (PARTITION BY t, c), example FROM n JOIN b USING (t, c, o)
"""
