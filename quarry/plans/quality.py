"""Table-level quality jobs: duplicates, candidate keys, missing values, orphans,
key gates and the combined raw audit.

Measures of one table are fused into one aggregate over one scan; duplicate
measures group on all columns with partial aggregation; orphan counts
pre-count child keys before the anti join so hot keys stay cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import is_padded, nullify, null_token, remove_token
from quarry.functions.ids import LEARNER_PREFIX
from quarry.operators.integrate import find_orphans
from quarry.operators.keys import KeyViolation, key_report
from quarry.operators.profile import (
    duplicate_groups,
    duplicate_keys,
    missing_profile,
    number_copies,
    row_hash,
    surplus_count,
    surplus_rows,
)
from quarry.plans.cleaning import CleanTables
from quarry.schemas import ALL_RAW_TABLES, AUDITED_TABLES, RAW_SCHEMAS
from quarry.session import prepare
from quarry.sources.raw import RawTables
from quarry.sources.store import Commit, VersionedTable


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(prepare(spark), data_dir)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Candidate keys checked for repeats, as (table, key columns).
CANDIDATE_KEYS = (
    ("portal_users", ("user_id",)),
    ("learner_profiles", ("learner_id",)),
    ("opportunities", ("opportunity_id",)),
    ("opportunities", ("opportunity_code",)),
    ("cohorts", ("cohort_code",)),
    ("profile_updates", ("user_id",)),
    ("applications", ("enrollment_id", "learner_id", "assigned_cohort")),
)
# Declared keys that must be present and unique before a table is written.
DECLARED_KEYS = (
    ("portal_users", "user_id"),
    ("learner_profiles", "learner_id"),
    ("opportunities", "opportunity_id"),
    ("cohorts", "cohort_code"),
    ("profile_updates", "user_id"),
)
# Keys whose repeated values the raw audit counts.
AUDITED_KEYS = (
    ("portal_users", "user_id"),
    ("learner_profiles", "learner_id"),
    ("opportunities", "opportunity_id"),
    ("opportunities", "opportunity_code"),
    ("cohorts", "cohort_code"),
)
DUPLICATE_HASHED_TABLES = ("applications", "ad_campaigns", "profile_updates")


def duplicate_row_groups(tables: RawTables) -> DataFrame:
    """Groups of 2+ identical rows with a SHA-256 of the row's text, per table."""
    parts = []
    for t in DUPLICATE_HASHED_TABLES:
        df = tables[t]
        groups = duplicate_groups(df)
        parts.append(groups.select(F.lit(t).alias("table_name"), row_hash(df).alias("row_hash"), "copies"))
    return _union(parts)


def duplicate_candidate_keys(tables: RawTables) -> DataFrame:
    parts = []
    for t, keys in CANDIDATE_KEYS:
        dups = duplicate_keys(tables[t], list(keys))
        parts.append(
            dups.select(
                F.lit(t).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.concat_ws("|", *[null_token(k) for k in keys]).alias("key_value"),
                "occurrences",
            )
        )
    return _union(parts)


def missing_value_profile(tables: RawTables) -> DataFrame:
    return _union([missing_profile(tables[t], t) for t in ALL_RAW_TABLES])


def surplus_duplicate_count(tables: RawTables) -> DataFrame:
    return _union([surplus_count(tables[t]).select(F.lit(t).alias("table_name"), "*") for t in ALL_RAW_TABLES])


def number_duplicate_rows(applications: DataFrame) -> DataFrame:
    return number_copies(applications)


def surplus_duplicate_rows(applications: DataFrame) -> DataFrame:
    return surplus_rows(applications)


def _missing(c: str) -> F.Column:
    text = F.col(c).cast("string")
    return (F.col(c).isNull() | (text == "NULL") | (text == "")).cast("long")


def data_quality_scorecard(tables: RawTables) -> DataFrame:
    """One line per raw table: rows, surplus duplicate rows, missing cells, their share, blank rows.

    The whole-row grouping that finds duplicates also carries the missing and
    blank counts (identical rows share them), so each table is scanned once.
    """
    parts = []
    for t in ALL_RAW_TABLES:
        df = tables[t]
        cols = df.columns
        missing_cells = reduce(lambda a, b: a + b, [_missing(c) for c in cols])
        blank = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols]).cast("long")
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        one = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
            F.coalesce(F.sum(F.col("n") * missing_cells), F.lit(0)).cast("long").alias("missing_cells"),
            F.coalesce(F.sum(F.col("n") * blank), F.lit(0)).cast("long").alias("blank_rows"),
        )
        parts.append(
            one.select(
                F.lit(t).alias("table_name"),
                "rows",
                "surplus_rows",
                "missing_cells",
                F.when(F.col("rows") > 0, F.col("missing_cells") / (F.col("rows") * len(cols))).otherwise(0.0).alias("missing_share"),
                "blank_rows",
            )
        )
    return _union(parts)


def _relationships(stage_tables) -> list[tuple[str, DataFrame, F.Column, DataFrame, str, bool]]:
    """(name, child, child key, parent, parent key, parent is small) for the four references."""
    users, learners, apps, opps, cohorts, stage = stage_tables
    if stage == "raw":
        learner_key = remove_token("learner_id", LEARNER_PREFIX)
        app_user_key = remove_token("enrollment_id", LEARNER_PREFIX)
    else:
        learner_key = F.col("user_id")
        app_user_key = F.col("user_id")
    return [
        ("learner_user", learners, learner_key, users, "user_id", False),
        ("application_user", apps, app_user_key, users, "user_id", False),
        ("application_opportunity", apps, F.col("learner_id"), opps, "opportunity_id", True),
        ("application_cohort", apps, F.col("assigned_cohort"), cohorts, "cohort_code", True),
    ]


def _stage(spark: SparkSession, data_dir: str, stage: str):
    if stage == "raw":
        r = _raw(spark, data_dir)
        return (r.users, r.learners, r.applications, r.opportunities, r.cohorts, "raw")
    c = CleanTables(spark, data_dir)
    return (c.users, c.learners, c.applications, c.opportunities, c.cohorts, "clean")


def _child_keys(spark: SparkSession, data_dir: str, stages: tuple[str, ...]) -> dict[str, list[tuple[str, str, F.Column]]]:
    """Per child table, its (stage, relationship, key expression) triples over the raw rows."""
    cohort = {"raw": F.col("assigned_cohort"), "clean": nullify("assigned_cohort", ("NULL", ""))}
    out: dict[str, list] = {"learner_profiles": [], "applications": []}
    for stage in stages:
        out["learner_profiles"].append((stage, "learner_user", remove_token("learner_id", LEARNER_PREFIX)))
        out["applications"] += [
            (stage, "application_user", remove_token("enrollment_id", LEARNER_PREFIX)),
            (stage, "application_opportunity", F.col("learner_id")),
            (stage, "application_cohort", cohort[stage]),
        ]
    return out


def orphan_summary(spark: SparkSession, data_dir: str, stages: tuple[str, ...] = ("raw", "clean")) -> DataFrame:
    """(relationship, stage, orphans, null_keys) for the four references.

    Each child table is scanned once for all its references and stages: keys are
    exploded into (stage, relationship, key) and pre-counted with one partial
    aggregate.  All slices then meet one tagged union of the parents' distinct
    keys in a single join, so no table is read once per reference.  Cleaned
    parents are used for the clean stage, so their key checks apply.
    """
    raw = _raw(spark, data_dir)
    clean = CleanTables(spark, data_dir)
    parent_of = {
        "learner_user": ("users", "user_id"),
        "application_user": ("users", "user_id"),
        "application_opportunity": ("opportunities", "opportunity_id"),
        "application_cohort": ("cohorts", "cohort_code"),
    }
    source = {"raw": raw, "clean": clean}
    counted = []
    for table, keys in _child_keys(spark, data_dir, stages).items():
        entries = [F.struct(F.lit(st).alias("stage"), F.lit(rel).alias("rel"), k.alias("key")) for st, rel, k in keys]
        counted.append(
            raw[table].select(F.explode(F.array(*entries)).alias("e"))
            .groupBy(F.col("e.stage").alias("stage"), F.col("e.rel").alias("rel"), F.col("e.key").alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    per_key = _union(counted)
    rels_of: dict[tuple[str, str], list[str]] = {}
    for rel, (table, column) in parent_of.items():
        rels_of.setdefault((table, column), []).append(rel)
    known = _union(
        [
            getattr(source[st], table)
            .select(F.col(column).alias("p_key"))
            .where(F.col("p_key").isNotNull())
            .distinct()
            .select(F.lit(st).alias("p_stage"), F.explode(F.array(*[F.lit(r) for r in rels])).alias("p_rel"), "p_key")
            for st in stages
            for (table, column), rels in rels_of.items()
        ]
    )
    matched = per_key.join(
        known,
        (F.col("stage") == F.col("p_stage")) & (F.col("rel") == F.col("p_rel")) & (F.col("key") == F.col("p_key")),
        "left",
    )
    counts = matched.groupBy("stage", "rel").agg(
        F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("p_key").isNull(), F.col("rows"))), F.lit(0))
        .cast("long").alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    every = spark.createDataFrame([(rel, st) for st in stages for rel in parent_of], "relationship string, stage string")
    return every.join(counts, (every["relationship"] == counts["rel"]) & (every["stage"] == counts["stage"]), "left").select(
        every["relationship"], every["stage"],
        F.coalesce(counts["orphans"], F.lit(0)).cast("long").alias("orphans"),
        F.coalesce(counts["null_keys"], F.lit(0)).cast("long").alias("null_keys"),
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan and NULL-key counts of the four references, on raw and on cleaned tables."""
    return orphan_summary(spark, data_dir, ("raw", "clean"))


def find_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every orphan child row of the cleaned tables, with its relationship and normalised key."""
    parts = []
    for name, child, key, parent, pkey, small in _relationships(_stage(spark, data_dir, "clean")):
        rows = find_orphans(child.select(key.alias("child_key")), "child_key", parent, pkey, parent_is_small=small)
        parts.append(rows.select(F.lit(name).alias("relationship"), "child_key"))
    return _union(parts)


def enforce_unique_keys(tables: RawTables) -> DataFrame:
    """Per table with a declared key: NULL keys, repeated key values and whether it is accepted."""
    parts = []
    for t, key in DECLARED_KEYS:
        rep = key_report(tables[t], key)
        parts.append(
            rep.select(
                F.lit(t).alias("table_name"),
                "null_keys",
                "repeated_keys",
                ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("accepted"),
            )
        )
    return _union(parts)


def write_if_key_holds(df: DataFrame, key: str, target: VersionedTable, what: str = "table") -> Commit:
    """Write ``df`` as the new version of ``target`` only if its key is present and unique.

    The check runs first, as its own small job; a rejected table raises
    ``KeyViolation`` and nothing is written.
    """
    row = key_report(df, key).first()
    if row["null_keys"] or row["repeated_keys"]:
        raise KeyViolation(f"{what} rejected: {row['null_keys']} NULL keys, {row['repeated_keys']} repeated keys")
    return target.commit(df)


def audit_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw audit in one result: missing spellings and padding per column, duplicate rows
    per table, repeated values of the key columns, and raw orphan counts on the child columns.

    Each table is read once for its column checks and duplicate rows together; key and
    orphan checks read only the key columns."""
    tables = _raw(spark, data_dir)
    parts = []
    for t in AUDITED_TABLES:
        df = tables[t]
        rules: list[tuple[str, str, F.Column]] = []
        for f in RAW_SCHEMAS[t].fields:
            text = F.col(f.name).cast("string")
            rules += [
                ("sql_null", f.name, F.col(f.name).isNull()),
                ("null_text", f.name, text == "NULL"),
                ("empty_text", f.name, text == ""),
            ]
            if f.dataType.typeName() == "string":
                rules.append(("padded", f.name, F.coalesce(is_padded(f.name), F.lit(False))))
        # One scan: group identical rows (partial aggregation), then count each rule on
        # a group's shared values weighted by its size, beside the surplus copies.
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        one = groups.agg(
            F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("surplus"),
            *[
                F.coalesce(F.sum(F.when(F.coalesce(r, F.lit(False)), F.col("__n"))), F.lit(0)).cast("long").alias(f"r{i}")
                for i, (_, _, r) in enumerate(rules)
            ],
        )
        entries = [
            F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name"), F.col(f"r{i}").alias("violations"))
            for i, (check, c, _) in enumerate(rules)
        ] + [F.struct(F.lit("duplicate_rows").alias("check_name"), F.lit("*").alias("column_name"), F.col("surplus").alias("violations"))]
        parts.append(
            one.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(t).alias("table_name"), "e.check_name", "e.column_name", "e.violations"
            )
        )
    for t, key in AUDITED_KEYS:
        rep = key_report(tables[t], key)
        parts.append(
            rep.select(
                F.lit(t).alias("table_name"), F.lit("duplicate_keys").alias("check_name"), F.lit(key).alias("column_name"),
                F.col("repeated_keys").alias("violations"),
            )
        )
    child_columns = {
        "learner_user": ("learner_profiles", "learner_id"),
        "application_user": ("applications", "enrollment_id"),
        "application_opportunity": ("applications", "learner_id"),
        "application_cohort": ("applications", "assigned_cohort"),
    }
    rel_table = F.create_map(*[x for rel, (t, _) in child_columns.items() for x in (F.lit(rel), F.lit(t))])
    rel_column = F.create_map(*[x for rel, (_, c) in child_columns.items() for x in (F.lit(rel), F.lit(c))])
    orphans = orphan_summary(spark, data_dir, ("raw",))
    parts.append(
        orphans.select(
            rel_table[F.col("relationship")].alias("table_name"), F.lit("orphans").alias("check_name"),
            rel_column[F.col("relationship")].alias("column_name"), F.col("orphans").alias("violations"),
        )
    )
    return _union(parts)


# (spark, folder) forms ----------------------------------------------------------

def duplicate_row_groups_job(spark, data_dir):
    return duplicate_row_groups(_raw(spark, data_dir))


def duplicate_keys_job(spark, data_dir):
    return duplicate_candidate_keys(_raw(spark, data_dir))


def missing_value_profile_job(spark, data_dir):
    return missing_value_profile(_raw(spark, data_dir))


def surplus_duplicate_count_job(spark, data_dir):
    return surplus_duplicate_count(_raw(spark, data_dir))


def number_duplicate_rows_job(spark, data_dir):
    return number_duplicate_rows(_raw(spark, data_dir).applications)


def surplus_duplicate_rows_job(spark, data_dir):
    return surplus_duplicate_rows(_raw(spark, data_dir).applications)


def data_quality_scorecard_job(spark, data_dir):
    return data_quality_scorecard(_raw(spark, data_dir))


def orphan_report_job(spark, data_dir):
    return orphan_report(spark, data_dir)


def find_orphan_rows_job(spark, data_dir):
    return find_orphan_rows(spark, data_dir)


def enforce_unique_keys_job(spark, data_dir):
    return enforce_unique_keys(_raw(spark, data_dir))


def audit_raw_tables_job(spark, data_dir):
    return audit_raw_tables(spark, data_dir)


# DuckDB statements ------------------------------------------------------------------

def _cols(t: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[t].fields]


def _text_sql(t: str, c: str) -> str:
    if c == "exported_at":
        return f"strftime(CAST(\"{c}\" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%fZ')"
    return f"\"{c}\""


DUPLICATE_ROW_GROUPS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, sha256(concat_ws(chr(31), "
    + ", ".join(f"coalesce({_text_sql(t, c)}, '\\N')" for c in _cols(t))
    + f")) AS row_hash, count(*) AS copies FROM {t} GROUP BY "
    + ", ".join(f'"{c}"' for c in _cols(t))
    + " HAVING count(*) > 1"
    for t in DUPLICATE_HASHED_TABLES
)
DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, concat_ws('|', "
    + ", ".join(f"coalesce({c}, '\\N')" for c in k)
    + f") AS key_value, count(*) AS occurrences FROM {t} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k in CANDIDATE_KEYS
)
MISSING_VALUE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS sql_null, "
    f"count(*) FILTER (WHERE CAST(\"{c}\" AS VARCHAR) = 'NULL') AS null_text, "
    f"count(*) FILTER (WHERE CAST(\"{c}\" AS VARCHAR) = '') AS empty_text FROM {t}"
    for t in ALL_RAW_TABLES
    for c in _cols(t)
)
SURPLUS_DUPLICATE_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows, "
    f"count(*) FILTER (WHERE n > 1) AS groups FROM (SELECT count(*) AS n FROM {t} GROUP BY "
    + ", ".join(f'"{c}"' for c in _cols(t))
    + ")"
    for t in ALL_RAW_TABLES
)
_APP_COLS = ", ".join(_cols("applications"))
NUMBER_DUPLICATE_ROWS_SQL = (
    f"SELECT enrollment_id, learner_id, assigned_cohort, apply_date, status, CAST(exported_at AS TIMESTAMP) AS exported_at, "
    f"CAST(row_number() OVER (PARTITION BY {_APP_COLS}) AS INTEGER) AS row_num FROM applications"
)
SURPLUS_DUPLICATE_ROWS_SQL = (
    "SELECT enrollment_id, learner_id, assigned_cohort, apply_date, status, exported_at FROM ("
    + NUMBER_DUPLICATE_ROWS_SQL
    + ") WHERE row_num > 1"
)
DATA_QUALITY_SCORECARD_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"(SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {t} GROUP BY "
    + ", ".join(f'"{c}"' for c in _cols(t))
    + ")) AS surplus_rows, CAST("
    + " + ".join(
        f"count(*) FILTER (WHERE \"{c}\" IS NULL OR CAST(\"{c}\" AS VARCHAR) IN ('NULL', ''))" for c in _cols(t)
    )
    + " AS BIGINT) AS missing_cells, CAST("
    + " + ".join(
        f"count(*) FILTER (WHERE \"{c}\" IS NULL OR CAST(\"{c}\" AS VARCHAR) IN ('NULL', ''))" for c in _cols(t)
    )
    + f" AS DOUBLE) / (count(*) * {len(_cols(t))}) AS missing_share, "
    + "count(*) FILTER (WHERE "
    + " AND ".join(f'"{c}" IS NULL' for c in _cols(t))
    + f") AS blank_rows FROM {t}"
    for t in ALL_RAW_TABLES
)
ENFORCE_UNIQUE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE {k} IS NULL) AS null_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys, "
    f"count(*) FILTER (WHERE {k} IS NULL) = 0 AND (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL "
    f"GROUP BY {k} HAVING count(*) > 1)) = 0 AS accepted FROM {t}"
    for t, k in DECLARED_KEYS
)

_ORPHAN_PAIRS_SQL = {
    "raw": {
        "learner_user": ("SELECT replace(learner_id, 'Learner#', '') AS k FROM learner_profiles", "SELECT user_id AS p FROM portal_users"),
        "application_user": ("SELECT replace(enrollment_id, 'Learner#', '') AS k FROM applications", "SELECT user_id AS p FROM portal_users"),
        "application_opportunity": ("SELECT learner_id AS k FROM applications", "SELECT opportunity_id AS p FROM opportunities"),
        "application_cohort": ("SELECT assigned_cohort AS k FROM applications", "SELECT cohort_code AS p FROM cohorts"),
    },
    "clean": {
        "learner_user": ("SELECT replace(learner_id, 'Learner#', '') AS k FROM learner_profiles", "SELECT user_id AS p FROM portal_users"),
        "application_user": ("SELECT replace(enrollment_id, 'Learner#', '') AS k FROM applications", "SELECT user_id AS p FROM portal_users"),
        "application_opportunity": ("SELECT learner_id AS k FROM applications", "SELECT opportunity_id AS p FROM opportunities"),
        "application_cohort": (
            "SELECT NULLIF(NULLIF(assigned_cohort, 'NULL'), '') AS k FROM applications",
            "SELECT cohort_code AS p FROM cohorts",
        ),
    },
}
ORPHAN_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relationship, '{stage}' AS stage, "
    f"count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT p FROM ({parent}) WHERE p IS NOT NULL)) AS orphans, "
    f"count(*) FILTER (WHERE k IS NULL) AS null_keys FROM ({child})"
    for stage, rels in _ORPHAN_PAIRS_SQL.items()
    for rel, (child, parent) in rels.items()
)
FIND_ORPHAN_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relationship, k AS child_key FROM ({child}) "
    f"WHERE k IS NOT NULL AND k NOT IN (SELECT p FROM ({parent}) WHERE p IS NOT NULL)"
    for rel, (child, parent) in _ORPHAN_PAIRS_SQL["clean"].items()
)


def _audit_sql() -> str:
    parts = []
    for t in AUDITED_TABLES:
        for f in RAW_SCHEMAS[t].fields:
            c = f'"{f.name}"'
            text = f"CAST({c} AS VARCHAR)"
            parts += [
                f"SELECT '{t}' AS table_name, 'sql_null' AS check_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}",
                f"SELECT '{t}', 'null_text', '{f.name}', count(*) FILTER (WHERE {text} = 'NULL') FROM {t}",
                f"SELECT '{t}', 'empty_text', '{f.name}', count(*) FILTER (WHERE {text} = '') FROM {t}",
            ]
            if f.dataType.typeName() == "string":
                parts.append(f"SELECT '{t}', 'padded', '{f.name}', count(*) FILTER (WHERE {c} <> trim({c}, ' ')) FROM {t}")
        cols = ", ".join(f'"{c}"' for c in _cols(t))
        parts.append(
            f"SELECT '{t}', 'duplicate_rows', '*', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {t} GROUP BY {cols})"
        )
    for t, k in AUDITED_KEYS:
        parts.append(
            f"SELECT '{t}', 'duplicate_keys', '{k}', count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
        )
    child_columns = {
        "learner_user": ("learner_profiles", "learner_id"),
        "application_user": ("applications", "enrollment_id"),
        "application_opportunity": ("applications", "learner_id"),
        "application_cohort": ("applications", "assigned_cohort"),
    }
    for rel, (child, parent) in _ORPHAN_PAIRS_SQL["raw"].items():
        t, c = child_columns[rel]
        parts.append(
            f"SELECT '{t}', 'orphans', '{c}', count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN "
            f"(SELECT p FROM ({parent}) WHERE p IS NOT NULL)) FROM ({child})"
        )
    return "\nUNION ALL ".join(parts)


AUDIT_RAW_TABLES_SQL = _audit_sql()
