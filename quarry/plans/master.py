"""The master table: five cleaned tables joined into one 22-column row per
(user_id, opportunity_code, cohort_code).

Plan, chosen for skewed data at scale:

1. Applications meet opportunities and cohorts first, for the opportunity code
   and to drop references to no cohort.  Both lists stay small as applications
   grow, so each is broadcast after its size is measured; the hot opportunity
   holding a tenth of all rows never goes through a shuffle.
2. One row per key is chosen right there, on narrow rows, with a struct
   maximum over the choice order (latest exported_at, then latest apply_date,
   then greatest status, NULLs lowest).  This is a partial aggregate, so
   repeated and re-exported rows of one key collapse on the map side.
3. Only then are the winners joined with users and learners, which grow with
   the data and are shuffle-joined on user_id.  Users and learners are grouped
   on user_id (enforcing the user key and picking one profile per user), and the
   join reuses that partitioning.  A user has one row per opportunity and cohort
   by then, however often the applications were exported.
4. The opportunity and cohort text, which is most of a row, is attached last, by the
   same broadcast joins, so no shuffle carries it.  Nor does one carry opportunity ids:
   a number tells apart the few that share a code.

``run_master_etl`` writes the result as a new version of the stored master and
commits it only after the write succeeds.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.integrate import all_fit_broadcast, fits_broadcast
from quarry.operators.keys import KeyViolation, assert_keys, latest_per_key, repeated_keys
from quarry.plans.cleaning import (
    CLEAN_APPLICATIONS_SQL,
    CLEAN_COHORTS_SQL,
    CLEAN_LEARNERS_SQL,
    CLEAN_OPPORTUNITIES_SQL,
    CLEAN_USERS_SQL,
    CleanTables,
)
from quarry.schemas import MASTER, MASTER_COLUMNS, MASTER_KEY
from quarry.session import prepare, table_root
from quarry.sources.buckets import BucketedTable
from quarry.sources.raw import RawTables, read_raw
from quarry.sources.store import VersionedTable

log = logging.getLogger(__name__)

# Columns the choice rule needs besides the master's own; kept in stored masters
# that later batches are merged into.
CHOICE_COLUMNS = ("exported_at", "opportunity_id")
CHOICE_ORDER = ("exported_at", "apply_date", "status")
# Ties left by the choice order are broken by this, so reruns and merges agree.
TIE_BREAK = ("opportunity_id",)
# The same tie-break in a few bytes: the place of the id among those with one opportunity code.
FACT_TIE_BREAK = ("opportunity_place",)
_APPLICATION_PAYLOAD = ("opportunity_name", "category", "tracking_questions", "start_date", "end_date", "size")
# Keys of a merged batch up to this size are sent to every executor.
FEW_KEYS_BYTES = 8 * 1024 * 1024
EXPORTS = ("portal_users", "learner_profiles", "applications", "opportunities", "cohorts")
_PEOPLE_COLUMNS = (
    "email", "gender", "birth_date", "city", "state", "user_created_date", "user_last_modified_date",
    "country", "degree", "institution", "major",
)


class SmallSides:
    """The opportunity and cohort lists, measured once and broadcast when they fit."""

    def __init__(self, opportunities: DataFrame, cohorts: DataFrame):
        self.opportunities = opportunities
        self.cohorts = cohorts
        self.opportunities_fit, self.cohorts_fit = all_fit_broadcast(opportunities, cohorts)

    def _maybe(self, df: DataFrame, fits: bool) -> DataFrame:
        return F.broadcast(df) if fits else df

    def opportunity_codes(self) -> DataFrame:
        """Each opportunity's code, and its place among the ids that share the code."""
        place = F.row_number().over(Window.partitionBy("opportunity_code").orderBy("opportunity_id"))
        codes = self.opportunities.select("opportunity_id", "opportunity_code").withColumn("opportunity_place", place)
        return self._maybe(codes, self.opportunities_fit)

    def with_opportunity(self, rows: DataFrame) -> DataFrame:
        """Facts with the opportunity that their code and place name."""
        codes = self.opportunity_codes().select("opportunity_id", F.col("opportunity_code").alias("__code"), F.col("opportunity_place").alias("__place"))
        named = rows.join(codes, F.col("opportunity_code").eqNullSafe(F.col("__code")) & (F.col("opportunity_place") == F.col("__place")))
        return named.drop("__code", "__place", "opportunity_place").join(self.opportunity_payload(), "opportunity_id")

    def cohort_codes(self) -> DataFrame:
        return self._maybe(self.cohorts.select("cohort_code").distinct(), self.cohorts_fit)

    def opportunity_payload(self) -> DataFrame:
        return self._maybe(
            self.opportunities.select("opportunity_id", "opportunity_name", "category", "tracking_questions"),
            self.opportunities_fit,
        )

    def cohort_payload(self) -> DataFrame:
        # Rows sharing a cohort code are copies; one per code is kept, deterministically.
        one = latest_per_key(self.cohorts, ["cohort_code"], ["start_date", "end_date", "size"], [])
        return self._maybe(one, self.cohorts_fit)


def application_facts(applications: DataFrame, small: SmallSides) -> DataFrame:
    """Cleaned applications that reference an existing opportunity and cohort, with the
    master key, as narrow rows: key, choice order and tie-break columns only.

    A NULL cohort, user or opportunity reference matches nothing.
    """
    opp = small.opportunity_codes()
    coh = small.cohort_codes()
    apps = applications.where(
        F.col("user_id").isNotNull() & F.col("learner_id").isNotNull() & F.col("assigned_cohort").isNotNull()
    ).select("user_id", "learner_id", "assigned_cohort", "apply_date", "status", "exported_at")
    joined = apps.join(opp, apps["learner_id"] == opp["opportunity_id"], "inner").join(
        coh, apps["assigned_cohort"] == coh["cohort_code"], "inner"
    )
    return joined.select("user_id", "opportunity_code", "cohort_code", *CHOICE_ORDER, *FACT_TIE_BREAK)


def winners_per_key(facts: DataFrame) -> DataFrame:
    """One fact per master key under the choice rule; identical rows count once.

    The rows grouped here are narrow (no opportunity or cohort text), which keeps
    the sort-based aggregate cheap; map-side partial aggregation collapses a hot
    key before the shuffle.
    """
    return latest_per_key(facts, MASTER_KEY, CHOICE_ORDER, list(FACT_TIE_BREAK))


def with_payload(winners: DataFrame, small: SmallSides) -> DataFrame:
    """Winners with their opportunity and cohort columns (map-side joins when the lists fit)."""
    return small.with_opportunity(winners).join(small.cohort_payload(), "cohort_code", "inner")


def people(users: DataFrame, learners: DataFrame) -> DataFrame:
    """Users with their education profile, one row per user_id (inner join).

    Should two profiles name the same user, the one with the greatest
    learner_id is used, so reruns give the same table.
    """
    profile = latest_per_key(
        learners.where(F.col("user_id").isNotNull()),
        ["user_id"],
        ["learner_id"],
        ["country", "degree", "institution", "major"],
    ).drop("learner_id")
    u = users.select(
        "user_id", "email", "gender", "birth_date", "city", "state",
        F.col("user_create_date").alias("user_created_date"), "user_last_modified_date",
    )
    return u.join(profile, "user_id", "inner")


def master_rows(
    applications: DataFrame, persons: DataFrame, small: SmallSides, keep_choice: bool = False, target: BucketedTable | None = None,
    by_user: bool = False,
) -> DataFrame:
    """One master row per key of the cleaned applications whose user is among ``persons``.

    With ``target``, rows are dealt to its buckets before the opportunity and cohort text is attached.
    With ``by_user``, applications are shuffled once, by user, for both the choice and the join, and the
    master comes out dealt by user; all applications of a user then fall to one task, repeated ones too.
    """
    facts = application_facts(applications, small)
    winners = winners_per_key(facts.repartition("user_id") if by_user else facts).join(persons, "user_id", "inner")
    joined = with_payload(target.dealt(winners) if target else winners, small)
    cols = list(MASTER_COLUMNS) + (list(CHOICE_COLUMNS) if keep_choice else []) + (["key_bucket"] if target else [])
    return joined.select(*cols)


def build_master(
    users: DataFrame,
    learners: DataFrame,
    applications: DataFrame,
    opportunities: DataFrame,
    cohorts: DataFrame,
    keep_choice: bool = False,
    by_user: bool = False,
) -> DataFrame:
    """The master from the five cleaned tables (see the module notes for the plan)."""
    return master_rows(applications, people(users, learners), SmallSides(opportunities, cohorts), keep_choice, by_user=by_user)


def best_rows(rows: DataFrame, keys: Sequence[str] = MASTER_KEY) -> DataFrame:
    """Of master rows with the choice columns, one per ``keys`` under the choice rule."""
    payload = [*TIE_BREAK, *_APPLICATION_PAYLOAD, *_PEOPLE_COLUMNS]
    extra = [k for k in keys if k not in MASTER_KEY]
    return latest_per_key(rows, keys, CHOICE_ORDER, payload).select(*MASTER_COLUMNS, *CHOICE_COLUMNS, *extra)


def merge_by_key(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge master rows (both carrying the choice columns) by key under the choice rule.

    Keys compare NULL-safely (a NULL key part equals NULL, as in grouping).
    A key only in the batch is inserted; a key in both keeps whichever row wins,
    with the same tie-breaks as a full build, so merging batches gives the same
    table as building from all rows at once.  The merge is a maximum: replaying
    a batch or changing the batch order changes nothing.  Stored rows whose key
    the batch does not touch pass through without a shuffle when the batch has few
    keys (checked).  Otherwise all rows are shuffled once, and no key goes through the driver.
    """
    cols = list(MASTER_COLUMNS) + list(CHOICE_COLUMNS)
    stored = stored.select(*cols)
    batch = batch.select(*cols)
    keys = batch.select(*[F.col(k).alias(f"__k_{k}") for k in MASTER_KEY])
    if not fits_broadcast(keys, max_bytes=FEW_KEYS_BYTES):
        return best_rows(stored.unionByName(batch))
    keys = F.broadcast(keys.distinct())
    same_key = None
    for k in MASTER_KEY:
        cond = stored[k].eqNullSafe(keys[f"__k_{k}"])
        same_key = cond if same_key is None else same_key & cond
    untouched = stored.join(keys, same_key, "left_anti")
    touched = stored.join(keys, same_key, "left_semi")
    return untouched.unionByName(best_rows(touched.unionByName(batch)))


def merge_master_increment(spark: SparkSession, data_dir: str, cutoff, target: BucketedTable | None = None) -> DataFrame:
    """Build and store the master from applications exported before ``cutoff``, then clean,
    join and merge the later applications into it by key.

    The other four tables are read whole both times.  The merge rewrites only the buckets that
    hold keys of the later applications.  Returns the merged master.
    """
    t = CleanTables(spark, data_dir)
    assert_load_keys(t.raw)
    target = target or BucketedTable(spark, table_root(spark, "master_incremental", data_dir), MASTER_KEY)
    apps = t.applications
    persons = people(t.users, t.learners)
    small = SmallSides(t.opportunities, t.cohorts)

    early, late = apps.where(F.col("exported_at") < F.lit(cutoff)), apps.where(F.col("exported_at") >= F.lit(cutoff))
    target.replace(master_rows(early, persons, small, keep_choice=True, target=target), accept_master)
    target.merge_best(master_rows(late, persons, small, keep_choice=True), best_rows, accept_master)
    return target.read().select(*MASTER_COLUMNS)


def merge_master_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    import datetime as dt

    return merge_master_increment(spark, data_dir, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))


def assert_load_keys(raw: RawTables) -> None:
    """Fail before any write if a key of the load is NULL or repeated: joins would drop the NULL ones unseen."""
    assert_keys([(raw.users, "user_id", "users"), (raw.opportunities, "opportunity_id", "opportunities")])


def assert_unique(df: DataFrame, keys, what: str) -> None:
    """Fail when a key value (NULL parts compared equal) is held by more than one row."""
    if not repeated_keys(df, keys).isEmpty():
        raise KeyViolation(f"{what}: repeated key ({', '.join(keys)})")


def accept_master(staged: DataFrame) -> None:
    """Fail unless the staged rows have the master's declared columns and types and hold no key twice."""
    found = {f.name: f.dataType for f in staged.schema.fields}
    wrong = [f"{f.name} is {found[f.name].simpleString() if f.name in found else 'missing'}, not {f.dataType.simpleString()}"
             for f in MASTER.fields if found.get(f.name) != f.dataType]
    if wrong:
        raise TypeError(f"master: {'; '.join(wrong)}")
    assert_unique(staged, MASTER_KEY, "master")


def master_from_raw(spark: SparkSession, data_dir: str, keep_choice: bool = False) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return build_master(t.users, t.learners, t.applications, t.opportunities, t.cohorts, keep_choice)


def master_store(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, table_root(spark, "master_user_opportunity", data_dir))


def run_master_etl(spark: SparkSession, data_dir: str, target: VersionedTable | None = None) -> DataFrame:
    """The whole load: read and clean five raw exports, build the master, enforce keys,
    and replace the stored master as a whole.  Returns the stored master as read back.

    A NULL or repeated user_id or opportunity_id fails before anything is
    written; cleaning failures (impossible dates, bad epochs) abort the write
    job; the staged version's column types and master key are checked before the
    commit.  A failed run therefore leaves the previous master current.
    """
    target = target or master_store(spark, data_dir)
    raw = RawTables(prepare(spark), data_dir)
    assert_load_keys(raw)
    master = master_from_raw(spark, data_dir, keep_choice=True)
    commit = target.commit(master, validate=accept_master)
    log.info("master load finished: %d rows loaded", commit.rows)
    return spark.read.parquet(commit.path).select(*MASTER_COLUMNS)


def exports_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the names, sizes and times of all files that the master is loaded from; reads no column."""
    fields = [F.col(f"_metadata.{f}").cast("string") for f in ("file_path", "file_size", "file_modification_time")]
    files = [read_raw(spark, data_dir, t).select(F.concat_ws(" ", *fields).alias("file")).distinct() for t in EXPORTS]
    state = reduce(DataFrame.unionByName, files).agg(F.bit_xor(F.xxhash64("file")), F.bit_xor(F.xxhash64("file", F.lit(1)))).first()
    return " ".join(map(str, state))


def current_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored master of the exports as they are now; it is loaded only if an export changed since."""
    source = f"{data_dir} {exports_state(prepare(spark), data_dir)}"
    target = VersionedTable(spark, table_root(spark, "current_master", source))
    return target.read().select(*MASTER_COLUMNS) if target.exists() else run_master_etl(spark, data_dir, target)


def run_master_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_master_etl(spark, data_dir)


def master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master as the load builds it, without storing it (reports read this plan)."""
    return master_from_raw(spark, data_dir)


# ---------------------------------------------------------------------------
# The joined rows, and the master chosen from them, in DuckDB SQL over the raw tables.

JOINED_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL}),
l0 AS ({CLEAN_LEARNERS_SQL}),
l AS (SELECT * FROM l0 WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY learner_id DESC) = 1),
a AS ({CLEAN_APPLICATIONS_SQL}),
o AS ({CLEAN_OPPORTUNITIES_SQL}),
c AS ({CLEAN_COHORTS_SQL})
SELECT u.user_id, u.email, u.gender, u.birth_date, u.city, u.state, l.country, l.degree, l.institution, l.major,
  o.opportunity_code, o.opportunity_name, o.category, o.tracking_questions, a.apply_date, a.status,
  c.cohort_code, c.start_date, c.end_date, c.size, u.user_create_date AS user_created_date,
  u.user_last_modified_date, a.exported_at, o.opportunity_id
FROM a JOIN u ON a.user_id = u.user_id JOIN l ON l.user_id = u.user_id
JOIN o ON a.learner_id = o.opportunity_id JOIN c ON a.assigned_cohort = c.cohort_code
"""

MASTER_SQL = f"""
SELECT {", ".join(MASTER_COLUMNS)} FROM ({JOINED_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, opportunity_code, cohort_code
  ORDER BY exported_at DESC NULLS LAST, apply_date DESC NULLS LAST, status DESC NULLS LAST,
           opportunity_id DESC NULLS LAST) = 1
"""
