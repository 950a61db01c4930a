"""Identifier expressions: UUID shapes, prefixes and code character sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col

# A UUID of version 1-5 with variant 8, 9, a or b, in either letter case.
UUID_V1_TO_V5 = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
# Any 32 hex digits grouped 8-4-4-4-12, in either letter case.
UUID_ANY_VERSION = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# Characters allowed in cohort and opportunity codes.
CODE_BAD_CHARACTER = r"[^A-Za-z0-9_-]"

LEARNER_PREFIX = "Learner#"
OPPORTUNITY_PREFIX = "Opportunity#"


def is_uuid_v1_to_v5(c: str | Column) -> Column:
    return col(c).rlike(UUID_V1_TO_V5)


def canonical_uuid(c: str | Column) -> Column:
    """Lower-case canonical UUID text; a non-NULL value of another shape fails the job."""
    c = col(c)
    return F.when(
        c.isNotNull(),
        F.when(c.rlike(UUID_ANY_VERSION), F.lower(c)).otherwise(
            F.raise_error(F.concat(F.lit("not a UUID: "), c))
        ),
    )
