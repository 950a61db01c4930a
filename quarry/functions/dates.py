"""Date and time column expressions.

Shapes are tested with ``\\z`` (end of text) rather than ``$``, which in Java
also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col, nullify

DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DASHED_DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# The three accepted birth-date shapes of the raw audit.
ACCEPTED_DATE_SHAPES = (DAY_FIRST_SHAPE, DASHED_DAY_FIRST_SHAPE, ISO_DATE_SHAPE)
DIGITS_ONLY = r"^[0-9]+\z"
# A calendar date, with or without a time of day and a zone.
INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
# Whole milliseconds, or the scientific form that spreadsheets make of them.
EPOCH_SHAPE = r"^[+-]?([0-9]+|[0-9](\.[0-9]+)?E\+?[0-9]+)\z"


def parse_day_first(c: str | Column, strict: bool = True) -> Column:
    """``DD/MM/YYYY`` text becomes a date; any other shape becomes NULL.

    A right-shaped impossible date such as ``31/02/2000`` fails the job when
    ``strict``, and becomes NULL otherwise.
    """
    c = col(c)
    parsed = F.try_to_date(c, "dd/MM/yyyy")
    if strict:
        parsed = F.coalesce(parsed, F.raise_error(F.concat(F.lit("impossible day-first date: "), c)))
    return F.when(c.rlike(DAY_FIRST_SHAPE), parsed)


def parse_iso_or_day_first(c: str | Column) -> Column:
    """``YYYY-MM-DD`` or ``DD/MM/YYYY`` text becomes a date; other text becomes NULL."""
    c = col(c)
    return (
        F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DAY_FIRST_SHAPE), F.try_to_date(c, "dd/MM/yyyy"))
    )


def iso_instant(c: str | Column) -> Column:
    """ISO-8601 instant text becomes a UTC timestamp at millisecond precision.

    A trailing ``Z`` means UTC; zone-less text is read in the session zone, which
    the jobs pin to UTC.  Text that is not an instant, such as a year or a time of day
    alone, becomes NULL.
    """
    return F.date_trunc("millisecond", F.when(col(c).rlike(INSTANT_SHAPE), col(c).try_cast("timestamp")))


def epoch_ms_to_date(c: str | Column) -> Column:
    """Epoch-millisecond text (digits or scientific form) becomes the UTC date.

    ``NULL``, ``''`` and SQL NULL give NULL.  The value is taken exactly,
    divided by 1000 with the fraction dropped toward zero, and converted to the
    calendar date of that many seconds after 1970-01-01; any other text fails
    the job.
    """
    text = nullify(c, ("NULL", ""))
    exact = F.coalesce(
        F.when(text.rlike(EPOCH_SHAPE), text.try_cast("decimal(38,6)")),
        F.raise_error(F.concat(F.lit("not an epoch in milliseconds: "), text)),
    )
    seconds = (exact / F.lit(1000)).cast("long")
    return F.when(text.isNotNull(), F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int")))


def strict_int(c: str | Column, what: str = "integer") -> Column:
    """Integer text becomes an int; ``NULL``, ``''`` and SQL NULL give NULL; other text fails."""
    text = nullify(c, ("NULL", ""))
    return F.when(
        text.isNotNull(),
        F.coalesce(text.try_cast("int"), F.raise_error(F.concat(F.lit(f"not an {what}: "), text))),
    )


def month_start(c: str | Column) -> Column:
    """First day of the (session-zone, UTC) calendar month of a date or timestamp."""
    return F.trunc(F.to_date(col(c)), "month")


def iso_date_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def iso_millis_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_micros_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def whole_years_between(start: str | Column, end: str | Column) -> Column:
    """Completed years from ``start`` to ``end`` (a birthday on ``end`` counts)."""
    start, end = col(start), col(end)
    years = F.year(end) - F.year(start)
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
