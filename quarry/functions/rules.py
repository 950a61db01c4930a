"""Row-level quality rules as Boolean column expressions.

Each rule is true on a violating row.  A rule may be NULL for NULL input; the
operators treat NULL as "not a violation" unless the rule says otherwise (for
example ``uuid_v1_to_v5`` and ``not_positive`` count NULL as a violation).
Because a rule is just a ``Column``, the same rule can select violating rows or
feed a fused ``count_if`` alongside many others in one scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.dates import DIGITS_ONLY
from quarry.functions.ids import CODE_BAD_CHARACTER, UUID_V1_TO_V5
from quarry.functions.text import col, is_padded


def any_of(rules: Iterable[Column]) -> Column:
    rules = [F.coalesce(r, F.lit(False)) for r in rules]
    out = rules[0]
    for r in rules[1:]:
        out = out | r
    return out


def padded(c: str | Column) -> Column:
    """Leading or trailing U+0020 spaces."""
    return is_padded(c)


def not_email_shaped(c: str | Column) -> Column:
    """Not like ``%@%.%``: something, ``@``, something, ``.``, something (parts may be empty)."""
    return ~col(c).like("%@%.%")


def missing_prefix(c: str | Column, prefix: str) -> Column:
    return ~col(c).startswith(prefix)


def missing_suffix(c: str | Column, suffix: str, ignore: Iterable[str] = ("NULL",)) -> Column:
    c = col(c)
    return ~c.endswith(suffix) & ~c.isin(*list(ignore))


def not_constant_ignoring_case(c: str | Column, constant: str) -> Column:
    return F.lower(col(c)) != F.lit(constant.lower())


def not_enclosed(c: str | Column, left: str, right: str, ignore: Iterable[str] = ("NULL",)) -> Column:
    c = col(c)
    return ~(c.startswith(left) & c.endswith(right)) & ~c.isin(*list(ignore))


def wrong_length(c: str | Column, n: int, ignore: Iterable[str] = ()) -> Column:
    c = col(c)
    rule = F.length(c) != F.lit(n)
    ignore = list(ignore)
    return rule & ~c.isin(*ignore) if ignore else rule


def bad_characters(c: str | Column, bad_pattern: str = CODE_BAD_CHARACTER) -> Column:
    return col(c).rlike(bad_pattern)


def no_accepted_shape(c: str | Column, shapes: Iterable[str], ignore: Iterable[str] = ()) -> Column:
    c = col(c)
    rule = F.lit(True)
    for shape in shapes:
        rule = rule & ~c.rlike(shape)
    ignore = list(ignore)
    return rule & ~c.isin(*ignore) if ignore else rule


def not_digits(c: str | Column) -> Column:
    """The text form is not one or more ASCII digits."""
    return ~col(c).cast("string").rlike(DIGITS_ONLY)


def uuid_v1_to_v5(c: str | Column) -> Column:
    """NULL, or not a version 1-5 UUID with variant 8/9/a/b (either case)."""
    c = col(c)
    return c.isNull() | ~c.rlike(UUID_V1_TO_V5)


def negative(c: str | Column) -> Column:
    return col(c) < 0


def not_positive(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | (c <= 0)


def starts_after_ends(start: str | Column, end: str | Column) -> Column:
    return col(start) > col(end)


def after_date(c: str | Column, as_of: dt.date) -> Column:
    return col(c) > F.lit(as_of)


def after_instant(c: str | Column, as_of: dt.datetime) -> Column:
    return col(c) > F.lit(as_of)


def before_date(c: str | Column, floor: dt.date = dt.date(1970, 1, 1)) -> Column:
    return col(c) < F.lit(floor)
