"""Text column expressions used by the cleaning and checking operators.

All are built from native Spark expressions so they stay inside the JVM and
whole-stage code generation wherever Spark supports it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters and digits, and runs of everything else.
_WORD_OR_GAP = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
_STARTS_WORD = r"^[\p{L}\p{Nd}]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: str | Column, sentinels: Iterable[str] = ("NULL",)) -> Column:
    """Exact-match fake nulls become SQL NULL; everything else passes unchanged."""
    c = col(c)
    return F.when(~c.isin(*list(sentinels)), c)


def title_case(c: str | Column) -> Column:
    """Upper-case the first character of each run of letters and digits, lower-case the rest.

    A word starts after any character that is not a letter or digit, so
    ``st. o'FALLON-x`` becomes ``St. O'Fallon-X``.  NULL stays NULL.
    """
    parts = F.regexp_extract_all(col(c), F.lit(_WORD_OR_GAP), 1)
    fixed = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(_STARTS_WORD),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(fixed, "")


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(col(c), F.lit(" "))


def is_padded(c: str | Column) -> Column:
    """True when the text has a leading or trailing U+0020 space; NULL for NULL."""
    c = col(c)
    return c != strip_spaces(c)


def remove_token(c: str | Column, token: str) -> Column:
    """Remove every case-sensitive occurrence of ``token``."""
    return F.replace(col(c), F.lit(token), F.lit(""))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass unchanged."""
    c = col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def fold_key(c: str | Column) -> Column:
    """Lower-case with outer white space removed: a comparison key for e-mails."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))


def squeeze_key(c: str | Column) -> Column:
    """Lower-case, outer white space removed and inner white-space runs made one space."""
    return F.regexp_replace(fold_key(c), r"(?U)\s+", " ")


def as_text(c: str | Column) -> Column:
    return col(c).cast("string")


def null_token(c: str | Column) -> Column:
    """The text form of a value for hashing and key display: SQL NULL is ``\\N``."""
    return F.coalesce(as_text(c), F.lit("\\N"))
