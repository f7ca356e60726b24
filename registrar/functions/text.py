"""Text comparison and pattern expressions.

The records compare text the way a case-insensitive, blank-padding database
does: ``'cash'`` finds ``'Cash'`` and ``'Jay '`` equals ``'Jay'``.  Spark
compares exactly, so comparisons go through :func:`fold`.  Code values
(course, semester, club, province, postal code, gender, withdrawal flag) are
stored trimmed and upper-cased, see :func:`code`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character masks of the records' CHECK constraints, as anchored regular
# expressions.  Letters are A-Z only, so accented letters fail.
PROVINCE_MASK = r"^[A-Za-z]{2}$"
POSTAL_CODE_MASK = r"^[A-Za-z][0-9][A-Za-z][0-9][A-Za-z][0-9]$"
SEMESTER_MASK = r"^[1-9][0-9]{3}[A-Za-z]$"
PHONE_MASK = r"^\([0-9]{3}\)[0-9]{3}-[0-9]{4}$"
NAME_START_MASK = r"^[A-Za-z]{2}"
THREE_LETTERS_MASK = r"^[A-Za-z]{3}$"

# Province and territory codes the order-entry rules accept, in the order the rules list them.
ORDER_PROVINCES = ["AB", "BC", "SK", "MB", "QC", "ON", "NT", "NS", "NB", "NL", "YK", "NU", "PE"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing blanks."""
    return F.lower(F.rtrim(col(c)))


def fold_literal(value: str) -> Column:
    """:func:`fold` of a parameter, computed by Spark so both sides fold alike."""
    return F.lower(F.rtrim(F.lit(value)))


def code(c: str | Column) -> Column:
    """Stored form of a code value: blanks trimmed, upper case."""
    return F.upper(F.trim(col(c)))


def code_literal(value: str | None) -> str | None:
    """Python-side :func:`code` for scalar parameters (ASCII codes)."""
    return None if value is None else value.strip(" ").upper()


def starts_with_ci(c: str | Column, prefix: str) -> Column:
    """Case-insensitive prefix test in which ``%`` and ``_`` match themselves."""
    return F.startswith(F.lower(col(c)), F.lower(F.lit(prefix)))


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test; an empty text matches every non-null value."""
    return F.contains(F.lower(col(c)), F.lower(F.lit(text)))


def matches(c: str | Column, mask: str) -> Column:
    return col(c).rlike(mask)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first last``; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))
