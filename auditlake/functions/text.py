"""Text expressions: user normalisation, audit spellings and legacy spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.schema import LEGACY_BOOLEAN_SPELLINGS, LEGACY_MISSING_SPELLINGS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_user(user_id: str | Column) -> Column:
    """User identity: UserId trimmed and lower-cased; blank becomes NULL."""
    u = F.lower(F.trim(_col(user_id)))
    return F.when(u != F.lit(""), u)


def audit_text(value: str | Column) -> Column:
    """Audit spelling of a value: integers as digits, booleans 'true'/'false', NULL kept."""
    return _col(value).cast("string")


def octet_length(value: str | Column) -> Column:
    """UTF-8 length in bytes."""
    return F.octet_length(_col(value))


def is_legacy_number(value: str | Column) -> Column:
    """True for digits followed by '.0', the old spelling of an integer."""
    return _col(value).rlike(r"^[0-9]+\.0\z")


def normalize_legacy_value(value: str | Column, numeric: bool = False) -> Column:
    """Rewrite an old pandas-style spelling to plain text.

    'nan' and 'None' become NULL, 'True'/'False' become 'true'/'false', and in
    integer-coded columns digits followed by '.0' lose the '.0'. Everything else,
    including case and spaces, stays as it is, so applying it twice changes nothing.
    """
    c = _col(value)
    out = F.when(c.isin(*LEGACY_MISSING_SPELLINGS), F.lit(None).cast("string"))
    for old, new in LEGACY_BOOLEAN_SPELLINGS.items():
        out = out.when(c == F.lit(old), F.lit(new))
    if numeric:
        out = out.when(is_legacy_number(c), F.regexp_replace(c, r"\.0\z", ""))
    return out.otherwise(c)


def has_legacy_spelling(value: str | Column, numeric: bool = False) -> Column:
    """True when a value is spelled the old way (see normalize_legacy_value)."""
    c = _col(value)
    cond = c.isin(*LEGACY_MISSING_SPELLINGS, *LEGACY_BOOLEAN_SPELLINGS)
    if numeric:
        cond = cond | is_legacy_number(c)
    return F.coalesce(cond, F.lit(False))


def collation_key(value: str | Column) -> Column:
    """Comparison key that ignores letter case and trailing spaces only."""
    return F.lower(F.rtrim(_col(value)))


def python_text(value: str | Column, kind: str = "text") -> Column:
    """Old notebook spelling of a value: missing as 'nan', booleans 'True'/'False',
    integers of a column with gaps as '20.0'."""
    c = _col(value)
    if kind == "boolean":
        return F.when(c.isNull(), F.lit("nan")).when(c, F.lit("True")).otherwise(F.lit("False"))
    if kind == "float":
        return F.when(c.isNull(), F.lit("nan")).otherwise(F.concat(c.cast("string"), F.lit(".0")))
    return F.coalesce(c.cast("string"), F.lit("nan"))
