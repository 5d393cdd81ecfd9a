"""Tax-id cleaning as Spark column expressions.

Party ids (CNPJ, 14 digits; CPF, 11 digits) arrive formatted
(``01.000.003/0001-00``), as floats that lost a leading zero
(``1000003000100.0``), padded with white space, or broken. Every rule here
is a built-in expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, including tabs, which Spark's trim() keeps.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Trim every kind of surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def id_digits(col: Column) -> Column:
    """Id without a trailing ``.0`` (before any trailing space) and without non-digits."""
    return F.regexp_replace(F.regexp_replace(col, r"\.0\s*$", ""), r"[^0-9]", "")


def pad14(col: Column) -> Column:
    """Left-pad to 14 digits without truncating longer values (lpad truncates)."""
    return F.when(F.length(col) < 14, F.lpad(col, 14, "0")).otherwise(col)


def valid_from_digits(d: Column) -> Column:
    """Party id from its digits: 13 digits padded to 14; null unless 11 or 14 digits."""
    n = F.length(d)
    return F.when(n == 13, F.concat(F.lit("0"), d)).when(n.isin(11, 14), d)


def clean_party_id(col: Column) -> Column:
    """Digits of an id, a 13-digit value padded to 14; null when not 11 or 14 digits.

    A blank or null input gives null.
    """
    return valid_from_digits(id_digits(col))


def is_blank(col: Column) -> Column:
    """True for null or white-space-only text."""
    return F.coalesce(~col.rlike(r"\S"), F.lit(True))


def match_id(col: Column) -> Column:
    """Form used to compare ids: cleaned digits padded to 14, null when blank."""
    d = id_digits(col)
    return F.when(F.length(d) > 0, pad14(d))


def audit_company_id(col: Column) -> Column:
    """Lenient company form used by delivery audits: digits padded to 14, any length.

    Null or blank ids give null.
    """
    return match_id(col)
