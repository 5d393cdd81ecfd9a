"""Date and time expressions: manifest dates, document clocks, key months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first and ISO layouts accepted in manifest date cells, tried in order.
MANIFEST_DATE_FORMATS = ["dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss"]

# An ISO local time, optionally with fractional seconds and a numeric offset.
# A trailing "Z" is deliberately not accepted.
_WALL_CLOCK = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:?\d{2})?$"
_OFFSET = r"([+-]\d{2}:?\d{2})$"


def parse_manifest_date(col: Column) -> Column:
    """Timestamp (no time zone) of a manifest cell, null when no layout fits.

    Impossible dates such as 31/02/2025 give null.
    """
    text = F.regexp_replace(col, r"^\s+|\s+$", "")
    tries = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in MANIFEST_DATE_FORMATS]
    return F.coalesce(*tries).cast("timestamp_ntz")


def wall_clock(col: Column) -> Column:
    """Local wall-clock time of an ISO timestamp text, ignoring its offset.

    Null unless the text is ``yyyy-MM-ddTHH:mm:ss`` with an optional numeric
    offset; a ``Z`` suffix is rejected.
    """
    ok = F.regexp_replace(col, r"^\s+|\s+$", "").rlike(_WALL_CLOCK)
    return F.when(ok, F.substring(F.regexp_replace(col, r"^\s+", ""), 1, 19).try_cast("timestamp_ntz"))


def utc_offset(col: Column) -> Column:
    """Numeric offset of an ISO timestamp text (``-03:00``), null when absent."""
    off = F.regexp_extract(F.regexp_replace(col, r"\s+$", ""), _OFFSET, 1)
    return F.when(off != "", off)


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col), "month")


def key_month(doc_key: Column) -> Column:
    """Month encoded in an access key (characters 3-6, ``yyMM``); null if not 1-12."""
    yy = F.substring(doc_key, 3, 2).try_cast("int")
    mm = F.substring(doc_key, 5, 2).try_cast("int")
    return F.when(mm.between(1, 12) & yy.isNotNull(), F.make_date(yy + 2000, mm, F.lit(1)))


def month_range(first: date, last: date) -> Column:
    """Array of first-of-month dates from ``first`` to ``last`` inclusive."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))


def month_label(col: Column) -> Column:
    """Month of a state-file label, spelled ``MM-YYYY`` or ``YYYY-MM``."""
    mm_yyyy = F.regexp_extract(col, r"^(\d{2})-(\d{4})$", 0) != ""
    yyyy_mm = F.regexp_extract(col, r"^(\d{4})-(\d{2})$", 0) != ""
    a = F.regexp_extract(col, r"^(\d+)-(\d+)$", 1).try_cast("int")
    b = F.regexp_extract(col, r"^(\d+)-(\d+)$", 2).try_cast("int")
    return (
        F.when(mm_yyyy & b.isNotNull() & a.between(1, 12), F.make_date(b, a, F.lit(1)))
        .when(yyyy_mm & b.between(1, 12), F.make_date(a, b, F.lit(1)))
    )
