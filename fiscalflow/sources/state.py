"""JSON state snapshots flattened into tables.

Bodies are parsed with ``from_json`` into maps and flattened level by level;
an unreadable body parses to null and is skipped. The ledger (documents
already handed downstream) is the set of keys under ``processed_xml_keys``,
whose month labels are spelled ``MM-YYYY`` or ``YYYY-MM``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.functions import dates

_S = T.StringType()
_KEYS = T.MapType(_S, T.MapType(_S, T.MapType(_S, T.ArrayType(_S))))
_SKIPS = T.MapType(_S, T.MapType(_S, T.MapType(_S, T.MapType(_S, T.LongType()))))
_PENDENCY = T.StructType(
    [
        T.StructField("status", _S),
        T.StructField("attempts", T.LongType()),
        T.StructField("last_attempt", _S),
        T.StructField("first_failure_timestamp", _S),
        T.StructField("last_attempt_timestamp", _S),
    ]
)
_STATUS = T.StructType(
    [
        T.StructField("status", _S),
        T.StructField("timestamp", _S),
        T.StructField("message", _S),
        T.StructField("file_path", _S),
    ]
)
_DAILY = T.MapType(_S, T.MapType(_S, T.MapType(_S, T.MapType(_S, T.MapType(_S, T.ArrayType(_S))))))

CURRENT_LAYOUT = T.StructType(
    [
        T.StructField("version", _S),
        T.StructField("processed_xml_keys", _KEYS),
        T.StructField("xml_skip_counts", _SKIPS),
        T.StructField("report_pendencies", T.MapType(_S, T.MapType(_S, T.MapType(_S, _PENDENCY)))),
        T.StructField("report_download_status", T.MapType(_S, T.MapType(_S, T.MapType(_S, _STATUS)))),
        T.StructField("failed_companies", T.MapType(_S, T.MapType(_S, _S))),
        T.StructField("daily_xml_tracking", _DAILY),
    ]
)
# Oldest layout: month "YYYY/MM" -> company -> "Type_Role" -> count.
LEGACY_LAYOUT = T.MapType(_S, T.MapType(_S, T.MapType(_S, T.LongType())))

KNOWN_TYPES = ["NFe", "CTe"]
KNOWN_ROLES = ["Emitente", "Destinatario", "Tomador"]

IMPORT_COLUMNS = [
    ("path", _S),
    ("kind", _S),
    ("company_id", _S),
    ("month", T.DateType()),
    ("doc_type", _S),
    ("role", _S),
    ("doc_key", _S),
    ("day", T.DateType()),
    ("count", T.LongType()),
    ("status", _S),
    ("attempts", T.LongType()),
    ("first_failure_at", T.TimestampType()),
    ("last_attempt_at", T.TimestampType()),
    ("message", _S),
    ("file_path", _S),
]


def _parsed(state_files: DataFrame) -> DataFrame:
    return state_files.select(
        "path", "written_at", F.from_json("body", CURRENT_LAYOUT, {"mode": "PERMISSIVE"}).alias("s")
    )


def merge_ledgers(state_files: DataFrame) -> DataFrame:
    """Distinct delivered keys per company, month and type from every readable snapshot."""
    s = _parsed(state_files).filter(F.col("s.processed_xml_keys").isNotNull())
    rows = (
        s.select(F.explode("s.processed_xml_keys").alias("company_id", "by_month"))
        .select("company_id", F.explode("by_month").alias("label", "by_type"))
        .select("company_id", "label", F.explode("by_type").alias("doc_type", "keys"))
        .select(
            "company_id",
            dates.month_label(F.col("label")).alias("month"),
            "doc_type",
            F.explode("keys").alias("doc_key"),
        )
    )
    return rows.filter(F.col("month").isNotNull() & F.col("doc_key").isNotNull()).distinct()


def _ts(col):
    return F.try_to_timestamp(col)


def _import_row(**values) -> Column:
    """One flattened state entry as a struct of every import column, typed."""
    return F.struct(*[(values.get(name, F.lit(None))).cast(dtype).alias(name) for name, dtype in IMPORT_COLUMNS])


def _walk(m: Column, levels: int, leaf, keys: tuple = ()) -> Column:
    """Array of ``leaf(key_1, ..., key_n, value)`` results over a map nested ``levels`` deep.

    ``leaf`` returns an array of rows (or null to drop the entry); missing
    maps and dropped entries contribute nothing.
    """
    if levels == 1:
        parts = F.transform(F.map_entries(m), lambda e: leaf(*keys, e["key"], e["value"]))
    else:
        parts = F.transform(F.map_entries(m), lambda e: _walk(e["value"], levels - 1, leaf, keys + (e["key"],)))
    return F.flatten(F.filter(parts, lambda a: a.isNotNull()))


def import_state(state_files: DataFrame) -> DataFrame:
    """All state layouts flattened to one long table of typed rows.

    ``kind`` is ledger, cursor, pendency, status, failed_company, daily or
    legacy_count. Legacy rows of unknown types or roles are dropped.

    Map-only and single-pass: each body is parsed once per layout, every
    section is walked with higher-order functions into one array of rows
    per file, and one generator emits them, so the snapshots are scanned
    once however many sections they hold.
    """
    path = F.col("path")

    def ledger(c, l, dt, keys):
        return F.transform(keys, lambda k: _import_row(
            path=path, kind=F.lit("ledger"), company_id=c, month=dates.month_label(l), doc_type=dt, doc_key=k))

    def cursor(c, l, dt, role, n):
        return F.array(_import_row(path=path, kind=F.lit("cursor"), company_id=c, month=dates.month_label(l),
                                   doc_type=dt, role=role, count=n))

    def pendency(c, l, dt, p):
        return F.array(_import_row(
            path=path, kind=F.lit("pendency"), company_id=c, month=dates.month_label(l), doc_type=dt,
            status=p["status"], attempts=p["attempts"], first_failure_at=_ts(p["first_failure_timestamp"]),
            last_attempt_at=_ts(F.coalesce(p["last_attempt"], p["last_attempt_timestamp"]))))

    def status(c, l, dt, x):
        return F.array(_import_row(
            path=path, kind=F.lit("status"), company_id=c, month=dates.month_label(l), doc_type=dt,
            status=x["status"], last_attempt_at=_ts(x["timestamp"]), message=x["message"], file_path=x["file_path"]))

    def failed(c, x):
        return F.array(_import_row(path=path, kind=F.lit("failed_company"), company_id=c,
                                   month=dates.month_label(x["month"]), last_attempt_at=_ts(x["timestamp"])))

    def daily(c, l, day, dt, role, keys):
        month = dates.month_label(l)
        day_date = F.when(day.rlike(r"^\d{1,2}$"), F.try_to_date(
            F.format_string("%04d-%02d-%02d", F.year(month), F.month(month), day.cast("int"))))
        return F.transform(keys, lambda k: _import_row(
            path=path, kind=F.lit("daily"), company_id=c, month=month, doc_type=dt, role=role, doc_key=k,
            day=day_date))

    def legacy(l, c, type_role, n):
        tr = F.split(type_role, "_")
        known = (
            l.rlike(r"^\d{4}/\d{2}$") & (F.size(tr) == 2)
            & tr[0].isin(*KNOWN_TYPES) & tr[1].isin(*KNOWN_ROLES)
        )
        return F.when(known, F.array(_import_row(
            path=path, kind=F.lit("legacy_count"), company_id=c,
            month=F.try_to_date(F.concat(l, F.lit("/01")), "yyyy/MM/dd"),
            doc_type=tr[0], role=tr[1], count=n)))

    s = F.col("s")
    sections = F.array(
        _walk(s["processed_xml_keys"], 3, ledger),
        _walk(s["xml_skip_counts"], 4, cursor),
        _walk(s["report_pendencies"], 3, pendency),
        _walk(s["report_download_status"], 3, status),
        _walk(s["failed_companies"], 1, failed),
        _walk(s["daily_xml_tracking"], 5, daily),
        _walk(F.col("m"), 3, legacy),
    )
    parsed = state_files.select(
        "path",
        F.from_json("body", CURRENT_LAYOUT, {"mode": "PERMISSIVE"}).alias("s"),
        F.from_json("body", LEGACY_LAYOUT).alias("m"),
    )
    return parsed.select(F.inline(F.flatten(F.filter(sections, lambda a: a.isNotNull()))))


def import_counts(imported: DataFrame) -> DataFrame:
    """Migrated entries per kind."""
    return imported.groupBy("kind").agg(F.count(F.lit(1)).alias("entries"))
