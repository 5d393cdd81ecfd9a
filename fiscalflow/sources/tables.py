"""Fixed schemas of the landed input tables and a reader that applies them.

Every identifier is read as a string so leading zeros survive; times are
UTC instants. Reading with an explicit schema avoids inference and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fiscalflow.session import require_utc

S, L, I, D, TS, DB, BOOL = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.TimestampType(),
    T.DoubleType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


JOURNAL_OPERATION = _schema(
    ("op_id", S),
    ("op_type", S),
    ("source_staging", S),
    ("target_paths", T.ArrayType(S)),
    ("filename", S),
    ("added_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "registry": _schema(("row_no", L), ("cnpj_cpf", S), ("nome_tratado", S)),
    "watch_list": _schema(("target_id", L), ("name", S)),
    "payloads": _schema(
        ("company_id", S), ("batch_id", S), ("seq", L), ("received_at", TS), ("payload_b64", S)
    ),
    "responses": _schema(
        ("response_id", L),
        ("company_id", S),
        ("kind", S),
        ("month", D),
        ("doc_type", S),
        ("role", S),
        ("http_status", I),
        ("body", S),
        ("received_at", TS),
    ),
    "manifest_rows": _schema(
        ("line_id", L),
        ("report_id", L),
        ("company_id", S),
        ("month", D),
        ("doc_type", S),
        ("received_at", TS),
        ("row_no", L),
        ("doc_key", S),
        ("issued_text", S),
        ("issuer_id", S),
        ("recipient_id", S),
        ("payer_id", S),
        ("other_payer_id", S),
    ),
    "archive_files": _schema(("path", S), ("size_bytes", L), ("modified_at", TS)),
    "state_files": _schema(("path", S), ("written_at", TS), ("body", S)),
    "journals": _schema(
        ("journal_id", S), ("created_at", TS), ("status", S), ("operations", T.ArrayType(JOURNAL_OPERATION))
    ),
    "run_log": _schema(("log_file", S), ("line_no", L), ("line", S)),
    "ingest_log": _schema(("log_file", S), ("line_no", L), ("line", S)),
    "workbooks": _schema(
        ("workbook_id", L), ("company_id", S), ("month", D), ("doc_type", S), ("received_at", TS), ("content", T.BinaryType())
    ),
    "run_outcomes": _schema(
        ("outcome_id", L),
        ("run_id", L),
        ("company_id", S),
        ("started_at", TS),
        ("outcome", S),
        ("seconds", DB),
    ),
    "state_log": _schema(
        ("change_id", L),
        ("company_id", S),
        ("month", D),
        ("doc_type", S),
        ("role", S),
        ("action", S),
        ("n", L),
        ("status", S),
        ("message", S),
        ("at", TS),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under a data root."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the landed tables under one data root."""

    def __init__(self, spark: SparkSession, root: str):
        require_utc(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
