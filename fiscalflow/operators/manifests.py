"""Monthly manifests: snapshot selection, row cleaning, role counts and profiles.

A manifest is the provider's list of documents that should exist for one
scope (company, month, document type). Several snapshots of one scope may
land; the newest replaces the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions import dates, ids

SCOPE = ["company_id", "month", "doc_type"]

# Company role in a manifest row, first matching party column wins.
ROLE_RULES = [
    ("issuer_id", "Emitente"),
    ("recipient_id", "Destinatario"),
    ("payer_id", "Tomador"),
    ("other_payer_id", "Tomador"),
]

LATEST_COLUMNS = ["line_id", "report_id", "company_id", "month", "doc_type", "row_no", "doc_key", "issued_text"]


def latest_manifests(rows: DataFrame, keep_all_columns: bool = False) -> DataFrame:
    """Rows of the newest snapshot per scope: greatest received_at, then larger report_id.

    The winner is chosen on one row per report (a small aggregate) and the
    rows are kept with a semi join, so sheet rows are never grouped.
    """
    reports = rows.groupBy(*SCOPE, "report_id").agg(F.max("received_at").alias("received_at"))
    winners = reports.groupBy(*SCOPE).agg(F.max(F.struct("received_at", "report_id")).alias("w"))
    latest = rows.join(winners.select(F.col("w.report_id").alias("report_id")), "report_id", "left_semi")
    return latest if keep_all_columns else latest.select(*LATEST_COLUMNS)


def manifest_role(company: Column) -> Column:
    """Role of the company in a manifest row, comparing ids padded to 14 digits."""
    me = ids.match_id(company)
    expr = None
    for col, label in ROLE_RULES:
        cond = ids.match_id(F.col(col)) == me
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def clean_key(col: Column) -> Column:
    """Access key reduced to its digits."""
    return F.regexp_replace(col, r"[^0-9]", "")


def clean_rows(rows: DataFrame) -> DataFrame:
    """Cleaned manifest rows: key, validity, parsed date, period flag and role."""
    issued = dates.parse_manifest_date(F.col("issued_text"))
    next_month = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    staged = rows.select(
        "*",
        clean_key(F.col("doc_key")).alias("doc_key_clean"),
        issued.alias("issued_at"),
        manifest_role(F.col("company_id")).alias("role"),
    )
    return staged.select(
        "*",
        (F.length("doc_key_clean") == 44).alias("key_valid"),
        F.coalesce(
            (F.col("issued_at") >= F.col("month").cast("timestamp_ntz")) & (F.col("issued_at") < next_month),
            F.lit(False),
        ).alias("in_period"),
    )


def clean_manifest(rows: DataFrame) -> DataFrame:
    """Cleaned rows of the newest snapshot of every scope."""
    latest = latest_manifests(rows, keep_all_columns=True)
    return clean_rows(latest).select(
        "line_id",
        "company_id",
        "month",
        "doc_type",
        "row_no",
        "doc_key_clean",
        "key_valid",
        "issued_at",
        "in_period",
        "role",
    )


def unparsable_dates(rows: DataFrame) -> DataFrame:
    """Rows of the newest snapshots whose date could not be read, per scope."""
    cleaned = clean_rows(latest_manifests(rows, keep_all_columns=True))
    return cleaned.groupBy(*SCOPE).agg(F.count_if(F.col("issued_at").isNull()).alias("bad_dates"))


def count_by_role(rows: DataFrame) -> DataFrame:
    """Distinct valid keys per scope and company role over the unfiltered newest manifest."""
    cleaned = clean_rows(latest_manifests(rows, keep_all_columns=True))
    return (
        cleaned.filter(F.col("key_valid") & F.col("role").isNotNull())
        .groupBy(*SCOPE, "role")
        .agg(F.countDistinct("doc_key_clean").alias("keys"))
    )


def profile_manifest(rows: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct valid keys overall and in period, unreadable dates."""
    cleaned = clean_rows(rows)
    valid_key = F.when(F.col("key_valid"), F.col("doc_key_clean"))
    return cleaned.groupBy("report_id", *SCOPE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(valid_key).alias("valid_keys"),
        F.countDistinct(F.when(F.col("in_period"), valid_key)).alias("in_period_keys"),
        F.count_if(F.col("issued_at").isNull()).alias("bad_dates"),
    ).select("report_id", *SCOPE, "rows", "valid_keys", "in_period_keys", "bad_dates")


def manifest_keys(rows: DataFrame) -> DataFrame:
    """Valid keys of the newest manifests, one row per scope and key.

    ``role`` comes from the key's first row by ``row_no`` (in or out of
    period) and ``in_period`` tells whether any row of the key falls in the
    scope month.
    """
    cleaned = clean_rows(latest_manifests(rows, keep_all_columns=True)).filter("key_valid")
    return cleaned.groupBy(*SCOPE, F.col("doc_key_clean").alias("doc_key")).agg(
        F.min_by(F.col("role"), F.col("row_no")).alias("role"),
        F.bool_or("in_period").alias("in_period"),
    )


def manifest_scopes(rows: DataFrame) -> DataFrame:
    """Scopes that have at least one manifest row."""
    return rows.select(*SCOPE).distinct()
