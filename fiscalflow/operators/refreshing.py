"""Replaces manifests by downloaded workbooks and lists what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.manifests import SCOPE, manifest_role
from fiscalflow.operators.reconcile import KEY


def newest_workbooks(rows: DataFrame) -> DataFrame:
    """Rows of each scope's newest workbook that has any: latest ``received_at``, then largest id."""
    books = rows.groupBy(*SCOPE, "workbook_id").agg(F.max("received_at").alias("received_at"))
    newest = books.groupBy(*SCOPE).agg(F.max(F.struct("received_at", "workbook_id")).alias("newest"))
    return rows.join(newest.select(*SCOPE, "newest.workbook_id"), [*SCOPE, "workbook_id"], "left_semi")


def workbook_keys(rows: DataFrame) -> DataFrame:
    """Keys of workbook rows as ``manifest_keys`` has them: the first row's role, and whether any is dated within the month."""
    start = F.col("month").cast("timestamp_ntz")
    inside = (F.col("issued_at") >= start) & (F.col("issued_at") < F.add_months("month", 1).cast("timestamp_ntz"))
    return rows.filter("doc_key is not null").groupBy(*KEY).agg(
        F.min_by(manifest_role(F.col("company_id")), "row_no").alias("role"), F.bool_or(F.coalesce(inside, F.lit(False))).alias("in_period")
    )


def refresh_manifests(old: DataFrame, new: DataFrame, refreshed: DataFrame, documents: DataFrame) -> DataFrame:
    """Expected documents that only the old or only the new manifest of a refreshed scope has.

    ``to_fetch`` marks added documents in which the company has a role and
    that it doesn't hold yet.
    """
    before = old.filter("in_period").join(refreshed, SCOPE, "left_semi").select(*KEY, F.col("role").alias("old_role"), F.lit(True).alias("was"))
    after = new.filter("in_period").select(*KEY, F.col("role").alias("new_role"), F.lit(True).alias("is"))
    changed = before.join(after, KEY, "full_outer").filter("was is null or is is null")
    held = documents.select(*KEY, F.lit(True).alias("held")).distinct()
    added, has = F.col("was").isNull(), F.coalesce("held", F.lit(False))
    role = F.when(added, F.col("new_role")).otherwise(F.col("old_role"))
    return changed.join(held, KEY, "left").select(
        *KEY, F.when(added, "added").otherwise("withdrawn").alias("change"), role.alias("role"), has.alias("held"),
        (added & ~has & role.isNotNull()).alias("to_fetch"),
    )


def kept_manifests(manifest_scopes: DataFrame, refreshed: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Scopes that keep their old manifest, with what was wrong with their newest workbook.

    ``workbooks`` has each workbook's scope, arrival, ``status`` and ``reason``.
    """
    why = F.coalesce("reason", "status")
    newest = workbooks.groupBy(*SCOPE).agg(F.max_by(why, F.struct("received_at", "workbook_id")).alias("reason"))
    return manifest_scopes.join(refreshed, SCOPE, "left_anti").join(newest, SCOPE, "left").fillna("no workbook", ["reason"])
