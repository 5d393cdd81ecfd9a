"""The tenant registry: clean company ids and archive folder names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions import dates, ids, names

DOC_TYPES = ["NFe", "CTe"]


def _graded(registry: DataFrame) -> DataFrame:
    cid = ids.clean_party_id(F.col("cnpj_cpf"))
    reason = (
        F.when(ids.is_blank(F.col("cnpj_cpf")), "blank_id")
        .when(ids.is_blank(F.col("nome_tratado")), "blank_name")
        .when(cid.isNull(), "invalid_id")
    )
    return registry.select(
        "row_no",
        cid.alias("company_id"),
        names.folder_name(F.col("nome_tratado")).alias("folder"),
        F.col("nome_tratado").alias("name"),
        reason.alias("reason"),
    )


def kept_rows(registry: DataFrame) -> DataFrame:
    """Valid registry rows with ``row_no, company_id, folder, name``; duplicates are kept."""
    return _graded(registry).filter(F.col("reason").isNull()).select("row_no", "company_id", "folder", "name")


def load_companies(registry: DataFrame) -> DataFrame:
    """Kept registry rows in ``row_no`` order; duplicates are kept."""
    return kept_rows(registry).select("row_no", "company_id", "folder").orderBy("row_no")


def restrict_companies(df: DataFrame, company_ids: list[str] | None, column: str = "company_id") -> DataFrame:
    """Rows of the chosen companies only; every row when no list is given.

    The list is a literal ``isin`` filter: pushed down to the scan where the
    column is stored as is, and applied before any join where it is derived,
    so a run limited to a few companies joins and counts only their rows.
    """
    if not company_ids:
        return df
    return df.filter(F.col(column).isin(list(company_ids)))


def rejected_companies(registry: DataFrame) -> DataFrame:
    """Dropped registry rows with the reason."""
    return _graded(registry).filter(F.col("reason").isNotNull()).select("row_no", "reason")


def rejection_counts(registry: DataFrame) -> DataFrame:
    """Number of dropped registry rows per reason."""
    return rejected_companies(registry).groupBy("reason").count()


def companies(registry: DataFrame) -> DataFrame:
    """Distinct valid companies with the folder and name of their first registry row."""
    kept = _graded(registry).filter(F.col("reason").isNull())
    return kept.groupBy("company_id").agg(
        F.min_by(F.struct("folder", "name"), F.col("row_no")).alias("f"), F.min("row_no").alias("row_no")
    ).select("company_id", "f.folder", "f.name", "row_no")


def audit_companies(registry: DataFrame) -> DataFrame:
    """Companies as delivery audits see them: digits padded to 14, any length, distinct."""
    cid = ids.audit_company_id(F.col("cnpj_cpf"))
    rows = registry.filter(cid.isNotNull()).select(
        "row_no", cid.alias("company_id"), names.folder_name(F.col("nome_tratado")).alias("folder")
    )
    return rows.groupBy("company_id").agg(F.min_by("folder", "row_no").alias("folder"))


def scopes(company_ids: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Every company × month × document type, generated per company row (no join)."""
    return company_ids.select(
        "company_id",
        F.explode(dates.month_range(first_month, last_month)).alias("month"),
    ).select("company_id", "month", F.explode(F.array(*[F.lit(t) for t in DOC_TYPES])).alias("doc_type"))
