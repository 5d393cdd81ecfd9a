"""The document archive listing: keys per folder, month, type and area.

Only the ``path`` column is read, so the scan prunes everything else. Paths
follow ``YYYY/<folder>/MM/<type>/[<direction>/]<name>`` with carry-back
copies under ``YYYY/<folder>/MM/Mês_anterior/<type>/Entrada/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARRY_BACK_DIR = "Mês_anterior"

_LAYOUT = (
    r"^(\d{4})/([^/]+)/(\d{2})/(?:(" + CARRY_BACK_DIR + r")/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$"
)
_CANC = r"(?i)_CANC\.xml$"


def archive_paths(files: DataFrame) -> DataFrame:
    """Every archive path split into folder, month, type, area, direction and name."""
    p = F.col("path")
    parts = files.select(
        "path",
        *[F.regexp_extract(p, _LAYOUT, i).alias(n) for i, n in enumerate(
            ["_y", "folder", "_m", "_carry", "doc_type", "direction", "name"], start=1)],
    ).filter(F.col("doc_type") != "")
    year, mon = F.col("_y").cast("int"), F.col("_m").cast("int")
    return parts.select(
        "path",
        "folder",
        F.when(mon.between(1, 12), F.make_date(year, mon, F.lit(1))).alias("month"),
        "doc_type",
        F.when(F.col("_carry") != "", "carry_back").otherwise("primary").alias("area"),
        F.when(F.col("direction") != "", F.col("direction")).alias("direction"),
        "name",
    ).filter(F.col("month").isNotNull())


def scan_archive(files: DataFrame) -> DataFrame:
    """Distinct document keys per folder, month, type, area and direction.

    Names must end in ``.xml`` (any case); cancellation files are skipped; a
    ``_PROC`` suffix is dropped; the stem must be 44 digits.
    """
    p = archive_paths(files)
    stem = F.regexp_extract(F.col("name"), r"(?i)^(.*?)(_PROC)?\.xml$", 1)
    docs = p.filter(~F.col("name").rlike(_CANC)).select(
        "folder", "month", "doc_type", "area", "direction", stem.alias("doc_key")
    )
    return docs.filter(F.col("doc_key").rlike(r"^\d{44}$")).distinct()


def cancellation_files(files: DataFrame) -> DataFrame:
    """Archived cancellation files: folder, month (of the folder) and key."""
    p = F.col("path")
    m = files.select(
        "path",
        F.regexp_extract(p, r"^(\d{4})/([^/]+)/(\d{2})/", 1).cast("int").alias("_y"),
        F.regexp_extract(p, r"^(\d{4})/([^/]+)/(\d{2})/", 2).alias("folder"),
        F.regexp_extract(p, r"^(\d{4})/([^/]+)/(\d{2})/", 3).cast("int").alias("_m"),
        F.regexp_extract(p, r"(?i)([^/]*)_CANC\.xml$", 1).alias("doc_key"),
        p.rlike(_CANC).alias("_is_canc"),
    )
    return m.filter(F.col("_is_canc") & (F.col("folder") != "") & F.col("_m").between(1, 12)).select(
        "path", "folder", F.make_date(F.col("_y"), F.col("_m"), F.lit(1)).alias("month"), "doc_key"
    )


def file_stems(files: DataFrame) -> DataFrame:
    """Folder and key stem of every archived file, cancellation files included."""
    p = F.col("path")
    folder = F.regexp_extract(p, r"^\d{4}/([^/]+)/", 1)
    stem = F.regexp_extract(p, r"(?i)([^/]+?)(_CANC|_PROC)?\.xml$", 1)
    return files.select(folder.alias("folder"), stem.alias("doc_key")).filter(
        (F.col("folder") != "") & (F.col("doc_key") != "")
    )


def strict_document_files(files: DataFrame) -> DataFrame:
    """Primary-area files named exactly ``<44 digits>.xml``, with folder and type."""
    p = archive_paths(files)
    return p.filter((F.col("area") == "primary") & F.col("name").rlike(r"^\d{44}\.xml$")).select(
        "path", "folder", "month", "doc_type", F.regexp_extract(F.col("name"), r"^(\d{44})", 1).alias("doc_key")
    )
