"""The ledger of delivered documents, stored so that comparing with it moves only new rows.

Its files are bucketed by the ledger's key. A join on that key reads each bucket
where it lies and shuffles the other side alone, however long the ledger has
grown. The folder stays plain Parquet for every other reader.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.operators.delivery import LEDGER_KEY
from fiscalflow.session import path_exists

BUCKETS = 200
_COLUMNS = "company_id STRING, month DATE, doc_type STRING, doc_key STRING"


def _table(spark: SparkSession, path: str, buckets: int) -> str:
    """Name the folder's buckets in the session's catalog, which may not outlive the session."""
    name = f"ledger_{sha256(f'{path} {buckets}'.encode()).hexdigest()[:16]}"
    place = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_COLUMNS}) USING parquet "
        f"CLUSTERED BY ({', '.join(LEDGER_KEY)}) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    spark.catalog.refreshTable(name)
    return name


def undelivered(rows: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows whose ledger key isn't recorded yet."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        return rows
    # A broadcast would read the whole ledger into every executor.
    return rows.join(spark.table(_table(spark, path, buckets)).hint("merge"), LEDGER_KEY, "left_anti")


def record(rows: DataFrame, path: str, buckets: int = BUCKETS) -> int:
    """Add deliveries that aren't recorded yet; returns their number. ``buckets`` stays the same for a folder."""
    spark = rows.sparkSession
    new = undelivered(rows.select(*LEDGER_KEY).distinct(), path, buckets).repartition(buckets, *LEDGER_KEY).persist()
    n = new.count()
    if n:
        new.write.insertInto(_table(spark, path, buckets))
    new.unpersist()
    return n
