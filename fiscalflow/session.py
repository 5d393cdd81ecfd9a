"""Session settings and the shared checkpoint folder.

Jobs never pick a machine-local folder: checkpoints and materialised
intermediates go under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: UTC wall clocks, adaptive execution with
# skew splitting, partition coalescing for small shuffles, and streaming
# state (retry records) kept in RocksDB on local disk rather than on the
# executor heap.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fiscalflow", **conf: str) -> SparkSession:
    """A session with the job defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when none is set.

    A session on a ``local`` master that names none gets a fresh temporary
    folder, because all its tasks share this machine's disk.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and re.fullmatch(r"local(\[.*\])?", sc.master):
            d = tempfile.mkdtemp(prefix="fiscalflow-checkpoints-")
        if not d:
            return None
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def require_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when a cluster session names none."""
    d = checkpoint_root(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that the whole cluster shares")
    return d


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{require_checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate read by several branches once, and cut its lineage.

    The rows go to the shared checkpoint folder (reliable checkpoint), so
    they survive the loss of an executor.
    """
    require_checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate as a Parquet table in the shared folder and read it back.

    Against ``materialize`` the files are compressed and columnar, later
    reads prune columns, and the optimizer knows the table's size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over as many partitions as ``spark.fiscalflow.parsePartitions`` names.

    Set it where payloads land in few large files, which few tasks would
    parse. Without the setting rows stay where they were read.
    """
    n = df.sparkSession.conf.get("spark.fiscalflow.parsePartitions", None)
    return df.repartition(int(n)) if n else df


def reporting_period(spark: SparkSession) -> tuple[date, date]:
    """First and last month that companies are reconciled and analysed for.

    ``spark.fiscalflow.firstMonth`` and ``spark.fiscalflow.lastMonth`` name
    them as ``yyyy-MM``; the default is the year 2025.
    """
    first = spark.conf.get("spark.fiscalflow.firstMonth", "2025-01")
    last = spark.conf.get("spark.fiscalflow.lastMonth", "2025-12")
    return date.fromisoformat(f"{first}-01"), date.fromisoformat(f"{last}-01")


def require_utc(spark: SparkSession) -> None:
    """Raise unless the session's time zone is UTC: jobs take days and months of UTC instants."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00"):
        raise RuntimeError(f"spark.sql.session.timeZone is {zone}; set it to UTC")


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions by value when they run in Python workers.

    Workers then need no installed copy of this package, only pandas and
    pyarrow, which PySpark's Arrow UDFs require anyway.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
