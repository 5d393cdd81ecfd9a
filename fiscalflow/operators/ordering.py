"""Dense global row numbers without moving all rows into one partition.

The rows are sorted over range partitions and written once, with ids that
hold the partition in their upper bits and the row's place in it in their
lower bits. Offsets and numbers are both read from those stored rows, so
they always agree: a sort that ran twice could cut its ranges differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.session import store

_ROW_BITS = 33


def _sorted_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    return store(ids, "sorted-rows").withColumn("_part", F.shiftright("_mid", _ROW_BITS))


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Rows with their numbers 1..n in ``order``, sorted by it; ties take any order among themselves."""
    return rank_within(df, [], order, name).orderBy(name)


def rank_within(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n within each group in ``order``, without one task per group.

    A window partitioned by a few group keys sends each whole group to one
    task. Here the rows are range-partitioned by ``(groups, order)``
    instead, so a large group spreads over many partitions, where its rows
    are contiguous. Each (partition, group) pair has a first row id and a
    size; the group's offset in a partition is its size in earlier
    partitions. Null group keys form a group of their own.
    """
    rows = _sorted_rows(df, [*map(F.col, groups), *order])
    heads = rows.groupBy("_part", *groups).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = heads.select(
        F.col("_part").alias("_p"),
        *(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return rows.join(offsets, same).select(
        *(F.col(c) for c in df.columns), (F.col("_mid") + F.col("_shift")).alias(name)
    )
