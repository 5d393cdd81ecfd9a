"""Nearest vectors by cosine, found along several shifted Hilbert curves.

Each curve runs through a random three-dimensional projection of the vectors,
shifted at random. Spark sorts the rows along every curve into ranges of
even size. A query looks at the ranges around its own on each curve; what the
curves find is merged and ranked by the original vectors. Equal vectors lie on
the curves as one, with the smallest of their ids, as no others can be ranked.

``share`` is the part of a curve that a query looks at, whatever the number
of rows. Vectors that lie in groups need little of it. Those spread evenly in
64 dimensions, where the nearest are hardly nearer than the rest, need 0.3.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.llm.vectors import matrix, usable, vector_lengths
from fiscalflow.session import ship_by_value, store

CURVES, SHARE = 6, 0.3
RANGE_ROWS = 4000
_AXES, _BITS = 3, 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with whole coordinates under ``2**bits``."""
    x = cells.T.astype(np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):  # undo the turns of each level's cubes
        for axis in range(len(x)):
            high = (x[axis] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> b & 1)
    return key


def _copies_merged(most: int):
    """Equal vectors of a batch as one row with the smallest ids, up to ``most``."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch, rows = batch.sort_values("id"), {}
            for key, asks, copy, vector in zip(batch["id"], batch["asks"], batch["copy"], batch["vector"]):
                row = rows.setdefault(copy, [copy, False, vector, []])
                row[1] |= asks
                if len(row[3]) < most and row[3][-1:] != [key]:
                    row[3].append(key)
            yield pd.DataFrame(list(rows.values()), columns=["copy", "asks", "vector", "ids"])

    return merge


def _along_curves(length: int, curves: int):
    rng = np.random.default_rng(11)
    turns, shifts = rng.normal(size=(curves, length, _AXES)), rng.uniform(0, 1, (curves, _AXES))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = matrix(batch["vector"])
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                cells = np.clip((unit @ turn + 4 + shift) / 9, 0, 1 - 1e-9) * (1 << _BITS)
                yield batch.assign(curve=curve, key=hilbert_keys(cells.astype(np.int64), _BITS))

    return place


def _packer(most: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        """A range as one row: ids (after their number) and vectors of all its rows, and its queries."""
        vectors = np.array(group["vector"].tolist(), np.float64)
        ask = group["asks"].to_numpy(bool)
        ids = np.zeros((len(group), most + 1), np.int64)
        for row, found in zip(ids, group["ids"]):
            row[0], row[1 : len(found) + 1] = len(found), found
        packed = [ids.tobytes(), vectors.tobytes(), group["copy"].to_numpy(np.int64)[ask].tobytes(), vectors[ask].tobytes()]
        return pd.DataFrame([[int(group["curve"].iloc[0]), int(group["part"].iloc[0]), *packed]])

    return pack


def _searcher(most: int, length: int):
    def unit_rows(data: bytes) -> np.ndarray:
        return matrix(pd.Series(list(np.frombuffer(data).reshape(-1, length))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                asking, queries = np.frombuffer(row.query_copies, np.int64), unit_rows(row.queries)
                ids, vectors = np.frombuffer(row.ids, np.int64).reshape(-1, most + 1), unit_rows(row.vectors)
                for start in range(0, len(asking), 1000):
                    own, q = asking[start : start + 1000], queries[start : start + 1000]
                    near = q @ vectors.T
                    kth = np.partition(near, -min(most, len(ids)), axis=1)[:, -min(most, len(ids))]
                    a, b = np.nonzero(near >= kth[:, None] - 1e-12)
                    # Summed again pair by pair, so that equal vectors get equal scores wherever they lie.
                    score = np.clip((q[a] * vectors[b]).sum(axis=1), -1, 1)
                    count = ids[b, 0]
                    pair = np.repeat(np.arange(len(a)), count)
                    found = ids[b[pair], 1 + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)]
                    a, score = a[pair], score[pair]
                    order = np.lexsort((found, -score, a))
                    place = np.arange(len(a)) - np.searchsorted(a, a)
                    best = order[place < most]
                    yield pd.DataFrame({"copy": own[a[best]], "vec_id": found[best], "score": score[best]})

    return search


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    k: int = 5,
    curves: int = CURVES,
    share: float = SHARE,
    range_rows: int = RANGE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest rows found.

    Nearness is cosine in double precision; ties go to the smaller id. A row
    is no candidate for itself. Ids are unique integers: rows with the same
    id are one candidate with its best score. Rows with a null id take no
    part, nor do vectors without a direction. Vectors are searched among those
    of their own length. Other columns aren't read. A range of a curve has about ``range_rows``
    distinct vectors; with few ranges a query looks at all of them.
    """
    ship_by_value(__name__)
    ship_by_value("fiscalflow.llm.vectors")
    good = rows.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<double>").alias("vector")
    ).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    found = [
        _nearest_of_length(good.filter(F.size("vector") == length), length, k, curves, share, range_rows)
        for length in vector_lengths(good, "vector") or [1]
    ]
    return reduce(DataFrame.union, found)


def _nearest_of_length(good: DataFrame, length: int, k: int, curves: int, share: float, range_rows: int) -> DataFrame:
    good = good.withColumn("copy", F.xxhash64("vector"))
    most = k + 1  # a query may be among its own nearest
    columns = "copy long, asks boolean, vector array<double>, ids array<long>"
    ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, most)
    distinct = store(
        good.mapInPandas(_copies_merged(most), columns)
        .groupBy("copy").agg(F.max("asks").alias("asks"), F.first("vector").alias("vector"), ids.alias("ids")),
        "distinct-vectors",
    )
    ranges = curves * max(1, -(-distinct.count() // range_rows))
    placed = distinct.mapInPandas(_along_curves(length, curves), f"{columns}, curve int, key long")
    placed = store(
        placed.repartitionByRange(ranges, "curve", "key", "copy").withColumn("part", F.spark_partition_id()), "curve-ranges"
    )
    packed = store(
        placed.groupBy("curve", "part").applyInPandas(
            _packer(most), "curve int, part int, ids binary, vectors binary, query_copies binary, queries binary"
        ),
        "packed-ranges",
    )
    ends = packed.groupBy(F.col("curve").alias("c")).agg(F.min("part").alias("low"), F.max("part").alias("high"))
    half = F.ceil((F.col("high") - F.col("low") + 1) * share / 2).cast("int")
    # Near a curve's end the ranges looked at move inwards, so that they are as many.
    first = F.greatest("low", F.least(F.col("part") - half, F.col("high") - 2 * half))
    last = F.least("high", F.greatest(F.col("part") + half, F.col("low") + 2 * half))
    asked = packed.filter(F.length("query_copies") > 0).join(ends, F.col("curve") == F.col("c")).select(
        "query_copies", "queries", F.explode(F.sequence(first, last)).alias("part")
    )
    found = asked.join(packed.select("part", "curve", "ids", "vectors"), "part").mapInPandas(
        _searcher(most, length), "copy long, vec_id long, score double"
    )
    found = found.groupBy("copy", "vec_id").agg(F.max("score").alias("score"))

    def ranked(by: str) -> Column:
        return F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "vec_id"))

    found = found.withColumn("place", ranked("copy")).filter(F.col("place") <= most)
    asking = good.filter("asks").select(F.col("id").alias("query_id"), "copy")
    best = asking.join(found, "copy").filter("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.select("query_id", ranked("query_id").alias("rank"), F.col("vec_id"), "score").filter(F.col("rank") <= k)
