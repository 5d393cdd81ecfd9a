"""Near-duplicate embeddings through balanced binary codes.

Iterative quantisation rotates the principal components of a sample so that
signs keep as much of the vectors as they can. Parts of the codes are keys of
hash tables: near vectors differ in few bits, and so agree in a whole part
of some code. Rows that share a part are compared by cosine on the original
vectors. Equal vectors count as one with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.components import connected_components
from fiscalflow.llm.vectors import matrix, padded, sample_matrix, usable, vector_lengths
from fiscalflow.session import ship_by_value, store

SAMPLE = 20_000  # vectors that the rotations are learned from
#: Tables in all: ROTATIONS * code length / PART. At cosine 0.98 and 64 components,
#: two vectors agree in none of 33 tables in 8 of 100,000 cases.
ROTATIONS, PART = 11, 21
BLOCK = 2000  # rows of a bucket that are compared with as many others at once


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, steps: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and a matrix whose columns give the bits of all codes."""
    rng, mean = np.random.default_rng(seed), sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    reduced, out = centred @ axes, []
    for _ in range(rotations):
        r = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.where(reduced @ r >= 0, 1.0, -1.0).T @ reduced)
            r = (u @ v).T
        out.append(axes @ r)
    return mean, np.concatenate(out, axis=1)


def _coder(mean: np.ndarray, turn: np.ndarray):
    part = min(PART, turn.shape[1])
    n = turn.shape[1] // part

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = (matrix(batch["vector"]) - mean) @ turn[:, : n * part] >= 0
            keys = bits.reshape(len(batch), n, part) @ (1 << np.arange(part, dtype=np.int64))
            yield batch[["head"]].assign(keys=list(keys))

    return code


def _whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``bucket``, cut so that no bucket is split."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            open_ = batch["bucket"] == batch["bucket"].iloc[-1]
            if waiting and (not open_.all() or waiting[-1]["bucket"].iloc[-1] != batch["bucket"].iloc[-1]):
                yield pd.concat([*waiting, batch[~open_]])
                waiting = []
            elif not waiting and not open_.all():
                yield batch[~open_]
            waiting.append(batch[open_])
    if waiting:
        yield pd.concat(waiting)


def _comparer(min_cosine: float):
    def links_of(table: int, ids: np.ndarray, weight: np.ndarray, block: np.ndarray, unit: np.ndarray, keys: np.ndarray):
        across = block.min() < block.max()
        a, b = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        near = unit[a] @ unit[b].T >= min_cosine
        if not across:
            np.fill_diagonal(near, False)
        for t in range(table if near.any() else 0):  # counted in the first table that they share
            near &= keys[a, t][:, None] != keys[b, t][None, :]
        links, low = np.zeros(len(ids), np.int64), ids.copy()
        links[a] += near @ weight[b]
        if across:
            links[b] += weight[a] @ near
        while near.any():  # the smallest id that links within this block lead to
            before, top = low.copy(), np.iinfo(np.int64).max
            low[a] = np.minimum(low[a], np.where(near, low[b], top).min(axis=1))
            low[b] = np.minimum(low[b], np.where(near, low[a][:, None], top).min(axis=0))
            if (low == before).all():
                break
        found = links > 0
        return ids[found], links[found], low[found]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_buckets(batches):
            unit, keys = matrix(rows["vector"]), np.array(rows["keys"].tolist())
            bucket, slot, *columns = (rows[c].to_numpy() for c in ("bucket", "slot", "head", "weight", "block"))
            cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(rows)]
            found = [
                links_of(int(slot[i]), *(c[i:j] for c in columns), unit[i:j], keys[i:j]) for i, j in zip(cuts, cuts[1:])
            ]
            yield pd.DataFrame(dict(zip(("head", "links", "low"), map(np.concatenate, zip(*found)))))

    return compare


def near_duplicate_embeddings(
    rows: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same ``group_col`` are linked from ``min_cosine`` on.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks the rows that bear
    it. Ids are integers. Rows with a null group or id link with nothing, nor
    do vectors without a direction. Vectors of different lengths aren't
    compared. Rows with the same id are one vector with the links of all.
    Other columns aren't read.
    """
    ship_by_value(__name__)
    ship_by_value("fiscalflow.llm.vectors")
    every = rows.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("team"), F.col(vector_col).alias("vector"))
    good = every.filter(F.col("id").isNotNull() & F.col("team").isNotNull() & usable(F.col("vector")))
    lengths = vector_lengths(good, "vector")
    if len(lengths) > 1:  # the length is then part of the group
        good = good.select("id", F.struct("team", F.size("vector").alias("length")).alias("team"), padded(F.col("vector").cast("array<double>"), lengths[-1]).alias("vector"))
    good = good.withColumn("same", F.xxhash64("team", "vector"))
    classes = store(
        good.groupBy("same").agg(F.min("id").alias("head"), F.count_distinct("id").alias("weight")), "equal-vectors"
    )
    heads = store(
        good.join(classes, "same").filter("id = head").dropDuplicates(["same"]).select("head", "same", "team", "weight", "vector"),
        "distinct-vectors",
    )
    blank = every.select("id")
    if not lengths:
        return blank.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    coded = store(
        heads.select("head", "vector").mapInPandas(_coder(*learn_rotations(sample_matrix(heads, "head", "vector", SAMPLE))), "head long, keys array<long>"),
        "codes",
    )
    slots = coded.join(heads.select("head", "team"), "head").select("head", "team", F.posexplode("keys").alias("slot", "key"))
    buckets = slots.groupBy("team", "slot", "key").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        slots.join(buckets, ["team", "slot", "key"])
        .select("*", F.pmod(F.xxhash64("head"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(heads.select("head", "weight", "vector"), "head")
        .join(coded, "head")
    )
    found = store(
        dealt.select("slot", "head", "weight", "block", "vector", "keys", F.to_json(F.struct("team", "slot", "key", "i", "j")).alias("bucket"))
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInPandas(_comparer(min_cosine), "head long, links long, low long"),
        "vector-links",
    )
    counts = found.groupBy(F.col("head").alias("_head")).agg(F.sum("links").alias("links"))
    in_class = good.join(classes, "same").select("id", "head", "weight")
    components = connected_components(found.select("head", F.col("low").alias("to")).union(in_class.select("id", "head")), "head", "to")
    linked = (
        in_class.join(counts, F.col("head") == F.col("_head"), "left")
        .groupBy(F.col("id").alias("_id"))
        .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n"))
    )
    component = F.coalesce("component", "id")
    return (
        blank.join(linked, F.col("id") == F.col("_id"), "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
