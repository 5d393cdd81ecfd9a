"""Mixes sources to target weights by nested hash thresholds.

Each document has a fixed random hash. A source's share is met by taking all
documents whose hash lies under a threshold. The threshold comes from sums of
sizes by source and hash bucket; only the bucket in which the running sum
passes the target is summed again, in finer buckets. Nothing is sorted, and a
larger target takes every document that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.operators.ordering import number_rows
from fiscalflow.session import store

#: Unicode white space isn't counted as such: words end at ASCII space, tab, line feed, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"
_BITS, _LEVELS = 12, 4  # 2**48 hash values: about one document each, up to 10**14 documents


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(by_source: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn. They
    share the total size by weight; no target exceeds ``max_repeats`` times
    its source's size, and what is cut off is shared again among the others.
    """
    numbered = store(number_rows(by_source, [F.col("source").asc_nulls_last()], "no"), "mix-sources")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("no") - 1) % len(weights) + 1).cast("int"))
    cap = F.lit(float(max_repeats)) * F.col("source_size")
    level = 0.0
    while True:
        capped = cap < F.lit(level) * weight
        left, open_weight = numbered.agg(
            F.sum(F.col("source_size") - F.when(capped, cap).otherwise(0.0)), F.sum(F.when(~capped, weight))
        ).first()
        raised = left / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return numbered.select("source", "source_size", F.least(F.lit(level) * weight, cap).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often all its documents are taken, and the hash below which once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        F.col("source").alias("s"), "source_size", "target", whole.alias("repeats"),
        (F.col("target") - whole * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("prefix"),
    )
    for level in range(1, _LEVELS + 1):
        shift = _BITS * (_LEVELS - level)
        bucket = F.shiftright("hash", shift)
        sums = (
            rows.join(state, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("hash", shift + _BITS) == F.col("prefix")))
            .groupBy("s", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        # At most 2**_BITS buckets of each source come here, whatever its size.
        upto = F.sum("size").over(Window.partitionBy("s").orderBy("bucket"))
        passed = (
            sums.withColumn("upto", upto)
            .join(state.select(F.col("s").alias("_s"), "need"), F.col("s").eqNullSafe(F.col("_s")))
            .filter(F.col("upto") > F.col("need"))
            .groupBy("_s")
            .agg(F.min(F.struct("bucket", "size", "upto")).alias("edge"))
        )
        before = F.col("edge.upto") - F.col("edge.size")
        # The last bucket is taken if that comes nearer to the target.
        over = F.when(F.col("edge.upto") - F.col("need") < F.col("need") - before, 1).otherwise(0) if level == _LEVELS else F.lit(0)
        state = store(
            state.join(passed, F.col("s").eqNullSafe(F.col("_s")), "left").select(
                "s", "source_size", "target", "repeats",
                F.coalesce(F.col("need") - before, F.lit(0.0)).alias("need"),
                # Where no running sum passes the need, the whole bucket is taken.
                F.coalesce(F.col("edge.bucket") + over, F.shiftleft(F.col("prefix") + 1, _BITS)).alias("prefix"),
            ),
            "mix-thresholds",
        )
    return state


def _hash(id_col: str, text_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - _BITS * _LEVELS)


def _times(hash_: Column, max_repeats: int) -> Column:
    return F.least(F.col("repeats") + F.when(hash_ < F.col("prefix"), 1).otherwise(0), F.lit(max_repeats)).cast("int")


def _fitted(docs, weights, max_repeats, id_col, source_col, text_col, seed) -> tuple[DataFrame, DataFrame]:
    """Sizes and hashes of all documents, and the thresholds of all sources."""
    rows = store(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
            _hash(id_col, text_col, seed).alias("hash"),
        ),
        "mix-sizes",
    )
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return rows, _thresholds(rows, source_targets(by_source, weights, max_repeats))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (words the mix wants of its source), ``taken`` (``times *
    size``) and ``times`` (0 to ``max_repeats``). The same rows and seed
    always give the same mix. A null source is a source of its own; null and
    empty texts have size 0; rows equal in id and text are taken alike. An
    empty input gives an empty result. Other columns aren't read.
    """
    rows, limits = _fitted(docs, weights, max_repeats, id_col, source_col, text_col, seed)
    times = _times(F.col("hash"), max_repeats)
    return rows.join(limits, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (times * F.col("size")).alias("taken"), times.alias("times")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """The rows of the mix itself: each as often as ``mix_sources`` takes it, with all its columns."""
    _, limits = _fitted(docs, weights, max_repeats, id_col, source_col, text_col, seed)
    rows = docs.select(
        F.struct("*").alias("_row"), F.col(source_col).alias("_source"), _hash(id_col, text_col, seed).alias("_hash")
    )
    times = _times(F.col("_hash"), max_repeats)
    return (
        rows.join(limits, F.col("_source").eqNullSafe(F.col("s")))
        .filter(times > 0)
        .select("_row", F.explode(F.sequence(F.lit(1), times)))
        .select("_row.*")
    )
