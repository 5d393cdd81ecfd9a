"""Near-duplicate documents by MinHash, and their groups.

Documents with the same set of word shingles are one class from the start.
Each class has many minima, one for each of as many universal hash functions.
Classes that share a band of minima are candidates; candidates that hang
together go to a task, or to several by pairs of blocks if they are many.
There the share of equal minima sorts out pairs, and the whole sets confirm
links. A link within a group that already hangs together tells nothing new
and is skipped, so no task returns more links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.components import connected_components
from fiscalflow.session import ship_by_value, store

BANDS, ROWS = 25, 5  # a pair at similarity 0.85 shares no band in 4 of 10 million cases
#: Shingles in a block of candidates: bounds a task's memory at some tens of MB.
BLOCK_SHINGLES = 1_000_000
#: Equal minima below which a pair isn't compared in full: 4.7 standard deviations under 0.85.
MARGIN = 0.15

_A, _B = np.random.default_rng(2024).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)
_UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; of the whole text if it is shorter."""
    from xxhash import xxh3_64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").translate(_UPPER).split()  # at ASCII white space
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(words, len(found))
    out = np.full(len(found) - n + 1, n, np.uint64)
    for i in range(n):
        out = _mixed(out + each[i : len(found) - n + 1 + i])
    return np.unique(out)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function ``(a * x + b) >> 32`` over a set."""
    least = np.full(len(_A), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):  # stays in the processor's cache
        part = shingles[start : start + 4096]
        buffer = np.empty_like(part)
        for i, (a, b) in enumerate(zip(_A, _B)):
            np.multiply(part, a, out=buffer)
            np.add(buffer, b, out=buffer)
            least[i] = min(least[i], buffer.min())
    return least >> np.uint64(32)


def _signatures(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                out = []
                for key, text in zip(batch["id"], batch["text"]):
                    s = shingle_set(text, words)
                    bands, same = None, None
                    if len(s):
                        rows, h = minima(s).reshape(BANDS, ROWS), np.arange(1, BANDS + 1, dtype=np.uint64)
                        for i in range(ROWS):
                            h = _mixed(h + rows[:, i])
                        bands, same = h.view(np.int64), _mixed(_mixed(s).sum() + np.uint64(len(s))).view(np.int64)
                    out.append((key, len(s), same, bands))
                frame = pd.DataFrame(out, columns=["id", "n_shingles", "same", "bands"])
                yield frame.astype({"id": "Int64", "same": "Int64"})

    return sign


def _compare(words: int, percent: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        with np.errstate(over="ignore"):
            ids, block = group["id"].to_numpy(), group["block"].to_numpy()
            sets = [shingle_set(t, words) for t in group["text"]]
            signs = np.array([minima(s).astype(np.uint8) for s in sets])  # one byte each is enough to sort out pairs
        sizes = np.array([len(s) for s in sets])
        first, second, shares = [], [], []
        across = block.min() < block.max()
        for i in range(len(ids)):
            later = np.flatnonzero(block > block[i]) if across else np.arange(i + 1, len(ids))
            near = 100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])
            later = later[near]
            share = (signs[later] == signs[i]).mean(axis=1)
            keep = share >= percent / 100 - MARGIN
            first.append(np.full(keep.sum(), i))
            second.append(later[keep])
            shares.append(share[keep])
        order = np.argsort(-np.concatenate(shares), kind="stable")
        root, links = list(range(len(ids))), []

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for i, j in zip(np.concatenate(first)[order].tolist(), np.concatenate(second)[order].tolist()):
            a, b = top(i), top(j)
            if a != b:
                joint = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * joint >= percent * (sizes[i] + sizes[j] - joint):
                    root[a] = b
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` per cent of their union in common; ASCII letters
    compare without case. ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the documents that bear it. Ids are integers.
    Texts that are null, empty or white space link with nothing. Rows with
    the same id are one document with the links of all. Rows with a null id
    have no component and are kept. Other columns aren't read.
    """
    ship_by_value(__name__)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = store(
        texts.mapInPandas(_signatures(words), "id long, n_shingles long, same long, bands array<long>"), "signatures"
    )
    rows = signed.filter("id is not null and n_shingles > 0")
    classes = rows.groupBy("same").agg(F.min("id").alias("head"))
    in_class = store(rows.join(classes, "same").select("id", "head", "n_shingles", F.when(F.col("id") == F.col("head"), F.col("bands")).alias("bands")), "shingle-classes")

    banded = in_class.filter("id = head").select("id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    candidates = banded.join(shared, ["band", "key"]).filter("id > low").select("id", "low")
    clustered = connected_components(candidates, "id", "low")
    members = clustered.union(clustered.select("component", "component").distinct()).toDF("id", "cluster")
    members = store(
        members.join(in_class.groupBy("id").agg(F.max("n_shingles").alias("n")), "id"), "candidate-clusters"
    )
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    dealt = (
        members.join(blocks, "cluster")
        .select("id", "cluster", "n_blocks", block.alias("block"))
        .join(texts.hint("merge"), "id")  # neither side has a bound that would allow a broadcast
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
        .select("id", "cluster", "block", "text", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    links = dealt.groupBy("cluster", "i", "j").applyInPandas(_compare(words, percent), "a long, b long")
    copies = in_class.filter("id > head").select("id", "head")
    found = connected_components(links.union(copies), "a", "b")
    component = F.coalesce("component", "id")
    return signed.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
