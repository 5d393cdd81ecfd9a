"""Audits how document filters interact: what each removes in every order of use.

Four filters look at a text alone, the fifth drops texts that an earlier
document has word for word. Equal texts are found in radix tries, whose
terminals hold the smallest id of a text. Tries are built twice. Each task
first folds the rows it reads, so a text with many copies leaves it once. What
is left is range-partitioned by text prefixes that are longer where more
texts begin alike, and each prefix gets one trie.

Every document then is a mask of the filters it fails. The masks are counted,
and all orders are worked out from the counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.session import ship_by_value, store

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#$%&*|"

#: Filters by letter; each says whether a text fails, given its words. Filter E is the search for equal texts.
TEXT_FILTERS: dict[str, Callable[[str, list[str]], bool]] = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
    "D": lambda text, words: any(c in text for c in SYMBOLS),
}
REPEATED = "E"
LETTERS = [*TEXT_FILTERS, REPEATED]

#: Lengths at which prefixes are tried, in characters; each is four times the one before.
PREFIX_LENGTHS = [4**k for k in range(1, 15)]
#: A prefix that no more texts than this share is never made longer.
LEAST_SHARED = 1000


class RadixTrie:
    """Texts as paths of shared pieces, with the smallest id at the end of each."""

    def __init__(self) -> None:
        self.root: list = [{}, None]  # a node: pieces and nodes by first character, and a terminal [smallest id]

    def insert(self, text: str, key: int) -> list[int]:
        """Add a text and return its terminal, which holds the smallest id added so far and later."""
        node, at = self.root, 0
        while at < len(text):
            entry = node[0].get(text[at])
            if entry is None:
                child: list = [{}, None]
                node[0][text[at]] = [text[at:], child]
                node, at = child, len(text)
                break
            piece, child = entry
            if text.startswith(piece, at):
                node, at = child, at + len(piece)
                continue
            low, high = 1, min(len(piece), len(text) - at)  # the first character agrees
            while low < high:
                middle = (low + high + 1) // 2
                if text.startswith(piece[:middle], at):
                    low = middle
                else:
                    high = middle - 1
            between: list = [{piece[low]: [piece[low:], child]}, None]
            entry[0], entry[1] = piece[:low], between
            node, at = between, at + low
        if node[1] is None:
            node[1] = [key]
        elif key < node[1][0]:
            node[1][0] = key
        return node[1]


def crowded_prefixes(texts: Column, docs: DataFrame, ranges: int) -> dict[int, set[str]]:
    """Prefixes, by length, with which more than one in ``ranges`` of all different texts begins.

    At most ``ranges`` prefixes of each length, however many texts there are.
    """
    found: dict[int, set[str]] = {}
    rest = docs.select(texts.alias("_text"))
    limit = None
    for length in PREFIX_LENGTHS:
        heads = rest.filter(F.length("_text") > length).groupBy(F.left("_text", F.lit(length)).alias("_head"))
        sizes = heads.agg(F.approx_count_distinct(F.xxhash64("_text")).alias("_n"))
        if limit is None:
            limit = max(LEAST_SHARED, rest.count() // ranges)
        crowded = [r["_head"] for r in sizes.filter(F.col("_n") > limit).select("_head").collect()]
        if not crowded:
            break
        found[length] = set(crowded)
        rest = rest.filter(F.left("_text", F.lit(length)).isin(crowded))
    return found


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per document: ``id``, ``part`` and ``mask``, with bit i set where the i-th filter fails.

    Null texts are empty. A document fails the filter for repeated texts if
    a smaller id has exactly its text; rows without an id take no part in
    that. Rows may repeat; a row isn't a repeat of one with the same id.
    Documents without a part are in the part with the empty name.
    """
    ship_by_value(__name__)
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    crowded = spark.sparkContext.broadcast(crowded_prefixes(text, docs, ranges))
    repeated = 1 << LETTERS.index(REPEATED)

    def range_of(text: str) -> str:
        """The shortest prefix that few enough texts share."""
        for length, heads in crowded.value.items():
            if text[:length] not in heads:
                return text[:length]
        return text[: 4 * max(crowded.value, default=1)]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trie, ends, masks = RadixTrie(), [], []
            for key, text in zip(batch["id"], batch["text"]):
                words = re.findall(WORD, text)
                masks.append(sum(fails(text, words) << i for i, fails in enumerate(TEXT_FILTERS.values())))
                ends.append(None if pd.isna(key) else trie.insert(text, key))
            later = pd.Series([end is not None and key > end[0] for key, end in zip(batch["id"], ends)], dtype=bool)
            batch["mask"] = pd.Series(masks, dtype="int32") | later * repeated
            settled = later | batch["id"].isna()
            batch["head"] = [None if s else range_of(t) for s, t in zip(settled, batch["text"])]
            batch["text"] = batch["text"].where(~settled, None)
            yield batch[["id", "part", "mask", "head", "text"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, trie, rows = None, RadixTrie(), []

        def flagged() -> pd.DataFrame:
            out = [(key, part, mask | repeated if key > end[0] else mask) for key, part, mask, end in rows]
            return pd.DataFrame(out, columns=["id", "part", "mask"])

        for batch in batches:
            alone = batch["text"].isna()
            yield batch.loc[alone, ["id", "part", "mask"]]
            for key, part, mask, start, text in batch[~alone].itertuples(index=False):
                if start != head:
                    yield flagged()
                    head, trie, rows = start, RadixTrie(), []
                rows.append((key, part, mask, trie.insert(text, key)))
        yield flagged()

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), part.alias("part"), text.alias("text"))
    # Stored, as Spark reads the prefixes once to cut ranges and once to deal them.
    folded = store(rows.mapInPandas(fold, "id long, part string, mask int, head string, text string"), "folded-texts")
    # Settled rows have no text to compare and are spread by their id.
    dealt = folded.repartitionByRange("head", F.when(F.col("head").isNull(), F.xxhash64("id"))).sortWithinPartitions("head")
    return dealt.mapInPandas(compare, "id long, part string, mask int")


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """What every filter removes at each step of every order, for each part of the documents.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and these numbers
    of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail the filter, but were removed earlier), ``unique_fails`` (fail no
    other filter), ``good_lost`` and ``toxic_lost`` (removed here, though
    ``labels`` calls them good, or because they are toxic), and ``shapley``:
    what the filter removes, summed over all orders. ``labels`` has
    ``id_col``, ``quality`` and ``toxic``; a document counts as good or
    toxic if any of its labels says so. An empty table gives no rows.
    """
    known = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("long").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("long").alias("toxic"),
    )
    masks = store(failed_filters(docs, id_col, text_col, part_col), "failed-filters")
    counts = (
        masks.join(known, F.col("id") == F.col("_id"), "left")
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    # A part has at most one row for each combination of filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    orders = ["".join(o) for o in permutations(LETTERS)]
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step")
    laid = parts.select("part", "masks", F.explode(F.array(*map(F.lit, orders))).alias("filter_order")).select("*", steps)
    bit = F.create_map(*(F.lit(v) for i, c in enumerate(LETTERS) for v in (c, 1 << i)))
    used = F.transform(F.split("filter_order", ""), lambda c: bit[c])
    laid = laid.withColumn("own", bit[F.substring("filter_order", F.col("step"), F.lit(1))]).withColumn(
        "before", F.aggregate(F.slice(used, 1, F.col("step") - 1), F.lit(0), lambda a, b: a + b)
    )

    def total(condition: Callable[[Column], Column], value: Callable[[Column], Column] = lambda m: m.n) -> Column:
        return F.aggregate(F.filter("masks", condition), F.lit(0).cast("long"), lambda a, m: a + value(m))

    def fails(m: Column) -> Column:
        return m.mask.bitwiseAND(F.col("own")) != 0

    def gone(m: Column) -> Column:
        return m.mask.bitwiseAND(F.col("before")) != 0

    def removed(m: Column) -> Column:
        return fails(m) & ~gone(m)

    return laid.select(
        "part", "filter_order", "step",
        total(lambda m: ~fails(m) & ~gone(m)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda m: fails(m) & gone(m)).alias("redundant"),
        total(lambda m: m.mask == F.col("own")).alias("unique_fails"),
        total(removed, lambda m: m.good).alias("good_lost"),
        total(removed, lambda m: m.toxic).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        total(fails, lambda m: (m.n * len(orders) / F.bit_count(m.mask)).cast("long")).alias("shapley"),
    )
