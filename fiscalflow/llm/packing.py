"""Packs tokenised documents into sequences of a fixed length, cutting only what is longer.

A piece's length is all that matters for packing, so the plan is made on the
number of pieces of each length: at most as many numbers as a sequence has
tokens, however many documents there are. Pieces above a third of a sequence
are matched first, at most two in a sequence, the longest with the longest
that still fits. Shorter pieces then go, longest first, where they leave the
least room. Spark numbers the pieces of each length, and each piece looks up
its place in the plan by its number.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.operators.ordering import rank_within
from fiscalflow.session import ship_by_value, store

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space this long is left to a tokenizer that doesn't recurse on it.
LONG_SPACE = re.compile(r"\s{10000}")


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte sequences with their ids, and special tokens, of a byte-level BPE file in JSON."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Such files write a byte as a printable character: itself, or the next one from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    return {bytes(shown[c] for c in t): i for t, i in vocabulary.items() if t not in special}, special


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as runs (length, first, count, sequence, offset).

    A run puts the pieces numbered ``first`` to ``first + count - 1`` of that
    length into as many consecutive sequences, each at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    used: dict[int, int] = defaultdict(int)
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of (first sequence, count)
    runs, sequences = [], 0

    def place(length: int, sequence: int, count: int, offset: int) -> None:
        runs.append((length, used[length], count, sequence, offset))
        used[length] += count
        left[length] -= count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= min(n, capacity - n) and left[m] > (m == n)), None)
            count = left[n] if mate is None else left[n] // 2 if mate == n else min(left[n], left[mate])
            place(n, sequences, count, 0)
            if mate is not None:
                place(mate, sequences, count, n)
            room[capacity - n - (mate or 0)].append((sequences, count))
            sequences += count
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            free = min((r for r, open_ in room.items() if r >= n and open_), default=None)
            if free is None:
                free, each = capacity, capacity // n
                first, count = sequences, -(-left[n] // each)
                sequences += count
            else:
                first, count = room[free].pop()
            each = min(free // n, left[n])
            filled = min(count, left[n] // each)
            for k in range(each):
                place(n, first, filled, capacity - free + k * n)
            room[free - each * n].append((first, filled))
            if count > filled:
                room[free].append((first + filled, count - filled))
    return runs


def tokenized_pieces(
    docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and maybe ``row_id`` and ``ids``."""
    ship_by_value(__name__)
    with open(vocabulary_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast((*read_vocabulary(vocabulary_path), f.read()))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks, special, spec = shared.value
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def ids_of(text: str) -> list[int]:
            if LONG_SPACE.search(text):
                from tokenizers import Tokenizer

                return Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
            known = any(s in text for s in special)
            return encoding.encode(text, allowed_special="all") if known else encoding.encode_ordinary(text)

        # The ids of a whole batch would take several times its texts' memory.
        for batch in (b.iloc[i : i + 500] for b in batches for i in range(0, len(b), 500)):
            out = []
            for key, text, row in zip(batch["id"], batch["text"], batch["row_id"] if with_ids else repeat(None)):
                ids = array("I", ids_of(text or ""))
                ids.append(end_id)
                start, stop, piece = 0, len(ids) % capacity or capacity, 0
                while start < len(ids):
                    part = ids[start:stop]
                    out.append((key, piece, start, stop - start, crc32(part.tobytes()), *([row, np.array(part, np.int32)] if with_ids else [])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(out, columns=names).astype({"id": batch["id"].dtype})

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        ]
        + [T.StructField("row_id", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    )
    names = schema.names
    row_id = [F.monotonically_increasing_id().alias("row_id")] * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *row_id).mapInPandas(encode, schema)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``
    (its place there). With ``with_ids`` follow ``row_id``, which tells
    repeated documents apart, and the token ``ids``. Each document ends in
    ``end_id``. Documents longer than ``capacity`` are cut into full
    pieces, only the first of which may be shorter. Null and empty texts are
    one piece with the end token alone. Repeated rows are packed as often as
    they occur; ids may be null. Other columns aren't read.
    """
    pieces = store(tokenized_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col, with_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    runs = docs.sparkSession.createDataFrame(
        plan_sequences(counts, capacity), "_length long, _first long, _count long, _sequence long, offset long"
    )
    numbered = rank_within(pieces.drop("ids"), ["length"], [F.col("id"), F.col("piece")], "_no").withColumn("_no", F.col("_no") - 1)
    here = (F.col("length") == F.col("_length")) & (F.col("_no") >= F.col("_first")) & (F.col("_no") < F.col("_first") + F.col("_count"))
    # The plan's size depends on the capacity only, not on the number of documents.
    placed = numbered.join(F.broadcast(runs), here).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("_sequence") + F.col("_no") - F.col("_first")).alias("sequence_id"), "offset", *["row_id"] * with_ids,
    )
    if not with_ids:
        return placed
    # Token ids are most of the data. They stay out of the numbering, which sorts and stores its rows, and move once.
    ids = pieces.select(F.col("row_id").alias("_row"), F.col("piece").alias("_piece"), "ids").hint("merge")
    return placed.join(ids, (F.col("row_id") == F.col("_row")) & (F.col("piece") == F.col("_piece"))).drop("_row", "_piece")
