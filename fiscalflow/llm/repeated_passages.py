"""Removes passages that occur earlier in the corpus, byte for byte.

Every 100-byte string that starts earlier too, in the same or a smaller
document, is found by prefix-free parsing. A rolling hash picks a trigger in
every stretch of 100 bytes: the run of bytes with the smallest hash. The text
is thus parsed into phrases that overlap by what a string needs, one for all
strings with the same trigger. As triggers depend on content alone, equal
strings lie at the same place of phrases with equal triggers.

- A phrase that has occurred before repeats all its strings, which settles
  most of a repetitive corpus without looking at single strings.
- Of the dictionary, the first occurrences of distinct phrases, single strings
  are compared for those triggers only that several phrases share. A string
  reaches HALF bytes beyond its trigger on the left or on the right; only if
  another phrase has the same bytes there can it repeat. Such strings meet by
  their own hash: after the first in the order of the corpus, all repeat it.

What many documents share meets neither as phrases nor as strings in one task:
each task settles what repeats within its own rows, and sends on a few phrases
of a trigger and one place of a string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.session import ship_by_value, store

LENGTH = 100  # bytes of a string that counts as repeated
TRIGGER = 24  # bytes of a trigger
HALF = (LENGTH - TRIGGER) // 2
_PLACES = LENGTH - TRIGGER + 1
SEEN = 8  # distinct phrases of a batch that meet those of others by their trigger
CHUNK = 4 << 20  # bytes of phrases whose strings are compared at once
_BITS = 28  # for a place in a text of up to 256 MB

_BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and of its inverse, as long as the longest text


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Text:
    """A text's bytes with hashes of any of its substrings."""

    def __init__(self, data: bytes):
        self.data = np.frombuffer(data, np.uint8)
        n = len(data)
        if len(_powers[0]) <= n:
            size = max(2 * n, 1 << 16)
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps, dtype=np.uint64)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTERS[self.data] * _powers[0][:n], out=self._sums[1:])

    def hashes(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return _mixed((self._sums[stop] - self._sums[start]) * _powers[1][: len(self._sums)][start])

    def phrases(self) -> tuple[np.ndarray, ...]:
        """First and last string start, trigger place and trigger hash of each phrase."""
        n = len(self.data)
        if n >> _BITS:
            raise ValueError(f"a text of {n} bytes is too long; the limit is {1 << _BITS}")
        if n < LENGTH:
            return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
        grams = self.hashes(slice(0, n - TRIGGER + 1), slice(TRIGGER, n + 1))
        least = (grams >> np.uint64(_BITS) << np.uint64(_BITS)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= _PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < _PLACES:
            least = np.minimum(least[: width - _PLACES], least[_PLACES - width :])
        place = (least & np.uint64(2**_BITS - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        return first, np.r_[first[1:] - 1, len(place) - 1], place[first], grams[place[first]]


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Phrases, each distinct one once per batch, and what later ones of the batch repeat."""
    with np.errstate(over="ignore"):
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for key, data in zip(batch["id"], batch["text"]):
                text = Text(_encoded(data))
                first, last, place, trigger = text.phrases()
                phrase = _mixed(text.hashes(first, last + LENGTH) + (place - first).astype(np.uint64))
                for column, values in zip(columns, (trigger, phrase, np.full(len(first), key, np.int64), first, place - first << 8 | last - first + 1)):
                    column.append(values)
            trigger, phrase, doc, first, count = map(np.concatenate, columns)
            order = np.lexsort((first, doc, phrase))
            phrase, doc, first = phrase[order], doc[order], first[order]
            again = np.r_[False, phrase[1:] == phrase[:-1]][: len(order)]
            trigger = trigger[order]
            # Of a trigger with many phrases the others are known to share it.
            distinct = np.flatnonzero(~again)
            distinct = distinct[np.argsort(trigger[distinct], kind="stable")]
            shared = np.zeros(len(order), bool)
            shared[distinct[SEEN:]] = trigger[distinct[SEEN:]] == trigger[distinct[:-SEEN]]
            yield pd.DataFrame(
                {
                    # What is settled or known to be shared needs no trigger; spread it by place.
                    "trigger": np.where(again | shared, _mixed(phrase + first.astype(np.uint64) + doc.astype(np.uint64) * np.uint64(_BASE)), trigger).view(np.int64),
                    "phrase": phrase.view(np.int64),
                    "id": doc,
                    "place": (first << 16 | shared * 128 | count[order]) * np.where(again, -1, 1) - again,
                }
            )


def _settled(phrases: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    """Spans of strings that repeat one of the same phrases, and the first place of each string."""
    doc, first, data = zip(*phrases)
    text = Text(b"".join(data))
    size = np.array([len(d) for d in data], np.int64)
    count = size - LENGTH + 1
    row = np.repeat(np.arange(len(size)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(size) - size, count) + within
    string = text.hashes(at, at + LENGTH)
    doc, start = np.array(doc, np.int64)[row], np.array(first, np.int64)[row] + within
    order = np.lexsort((start, doc, string))
    string, doc, start = string[order], doc[order], start[order]
    again = np.r_[False, string[1:] == string[:-1]]
    new = pd.DataFrame({"string": string[~again].view(np.int64), "id": doc[~again], "span": start[~again] << _BITS | LENGTH, "again": False})
    string, doc, start = string[again], doc[again], start[again]
    order = np.lexsort((start, doc))
    string, doc, start = string[order], doc[order], start[order]
    head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)][: len(doc)])
    tail = np.r_[head[1:] - 1, len(doc) - 1][: len(head)]
    # What is settled needs no string; spread it by place.
    spread = _mixed(string[head] + start[head].astype(np.uint64) + doc[head].astype(np.uint64) * np.uint64(_BASE))
    span = start[head] << _BITS | (start[tail] + LENGTH - start[head])
    return pd.concat([new, pd.DataFrame({"string": spread.view(np.int64), "id": doc[head], "span": span, "again": True})])


def _halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Phrases to compare string by string, in two parts: strings that reach far to the left of the trigger, and others."""
    for batch in batches:
        out = []
        for key, data, places in zip(batch["id"], batch["text"], batch["places"]):
            data = _encoded(data)
            for place in places.tolist():
                first, ahead, count = place >> 16, place >> 8 & 127, place & 127
                trigger, left = first + ahead, min(max(ahead - HALF + 1, 0), count)
                for start, n, at in ((first, left, trigger - HALF), (first + left, count - left, trigger)):
                    if n:
                        half = hashlib.blake2b(data[at : at + HALF + TRIGGER], digest_size=8).digest()
                        out.append((int.from_bytes(half, "little", signed=True), key, start, data[start : start + n - 1 + LENGTH]))
        yield pd.DataFrame(out, columns=["half", "id", "first", "bytes"])


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: list[tuple[int, int, bytes]] = []
    size = 0
    with np.errstate(over="ignore"):
        for batch in batches:
            for phrase in zip(batch["id"], batch["first"], batch["bytes"]):
                waiting.append(phrase)
                size += len(phrase[2])
                if size >= CHUNK:
                    yield _settled(waiting)
                    waiting, size = [], 0
        if waiting:
            yield _settled(waiting)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, sizes, removed, spans = [], [], [], []
        for data, gone in zip(batch["text"], batch["gone"]):
            data = _encoded(data)
            kept, at, n = [], 0, 0
            if gone is not None:
                ranges = np.sort(np.asarray(gone, np.int64))
                first, stop = ranges >> _BITS, np.maximum.accumulate((ranges >> _BITS) + (ranges & (2**_BITS - 1)))
                head = np.flatnonzero(np.r_[True, first[1:] > stop[:-1]])
                for a, b in zip(first[head].tolist(), stop[np.r_[head[1:] - 1, len(first) - 1]].tolist()):
                    kept.append(data[at:a])
                    at, n = b, n + 1
            kept = b"".join([*kept, data[at:]])
            texts.append(kept)
            sizes.append(len(data))
            removed.append(len(data) - len(kept))
            spans.append(n)
        yield pd.DataFrame({"id": batch["id"], "kept": texts, "n_bytes": sizes, "n_removed": removed, "n_spans": spans})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if a string of LENGTH bytes that covers it also starts
    earlier: in a document with a smaller id, or further ahead in the same
    one. Strings never cross documents and are judged on the input, not on
    what is left. ``n_spans`` counts maximal removed runs. Ids are integers,
    and unique: rows with the same id would count as one place. Null texts are
    empty; rows with a null id are returned whole and repeat nothing. Bytes
    can be cut within a character. Other columns aren't read.
    """
    ship_by_value(__name__)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parsed = texts.filter("id is not null").mapInPandas(_parse, "trigger long, phrase long, id long, place long")
    by_trigger = Window.partitionBy("trigger")
    parsed = store(
        parsed.select(
            "*",
            F.lag("phrase").over(by_trigger.orderBy("phrase", "id", "place")).eqNullSafe(F.col("phrase")).alias("again"),
            (F.min("phrase").over(by_trigger) < F.max("phrase").over(by_trigger)).alias("shared"),
        ).filter("again or shared or place < 0 or place & 128 > 0").select("id", "place", "again"),
        "phrases",
    )
    place = F.when(F.col("place") < 0, -F.col("place") - 1).otherwise(F.col("place"))
    whole = parsed.filter("again or place < 0").select(
        "id", F.shiftleft(F.shiftright(place, 16), _BITS).bitwiseOR(place.bitwiseAND(127) - 1 + LENGTH).alias("span")
    )
    open_ = parsed.filter("not again and place >= 0").groupBy("id").agg(F.collect_list("place").alias("places"))
    # Neither side of the joins with texts has a bound that would allow a broadcast.
    halves = store(
        texts.hint("merge").join(open_, "id").mapInPandas(_halves, "half long, id long, first long, bytes binary"), "phrase-halves"
    )
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1")
    strings = halves.join(shared, "half", "left_semi").select("id", "first", "bytes").mapInPandas(_strings, "string long, id long, span long, again boolean")
    earlier = F.lag("id").over(Window.partitionBy("string").orderBy("id", "span"))  # a row for each chunk at most
    single = strings.select("id", "span", (F.col("again") | earlier.isNotNull()).alias("again")).filter("again").select("id", "span")
    gone = whole.union(single).groupBy("id").agg(F.collect_list("span").alias("gone"))
    kept = texts.hint("merge").join(gone, "id", "left").mapInPandas(
        _cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return kept.withColumnRenamed("id", id_col)
