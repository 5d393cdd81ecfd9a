"""Finds stretches of a text that repeat with a period, and cuts the repetitions.

A run is a stretch of words in which words ``period`` apart are identical, at
least two periods long, and which no neighbouring word extends. Texts are
compared word by word through a dictionary of basic factors: for each power of
two, equal factors of that many words have equal names, made from the names of
their halves. A run with a period of ``n`` to ``2 n`` words, ``n`` being a power
of two, holds a factor of ``n`` words that occurs again one period later.
Occurrences of a factor at most half its length apart form an arithmetic
progression, so a few distances between neighbouring progressions stand for
all of them. Each proposed period is extended to both sides, and runs that were
proposed several times are merged.

Tasks work on whole texts, many at a time, in arrays. Texts never meet, so
nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.session import ship_by_value

WORD = r"[^\x20\x09-\x0D]+"

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _factor_names(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the names of the factors that start at each word.

    ``words`` and ``text`` number the words and the text of each place. A
    factor that occurs once in its text has the name -1: no longer one that
    starts with it occurs again. The last names are all -1.
    """
    names = []
    pairs, at = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words, np.arange(len(words))
    while True:
        _, inverse, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        level = np.full(len(words), -1, np.int64)
        again = counts[inverse] > 1
        level[at[again]] = inverse[again]
        names.append(level)
        if not again.any():
            return names
        half = 1 << (len(names) - 1)
        at = at[again]
        at = at[at + half < len(words)]
        at = at[level[at + half] >= 0]
        pairs = level[at] * len(words) + level[at + half]


def _proposals(level: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``size`` to ``2 * size - 1`` at which a factor of ``size`` words occurs again."""
    at = np.flatnonzero(level >= 0)
    at = at[np.argsort(level[at], kind="stable")]
    if not len(at):
        return at, at
    name, gap = level[at], np.diff(at)
    joined = (name[1:] == name[:-1]) & (2 * gap <= size)  # in one progression with the occurrence before
    first = np.flatnonzero(np.r_[True, ~joined])
    last = np.r_[first[1:], len(at)] - 1
    places, periods = [], []
    for ahead in (1, 2, 3):  # progressions start more than size / 2 apart
        a, b = np.arange(len(first) - ahead), np.arange(ahead, len(first))
        near = (name[first[a]] == name[first[b]]) & (at[first[b]] - at[last[a]] < 2 * size)
        a, b = a[near], b[near]
        # Every distance between the two: from each of one to the first of the other, then from the first to each other one.
        for low, high, ahead_of in ((first[a], last[a], first[b]), (first[b] + 1, last[b], first[a])):
            n = high - low + 1
            each = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            one, other = at[each], at[np.repeat(ahead_of, n)]
            period = np.abs(one - other)
            fits = (period >= size) & (period < 2 * size)
            places.append(np.minimum(one, other)[fits])
            periods.append(period[fits])
    return np.concatenate(places), np.concatenate(periods)


def _extended(names: list[np.ndarray], place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the stretch around each place in which words ``period`` apart are identical."""
    total = len(names[0])
    start, stop = place.copy(), place.copy()
    for k in range(len(names) - 1, -1, -1):
        size, level = 1 << k, names[k]
        here, there = np.minimum(stop, total - 1), np.minimum(stop + period, total - 1)
        stop += size * ((stop + period < total) & (level[here] >= 0) & (level[here] == level[there]))
        here = np.maximum(start - size, 0)
        start -= size * ((start >= size) & (level[here] >= 0) & (level[here] == level[np.minimum(here + period, total - 1)]))
    return start, stop + period


def find_runs(words: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Rows of (first word, length, period) for all runs of at least ``least`` words, by first word and period."""
    if not len(words):
        return np.empty((0, 3), np.int64)
    names = _factor_names(words, text)
    found = []
    for k, level in enumerate(names[:-1]):
        place, period = _proposals(level, 1 << k)
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        # Equal factors that touch lie in one run.
        new = np.r_[True, (np.diff(period) != 0) | (np.diff(place) > 1 << k)][: len(place)]
        place, period = place[new], period[new]
        start, stop = _extended(names, place, period)
        long = stop - start >= np.maximum(least, 2 * period)
        found.append(np.stack([start, stop - start, period], 1)[long])
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # The same stretch also has every multiple of its period.
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][: len(runs)]]


def collapse_runs(
    docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 4_000_000
) -> DataFrame:
    """Each text's runs, and the text without their repetitions.

    Returns ``id_col``, ``n_words``, ``runs`` (``start`` and ``length`` in
    words, and the smallest ``period``; by start, then period) and
    ``collapsed``: the words that no run holds after its first period, joined
    by one space. Words are stretches without white space. Runs have
    ``least`` words or more. Null and empty texts have no words, no runs
    and an empty ``collapsed``. Repeated rows and rows without an id are
    treated like any other; other columns aren't read. Tasks take texts of
    about ``chunk_chars`` characters at a time, and longer ones alone.
    """
    ship_by_value(__name__)

    def chunk(keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
        words = [re.findall(WORD, t) for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        flat = [w for ws in words for w in ws]
        ends = np.cumsum(counts)
        text = np.repeat(np.arange(len(texts)), counts)
        runs = find_runs(pd.factorize(np.array(flat, object))[0], text, least)
        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        gone = np.cumsum(change)[:-1] > 0
        owner = text[runs[:, 0]]
        collapsed = [" ".join(ws) for ws in words]
        for i in np.unique(owner).tolist():
            kept = ~gone[ends[i] - counts[i] : ends[i]]
            collapsed[i] = " ".join([w for w, k in zip(words[i], kept.tolist()) if k])
        start = runs[:, 0] - (ends - counts)[owner]
        fields = [pa.array(column, pa.int64()) for column in (start, runs[:, 1], runs[:, 2])]
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, RUN.names))
        return pa.RecordBatch.from_arrays([keys, pa.array(counts), lists, pa.array(collapsed, pa.string())], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, done, size = [t or "" for t in batch.column(1).to_pylist()], 0, 0
            for i, t in enumerate(texts):
                if i > done and size + len(t) > chunk_chars:
                    yield chunk(batch.column(0).slice(done, i - done), texts[done:i])
                    done, size = i, 0
                size += len(t)
            if done < len(texts):
                yield chunk(batch.column(0).slice(done), texts[done:])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType()),
    ])
    names = schema.names
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(search, schema)
