"""Encodes texts with a SentencePiece vocabulary of the merge type, and decodes them.

A word starts as single characters. An agenda holds every two neighbouring
symbols that together are a piece, the best-scored first and the leftmost of
equals; taking one merges it and adds the pairs it forms with its neighbours.
Characters that end up without a piece are written as bytes.

No piece goes on across the start of a word, so words are merged apart and
remembered. The new words of an Arrow batch are merged together, each by its
own agenda, and then checked against the sentencepiece library, which also
reads the vocabulary and applies the text rules that its file holds.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.session import ship_by_value

SPACE = "▁"  # stands for a space in pieces
GONE = -2  # a symbol that was merged into the one before it
NONE = np.iinfo(np.int32).max  # the rank of two symbols that are no piece

# A byte that belongs to no character is decoded on its own.
codecs.register_error("single_bytes", lambda e: ("\ufffd", e.start + 1))


class PieceCodec:
    """Pieces and scores of a vocabulary, with the words merged so far."""

    def __init__(self, library, remembered: int = 1_000_000, long_word: int = 64) -> None:
        """``library`` is a SentencePieceProcessor. About ``remembered`` words are kept, none above ``long_word`` characters."""
        self.library, self.remembered, self.long_word = library, remembered, long_word
        everything = range(library.get_piece_size())
        self.raw = {int(library.id_to_piece(i)[3:-1], 16): i for i in everything if library.is_byte(i)}
        if len(self.raw) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.high = {i: b for b, i in self.raw.items() if b > 127}
        self.pieces = ["" if library.is_control(i) else library.id_to_piece(i).replace(SPACE, " ") for i in everything]
        for b in range(128):
            self.pieces[self.raw[b]] = chr(b)

        plain = {library.id_to_piece(i): i for i in everything if self.pieces[i] and i not in self.raw.values() and not library.is_unknown(i)}
        # Characters that only occur inside longer pieces are symbols too, above all ids.
        loose = sorted({c for p in plain for c in p} - set(plain))
        symbols = plain | {c: len(everything) + i for i, c in enumerate(loose)}
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol_of[ord(s)] = i
        for b in range(128):  # such characters without a piece are bytes from the start
            if self.symbol_of[b] < 0:
                self.symbol_of[b] = self.raw[b]
        self.width = len(everything) + len(loose)
        order = {s: r for r, s in enumerate(sorted({-library.get_score(i) for i in plain.values()}))}
        merges = sorted(
            (symbols[p[:n]] * self.width + symbols[p[n:]], order[-library.get_score(i)], i)
            for p, i in plain.items() for n in range(1, len(p)) if p[:n] in symbols and p[n:] in symbols
        )
        self.pairs, ranks, merged = (np.array(c, np.int64) for c in zip(*merges))
        self.ranks, self.merged = np.r_[ranks, NONE], np.r_[merged, -1]
        self.merge_of = {pair: (rank, i) for pair, rank, i in merges}
        crossing = any(SPACE in p.lstrip(SPACE) for p in plain)
        self.word = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.corrected: set[str] = set()

    def _written(self, symbols: np.ndarray, characters: Iterable[str]) -> bytes:
        """Ids of merged symbols; symbols without a piece are single ``characters`` and become bytes."""
        out: list[int] = []
        for s, c in zip(symbols.tolist(), characters):
            if 0 <= s < len(self.pieces):
                out.append(s)
            else:
                out.extend(self.raw[b] for b in c.encode())
        return np.array(out, np.int32).tobytes()

    def merge_long(self, word: str) -> bytes:
        """The ids of one word, by an agenda in a heap: for words of any length."""
        symbols = self.symbol_of[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
        n, width, merge_of = len(symbols), self.width, self.merge_of
        before, after = list(range(-1, n - 1)), [*range(1, n), n]
        agenda: list[tuple[int, int, int, int]] = []

        def propose(a: int, b: int) -> None:
            if a >= 0 and b < n and symbols[a] >= 0 and symbols[b] >= 0:
                found = merge_of.get(symbols[a] * width + symbols[b])
                if found:
                    heapq.heappush(agenda, (found[0], a, symbols[a], symbols[b]))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merge_of[left * width + right][1], GONE
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            propose(before[i], i)
            propose(i, k)
        merged = np.array(symbols, np.int32)
        return self._written(merged[merged != GONE], (c for c, s in zip(word, symbols) if s != GONE))

    def _looked_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the merge of the symbols at ``at`` and after them is listed; the last place where there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        a, b = symbols[at].astype(np.int64), symbols[after]
        pair = a * self.width + b
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        real = (after > at) & (word[at] == word[after]) & (a >= 0) & (b >= 0) & (self.pairs[found] == pair)
        return np.where(real, found, len(self.pairs))

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of many short words: in each step, every word merges the first pair of its agenda."""
        characters = "".join(words)
        symbols = self.symbol_of[np.frombuffer(characters.encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [*map(len, words)])
        place = np.arange(len(symbols), dtype=np.int32)
        listed = self._looked_up(symbols, word, place)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            rank = self.ranks[listed]
            best = np.minimum.reduceat(rank, starts)
            first = np.minimum.reduceat(np.where(rank == np.repeat(best, sizes), np.arange(len(rank)), len(rank)), starts)
            going = best < NONE
            ended = np.repeat(~going, sizes)
            done.append((word[ended], place[ended], symbols[ended]))
            first = first[going]
            symbols[first] = self.merged[listed[first]]
            stays = ~ended
            stays[first + 1] = False
            at = np.cumsum(stays)[first] - 1
            symbols, word, place, listed = symbols[stays], word[stays], place[stays], listed[stays]
            changed = np.r_[at, at[at > 0] - 1]
            if len(symbols):
                listed[changed] = self._looked_up(symbols, word, changed)
        word, place, symbols = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(place)
        symbols, place = symbols[order].astype(np.int32), place[order]
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        starts = np.r_[0, ends[:-1]]
        ids = symbols.tobytes()
        out = [ids[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())]
        for i in np.flatnonzero(np.logical_or.reduceat((symbols < 0) | (symbols >= len(self.pieces)), starts)).tolist():
            a, b = starts[i], ends[i]
            out[i] = self._written(symbols[a:b], (characters[k] for k in place[a:b].tolist()))
        return out

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Merge words and check them against the library, whose ids hold where they differ."""
        short = [w for w in words if len(w) <= self.long_word]
        ids = dict(zip(short, self.merge(short) if short else []))
        for w in words:
            if len(w) > self.long_word:
                ids[w] = self.merge_long(w)
        # Encoding puts one space before a text, which is a word's own first one.
        own = [w for w in ids if w[0] == SPACE and len(w) > 1]
        expected = self.library.encode([w[1:] for w in own], num_threads=1)
        if b"".join([ids[w] for w in own]) != np.fromiter(chain.from_iterable(expected), np.int32).tobytes():
            for w, right in zip(own, expected):
                right = np.array(right, np.int32).tobytes()
                if ids[w] != right:
                    ids[w] = right
                    self.corrected.add(w)
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, without an end id."""
        split = [self.word.findall(self.library.normalize(t)) for t in texts]
        known = self.known
        fresh = self._learn(list({w for words in split for w in words if w not in known}))
        if len(known) + len(fresh) > self.remembered:
            fresh |= {w: known[w] for words in split for w in words if w in known}
            known.clear()
        known |= fresh
        out = [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in split]
        for w in fresh:
            if len(w) > self.long_word:
                del known[w]
        return out

    def count_corrected(self, text: str) -> int:
        """How many of a text's words had other ids before the check."""
        return sum(w in self.corrected for w in self.word.findall(self.library.normalize(text))) if self.corrected else 0

    def decode(self, ids: list[int]) -> str:
        """The text of encoded ids; the space that encoding puts first is dropped again."""
        pieces, high = self.pieces, self.high
        if high.keys().isdisjoint(ids):
            return "".join([pieces[i] for i in ids]).removeprefix(" ")
        raw = b"".join([bytes([high[i]]) if i in high else pieces[i].encode() for i in ids])
        return raw.decode("utf-8", "single_bytes").removeprefix(" ")


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's ids, and the text that they decode to.

    Returns ``id_col``, ``ids`` (ending in the vocabulary's end id),
    ``decoded`` and ``n_corrected``: words for which the sentencepiece
    library has other ids, which are then used. Null and empty texts have
    the end id alone and decode to an empty text. Repeated rows and rows
    without an id are treated like any other; other columns aren't read.
    ``model_path`` is read where the job starts, so tasks need no copy of it.
    """
    ship_by_value(__name__)
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=shared.value)
        codec, end = PieceCodec(library), np.array([library.eos_id()], np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = codec.encode(texts)
                decoded = [codec.decode(i.tolist()) for i in ids]
                offsets = np.cumsum([0, *(len(i) + 1 for i in ids)])
                flat = np.concatenate([part for i in ids for part in (i, end)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
                corrected = [codec.count_corrected(t) for t in texts]
                columns = [part.column(0), lists, pa.array(decoded, pa.string()), pa.array(corrected, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()), T.StructField("n_corrected", T.LongType()),
    ])
    names = schema.names
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, schema)
