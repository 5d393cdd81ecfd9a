"""Periodic runs, piece encoding and filter interactions against brute force, and on odd and empty tables."""

import os
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fiscalflow.llm import filter_audit, queries
from fiscalflow.llm.periodic_runs import collapse_runs, find_runs
from fiscalflow.llm.piece_encoding import PieceCodec, encode_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force():
    rnd = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(rnd.randint(1, 5)):
            part = [rnd.randrange(rnd.choice([1, 2, 4])) for _ in range(rnd.randint(0, 40))]
            m = rnd.randint(1, 30)
            texts.append(rnd.choice([part, part * 3 + part[:5], [0, 1] * m + [1, 0] * m, ([0] * m + [1]) * 2 + [0] * m]))
        least, want, before = rnd.choice([2, 12]), [], 0
        for t in texts:
            want += [(s + before, n, q) for s, n, q in all_runs(t, least)]
            before += len(t)
        words = np.array([w for t in texts for w in t], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        assert [tuple(r) for r in find_runs(words, owner, least).tolist()] == want


def test_repetitions_are_cut(spark, texts, docs, odd_docs, no_docs, words):
    start, period = " ".join(words(20, 1)), " ".join(words(9, 2))
    rows = [(1, f"{start}\n{period} {period}\t{period} end"), (2, "no " * 11), (3, "no " * 12), (4, f"{period} " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, list(map(tuple, r.runs)), r.collapsed) for r in collapse_runs(df, chunk_chars=100).collect()}
    assert got[1] == (48, [(20, 27, 9)], f"{start} {period} end")
    assert got[2] == (11, [], " ".join(["no"] * 11)) and got[3] == (12, [(0, 12, 1)], "no")
    assert got[4] == (450_000, [(0, 450_000, 9)], period)
    for r in collapse_runs(docs).collect():
        w = WORD.findall(texts[r.doc_id] or "")
        assert (r.n_words, r.runs and r.runs[0].start) == (len(w), r.runs and all_runs(w, 12)[0][0]) if len(w) < 500 else r.n_words == len(w)
    assert collapse_runs(odd_docs).count() == odd_docs.count() and collapse_runs(no_docs).count() == 0


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library(library):
    codec, rnd = PieceCodec(library, remembered=5000), random.Random(6)
    signs = "ab cde  \n\t▁é日\U0001f600\x00\x01  theing<s>/0x41﻿‍"
    for _ in range(30):
        texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 90))) for _ in range(300)]
        ids = [i.tolist() for i in codec.encode(texts)]
        assert ids == library.encode(texts) and [codec.decode(i) for i in ids] == library.decode(ids)
    long = ["a" * 3000 + " " * 3000 + "the" * 1000, "\n" * 2000]
    assert [i.tolist() for i in codec.encode(long)] == library.encode(long) and not codec.corrected
    assert [codec.merge_long(w) for w in codec.known] == list(codec.known.values())


def test_encoded_documents_round_trip(docs, odd_docs, no_docs, texts, library):
    got = {r.doc_id: r for r in encode_texts(docs, MODEL).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_eos=True)
        assert (got[i].ids, got[i].decoded, got[i].n_corrected) == (ids, text or "", 0)
    assert encode_texts(odd_docs, MODEL).count() == odd_docs.count() and encode_texts(no_docs, MODEL).count() == 0


def test_tries_hold_the_smallest_id_of_each_text():
    rnd, trie, least, ends = random.Random(7), filter_audit.RadixTrie(), {}, {}
    for _ in range(5000):
        text, key = "".join(rnd.choices("ab", k=rnd.randint(0, 9))), rnd.randrange(10_000)
        least[text] = min(key, least.get(text, key))
        ends[text] = trie.insert(text, key)
    assert {t: e[0] for t, e in ends.items()} == least


def played_out(rows, good, toxic):
    """Every order applied to (id, text, part) rows, one filter after the other."""
    least, parts, out = {}, defaultdict(list), set()
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, part in rows:
        text, words = text or "", WORD.findall(text or "")
        fails = [len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search("[#$%&*|]", text)), i is not None and least[text] < i]
        parts[part or ""].append((i, {c for c, f in zip("ABCDE", fails) if f}))
    for part, all_docs in parts.items():
        steps, total = [], defaultdict(int)
        for order in permutations("ABCDE"):
            left = all_docs
            for step, c in enumerate(order, 1):
                gone, left = [d for d in left if c in d[1]], [d for d in left if c not in d[1]]
                total[c] += len(gone)
                failing = sum(c in f for _, f in all_docs)
                steps.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(f == {c} for _, f in all_docs),
                              sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), c))
        out |= {(*s[:-1], total[s[-1]]) for s in steps}
    return out


def test_filters_equal_playing_out_every_order(spark, odd_docs, no_docs, words, monkeypatch):
    head = " ".join(words(300, 8))
    rows = [(i, f"{head} {i % 700}{' &' * (i % 3 == 0)}{'ABC ' * (i % 200)}", ["x", None, ""][i % 3]) for i in range(1500)]
    rows += [(2000 + i, head, "x") for i in range(300)] + [(None, head, "x"), (3000, None, "y"), (3001, "", "y"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    marks = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 1500, 3)] + [(0, None, 1), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    want = played_out(rows, good - {None}, toxic - {None})
    assert set(map(tuple, filter_audit.audit_filters(docs, labels).collect())) == want
    # The long common beginning is followed until few enough texts share a prefix.
    monkeypatch.setattr(filter_audit, "LEAST_SHARED", 20)
    heads = filter_audit.crowded_prefixes(F.coalesce("text", F.lit("")), docs, 16)
    assert max(heads) >= 1024 and all(len(h) <= 16 for h in heads.values())
    assert set(map(tuple, filter_audit.audit_filters(docs, labels).collect())) == want
    assert filter_audit.audit_filters(odd_docs, labels).count() % 600 == 0
    assert filter_audit.audit_filters(no_docs, labels).count() == 0


def test_ready_jobs_have_their_columns(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    assert queries.encoded_pieces(spark, root).columns[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert queries.filter_interactions(spark, root).columns[:4] == ["part", "filter_order", "step", "kept"]
