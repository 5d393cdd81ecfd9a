"""Cases in which long texts, many matches or rare shapes must not be passed over."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from fiscalflow.llm import embedding_duplicates, line_dedup, mixing, nearest, packing, personal_data, quality

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_long_white_space_is_tokenised(spark):
    from tokenizers import Tokenizer

    texts = [f"a{' ' * 2_000_000}b", "\n" * 1_000_000, "x \n" * 9]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in packing.pack_documents(df, VOCABULARY, with_ids=True).orderBy("piece").collect():
        got.setdefault(r.doc_id, []).extend(r.ids)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_many_matches_in_one_text(spark):
    # Made-up addresses and numbers.
    mails = " ".join(f"mail é a{i}@b.cd{' ' * (i % 50)}x" for i in range(3000))
    text = f"{mails} {'1234 ' * 100_000}"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(df).first().spans
    found = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", mails)
    assert [(s.start, s.end) for s in spans if s.kind == "email"] == [m.span() for m in found]
    near = {m.start() for m in re.finditer(r"a\d+@", mails) if "mail" in mails[max(0, m.start() - 40) : m.start()]}
    assert {s.start for s in spans if s.score == 1.0} == near and len(spans) == 3000


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(4)
    base = [rng.normal(size=8).tolist() for _ in range(60)]
    rows = [(i, v, 0) for i, v in enumerate(base)] + [(100, [1.0, 2.0], 0), (101, [2.0, 4.1], 0), (102, [-1.0, 0.0], 0), (103, base[7], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_duplicate_embeddings(df).collect()}
    assert got[100] == got[101] == (1, 100) and got[102] == (0, 102) and got[7] == got[103] == (1, 7) and len(got) == len(rows)
    near = nearest.nearest_vectors(df, F.col("vec_id") > 99).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in near if r.query_id == 100] == [101, 102]
    assert [r.vec_id for r in near if r.query_id == 103][0] == 7


def test_equal_long_lines_go_whatever_line_their_template_keeps(spark, words):
    line = words(151, 80)
    places = {round(i * 150 / 15) for i in range(16)}
    other = [w if at in places else words(1, 5000 + at)[0] for at, w in enumerate(line)]
    rows = [(0, " ".join(other)), *((i, f"{' '.join(words(9, 90 + i))}\n{' '.join(line)}") for i in range(1, 9))]
    out = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.n_dropped) for r in out.collect()}
    assert got == {i: (t, 0) if i < 2 else (t.split("\n")[0], 1) for i, t in rows}


def test_no_document_is_taken_more_often_than_allowed(spark):
    rows = [(i, "a" if i < 40 else "b", "" if i % 2 else "w " * (1 if i < 40 else 90)) for i in range(400)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert out.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert out.agg(F.max("times")).first()[0] == 3


def test_one_passage_of_a_long_text_decides(spark, words):
    plain = " ".join(words(40_000, 60))[:200_000]
    bad = "!? #$ 99 ?! " * 90

    def text(i):
        start = 7919 * i % (len(plain) - 2000)
        return plain[:start] + (bad if i % 2 else "") + plain[start:]

    docs = spark.createDataFrame([(i, text(i), 1 - i % 2) for i in range(240)], "doc_id long, text string, quality int").repartition(4)
    model = quality.train_quality(docs, docs.filter("doc_id < 200"))
    scored = docs.filter("doc_id >= 200").select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) >= 38
