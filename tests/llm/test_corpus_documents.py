"""Operators on documents against brute force, and on odd and empty tables."""

import os
import random
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from fiscalflow.llm import line_dedup, mixing, near_duplicates, packing, personal_data, quality, repeated_passages, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shingles(text):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_all_pairs(docs, odd_docs, no_docs, texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:  # the smallest id spreads along all links
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    want = {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert root[2] == 0 and root[8] == 7
    assert set(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want
    odd = list(map(tuple, near_duplicates.near_duplicates(odd_docs).collect()))
    assert set(r for r in odd if r[0] is not None) == want and len(odd) == odd_docs.count()
    assert all(r[2] is None and r[3] for r in odd if r[0] is None)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_repeated_passages_equal_brute_force(docs, no_docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        cover = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                cover[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, c in zip(data, cover) if not c)
        want[i] = (kept, len(data), len(data) - len(kept), len(re.findall(b"\1+", bytes(cover))))
    got = {r[0]: (bytes(r[1]), *r[2:]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == want and want[14][0] == b"" and want[12][2] > 600
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert repeated_passages.remove_repeated_passages(nameless).agg(F.sum("n_removed")).first()[0] == 0
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_few_phrases_of_a_common_line_meet_in_one_task(spark, words, monkeypatch):
    footer = " ".join(words(30, 50))[:60]
    texts = {i: f"{' '.join(words(20, 1000 + i % 250))} {footer} {' '.join(words(20, 2000 + i % 200))}" for i in range(300)}
    parsed = pd.concat(repeated_passages._parse([pd.DataFrame({"id": list(texts), "text": list(texts.values())})]))
    assert parsed.groupby("trigger").size().max() <= repeated_passages.SEEN
    monkeypatch.setattr(repeated_passages, "CHUNK", 2000)
    out = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4))
    seen, want = set(), {}
    for i, text in texts.items():
        gone = set()
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(text[at : at + 100])
        want[i] = "".join(c for at, c in enumerate(text) if at not in gone)
    assert {r.doc_id: r.kept.decode() for r in out.collect()} == want


def test_template_lines_go_from_all_but_the_first_document(spark, odd_docs, no_docs, words):
    lines = [f"Posted by {' '.join(words(1, i))} on day {i} of the month" for i in range(8)]
    rows = [(i, f"{' '.join(words(12, 100 + i))}\n{line}") for i, line in enumerate(lines)] + [(9, None), (10, "")]
    out = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    assert got[0] == (rows[0][1], 2, 0)
    assert all(got[i] == (rows[i][1].split("\n")[0], 2, 1) for i in range(1, 8))
    assert got[9] == (None, 0, 0) and got[10] == ("", 1, 0)
    assert line_dedup.drop_recurring_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.drop_recurring_lines(no_docs).count() == 0


def test_templates_with_two_variable_words_at_any_size(spark, words):
    rnd = random.Random(8)
    names, cities = ([f"{kind}{''.join(rnd.choices('abcdefgh', k=6))}" for _ in range(200)] for kind in "nc")
    for n in (100, 1000, 10_000):
        rows = [(i, f"Posted by {rnd.choice(names)} from the city of {rnd.choice(cities)}") for i in range(n)]
        rows += [(n + i, f"Posted by nobody below a {w} beam tonight") for i, w in enumerate(["long", "short"] * 5)]
        out = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(r.doc_id for r in out.filter("n_dropped = 0").collect()) == [0, n, n + 1]


def test_short_lines_with_letters_are_compared_by_their_text(spark):
    rows = [(i, f"Advertisement\nRead more\n}}\n12\n\nRead {'abcdefgh'[i]}") for i in range(8)]
    out = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {i: t if i == 0 else t.split("\n", 2)[2] for i, t in rows}


def test_long_lines_are_compared_whole(spark, words):
    base = words(151, 70)
    places = {1, *range(0, 151, 10)}
    own = [[w if at in places else words(1, 1000 * i + at)[0] for at, w in enumerate(base)] for i in range(8)]
    near = [[w if at % 50 != 7 else f"w{'abcdefgh'[i]}" for at, w in enumerate(words(140, 71))] for i in range(8)]
    rows = [(i, f"{' '.join(a)}\n{' '.join(b)}") for i, (a, b) in enumerate(zip(own, near))]
    out = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {i: t if i == 0 else t.split("\n")[0] for i, t in rows}


def test_lines_are_split_into_tokens_once(spark):
    df = spark.createDataFrame([(1, "one line of words")], "doc_id long, text string")
    lines = line_dedup._parsed_lines(df, "doc_id", "text", depth=2, similarity=0.7, min_tokens=3)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1


def test_rows_of_numbers_are_compared_by_their_text(spark):
    rows = [(i, f"{i} {i * 7} {i + 40}\n12 40 55\nroom {i} {i + 1}") for i in range(8)]
    out = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {i: t if i == 0 else t.replace("12 40 55\n", "") for i, t in rows}


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, ["a", "b", None][min(2, i % 40)], "w " * (i % 50 + 1)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, taken, target = Counter(), Counter(), {}
    for r in out:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.times * r.size and 0 <= r.times <= 3
    assert target["a"] == 3 * size["a"] == taken["a"] and target["b"] == 3 * size["b"]  # both are small
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert sorted(map(tuple, mixing.mix_sources(docs).collect())) == sorted(tuple(r)[:6] for r in out)
    assert mixing.mixed_documents(docs).count() == sum(r.times for r in out)
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count() and mixing.mix_sources(no_docs).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns


def test_packing_round_trip(docs, odd_docs, no_docs, texts):
    from tokenizers import Tokenizer

    out = packing.pack_documents(docs, VOCABULARY, capacity=64, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in texts.items():
        parts = sorted(pieces[i])
        assert sum((p[2] for p in parts), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(p[2]) == 64 for p in parts[1:])
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, [*places[1:], (sum(n for _, n in places), 0)]))
        assert places[0][0] == 0 and sum(n for _, n in places) <= 64
    odd = packing.pack_documents(odd_docs, VOCABULARY)
    assert odd.filter("piece = 0").count() == odd_docs.count()
    assert packing.pack_documents(no_docs, VOCABULARY).count() == 0


def test_pieces_are_numbered_without_their_token_ids(docs, monkeypatch):
    numbered, rank = [], packing.rank_within
    monkeypatch.setattr(packing, "rank_within", lambda df, *rest: numbered.append(df.columns) or rank(df, *rest))
    packed = packing.pack_documents(docs.union(docs), VOCABULARY, capacity=64, with_ids=True)
    assert len(numbered) == 1 and "ids" not in numbered[0]
    rows = packed.select("doc_id", "row_id", "piece", "length", F.size("ids").alias("n")).collect()
    assert all(r.length == r.n for r in rows) and len({(r.row_id, r.piece) for r in rows}) == len(rows)


def test_special_tokens_in_texts_are_tokens(spark):
    from tokenizers import Tokenizer

    text = "end<|endoftext|> of it"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = packing.pack_documents(df, VOCABULARY, with_ids=True).first().ids
    assert ids == [*Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids, 2]


def test_personal_data_spans(spark, odd_docs, no_docs):
    # All persons, numbers and addresses here are made up for the test.
    text = (
        "é mail me: a.b@c.de_x@y.zz, host 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
        "+49 (30) 123-4567. IBAN GB82 WEST 1234 5698 7654 32, bad GB83 WEST 1234 5698 7654 32. SSN 078-05-1120; part 078-05-1120"
    )
    long = "1-" * 20_000 + "a" * 50_000 + "@" + ".b" * 9_000
    df = spark.createDataFrame([(1, text), (2, long), (3, None)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert got[1][:7] == [
        ("email", "a.b@c.de"), ("email", "_x@y.zz"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 123-4567"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "078-05-1120"),
    ]
    assert got[3] == []
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_quality_on_held_out_documents(spark, odd_docs, no_docs, words):
    def text(i):
        good = " ".join(words(150, i)).capitalize() + "."
        return good if i % 3 else (" ".join(words(1, i) * 120) if i % 2 else good.upper().replace(" ", "!! "))

    rows = [(i, text(i), int(i % 3 > 0)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(docs, docs.filter("doc_id < 400"))
    scored = docs.filter("doc_id >= 400").select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.3) == r.quality for r in scored) >= 97
    odd = odd_docs.select(quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.train_quality(docs, docs.filter("false")) == 0.5
    assert no_docs.select(quality.quality_score(F.col("text"), 0.5)).count() == 0


def test_shards_are_even_and_stable(spark, odd_docs, no_docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names), sharding.fill_slots(names[:9])
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * len(before)
    out = sharding.assign_shards(spark.range(50_000).toDF("doc_id"), ["doc_id"], names).groupBy("shard").count().collect()
    assert len(out) == 10 and all(4600 < r["count"] < 5400 for r in out)
    assert sharding.assign_shards(odd_docs, ["doc_id"], names).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs, ["doc_id", "source"], names).columns == ["doc_id", "source", "slot", "shard"]

