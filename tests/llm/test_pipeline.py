"""The corpus pipeline: each stage on odd and empty tables, and sequences rebuilt from its result."""

import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from fiscalflow.sources.tables import table_path

MARKS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def root(spark, words, texts, tmp_path_factory):
    """Made-up prose marked good and runs of symbols marked bad, besides the odd texts."""
    root = str(tmp_path_factory.mktemp("corpus"))
    made = {100 + i: " ".join(words(60 + i, 900 + i)).capitalize() + "." for i in range(60)}
    made |= {200 + i: "#$ %& 0x! " * (30 + i) for i in range(60)}
    rows = [(i, t, None if i % 5 else "en", ["web", "books", None][i % 3], len(t or "")) for i, t in [*texts.items(), *made.items()]]
    docs = spark.createDataFrame([*rows, *rows[:4], (None, "no id", None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(table_path(root, "documents"))
    spark.createDataFrame([(i, int(i < 200), 0) for i in made] + [(None, 1, 0), (5, None, None)], MARKS).write.parquet(table_path(root, "labels"))
    return root


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, root, odd_docs, no_docs, name, stage):
    last = stage is pipeline.STAGES[-1][1]
    for docs in (odd_docs, no_docs):
        got = stage(spark, docs, root)
        assert last or got.columns == pipeline.COLUMNS
        assert bool(got.count()) == (docs is odd_docs)


def test_sequences_can_be_rebuilt(spark, root):
    result = pipeline.run(spark, root).collect()
    sequences, copies = defaultdict(list), defaultdict(list)
    for r in result:
        sequences[r.sequence_id].append((r.offset, r.length))
        copies[r.doc_id, r.row_id].append((r.start, r.ids))
        assert len(r.ids) == r.length
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(root, "documents")).collect()}
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = 0
    for (doc, _), pieces in copies.items():
        ids = [i for _, part in sorted(pieces) for i in part]
        assert ids[-1] == 2
        whole += vocabulary.decode(ids[:-1], skip_special_tokens=False) == texts[doc]
    assert whole > 60  # all but documents that lost template lines
    kept = {doc for doc, _ in copies}
    # The mix takes only part of the sources that are above their share.
    assert len(kept & set(range(100, 160))) > 30 and not kept & set(range(200, 260))
    assert len(kept & {0, 1, 3, 14}) <= 1
