"""Turns raw documents into packed training sequences, stage by stage.

``run`` writes what each stage keeps to the shared folder and hands it to the
next one. All stages but the last return the columns of ``documents``.

Any column may hold nulls. Null and empty texts score like an empty passage;
what the classifier keeps of them has no lines to cut and no near copies,
counts as size 0 in the mix and packs as an end token alone. Of equal rows
one is left after near-duplicate removal. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.line_dedup import drop_recurring_lines
from fiscalflow.llm.mixing import WORD, mixed_documents
from fiscalflow.llm.near_duplicates import near_duplicates
from fiscalflow.llm.packing import pack_documents
from fiscalflow.llm.quality import quality_score, train_quality
from fiscalflow.llm.queries import held_out
from fiscalflow.session import store
from fiscalflow.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score below MIN_QUALITY; learns from the labels outside the held-out fifth."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = train_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select(*COLUMNS).filter(quality_score(F.col("text"), model) >= MIN_QUALITY)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts recurring lines; documents of which nothing is left go with them."""
    cut = drop_recurring_lines(docs, carry=["lang", "source"])
    left = cut.filter((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and repeated rows once."""
    gone = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    rest = docs.select(*COLUMNS, F.xxhash64("text").alias("_text")).hint("merge").join(gone, "doc_id", "left_anti")
    return rest.dropDuplicates(["doc_id", "_text"]).select(*COLUMNS)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its weight asks for, up to three times."""
    return mixed_documents(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 1024; each piece carries its ids, and its copy's ``row_id``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_template_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_weight),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data root; returns the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
