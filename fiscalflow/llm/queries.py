"""Jobs over the tables of a data root: ``job(spark, root)`` returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm import (
    embedding_duplicates,
    filter_audit,
    line_dedup,
    mixing,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    piece_encoding,
    quality,
    repeated_passages as passages,
    sharding,
)
from fiscalflow.sources.tables import table_path

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without lines whose template recurs in earlier documents."""
    return line_dedup.drop_recurring_lines(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), percent=85)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality.train_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return passages.remove_repeated_passages(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with the same label at a cosine of 0.98 or more."""
    return embedding_duplicates.near_duplicate_embeddings(_table(spark, root, "embeddings"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def mix_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, root, "documents"), vocabulary)


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places of all spans."""
    basic = [k.name for k in personal_data.KINDS if k.basic]
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *(_count(F.col("spans"), k).alias(f"n_{k}") for k in basic),
        F.sha2(_joined(F.filter("spans", lambda s: s.kind.isin(basic))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s.score)).alias("top_score"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return sharding.assign_shards(_table(spark, root, "documents"), ["doc_id"], SHARDS)


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids in a SentencePiece vocabulary, and what they decode to, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_texts(_table(spark, root, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "n_corrected",
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))
