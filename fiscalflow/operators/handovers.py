"""Finds ledger entries whose document was never handed downstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.delivery import DELIVERY_DIR, LEDGER_KEY


def delivery_path(doc_key: Column) -> Column:
    """A document's place in the flat delivery folder that all companies share."""
    return F.concat(F.lit(f"{DELIVERY_DIR}/"), doc_key, F.lit(".xml"))


def lost_deliveries(ledger: DataFrame, journals: DataFrame, documents: DataFrame) -> DataFrame:
    """Ledger entries without a committed journal that wrote their document to the delivery folder.

    ``cause`` tells what the journals of all companies have instead:
    ``not_committed`` when a batch that didn't commit names the path,
    ``no_copy`` when the document was only written elsewhere, ``no_journal``
    otherwise. ``redelivered`` is true when the company holds the document,
    so that it can be delivered again; the others must be fetched.
    """
    written = journals.select("status", F.explode("operations").alias("op")).select(
        "status", F.explode("op.target_paths").alias("path")
    )
    named = written.select("status", "path", F.regexp_extract("path", r"/([^/]*)\.xml\z", 1).alias("doc_key")).filter("doc_key != ''")
    handed = F.col("path") == delivery_path(F.col("doc_key"))
    committed = F.col("status").eqNullSafe("committed")
    traces = named.groupBy("doc_key").agg(
        F.bool_or(handed & committed).alias("confirmed"), F.bool_or(handed & ~committed).alias("tried")
    )
    held = documents.select("company_id", "doc_key", F.lit(True).alias("held")).distinct()
    cause = F.when(F.col("tried"), "not_committed").when(F.col("tried").isNotNull(), "no_copy").otherwise("no_journal")
    return (
        ledger.select(*LEDGER_KEY).distinct()
        .join(traces, "doc_key", "left").filter(~F.coalesce("confirmed", F.lit(False)))
        .join(held, ["company_id", "doc_key"], "left")
        .select(*LEDGER_KEY, cause.alias("cause"), F.coalesce("held", F.lit(False)).alias("redelivered"))
    )
