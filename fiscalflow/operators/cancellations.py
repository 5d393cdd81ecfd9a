"""Cancellation events: attachment to originals, rematching, counts and selection.

Every join here is an equi-join on ``(company_id, doc_type, doc_key)``;
originals are unique per ``(company_id, doc_key)``, so an event meets at
most one original and no join fans out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions import dates
from fiscalflow.operators.documents import ARRIVAL_ORDER, CANCELLATION_TYPES, _earliest, event_rows

ATTACH_COLUMNS = [
    "company_id",
    "event_id",
    "doc_type",
    "doc_key",
    "event_type",
    "event_at",
    "location",
    "filed_month",
    "direction",
]

# NFe events by key model: outbound invoice (55) or consumer invoice (65).
MODEL_HINTS = {"55": "Saída", "65": "Entrada"}

# Cancellation collection rules: document type, company role, event types.
SELECTION_RULES = [
    ("NFe", "Emitente", ["110111", "110112"]),
    ("NFe", "Destinatario", ["110111", "110112"]),
    ("CTe", "Tomador", ["610601", "110111"]),
    ("CTe", "Emitente", ["610601", "110111"]),
    ("CTe", "Destinatario", ["610601", "110111"]),
]


def accepted_events(triaged: DataFrame) -> DataFrame:
    """Events that passed triage (with type and target key), earliest arrival per event."""
    ev = event_rows(triaged).filter(F.col("outcome") == "event")
    cols = ["company_id", "event_id", "doc_type", "doc_key", "event_type", "event_at", "batch_id", "seq"]
    return _earliest(ev, ["company_id", "event_id"], cols + ["received_at"])


def cancellation_events(triaged: DataFrame) -> DataFrame:
    """Accepted events of the cancellation types."""
    return accepted_events(triaged).filter(F.col("event_type").isin(*CANCELLATION_TYPES))


def skipped_events(triaged: DataFrame) -> DataFrame:
    """Accepted non-cancellation events per company: they are counted, not filed."""
    return (
        accepted_events(triaged)
        .filter(~F.col("event_type").isin(*CANCELLATION_TYPES))
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("skipped_events"))
    )


def cancellation_place(doc_key: Column, event_month: Column, orig_month: Column, orig_direction: Column) -> Column:
    """By which month a cancellation finds its original: the key's, the event's, or the one before for inbound ones."""
    return (
        F.when(orig_month.isNull(), "orphan")
        .when(dates.key_month(doc_key) == orig_month, "key_month")
        .when(event_month == orig_month, "event_month")
        .when((orig_direction == "Entrada") & (F.add_months(event_month, -1) == orig_month), "carry_back")
        .otherwise("orphan")
    )


def attach_cancellations(cancellations: DataFrame, documents: DataFrame) -> DataFrame:
    """Locate each cancellation's original for the same company and type.

    First match: the key's month, the event's month, then an inbound original
    filed for the month before the event. Unmatched events are orphans with
    null ``filed_month`` and ``direction``.
    """
    orig = documents.select(
        "company_id", "doc_type", "doc_key", F.col("month").alias("orig_month"), F.col("direction").alias("orig_direction")
    )
    j = cancellations.join(orig, ["company_id", "doc_type", "doc_key"], "left")
    location = cancellation_place(
        F.col("doc_key"), dates.month_start(F.col("event_at")), F.col("orig_month"), F.col("orig_direction")
    )
    located = j.select("*", location.alias("location"))
    found = F.col("location") != "orphan"
    return located.select(
        "company_id",
        "event_id",
        "doc_type",
        "doc_key",
        "event_type",
        "event_at",
        "location",
        F.when(found, F.col("orig_month")).alias("filed_month"),
        F.when(found, F.col("orig_direction")).alias("direction"),
        *[c for c in ARRIVAL_ORDER if c in cancellations.columns],
    )


def orphan_ageing(attached: DataFrame, as_of: date) -> DataFrame:
    """Cancellations still waiting for their original, with the days waited.

    An orphan waits from the arrival of its event payload until ``as_of``.
    ``age`` sorts them for follow-up: under a week, up to the 40 days a
    cancellation may trail its document, and older, when the original is
    unlikely to arrive in a batch and is better fetched by key.
    """
    days = F.datediff(F.lit(as_of), F.to_date("received_at"))
    age = F.when(days < 7, "under_7_days").when(days <= 40, "7_to_40_days").otherwise("over_40_days")
    return attached.filter(F.col("location") == "orphan").select(
        "company_id", "event_id", "doc_type", "doc_key", "event_type", "event_at",
        F.col("received_at").alias("arrived_at"), days.alias("days_waiting"), age.alias("age"),
    )


def rematch_orphans(attached: DataFrame, archive_keys: DataFrame) -> DataFrame:
    """Retry orphans against the current archive, in the key month or the event month.

    ``archive_keys`` holds ``company_id, doc_type, doc_key, month`` of primary
    archive copies.
    """
    orphans = attached.filter(F.col("location") == "orphan").select(
        "company_id",
        "event_id",
        "doc_type",
        "doc_key",
        dates.key_month(F.col("doc_key")).alias("key_month"),
        dates.month_start(F.col("event_at")).alias("event_month"),
    )
    a = archive_keys.select("company_id", "doc_type", "doc_key", "month").distinct()
    cand = orphans.join(a, ["company_id", "doc_type", "doc_key"], "left")
    rank = F.when(F.col("month") == F.col("key_month"), 1).when(F.col("month") == F.col("event_month"), 2)
    best = cand.groupBy("company_id", "event_id", "doc_key").agg(
        F.min(F.when(rank.isNotNull(), F.struct(rank.alias("r"), F.col("month").alias("m")))).alias("hit")
    )
    return best.select(
        "company_id",
        "event_id",
        "doc_key",
        F.when(F.col("hit").isNotNull(), "moved").otherwise("waiting").alias("status"),
        F.col("hit.m").alias("filed_month"),
    )


def hint_event_direction(events: DataFrame) -> DataFrame:
    """Advisory direction from the target key's model: NFe 55 outbound, 65 inbound."""
    model = F.substring(F.col("doc_key"), 21, 2)
    valid = F.col("doc_key").rlike(r"^\d{44}$")
    hint = None
    for code, label in MODEL_HINTS.items():
        cond = valid & (F.col("doc_type") == "NFe") & (model == code)
        hint = F.when(cond, label) if hint is None else hint.when(cond, label)
    return events.select("company_id", "event_id", "doc_key", hint.alias("hint"))


def count_cancellations(cancel_files: DataFrame, attached: DataFrame, folders: DataFrame) -> DataFrame:
    """Cancellation files per folder and month by event type, with a TOTAL row.

    ``cancel_files`` holds ``folder, month, doc_key`` of archived ``_CANC``
    files; the event type comes from the attached cancellation with the same
    key and company folder. Files without one are unreadable (null type).
    """
    typed = (
        attached.join(folders.select("company_id", "folder"), "company_id")
        .groupBy("folder", "doc_key")
        .agg(F.min_by("event_type", F.struct("event_at", "event_id")).alias("event_type"))
    )
    files = cancel_files.join(typed, ["folder", "doc_key"], "left")
    by_type = files.groupBy("folder", "month", "event_type").agg(F.count(F.lit(1)).alias("files"))
    total = files.groupBy("folder", "month").agg(F.count(F.lit(1)).alias("files")).select(
        "folder", "month", F.lit("TOTAL").alias("event_type"), "files"
    )
    return by_type.unionByName(total)


def company_roles(df: DataFrame) -> DataFrame:
    """Array of the company's roles in each document: issuer, recipient, CTe payer."""
    roles = F.array(
        F.when(F.col("issuer_id") == F.col("company_id"), F.lit("Emitente")),
        F.when(F.col("recipient_id") == F.col("company_id"), F.lit("Destinatario")),
        F.when((F.col("doc_type") == "CTe") & (F.col("payer_id") == F.col("company_id")), F.lit("Tomador")),
    )
    return df.withColumn("roles", F.filter(roles, lambda r: r.isNotNull()))


def select_cancellations(cancellations: DataFrame, documents: DataFrame) -> DataFrame:
    """Cancellations collected through the ten type, role and event rules.

    An event matching two rules (company both issuer and recipient) appears
    once per rule, as a union of the rule queries would return it.
    """
    orig = company_roles(
        documents.select("company_id", "doc_type", "doc_key", "issuer_id", "recipient_id", "payer_id")
    ).select("company_id", "doc_type", "doc_key", "roles")
    j = cancellations.join(orig, ["company_id", "doc_type", "doc_key"])
    allowed = None
    for doc_type, role, types in SELECTION_RULES:
        cond = (F.col("doc_type") == doc_type) & (F.col("role") == role) & F.col("event_type").isin(*types)
        allowed = cond if allowed is None else allowed | cond
    return (
        j.select("*", F.explode("roles").alias("role"))
        .filter(allowed)
        .select("company_id", "event_id", "role", "doc_type", "event_type", dates.month_start(F.col("event_at")).alias("month"))
    )
