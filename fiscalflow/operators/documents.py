"""Payload triage and the typed document and event tables.

``triage_payloads`` is a map-only pass: every payload row is decoded,
parsed with ``from_xml`` and given exactly one outcome. The tables built on
it deduplicate with a grouped ``min`` over a struct led by the arrival order
``(received_at, batch_id, seq)``. The aggregate has a map-side partial
step (sort-based for struct values, so it spills rather than failing), so
repeated payloads collapse before the shuffle and no group is ever
collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.functions import dates, ids, xml

ARRIVAL_ORDER = ["received_at", "batch_id", "seq"]

# Event types that cancel the document they point to.
CANCELLATION_TYPES = ["110111", "110112", "610601"]

# CTe payer code (ide/toma3/toma) and the party it names.
PAYER_CODES = {"0": "sender_id", "1": "dispatcher_id", "2": "receiver_id", "3": "recipient_id"}

# Direction for the fetching company, first matching party wins.
NFE_DIRECTION_RULES = [("recipient_id", "Entrada"), ("issuer_id", "Saída")]
CTE_DIRECTION_RULES = [
    ("payer_id", "Entrada"),
    ("issuer_id", "Saída"),
    ("recipient_id", "Entrada"),
    ("sender_id", "Saída"),
    ("dispatcher_id", "Saída"),
    ("receiver_id", "Entrada"),
]

DOCUMENT_COLUMNS = [
    "company_id",
    "doc_key",
    "doc_type",
    "month",
    "issued_at",
    "utc_offset",
    "issuer_id",
    "recipient_id",
    "payer_id",
    "direction",
    "batch_id",
    "seq",
]

PARTY_COLUMNS = ["issuer_id", "recipient_id", "payer_id", "sender_id", "dispatcher_id", "receiver_id"]


def _trimmed(col: Column) -> Column:
    t = ids.strip_space(col)
    return F.when(F.length(t) > 0, t)


def _first_match(rules: list[tuple[str, str]], company: Column) -> Column:
    expr = None
    for party, label in rules:
        cond = F.col(party) == company
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def company_direction(doc_type: Column, company: Column) -> Column:
    """Direction of a document, from its party columns, for any company."""
    return F.when(doc_type == "NFe", _first_match(NFE_DIRECTION_RULES, company)).when(
        doc_type == "CTe", _first_match(CTE_DIRECTION_RULES, company)
    )


# Raw party fields of each root: NFe reads emit and dest; CTe all five parties.
_PARTY_SOURCES = {
    "issuer_id": ("emit", True),
    "recipient_id": ("dest", True),
    "sender_id": ("rem", False),
    "dispatcher_id": ("exped", False),
    "receiver_id": ("receb", False),
}
_PARSE_FAILURES = ["bad_base64", "empty_content", "bad_encoding", "malformed_xml"]


def triage_payloads(payloads: DataFrame) -> DataFrame:
    """Decode and parse every payload row and give it one outcome.

    Output keeps the payload's identity columns and adds ``root``,
    ``doc_type``, ``outcome`` (document, event, parse_error, info_error),
    ``reason`` and the typed document and event fields. Map-only: no shuffle.
    The work is laid out as successive projections so each derived value,
    above all the XML parse, is computed once per row.
    """
    keep = [F.col(c) for c in payloads.columns]
    s0 = payloads.select(*keep, xml.base64_strict(F.col("payload_b64")).alias("_strict"))
    s1 = s0.select(*keep, xml.base64_pick(F.col("payload_b64"), F.col("_strict")).alias("_raw"))
    s2 = s1.select(*keep, F.col("_raw").isNull().alias("_bad_b64"), F.length("_raw").alias("_len"),
                   xml.xml_text(F.col("_raw")).alias("_text"))
    return _triage_text(s2, payloads.columns)


def triage_xml_text(df: DataFrame, text_col: str) -> DataFrame:
    """Triage of rows that already hold XML text (single-document responses)."""
    keep = [F.col(c) for c in df.columns]
    s2 = df.select(*keep, F.lit(False).alias("_bad_b64"), F.length(text_col).alias("_len"),
                   F.regexp_replace(F.col(text_col), "^\ufeff", "").alias("_text"))
    return _triage_text(s2, df.columns)


def _triage_text(s2: DataFrame, columns: list[str]) -> DataFrame:
    keep = [F.col(c) for c in columns]
    s3 = s2.select(*keep, "_bad_b64", "_len", F.col("_text").isNull().alias("_bad_text"),
                   xml.root_name(F.col("_text")).alias("root"), xml.parse_fiscal_xml(F.col("_text")).alias("_x"))
    root = F.col("root")
    is_nfe, is_cte = root == "nfeProc", root == "cteProc"
    nfe, cte = F.col("_x.NFe.infNFe"), F.col("_x.CTe.infCte")
    ev = F.coalesce(F.col("_x.evento.infEvento"), F.col("_x.eventoNFe.infEvento"), F.col("_x.eventoCTe.infEvento"))
    raw_fields = [
        F.col("_x._corrupt_record").isNotNull().alias("_corrupt"),
        F.when(is_nfe, nfe._Id).when(is_cte, cte._Id).alias("_id"),
        F.when(is_nfe, nfe.ide.dhEmi).when(is_cte, cte.ide.dhEmi).alias("_dh"),
        F.when(is_nfe, nfe.ide.dEmi).when(is_cte, cte.ide.dEmi).alias("_d"),
        F.when(is_cte, cte.ide.toma3.toma).alias("_toma"),
        F.when(is_cte, cte.ide.toma4.CNPJ).alias("_toma4_cnpj"),
        F.when(is_cte, cte.ide.toma4.CPF).alias("_toma4_cpf"),
        F.when(is_nfe, nfe.total.ICMSTot.vNF).when(is_cte, cte.vPrest.vTPrest).alias("_total"),
        ev._Id.alias("_ev_id"), F.col("_x._Id").alias("_root_id"), F.coalesce(ev.chNFe, ev.chCTe).alias("_ev_key"),
        ev.tpEvento.alias("_ev_type"), ev.dhEvento.alias("_ev_at"),
    ]
    for name, (elem, in_nfe) in _PARTY_SOURCES.items():
        c = F.when(is_cte, cte[elem].CNPJ)
        if in_nfe:
            c = F.when(is_nfe, nfe[elem].CNPJ).when(is_cte, cte[elem].CNPJ)
        raw_fields.append(c.alias("_p_" + name))
    s4 = s3.select(*keep, "_bad_b64", "_len", "_bad_text", "root", *raw_fields)

    toma = ids.strip_space(F.col("_toma"))
    payer_raw = F.coalesce(
        *[F.when(toma == code, F.col("_p_" + who)) for code, who in PAYER_CODES.items()],
        F.col("_toma4_cnpj"),
        F.col("_toma4_cpf"),
    )
    s5 = s4.select(
        *keep, "_bad_b64", "_len", "_bad_text", "root", "_corrupt",
        F.regexp_replace(_trimmed(F.col("_id")), "^(?i)(NFe|CTe)", "").alias("_key"),
        _trimmed(F.col("_dh")).alias("dh_emi"), _trimmed(F.col("_d")).alias("d_emi"), _trimmed(F.col("_total")).alias("value_text"),
        F.coalesce(F.regexp_replace(_trimmed(F.col("_ev_id")), "^ID", ""), _trimmed(F.col("_root_id"))).alias("_event_id"),
        _trimmed(F.col("_ev_key")).alias("_target"), _trimmed(F.col("_ev_type")).alias("_type"),
        F.substring(_trimmed(F.col("_ev_at")), 1, 19).try_cast("timestamp_ntz").alias("_event_at"),
        *[ids.id_digits(F.col("_p_" + n)).alias("_d_" + n) for n in _PARTY_SOURCES],
        *[F.col("_p_" + n).rlike(r"\S").alias("_has_" + n) for n in _PARTY_SOURCES],
        ids.id_digits(payer_raw).alias("_d_payer_id"),
        payer_raw.rlike(r"\S").alias("_has_payer_id"),
    )
    parties = list(_PARTY_SOURCES) + ["payer_id"]
    s6 = s5.select(
        *keep, "_bad_b64", "_len", "_bad_text", "root", "_corrupt", "_key", "dh_emi", "d_emi", "value_text",
        "_event_id", "_target", "_type", "_event_at",
        dates.wall_clock(F.col("dh_emi")).alias("issued_at"),
        dates.utc_offset(F.col("dh_emi")).alias("utc_offset"),
        *[ids.valid_from_digits(F.col("_d_" + n)).alias(n) for n in parties],
        *[F.coalesce(F.col("_has_" + n), F.lit(False)).alias("_has_" + n) for n in parties],
    )
    any_invalid = F.lit(False)
    for n in parties:
        any_invalid = any_invalid | (F.col("_has_" + n) & F.col(n).isNull())
    is_event = root.isin(*xml.EVENT_ROOTS)
    reason = (
        F.when(F.col("_bad_b64"), "bad_base64")
        .when(F.col("_len") == 0, "empty_content")
        .when(F.col("_bad_text"), "bad_encoding")
        .when(F.col("_corrupt") | root.isNull(), "malformed_xml")
        .when(~(is_nfe | is_cte | is_event), "unknown_root")
        .when(is_event & F.col("_target").isNull(), "missing_event_key")
        .when(is_event & F.col("_type").isNull(), "missing_event_type")
        .when(is_event, None)
        .when(F.coalesce(F.length("_key"), F.lit(0)) == 0, "missing_key")
        .when(F.col("dh_emi").isNull(), "missing_dhEmi")
        .when(F.col("issued_at").isNull(), "bad_dhEmi")
        .when(is_cte & any_invalid, "invalid_party_id")
    )
    s7 = s6.select(
        *keep, "root", "dh_emi", "d_emi", "value_text", "issued_at", "utc_offset", *parties,
        reason.alias("reason"),
        (~F.col("_corrupt") & root.isNotNull()).alias("parsed"),
        F.when(is_nfe | (root == "procEventoNFe"), "NFe").when(is_cte | (root == "procEventoCTe"), "CTe").alias("doc_type"),
        F.when((is_nfe | is_cte) & (F.length("_key") > 0), F.col("_key")).alias("doc_key"),
        F.when(is_event, F.col("_event_id")).alias("event_id"),
        F.when(is_event, F.col("_target")).alias("target_key"),
        F.when(is_event, F.col("_type")).alias("event_type"),
        F.when(is_event, F.col("_event_at")).alias("event_at"),
    )
    company = F.col("company_id")
    direction = F.when(root == "nfeProc", _first_match(NFE_DIRECTION_RULES, company)).when(
        root == "cteProc", _first_match(CTE_DIRECTION_RULES, company)
    )
    outcome = (
        F.when(F.col("reason").isin(*_PARSE_FAILURES), "parse_error")
        .when(F.col("reason").isNotNull(), "info_error")
        .when(root.isin(*xml.EVENT_ROOTS), "event")
        .otherwise("document")
    )
    done = s7.select(
        "*",
        outcome.alias("outcome"),
        dates.month_start(F.col("issued_at")).alias("month"),
        direction.alias("direction"),
    )
    return fence(done)


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying a frame's expressions into later filters.

    Filters on derived columns (``outcome = 'document'``) would otherwise be
    pushed below the projections and rewritten in terms of the XML parse,
    evaluating it again for every reference. Emitting each row through a
    one-element generator keeps the per-row work computed once.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*cols))))


def _earliest(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the row earliest in arrival order, as a partial aggregate."""
    order = [c for c in ARRIVAL_ORDER if c not in keys]
    rest = [f for f in dict.fromkeys(fields) if f not in keys and f not in ARRIVAL_ORDER]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.min(packed).alias("_w")).select(
        *keys, *[F.col("_w." + c).alias(c) for c in order + rest]
    )


def payload_outcomes(triaged: DataFrame) -> DataFrame:
    """One triage outcome per payload, identified by ``(batch_id, seq)``.

    Copies of a payload row are equal, so any copy stands for all of them.
    """
    return _earliest(
        triaged.select("batch_id", "seq", "received_at", "company_id", "outcome", "reason"),
        ["batch_id", "seq"],
        ["company_id", "outcome", "reason"],
    ).select("batch_id", "seq", "company_id", "outcome", "reason")


def accepted_documents(triaged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted documents, one per ``(company_id, doc_key)``, earliest arrival wins.

    ``extra`` names further triage columns to carry, such as ``payload_b64``
    when the original bytes must be written.
    """
    fields = DOCUMENT_COLUMNS + ["received_at", "sender_id", "dispatcher_id", "receiver_id"] + (extra or [])
    docs = triaged.filter(F.col("outcome") == "document").select(*dict.fromkeys(fields))
    return _earliest(docs, ["company_id", "doc_key"], list(dict.fromkeys(fields)))


def ingest_documents(triaged: DataFrame) -> DataFrame:
    """Typed document table: one row per tenant and document."""
    return accepted_documents(triaged).select(*DOCUMENT_COLUMNS)


def quarantine(triaged: DataFrame) -> DataFrame:
    """Rejected payloads with the reason, for the quarantine table; their text too if the triage carries it."""
    carried = [c for c in triaged.columns if c == "payload_b64"]
    return triaged.filter(F.col("outcome").isin("parse_error", "info_error")).select(
        "company_id", "batch_id", "seq", "received_at", "outcome", "reason", *carried
    )


def quarantine_summary(triaged: DataFrame) -> DataFrame:
    """Rejected payloads per company, arrival month, outcome and reason.

    Watches the provider's data quality over time: ``payloads`` counts
    distinct payload rows (copies of a row count once), ``batches`` the
    batches they came in, and ``share_pct`` their percentage of all payloads
    the company received that month. One pass over the triage: every
    outcome is counted per month in one aggregate, the monthly total is a
    window over those few aggregated rows, and only rejects are kept.
    """
    rows = triaged.select(
        "company_id", F.trunc(F.to_date("received_at"), "month").alias("month"), "outcome", "reason",
        "batch_id", "seq",
    ).distinct()
    per = rows.groupBy("company_id", "month", "outcome", "reason").agg(
        F.count(F.lit(1)).alias("payloads"), F.countDistinct("batch_id").alias("batches")
    )
    total = F.sum("payloads").over(Window.partitionBy("company_id", "month"))
    return per.select("*", (100.0 * F.col("payloads") / total).alias("share_pct")).filter(
        F.col("outcome").isin("parse_error", "info_error")
    )


def event_rows(triaged: DataFrame) -> DataFrame:
    """Every parsed event payload row (any outcome), with its typed fields."""
    return triaged.filter(F.col("parsed") & F.col("root").isin(*xml.EVENT_ROOTS)).select(
        "company_id",
        "batch_id",
        "seq",
        "received_at",
        "outcome",
        "doc_type",
        "event_id",
        F.col("target_key").alias("doc_key"),
        "event_type",
        "event_at",
    )


def extract_events(triaged: DataFrame) -> DataFrame:
    """Typed fiscal events of any type, one per ``(company_id, event_id)``."""
    cols = ["company_id", "event_id", "doc_type", "doc_key", "event_type", "event_at", "batch_id", "seq"]
    ev = event_rows(triaged)
    return _earliest(ev, ["company_id", "event_id"], cols + ["received_at"]).select(*cols)


def key_consistency(docs: DataFrame) -> DataFrame:
    """Compare each document's key-derived month, model and issuer with its content."""
    k = F.col("doc_key")
    key_month = dates.key_month(k)
    key_type = F.when(F.substring(k, 21, 2) == "57", "CTe").otherwise("NFe")
    issuer = F.substring(k, 7, 14)
    return docs.select(
        "company_id",
        "doc_key",
        key_month.alias("key_month"),
        key_type.alias("key_type"),
        F.coalesce(key_month == F.col("month"), F.lit(False)).alias("month_matches"),
        F.coalesce(key_type == F.col("doc_type"), F.lit(False)).alias("type_matches"),
        F.coalesce(issuer == ids.pad14(F.col("issuer_id")), F.lit(False)).alias("issuer_matches"),
    )


def shared_documents(docs: DataFrame) -> DataFrame:
    """Documents held by two or more tenants, one row per tenant.

    ``docs`` has one row per tenant and key, so the tenant count is a count
    over a window on the key: one shuffle, one read of the documents. A
    window holds the holders of one document, a handful of parties at most.
    """
    tenants = F.count(F.lit(1)).over(Window.partitionBy("doc_key")).alias("tenants")
    return docs.select("doc_key", "company_id", "doc_type", "direction", tenants).filter("tenants >= 2")


def late_arrivals(triaged: DataFrame) -> DataFrame:
    """Arrival label of each payload accepted as a document, relative to its month.

    on_time inside the month, grace on days 1-3 of the next month, late
    otherwise (also before the month).
    """
    rows = _earliest(
        triaged.filter(F.col("outcome") == "document").select(
            "batch_id", "seq", "received_at", "company_id", "doc_key", "month"
        ),
        ["batch_id", "seq"],
        ["company_id", "doc_key", "month"],
    )
    arrival = F.to_date(F.col("received_at"))
    next_month = F.add_months(F.col("month"), 1)
    label = (
        F.when(dates.month_start(arrival) == F.col("month"), "on_time")
        .when((arrival >= next_month) & (arrival < F.date_add(next_month, 3)), "grace")
        .otherwise("late")
    )
    return rows.select("batch_id", "seq", "company_id", "doc_key", "month", label.alias("label"))


def replayed_batches(payloads: DataFrame) -> DataFrame:
    """Batches that resend an earlier batch of the same company.

    A batch's content is its distinct ``(seq, payload)`` set. The one scan
    of the payloads reduces each to its SHA-256 digest, so payload text is
    never shuffled (two payloads count as equal when their digests are),
    and the digest rows are materialised once for the three readers below.
    Every step is skew-safe: a batch's fingerprint (row count plus sums of
    two 64-bit hashes of its rows) and each fingerprint group's original
    (earliest first arrival, then batch id) are grouped aggregates with
    map-side partial steps, so a batch resent thousands of times never
    gathers its copies in one task; candidates are then checked row by row
    with joins on ``(company, batch, seq, digest)``, keys that do not repeat.
    """
    from fiscalflow.session import materialize

    fp = ["company_id", "payloads", "fp1", "fp2"]
    digests = payloads.select(
        "company_id", "batch_id", "seq", "received_at", F.sha2(F.col("payload_b64"), 256).alias("digest")
    )
    rows = materialize(
        digests.groupBy("company_id", "batch_id", "seq", "digest").agg(F.min("received_at").alias("first_at"))
    )
    h1 = F.xxhash64("seq", "digest").cast("decimal(38,0)")
    h2 = F.hash("digest", "seq").cast("long").cast("decimal(38,0)")
    batches = rows.groupBy("company_id", "batch_id").agg(
        F.count(F.lit(1)).alias("payloads"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2"),
        F.min("first_at").alias("first_at"),
    )
    originals = batches.groupBy(*fp).agg(
        F.min(F.struct("first_at", "batch_id"))["batch_id"].alias("original_batch_id")
    )
    cand = (
        batches.join(originals, fp)
        .filter(F.col("batch_id") != F.col("original_batch_id"))
        .select("company_id", "batch_id", "original_batch_id", "payloads")
    )
    in_original = rows.select(
        "company_id", F.col("batch_id").alias("original_batch_id"), "seq", "digest", F.lit(True).alias("_hit")
    )
    checked = (
        cand.join(rows.select("company_id", "batch_id", "seq", "digest"), ["company_id", "batch_id"])
        .join(in_original, ["company_id", "original_batch_id", "seq", "digest"], "left")
        .groupBy("company_id", "batch_id", "original_batch_id", "payloads")
        .agg(F.count_if(F.col("_hit").isNull()).alias("unmatched"))
    )
    return checked.filter("unmatched = 0").select("batch_id", "company_id", "original_batch_id", "payloads")


def replay_volume(payloads: DataFrame, replayed: DataFrame) -> DataFrame:
    """Batches and payload rows per company and month of first arrival, and how many of them are re-sent.

    ``replayed`` names the replaying batches. Copies of a payload row count
    once; only lengths of payloads are shuffled.
    """
    rows = payloads.select("company_id", "batch_id", "seq", "received_at", F.octet_length("payload_b64").alias("bytes"))
    batches = (
        rows.groupBy("company_id", "batch_id", "seq").agg(F.min("received_at").alias("at"), F.max("bytes").alias("bytes"))
        .groupBy("company_id", "batch_id").agg(F.min("at").alias("at"), F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
        .join(replayed.select("company_id", "batch_id", F.lit(True).alias("_again")), ["company_id", "batch_id"], "left")
    )
    again = F.col("_again").isNotNull()
    out = batches.groupBy("company_id", F.trunc(F.to_date("at"), "month").alias("month")).agg(
        F.count("*").alias("batches"), F.sum("n").alias("payloads"), F.count_if(again).alias("replayed_batches"),
        F.sum(F.when(again, F.col("n")).otherwise(0)).alias("replayed_payloads"),
        F.sum(F.when(again, F.col("bytes")).otherwise(0)).alias("replayed_bytes"),
    )
    return out.withColumn("replayed_pct", 100.0 * F.col("replayed_payloads") / F.col("payloads"))


def daily_volume(docs: DataFrame) -> DataFrame:
    """Documents and distinct issuers per processing day (UTC), newest first."""
    return (
        docs.groupBy(F.to_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("documents"), F.countDistinct("issuer_id").alias("issuers"))
        .orderBy(F.col("day").desc())
    )
