"""Jobs: each reads the landed tables under a data root and returns a DataFrame.

Every job takes ``(spark, root)`` and is lazy: nothing runs until the caller
acts on the result, except where a parsed intermediate read by several
branches is materialised once in the shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.operators import documents, manifests, reconcile
from fiscalflow.session import materialize, path_exists, reporting_period, scratch_path, spread
from fiscalflow.sources import registry as reg
from fiscalflow.sources.tables import Tables


def triaged(spark: SparkSession, root: str, reuse: bool = False) -> DataFrame:
    """Triage of all payloads; materialised once when several branches read it."""
    t = documents.triage_payloads(spread(Tables(spark, root).payloads))
    return materialize(t.drop("payload_b64")) if reuse else t


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted documents with party ids, arrival time and direction."""
    return documents.accepted_documents(triaged(spark, root))


def registry_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Valid registry companies × reporting months × document types."""
    comps = reg.companies(Tables(spark, root).registry).select("company_id")
    return reg.scopes(comps, *reporting_period(spark))


def _classified(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = Tables(spark, root).manifest_rows
    keys = manifests.manifest_keys(rows)
    docs = documents.ingest_documents(triaged(spark, root))
    return reconcile.classify_keys(keys, docs), manifests.manifest_scopes(rows)


def reconcile_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Per company, month and type: manifest against archive, with a status."""
    classified, has_manifest = _classified(spark, root)
    return reconcile.reconcile_scopes(registry_scopes(spark, root), classified, has_manifest)


def closing_dates(first: date, last: date) -> list[date]:
    """The fourth of each following month, when a month is no longer polled."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [date(m // 12, m % 12 + 1, 4) for m in months]


def reconciliation_history(spark: SparkSession, root: str, as_of: list[date] | None = None) -> DataFrame:
    """Every scope's reconciliation at each month's close, with the missing keys that came and went."""
    from fiscalflow.operators.history import reconciliation_history as history

    return history(
        registry_scopes(spark, root), Tables(spark, root).manifest_rows, accepted(spark, root),
        as_of or closing_dates(*reporting_period(spark)),
    )


def load_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Expected documents of all landed manifest workbooks."""
    from fiscalflow.sources.workbooks import load_manifests as load

    return load(Tables(spark, root).workbooks)


def newest_workbook_rows(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Rows of each scope's newest readable workbook, among those landed and those stored before."""
    from fiscalflow.operators.refreshing import newest_workbooks

    books = Tables(spark, root).workbooks.select("workbook_id", "received_at").distinct()
    rows = load_manifests(spark, root).join(books, "workbook_id")
    return newest_workbooks(materialize(rows if stored is None else rows.unionByName(stored)))


def refresh_manifests(spark: SparkSession, root: str, stored: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Expected documents that downloaded workbooks add to the manifests or withdraw from them.

    ``stored`` has the workbook rows that earlier runs made the manifests of
    their scopes; ``rows`` those that replace them, by default the newest.
    """
    from fiscalflow.operators import refreshing

    rows = materialize(newest_workbook_rows(spark, root, stored)) if rows is None else rows
    old = manifests.manifest_keys(Tables(spark, root).manifest_rows)
    if stored is not None:
        current = refreshing.newest_workbooks(stored)
        old = old.join(current.select(*manifests.SCOPE).distinct(), manifests.SCOPE, "left_anti").unionByName(refreshing.workbook_keys(current))
    refreshed = rows.select(*manifests.SCOPE).distinct()
    return refreshing.refresh_manifests(old, refreshing.workbook_keys(rows), refreshed, ingest_documents(spark, root))


def discrepancy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every missing, ignored and extra key of validated scopes."""
    classified, has_manifest = _classified(spark, root)
    return reconcile.discrepancy_keys(registry_scopes(spark, root), classified, has_manifest)


def sample_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """First ten keys per scope and class, with the number left over.

    The samples and the counts both read the discrepant keys, so those are
    materialised once rather than parsing the payloads twice.
    """
    return reconcile.sample_discrepancies(materialize(discrepancy_keys(spark, root)))


def ingest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Typed documents, one per tenant and key."""
    return documents.ingest_documents(triaged(spark, root))


def payload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One triage outcome per payload."""
    return documents.payload_outcomes(triaged(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected payloads per company, arrival month and reason, with their share of the month."""
    return documents.quarantine_summary(triaged(spark, root))


def extract_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed fiscal events of any type."""
    return documents.extract_events(triaged(spark, root))


def key_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Key-derived month, model and issuer checked against document content."""
    return documents.key_consistency(ingest_documents(spark, root))


def shared_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents held by several tenants."""
    return documents.shared_documents(ingest_documents(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival label of each accepted document payload."""
    return documents.late_arrivals(triaged(spark, root))


def replayed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches that resend an earlier batch of the same company."""
    return documents.replayed_batches(Tables(spark, root).payloads)


def replay_volume(spark: SparkSession, root: str) -> DataFrame:
    """What re-sent batches amount to per company and month."""
    payloads = Tables(spark, root).payloads
    return documents.replay_volume(payloads, documents.replayed_batches(payloads))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Documents and distinct issuers per processing day."""
    return documents.daily_volume(accepted(spark, root))


def latest_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest manifest snapshot per scope."""
    return manifests.latest_manifests(Tables(spark, root).manifest_rows)


def clean_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of the newest manifests."""
    return manifests.clean_manifest(Tables(spark, root).manifest_rows)


def count_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid manifest keys per company role."""
    return manifests.count_by_role(Tables(spark, root).manifest_rows)


def profile_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest snapshot profile."""
    return manifests.profile_manifest(Tables(spark, root).manifest_rows)


def load_companies(spark: SparkSession, root: str) -> DataFrame:
    """Clean registry rows."""
    return reg.load_companies(Tables(spark, root).registry)


def count_scope_status(df: DataFrame) -> DataFrame:
    """Scopes per status, a small summary used by reports."""
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("scopes"))


# ---- cancellations -------------------------------------------------------

def _docs_and_cancellations(spark: SparkSession, root: str):
    t = triaged(spark, root, reuse=True)
    from fiscalflow.operators import cancellations as canc

    docs = documents.ingest_documents(t)
    return t, docs, canc.attach_cancellations(canc.cancellation_events(t), docs)


def attach_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Each cancellation with its original's location, orphans kept."""
    from fiscalflow.operators.cancellations import ATTACH_COLUMNS

    return _docs_and_cancellations(spark, root)[2].select(*ATTACH_COLUMNS)


def hint_event_direction(spark: SparkSession, root: str) -> DataFrame:
    """Advisory event direction from the target key model."""
    from fiscalflow.operators import cancellations as canc

    return canc.hint_event_direction(canc.accepted_events(triaged(spark, root)))


def select_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations gathered by the ten collection rules."""
    from fiscalflow.operators import cancellations as canc

    t = triaged(spark, root, reuse=True)
    return canc.select_cancellations(canc.cancellation_events(t), documents.ingest_documents(t))


def numbering_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Numbers missing from each company's own series: documents nobody fetched, or numbers never used."""
    from fiscalflow.operators import numbering

    tables, t = Tables(spark, root), triaged(spark, root, reuse=True)
    listed = manifests.clean_manifest(tables.manifest_rows).filter("key_valid").select(F.col("doc_key_clean").alias("doc_key"))
    keys = documents.ingest_documents(t).select("doc_key").unionByName(documents.extract_events(t).select("doc_key")).unionByName(listed)
    return numbering.numbering_gaps(numbering.known_numbers(keys, reg.companies(tables.registry)))


def company_folders(spark: SparkSession, root: str) -> DataFrame:
    """Archive folder of each valid company (first registry row)."""
    return reg.companies(Tables(spark, root).registry).select("company_id", "folder")


def archive_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary archive keys per company (joined by folder), month and type."""
    from fiscalflow.sources.archive import scan_archive

    keys = scan_archive(Tables(spark, root).archive_files).filter(F.col("area") == "primary")
    return keys.join(company_folders(spark, root), "folder").select("company_id", "month", "doc_type", "doc_key")


def rematch_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Orphan cancellations retried against the current archive."""
    from fiscalflow.operators import cancellations as canc

    attached = _docs_and_cancellations(spark, root)[2]
    return canc.rematch_orphans(attached, archive_primary_keys(spark, root))


# Reference date of the orphan ageing report, after the latest landing.
ORPHAN_AS_OF = date(2026, 1, 5)


def orphan_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations still waiting for their original, with days waited and an age band."""
    from fiscalflow.operators import cancellations as canc

    return canc.orphan_ageing(_docs_and_cancellations(spark, root)[2], ORPHAN_AS_OF)


def count_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Archived cancellation files per folder, month and event type."""
    from fiscalflow.operators import cancellations as canc
    from fiscalflow.sources.archive import cancellation_files

    attached = _docs_and_cancellations(spark, root)[2]
    files = cancellation_files(Tables(spark, root).archive_files)
    return canc.count_cancellations(files, attached, company_folders(spark, root))


def monthly_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Value of documents per company, month, type and direction, before and after cancellations."""
    from fiscalflow.operators.turnover import monthly_turnover as turnover

    t, _, attached = _docs_and_cancellations(spark, root)
    return turnover(documents.accepted_documents(t, extra=["value_text"]), attached)


def trace_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document from manifest to delivery, with the stage at which it got stuck."""
    from fiscalflow.operators.tracing import trace_documents as trace

    tables = Tables(spark, root)
    _, docs, attached = _docs_and_cancellations(spark, root)
    companies = reg.kept_rows(tables.registry).select("company_id", "folder").distinct()
    return trace(
        manifests.clean_manifest(tables.manifest_rows).filter("key_valid").withColumnRenamed("doc_key_clean", "doc_key"),
        docs,
        scan_archive(spark, root).filter(F.col("area") == "primary").join(companies, "folder"),
        merge_ledgers(spark, root),
        attached.filter(F.col("location") != "orphan"),
        companies,
    )


# ---- archive, ledger and delivery -----------------------------------------

def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """Distinct archived keys per folder, month, type, area and direction."""
    from fiscalflow.sources.archive import scan_archive as scan

    return scan(Tables(spark, root).archive_files)


def count_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived documents per folder and month by type and direction."""
    from fiscalflow.operators.audit import count_archive as count

    return count(scan_archive(spark, root))


def merge_ledgers(spark: SparkSession, root: str, reuse: bool = False) -> DataFrame:
    """Delivered keys from every readable state snapshot.

    With ``reuse`` the parsed ledger is materialised once, for jobs that
    read it in several branches instead of parsing the JSON bodies again.
    """
    from fiscalflow.sources.state import merge_ledgers as merge

    ledger = merge(Tables(spark, root).state_files)
    return materialize(ledger) if reuse else ledger


def import_state(spark: SparkSession, root: str) -> DataFrame:
    """All state layouts flattened to typed rows."""
    from fiscalflow.sources.state import import_state as imp

    return imp(Tables(spark, root).state_files)


def deliver_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents handed downstream now: accepted and not yet in the ledger."""
    from fiscalflow.operators.delivery import deliver_documents as deliver

    return deliver(ingest_documents(spark, root), merge_ledgers(spark, root))


def export_targets(spark: SparkSession, root: str) -> DataFrame:
    """Planned writes of delivered documents and cancellations, one per path."""
    from fiscalflow.operators import delivery

    t, docs, attached = _docs_and_cancellations(spark, root)
    full = documents.accepted_documents(t)
    deliveries = delivery.deliver_documents(docs, merge_ledgers(spark, root))
    out = delivery.export_targets(deliveries, full, attached, company_folders(spark, root))
    return out.select("path", "doc_key", "sources")


def _holdings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Accepted documents, and the keys that validated scopes miss."""
    docs = materialize(accepted(spark, root))
    rows = Tables(spark, root).manifest_rows
    classified = reconcile.classify_keys(manifests.manifest_keys(rows), docs)
    gaps = reconcile.discrepancy_keys(registry_scopes(spark, root), classified, manifests.manifest_scopes(rows))
    return docs, gaps.filter(F.col("class") == "missing")


def lost_deliveries(spark: SparkSession, root: str, journals: DataFrame | None = None) -> DataFrame:
    """Ledger entries that no committed journal handed downstream; ``journals`` adds what earlier runs recorded."""
    from fiscalflow.operators.handovers import lost_deliveries as lost

    landed = Tables(spark, root).journals.select("status", "operations")
    known = landed if journals is None else landed.unionByName(journals.select("status", "operations"))
    return lost(merge_ledgers(spark, root), known, ingest_documents(spark, root))


def tenant_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every missing key with the company that can lend its document, and that company's payload."""
    from fiscalflow.operators.donors import fill_from_tenants as fill

    docs, missing = _holdings(spark, root)
    return fill(materialize(missing), docs, merge_ledgers(spark, root))


def fill_from_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Documents that companies miss, filled with copies other companies have fetched."""
    return tenant_copies(spark, root).drop(*documents.ARRIVAL_ORDER)


def archive_findings(spark: SparkSession, root: str) -> DataFrame:
    """Archive paths that aren't in order, with the payload that belongs there."""
    from fiscalflow.operators import restoring

    t, _, attached = _docs_and_cancellations(spark, root)
    expected = restoring.expected_files(documents.accepted_documents(t), attached, company_folders(spark, root))
    return restoring.restore_archive(materialize(expected), Tables(spark, root).archive_files)


def restore_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lost, empty, surplus and unexplained files of the archive."""
    return archive_findings(spark, root).drop("source")


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per payload batch: saved, errors, skipped events, carry-backs and deliveries."""
    from fiscalflow.operators import delivery

    t, docs, attached = _docs_and_cancellations(spark, root)
    ledger = merge_ledgers(spark, root, reuse=True)
    deliveries = delivery.deliver_documents(docs, ledger)
    winners = docs.join(deliveries, delivery.LEDGER_KEY, "left_semi").select(*delivery.LEDGER_KEY, "batch_id", "seq")
    return delivery.ingest_stats(t, ledger, winners, attached)


def route_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every archive path of each accepted document."""
    from fiscalflow.operators.routing import route_documents as route

    return route(accepted(spark, root), company_folders(spark, root))


def select_documents(spark: SparkSession, root: str) -> DataFrame:
    """First page of every company, month, type and role request.

    Pages and totals both read the document table, materialised once.
    """
    from fiscalflow.operators.routing import select_documents as select

    return select(materialize(ingest_documents(spark, root)))


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """The documents of every page that is still to be fetched."""
    from fiscalflow.operators.routing import fetch_pages as fetch

    return fetch(ingest_documents(spark, root), fetch_backlog(spark, root))


# The last days of July, three weeks across a month's end, and a payer's August.
EXAMPLE_REQUESTS = [
    (1, None, date(2025, 7, 29), date(2025, 7, 31), None, None),
    (2, None, date(2025, 2, 20), date(2025, 3, 10), "NFe", None),
    (3, None, date(2025, 8, 1), date(2025, 8, 31), "CTe", "Tomador"),
]


def find_documents(spark: SparkSession, root: str, requests: list[tuple] | None = None, index: str | None = None) -> DataFrame:
    """Documents by company, days, type and role, looked up in an index that is stored once.

    ``index`` names the index's folder; it is made there if it is missing, or
    in the shared folder if none is named. ``requests`` has rows of request
    id, company, first and last day, type and role, where null means any.
    """
    from fiscalflow.operators import lookup

    index = index or scratch_path(spark, "document-index")
    if not path_exists(spark, index):
        lookup.write_index(ingest_documents(spark, root), index)
    asked = spark.createDataFrame(requests or EXAMPLE_REQUESTS, lookup.REQUESTS)
    return lookup.find_documents(lookup.read_index(spark, index), asked)


def restarted_documents(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Scopes that were reset, and their documents before and since."""
    from fiscalflow.operators import seeding

    restarted = seeding.resets(Tables(spark, root).state_log)
    return restarted, seeding.generations(triaged(spark, root, reuse=True), restarted)


def seed_run(spark: SparkSession, root: str) -> DataFrame:
    """What months that start over had, have again and still lack."""
    from fiscalflow.operators.seeding import seed_run as seed

    return seed(*restarted_documents(spark, root))


def count_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Ledger size per registry scope, zero where none."""
    from fiscalflow.operators.audit import count_delivered as count

    return count(registry_scopes(spark, root), merge_ledgers(spark, root))


def _audit(spark: SparkSession, root: str, only: list[str] | None = None):
    from fiscalflow.operators.audit import audit_deliveries as audit
    from fiscalflow.sources.archive import strict_document_files
    from fiscalflow.sources.logs import individual_download_flags

    t = Tables(spark, root)
    return audit(
        reg.restrict_companies(reg.audit_companies(t.registry), only),
        strict_document_files(t.archive_files),
        merge_ledgers(spark, root, reuse=True),
        individual_download_flags(t.run_log),
    )


def audit_deliveries(spark: SparkSession, root: str, only: list[str] | None = None) -> DataFrame:
    """Per registry company: archived, ledger and undelivered counts per type.

    ``only`` limits the audit to a list of company ids.
    """
    return _audit(spark, root, only)[0]


def audit_delivery_gaps(spark: SparkSession, root: str, only: list[str] | None = None) -> DataFrame:
    """Every archived-but-undelivered key with its file, optionally for listed companies only."""
    return _audit(spark, root, only)[1]


def stage_undelivered(spark: SparkSession, root: str, only: list[str] | None = None) -> DataFrame:
    """Staging outcome counts per company, optionally for listed companies only."""
    from fiscalflow.operators.audit import stage_undelivered as stage

    return stage(audit_delivery_gaps(spark, root, only), Tables(spark, root).archive_files)


def resync_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Repair summary: ledgers made equal to archive key sets."""
    from fiscalflow.operators.audit import resync_ledger as resync

    return resync(merge_ledgers(spark, root), archive_primary_keys(spark, root))[0]


# Retention cut-off date of the ledger reset job and its retention window.
RESET_AS_OF = date(2026, 1, 5)
RETENTION_DAYS = 90


def reset_state(spark: SparkSession, root: str, clear: list | None = None) -> DataFrame:
    """Ledger entries dropped by a reset of chosen company-months and old months."""
    from fiscalflow.operators.audit import reset_state as reset

    return reset(merge_ledgers(spark, root), clear or [], RESET_AS_OF, RETENTION_DAYS)[0]


def backfill_days(spark: SparkSession, root: str) -> DataFrame:
    """Missing keys per role on the last three days of every month."""
    from fiscalflow.operators.audit import backfill_days as backfill
    from fiscalflow.operators.audit import last_days
    from fiscalflow.sources.archive import file_stems

    t = Tables(spark, root)
    cleaned = manifests.clean_rows(manifests.latest_manifests(t.manifest_rows, keep_all_columns=True))
    days = spark.range(1).select(F.explode(last_days(*reporting_period(spark))).alias("day"))
    return backfill(cleaned, file_stems(t.archive_files), company_folders(spark, root), days)


def ledger_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Ledger companies without any write journal."""
    from fiscalflow.operators.audit import ledger_integrity as integrity
    from fiscalflow.sources.logs import journal_company

    j = Tables(spark, root).journals.select(journal_company(F.col("journal_id")).alias("company_id"))
    return integrity(merge_ledgers(spark, root), j.filter(F.col("company_id") != "").distinct())


def audit_extras(spark: SparkSession, root: str) -> DataFrame:
    """Each key that the archive or the ingest has beyond the manifest, explained from the company's payloads."""
    from fiscalflow.operators.audit import audit_extras as explain

    tables = Tables(spark, root)
    folders = reg.kept_rows(tables.registry).select("company_id", "folder").distinct()
    filed = scan_archive(spark, root).filter(F.col("area") == "primary").join(folders, "folder")
    held = ingest_documents(spark, root).select(*reconcile.KEY).unionByName(filed.select(*reconcile.KEY))
    rows = tables.manifest_rows
    classified = reconcile.classify_keys(manifests.manifest_keys(rows), held)
    gaps = reconcile.discrepancy_keys(registry_scopes(spark, root), classified, manifests.manifest_scopes(rows))
    # Read twice: to find the payloads that matter, and to label every key.
    return explain(materialize(gaps.filter(F.col("class") == "extra")), tables.payloads)


# ---- logs and journals ----------------------------------------------------

def individual_download_flags(spark: SparkSession, root: str) -> DataFrame:
    """Companies with single-key recovery runs in the logs."""
    from fiscalflow.sources.logs import individual_download_flags as flags

    return flags(Tables(spark, root).run_log)


def scan_journals(spark: SparkSession, root: str) -> DataFrame:
    """Write-batch journals per status."""
    from fiscalflow.sources.logs import scan_journals as scan

    return scan(Tables(spark, root).journals)


def audit_writes(spark: SparkSession, root: str) -> DataFrame:
    """Files that write journals promise but the archive lacks, holds empty or can't confirm."""
    from fiscalflow.operators.writes_audit import audit_writes as audit

    t = Tables(spark, root)
    return audit(t.journals, t.archive_files)


def ingest_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Waiting time, storing time and documents per second of each payload batch."""
    from fiscalflow.operators.writes_audit import ingest_throughput as throughput

    return throughput(triaged(spark, root), Tables(spark, root).ingest_log)


# ---- responses --------------------------------------------------------------

def unpack_batches(spark: SparkSession, root: str) -> DataFrame:
    """Base64 elements of landed batch and event responses."""
    from fiscalflow.sources.responses import unpack_batches as unpack

    return unpack(Tables(spark, root).responses)[0]


def batch_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every batch and event response: ok, empty or error."""
    from fiscalflow.sources.responses import unpack_batches as unpack

    return unpack(Tables(spark, root).responses)[1]


def unpack_singles(spark: SparkSession, root: str) -> DataFrame:
    """XML text of each single-document response."""
    from fiscalflow.sources.responses import unpack_singles as unpack

    return unpack(Tables(spark, root).responses).select("response_id", "company_id", "xml", "outcome")


def classify_manifest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Manifest responses labelled data, empty or error."""
    from fiscalflow.sources.responses import classify_manifest_responses as classify

    return classify(Tables(spark, root).responses)


def triaged_singles(spark: SparkSession, root: str) -> DataFrame:
    """Single-document responses triaged like payloads."""
    from fiscalflow.operators.recovery import triage_singles
    from fiscalflow.sources.responses import unpack_singles as unpack

    return triage_singles(unpack(Tables(spark, root).responses))


def recover_missing(spark: SparkSession, root: str) -> DataFrame:
    """Valid-missing keys looked up in single-document responses."""
    from fiscalflow.operators.recovery import recover_missing as recover

    targets = discrepancy_keys(spark, root).filter(F.col("class") == "missing")
    return recover(targets, triaged_singles(spark, root))


def recovery(
    spark: SparkSession, root: str, archived: DataFrame | None = None, delivered: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Documents recovered for missing keys, and the state of their scopes with them.

    ``archived`` and ``delivered`` add what earlier runs stored to the landed
    payloads and the ledger.
    """
    from fiscalflow.operators import recovery as rec

    key = reconcile.KEY
    docs = ingest_documents(spark, root).select(*key)
    if archived is not None:
        docs = docs.unionByName(archived.select(*key)).distinct()
    docs = materialize(docs)
    ledger = merge_ledgers(spark, root).select(*key)
    if delivered is not None:
        ledger = ledger.unionByName(delivered.select(*key))
    rows = Tables(spark, root).manifest_rows
    expected, has_manifest = manifests.manifest_keys(rows), manifests.manifest_scopes(rows)
    gaps = reconcile.discrepancy_keys(registry_scopes(spark, root), reconcile.classify_keys(expected, docs), has_manifest)
    singles = materialize(triaged_singles(spark, root))
    outcomes = materialize(rec.recover_missing(gaps.filter(F.col("class") == "missing"), singles))
    found = materialize(rec.recovered_documents(outcomes, singles, docs))
    return found, rec.recovery_cycle(outcomes, found, docs, ledger, expected, has_manifest)


def recovery_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Scopes with missing keys before and after recovered documents are ingested and delivered."""
    return recovery(spark, root)[1]


# ---- coverage ---------------------------------------------------------------

def coverage_scopes(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Registry scopes plus every company present in the documents."""
    comps = reg.companies(Tables(spark, root).registry).select("company_id").unionByName(
        docs.select("company_id")
    ).distinct()
    return reg.scopes(comps, *reporting_period(spark))


def daily_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per company, issue day, type and role."""
    from fiscalflow.operators.coverage import daily_index as index

    return index(ingest_documents(spark, root))


def _coverage(spark: SparkSession, root: str):
    from fiscalflow.operators import coverage as cov

    day = F.to_date("issued_at").alias("issued_at")
    docs = materialize(ingest_documents(spark, root).select("company_id", "month", "doc_type", day).distinct())
    c = cov.coverage(coverage_scopes(spark, root, docs), docs)
    return c, cov.find_gaps(c, docs)


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Covered and uncovered days per scope."""
    return _coverage(spark, root)[0]


def find_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without documents per scope."""
    return _coverage(spark, root)[1]


def recovery_plan(spark: SparkSession, root: str) -> DataFrame:
    """One recovery task per gap with priority and advice."""
    from fiscalflow.operators.coverage import recovery_plan as plan

    c, g = _coverage(spark, root)
    return plan(g, c)


def rank_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Scopes with significant gaps or low coverage, ranked."""
    from fiscalflow.operators.coverage import rank_gaps as rank

    c, g = _coverage(spark, root)
    return rank(g, c)


# ---- progress and health ------------------------------------------------------

def advance_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Documents consumed per scope and role."""
    from fiscalflow.operators.progress import advance_cursors as adv

    return adv(Tables(spark, root).state_log)


def fetch_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pages still to fetch per scope and role."""
    from fiscalflow.operators.progress import fetch_backlog as backlog

    return backlog(count_by_role(spark, root), advance_cursors(spark, root))


def track_pendencies(spark: SparkSession, root: str) -> DataFrame:
    """Current manifest retry record per scope."""
    from fiscalflow.operators.progress import track_pendencies as track

    return track(Tables(spark, root).state_log)


def retry_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Ordered manifest retries for registered companies."""
    from fiscalflow.operators.progress import retry_worklist as worklist

    return worklist(track_pendencies(spark, root), reg.companies(Tables(spark, root).registry))


def cycle_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Requests and time each company needs in the next fetch cycle."""
    from fiscalflow.operators.progress import cycle_forecast as forecast

    missing = discrepancy_keys(spark, root).filter(F.col("class") == "missing")
    companies = reg.companies(Tables(spark, root).registry)
    return forecast(companies, retry_worklist(spark, root), fetch_backlog(spark, root), missing)


def latest_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Last manifest fetch action per scope."""
    from fiscalflow.operators.progress import latest_fetch_status as latest

    return latest(Tables(spark, root).state_log)


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Failure percentage and severity per run."""
    from fiscalflow.operators.health import run_health as health

    return health(Tables(spark, root).run_outcomes)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive failures per company after each visit."""
    from fiscalflow.operators.health import failure_streaks as streaks

    return streaks(Tables(spark, root).run_outcomes)


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each stretch of failed visits to a company delayed, and what is still missing from it."""
    from fiscalflow.operators import outages

    docs, missing = _holdings(spark, root)
    tables = Tables(spark, root)
    listed = manifests.clean_manifest(tables.manifest_rows).filter("key_valid and in_period").withColumnRenamed("doc_key_clean", "doc_key")
    issued = listed.groupBy(*reconcile.KEY).agg(F.min(F.struct("row_no", "issued_at")).alias("first"))
    dated = missing.join(issued, reconcile.KEY).select("company_id", "first.issued_at")
    return outages.outage_impact(outages.outages(tables.run_outcomes), docs, dated)


def processing_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Last processing status of each company per day and per month."""
    from fiscalflow.operators.health import processing_calendar as calendar

    return calendar(Tables(spark, root).run_outcomes, accepted(spark, root))


# Reference date of the staleness report.
STALE_AS_OF = date(2026, 1, 5)


def stale_companies(spark: SparkSession, root: str) -> DataFrame:
    """Registered companies not processed in the last two days."""
    from fiscalflow.operators.health import stale_companies as stale

    t = Tables(spark, root)
    return stale(reg.companies(t.registry), t.run_outcomes, STALE_AS_OF)


# ---- name matching ------------------------------------------------------------

def _names(spark: SparkSession, root: str):
    from fiscalflow.functions.names import match_name

    t = Tables(spark, root)
    comps = reg.kept_rows(t.registry).select(
        "row_no", "company_id", match_name(F.col("name")).alias("name")
    ).filter(F.length("name") > 0)
    targets = t.watch_list.select("target_id", match_name(F.col("name")).alias("target_name")).filter(
        F.length("target_name") > 0
    )
    return comps, targets


def watch_list_run(spark: SparkSession, root: str) -> DataFrame:
    """Registry companies matching a watch-list name."""
    from fiscalflow.operators.matching import watch_list_run as run

    return run(*_names(spark, root))


def match_report(spark: SparkSession, root: str) -> DataFrame:
    """Top matching pairs and unmatched watch-list names."""
    from fiscalflow.operators.matching import match_report as report

    return report(*_names(spark, root))


# ---- summaries ------------------------------------------------------------------

def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per company and month: one summary block of every result."""
    return _monthly_summary(spark, root)[0]


def processing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per company and month: role, error, recovery and ledger repair figures, with a text block."""
    from fiscalflow.operators.recovery import recover_missing as recover
    from fiscalflow.operators.summary import processing_report as report

    summary, t, gaps = _monthly_summary(spark, root)
    rows = Tables(spark, root).manifest_rows
    recovered = recover(gaps.filter(F.col("class") == "missing"), triaged_singles(spark, root))
    return report(
        summary, manifests.manifest_scopes(rows), manifests.count_by_role(rows), t, recovered, resync_ledger(spark, root)
    )


def _monthly_summary(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The summary, and the triage and discrepant keys it was made from."""
    from fiscalflow.operators import delivery
    from fiscalflow.operators.audit import count_archive as count
    from fiscalflow.operators.summary import monthly_summary as summary

    t, docs, attached = _docs_and_cancellations(spark, root)
    rows = Tables(spark, root).manifest_rows
    # Key classes feed both the counts and the samples: classify once.
    classified = materialize(reconcile.classify_keys(manifests.manifest_keys(rows), docs))
    scopes = registry_scopes(spark, root)
    rec = reconcile.reconcile_scopes(scopes, classified, manifests.manifest_scopes(rows))
    gaps = reconcile.discrepancy_keys(scopes, classified, manifests.manifest_scopes(rows))
    samples = reconcile.sample_discrepancies(gaps)
    delivered = delivery.deliver_documents(docs, merge_ledgers(spark, root))
    made = summary(rec, count(scan_archive(spark, root)), attached.filter(F.col("location") != "orphan"),
                   delivered, company_folders(spark, root), samples)
    return made, t, gaps


def company_month_overview(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per company and month across all results."""
    from fiscalflow.operators import coverage as cov
    from fiscalflow.operators import delivery
    from fiscalflow.operators.summary import company_month_overview as overview

    t, docs, attached = _docs_and_cancellations(spark, root)
    rows = Tables(spark, root).manifest_rows
    classified = reconcile.classify_keys(manifests.manifest_keys(rows), docs)
    rec = reconcile.reconcile_scopes(registry_scopes(spark, root), classified, manifests.manifest_scopes(rows))
    c = cov.coverage(coverage_scopes(spark, root, docs), docs)
    delivered = delivery.deliver_documents(docs, merge_ledgers(spark, root))
    return overview(rec, c, delivered, attached, Tables(spark, root).run_outcomes)


# ---- streams ----------------------------------------------------------------------
# Each run consumes the landed files under ``root`` with a fresh checkpoint
# folder below the session's shared checkpoint folder.

def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Payloads and manifests consumed as streams, then every scope reconciled."""
    from fiscalflow.streaming import jobs as streams

    return streams.stream_ingest(spark, root, scratch_path(spark, "stream-ingest"), registry_scopes(spark, root))


def stream_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations attached over a payload stream, orphans placed when originals land."""
    from fiscalflow.streaming import jobs as streams

    return streams.stream_cancellations(spark, root, scratch_path(spark, "stream-cancellations"))


def stream_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Once-only deliveries over a payload stream."""
    from fiscalflow.streaming import jobs as streams

    return streams.stream_deliveries(
        spark, root, scratch_path(spark, "stream-deliveries"), merge_ledgers(spark, root, reuse=True)
    )


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily document counts maintained over a payload stream."""
    from fiscalflow.streaming import jobs as streams

    return streams.stream_daily_counts(spark, root, scratch_path(spark, "stream-daily"))


def stream_month_close(spark: SparkSession, root: str) -> DataFrame:
    """Documents at and after each month's close, over a payload stream."""
    from fiscalflow.streaming import jobs as streams

    return streams.stream_month_close(spark, root, scratch_path(spark, "stream-close"))


def stream_pendencies(spark: SparkSession, root: str) -> DataFrame:
    """Manifest retry records carried in streaming state."""
    from fiscalflow.streaming import jobs as streams

    return streams.stream_pendencies(spark, root, scratch_path(spark, "stream-pendencies"))
