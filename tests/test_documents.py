"""Payload triage and the document table on hand-built payloads (all made up for the tests)."""

from datetime import datetime

import pytest

from fiscal_xml import b64, cte, event, key, nfe
from fiscalflow.operators import documents

A, B, C = "01000003000100", "50000009000100", "60000001000100"
K1, K2, K3, K4, K5, K6, K7 = (key("2508", A, n=i) for i in range(1, 8))
T0, T1 = datetime(2025, 9, 1, 10, 0), datetime(2025, 9, 20, 10, 0)

# Deliberately corrupted inputs, made up for the tests.
GOOD_NFE = b64(nfe(K1, "2025-08-31T23:30:00-03:00", A, B))
TRUNCATED_B64 = GOOD_NFE[:-2]
TRUNCATED_XML = b64(nfe(K1, "2025-08-31T23:30:00-03:00", A, B)[:120])
BOM_WITH_JUNK = b64("﻿" + nfe(K5, "2025-08-02T10:00:00-03:00", B, A))
BOM_WITH_JUNK = BOM_WITH_JUNK[:10] + "!" + BOM_WITH_JUNK[10:]
LATIN = b64(
    nfe(K6, "2025-08-03T10:00:00-03:00", B, A).replace('encoding="UTF-8"', 'encoding="ISO-8859-1"').replace(
        "<Signature/>", "<xNome>AÇÃO</xNome><Signature/>"
    ),
    "latin-1",
)

ROWS = [
    (A, "b1", 0, T0, GOOD_NFE),
    (A, "b1", 0, T0, GOOD_NFE),
    (A, "b2", 0, T1, GOOD_NFE),
    (A, "b1", 1, T0, b64(nfe(K2, "2025-08-10T10:00:00-03:00", A, A))),
    (A, "b1", 2, T0, b64(nfe(K7, "2025-08-10T10:00:00Z", A, B))),
    (A, "b1", 3, T0, TRUNCATED_B64),
    (A, "b1", 4, T0, b64(nfe(K3, "2025-08-11T10:00:00-03:00", B, A, prefix="nfe"))),
    (A, "b1", 5, T0, b64(cte(K4, "2025-08-12T10:00:00-03:00", {"emit": B, "rem": C}, toma="1", toma4=A))),
    (A, "b1", 6, T0, b64(cte(K7, "2025-08-12T10:00:00-03:00", {"emit": B, "dest": "123456789012"}, toma="0"))),
    (A, "b1", 7, T0, b64(event(K1, "110111" + K1 + "01", "110111", "2025-09-02T10:00:00-03:00"))),
    (A, "b1", 8, T0, b64(event(K1, "110111" + K1 + "02", None, "2025-09-02T10:00:00-03:00"))),
    (A, "b1", 9, T0, b64(nfe(K7, "2025-08-10T10:00:00-03:00", A, B).replace("nfeProc", "resNFe"))),
    (A, "b1", 10, T0, TRUNCATED_XML),
    (A, "b1", 11, T0, ""),
    (A, "b1", 12, T0, BOM_WITH_JUNK),
    (A, "b1", 13, T0, b64(nfe(K7, "2025-08-10T10:00:00-03:00", A, B, with_id=False))),
    (A, "b1", 14, T0, LATIN),
]

EXPECTED_OUTCOMES = {
    0: ("document", None),
    1: ("document", None),
    2: ("info_error", "bad_dhEmi"),
    3: ("parse_error", "bad_base64"),
    4: ("document", None),
    5: ("document", None),
    6: ("info_error", "invalid_party_id"),
    7: ("event", None),
    8: ("info_error", "missing_event_type"),
    9: ("info_error", "unknown_root"),
    10: ("parse_error", "malformed_xml"),
    11: ("parse_error", "empty_content"),
    12: ("document", None),
    13: ("info_error", "missing_key"),
    14: ("document", None),
}


@pytest.fixture(scope="module")
def triaged(spark):
    df = spark.createDataFrame(ROWS, "company_id string, batch_id string, seq long, received_at timestamp, payload_b64 string")
    return documents.triage_payloads(df)


def test_every_payload_gets_one_outcome(triaged):
    got = {(r.batch_id, r.seq): (r.outcome, r.reason) for r in documents.payload_outcomes(triaged).collect()}
    assert len(got) == 16
    assert got[("b2", 0)] == ("document", None)
    assert {s: got[("b1", s)] for s in EXPECTED_OUTCOMES} == EXPECTED_OUTCOMES


def test_documents_are_typed_and_deduplicated(triaged):
    rows = {r.doc_key: r for r in documents.ingest_documents(triaged).collect()}
    assert set(rows) == {K1, K2, K3, K4, K5, K6}
    k1 = rows[K1]
    assert (k1.batch_id, k1.seq, k1.direction, k1.utc_offset) == ("b1", 0, "Saída", "-03:00")
    assert k1.issued_at == datetime(2025, 8, 31, 23, 30) and str(k1.month) == "2025-08-01"
    assert rows[K2].direction == "Entrada"
    assert rows[K3].direction == "Entrada" and rows[K3].issuer_id == B
    assert rows[K4].payer_id == A and rows[K4].direction == "Entrada" and rows[K4].doc_type == "CTe"
    assert rows[K5].recipient_id == A and rows[K6].direction == "Entrada"


def test_events_are_extracted(triaged):
    ev = documents.extract_events(triaged).collect()
    assert sorted((r.event_type or "", r.doc_key) for r in ev) == [("", K1), ("110111", K1)]
    assert all(r.event_id.startswith("110111") for r in ev)


def test_key_consistency(triaged):
    rows = {r.doc_key: r for r in documents.key_consistency(documents.ingest_documents(triaged)).collect()}
    assert rows[K1].month_matches and rows[K1].type_matches and rows[K1].issuer_matches
    assert not rows[K4].type_matches


def test_quarantine_summary_counts_each_reject_once(triaged):
    rows = {(r.outcome, r.reason): r for r in documents.quarantine_summary(triaged).collect()}
    rejected = [v for v in EXPECTED_OUTCOMES.values() if v[0] != "document" and v[0] != "event"]
    assert set(rows) == set(rejected)
    assert all(r.payloads == 1 and r.batches == 1 and str(r.month) == "2025-09-01" for r in rows.values())
    # 16 distinct payload rows arrived in September (the copy of b1/0 counts once).
    assert all(abs(r.share_pct - 100.0 / 16) < 1e-9 for r in rows.values())


def test_quarantine_summary_matches_outcomes_on_tables(spark):
    from collections import Counter, defaultdict

    from compare import data_dir
    from fiscalflow.plans import jobs
    from fiscalflow.sources.tables import Tables

    root = f"{data_dir()}/odd"
    arrival = {(r.batch_id, r.seq): r.received_at for r in Tables(spark, root).payloads.collect()}
    outcomes = jobs.payload_outcomes(spark, root).collect()
    months = {k: v.date().replace(day=1) for k, v in arrival.items()}
    per, batches, totals = Counter(), defaultdict(set), Counter()
    for r in outcomes:
        m = months[(r.batch_id, r.seq)]
        totals[(r.company_id, m)] += 1
        if r.outcome in ("parse_error", "info_error"):
            per[(r.company_id, m, r.outcome, r.reason)] += 1
            batches[(r.company_id, m, r.outcome, r.reason)].add(r.batch_id)
    got = {(r.company_id, r.month, r.outcome, r.reason): r for r in jobs.quarantine_summary(spark, root).collect()}
    assert set(got) == set(per) and len(per) > 0
    for k, n in per.items():
        assert got[k].payloads == n and got[k].batches == len(batches[k])
        assert abs(got[k].share_pct - 100.0 * n / totals[k[:2]]) < 1e-9


def test_orphan_ageing_lists_every_orphan_with_its_wait(spark):
    from datetime import date

    from compare import data_dir
    from fiscalflow.plans import jobs

    root = f"{data_dir()}/odd"
    orphans = {(r.company_id, r.event_id): r for r in jobs.attach_cancellations(spark, root).collect()
               if r.location == "orphan"}
    got = {(r.company_id, r.event_id): r for r in jobs.orphan_ageing(spark, root).collect()}
    assert set(got) == set(orphans) and len(got) > 0
    for r in got.values():
        days = (jobs.ORPHAN_AS_OF - r.arrived_at.date()).days
        band = "under_7_days" if days < 7 else "7_to_40_days" if days <= 40 else "over_40_days"
        assert (r.days_waiting, r.age) == (days, band)
    assert date(2026, 1, 5) == jobs.ORPHAN_AS_OF
