"""Cancellations, summaries and the watch list over one made-up month, with rows worked out by hand.

Company A has three documents issued in August whose keys say July. Each is
cancelled: SOLD in August, BOUGHT and KEPT in September. A fourth cancellation
points to a document that was never fetched but lies in the archive.
"""

from datetime import date, datetime

import pytest
from fiscal_xml import b64, event, key, made_up_root, nfe
from fiscalflow.plans import jobs

A, B, C = "01000003000100", "02000003000100", "03000003000100"
AUG, AT = date(2025, 8, 1), datetime(2025, 8, 25, 12)
SOLD, BOUGHT, KEPT = key("2507", A), key("2507", B), key("2507", A, n=2)
FILED, MISSING, STRANGE = key("2508", A, n=3), key("2508", A, n=4), key("2508", B, n=5)


@pytest.fixture(scope="module")
def root(spark):
    aug, sep = "2025-08-20T10:00:00-03:00", "2025-09-05T10:00:00-03:00"
    texts = [
        nfe(SOLD, "2025-08-10T10:00:00-03:00", A, B), nfe(BOUGHT, "2025-08-12T10:00:00-03:00", B, A),
        nfe(KEPT, "2025-08-11T10:00:00-03:00", A, B), event(SOLD, "e1", "110111", aug), event(BOUGHT, "e2", "110111", sep),
        event(KEPT, "e3", "110111", sep), event(FILED, "e4", "110112", aug), "<nfeProc>damaged on purpose",
    ]
    folder = "2025/EMPRESA A/08/NFe/Saída"
    lines = [(SOLD, A, B), (MISSING, A, B), (STRANGE, B, B)]
    names = [(1, A, "EMPRESA A"), (2, B, "MERCADO AZUL"), (3, C, "Empresa A LTDA")]
    return made_up_root(
        spark, registry=names, payloads=[(A, "b", i, AT, b64(t)) for i, t in enumerate(texts)],
        archive_files=[(f"{folder}/{name}.xml", 9, AT) for name in (FILED, f"{SOLD}_CANC", f"{STRANGE}_canc")],
        manifest_rows=[(i, 1, A, AUG, "NFe", AT, i, k, "10/08/2025", one, two, None, None) for i, (k, one, two) in enumerate(lines, 1)],
        responses=[(1, A, "single", AUG, "NFe", None, 200, nfe(MISSING, "2025-08-10T10:00:00-03:00", A, B), AT)],
        watch_list=[(1, "0042_empresa a"), (2, "Mercado Azul Norte"), (3, None), (4, "Posto Sul"), (5, "")],
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_cancellations_find_their_month(spark, root):
    got = {r.event_id: (r.location, r.filed_month, r.direction) for r in jobs.attach_cancellations(spark, root).collect()}
    assert got == {
        "e1": ("event_month", AUG, "Saída"), "e2": ("carry_back", AUG, "Entrada"), "e3": ("orphan", None, None), "e4": ("orphan", None, None),
    }


def test_orphans_are_matched_with_the_archive(spark, root):
    assert rows(jobs.rematch_orphans(spark, root)) == {(A, "e3", KEPT, "waiting", None), (A, "e4", FILED, "moved", AUG)}


def test_cancellation_files_are_counted_by_type(spark, root):
    assert rows(jobs.count_cancellations(spark, root)) == {("EMPRESA A", AUG, t, n) for t, n in (("110111", 1), (None, 1), ("TOTAL", 2))}


def test_summary_of_the_month(spark, root):
    summary = {(r.company_id, r.month): r for r in jobs.monthly_summary(spark, root).collect()}
    r = summary[A, AUG]
    assert [r[f"nfe_{c}"] for c in ("status", "manifest_keys", "archived", "missing", "ignored", "extra")] == ["ATENCAO", 3, 3, 1, 1, 2]
    assert (r.nfe_missing_sample, r.nfe_ignored_sample) == (MISSING, STRANGE) and r.nfe_extra_sample == ",".join(sorted([BOUGHT, KEPT]))
    assert (r.nfe_out, r.nfe_in, r.cancellations, r.nfe_delivered, r.cte_delivered, r.cte_status) == (1, 0, 2, 3, 0, "NAO_VALIDADO")
    assert "Cancelamentos: 2 Entregues: 3 0" in r.text and len(summary) == 3 * 12


def test_report_of_the_month(spark, root):
    r = jobs.processing_report(spark, root).filter(f"company_id = '{A}' and month = '2025-08-01'").first()
    assert (r.nfe_issuer, r.nfe_recipient, r.cte_payer) == (2, 0, None)
    assert (r.parse_errors, r.info_errors, r.attempts, r.recovered, r.resynced) == (1, 0, 1, 1, 1)
    assert f"nfe_missing_sample: {MISSING}" in r.block


def test_watch_list(spark, root):
    assert rows(jobs.watch_list_run(spark, root)) == {(1, A, "EMPRESA A", 1, 100.0), (2, B, "MERCADO AZUL", 2, 100.0)}
    assert rows(jobs.match_report(spark, root)) == {
        ("pair", 1, 1, 1, 100.0, 1), ("pair", 2, 1, 3, 100.0, 1), ("pair", 3, 2, 2, 100.0, 1), ("unmatched", 1, 4, None, None, 1),
    }
