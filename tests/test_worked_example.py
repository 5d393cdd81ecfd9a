"""Jobs over a small data root, with expected rows worked out by hand.

Company A sells to B (document SALE) and buys from B (document PURCHASE) early
in August. It reports both in one batch, with a correction and a cancellation
of the sale and a damaged payload, and resends the sale in September. B reports
the sale in October, and a cancellation of a document that never came. All ids and documents are made up for the test.
"""

from datetime import date, datetime

import pytest

from fiscal_xml import b64, event, key, made_up_root, nfe
from fiscalflow.plans import jobs

A, B = "01000003000100", "02000003000100"
AUG = date(2025, 8, 1)
SALE, PURCHASE = key("2508", A), key("2508", B)


@pytest.fixture(scope="module")
def root(spark):
    sale = b64(nfe(SALE, "2025-08-02T10:00:00-03:00", A, B))
    purchase = b64(nfe(PURCHASE, "2025-08-03T10:00:00-03:00", B, A))
    at = "2025-08-20T10:00:00-03:00"
    first, again, late = datetime(2025, 8, 25, 12), datetime(2025, 9, 2, 12), datetime(2025, 10, 1, 12)
    payloads = [
        (A, "b1", 0, first, sale),
        (A, "b1", 1, first, purchase),
        (A, "b1", 2, first, b64(event(SALE, "correction", "110110", at))),
        (A, "b1", 3, first, b64(event(SALE, "cancellation", "110111", at))),
        (A, "b1", 4, first, b64("<nfeProc>damaged on purpose")),
        (A, "b2", 0, again, sale),
        (A, "b2", 1, again, b64(nfe("", "2025-08-02T10:00:00-03:00", A, B, with_id=False))),
        (B, "b3", 0, late, sale),
        (B, "b3", 1, late, b64(event(key("2508", B, n=9), "waiting", "110111", at))),
    ]
    return made_up_root(spark, registry=[(1, A, "EMPRESA A"), (2, B, "EMPRESA B")], payloads=payloads + payloads[:2])


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_a_document_of_two_companies_is_shared(spark, root):
    assert rows(jobs.shared_documents(spark, root)) == {(SALE, A, "NFe", "Saída", 2), (SALE, B, "NFe", "Entrada", 2)}


def test_arrivals_are_labelled_by_month(spark, root):
    got = {(r.batch_id, r.seq): r.label for r in jobs.late_arrivals(spark, root).collect()}
    assert got == {("b1", 0): "on_time", ("b1", 1): "on_time", ("b2", 0): "grace", ("b3", 0): "late"}


def test_daily_volume_counts_first_arrivals(spark, root):
    got = [tuple(r) for r in jobs.daily_volume(spark, root).collect()]
    assert got == [(date(2025, 10, 1), 1, 1), (date(2025, 8, 25), 2, 2)]


def test_events_get_the_direction_of_their_model(spark, root):
    got = {(r.event_id, r.hint) for r in jobs.hint_event_direction(spark, root).collect()}
    assert got == {("correction", "Saída"), ("cancellation", "Saída"), ("waiting", "Saída")}


def test_pages_list_documents_by_role(spark, root):
    assert rows(jobs.select_documents(spark, root)) == {
        (A, AUG, "NFe", "Emitente", 1, SALE, 1),
        (A, AUG, "NFe", "Destinatario", 1, PURCHASE, 1),
        (B, AUG, "NFe", "Destinatario", 1, SALE, 1),
    }


def test_early_purchases_are_also_filed_under_the_month_before(spark, root):
    a, b = (r.folder for r in jobs.company_folders(spark, root).orderBy("company_id").collect())
    assert rows(jobs.route_documents(spark, root)) == {
        (A, SALE, "primary", f"2025/{a}/08/NFe/Saída/{SALE}.xml"),
        (A, PURCHASE, "primary", f"2025/{a}/08/NFe/Entrada/{PURCHASE}.xml"),
        (A, PURCHASE, "carry_back", f"2025/{a}/07/Mês_anterior/NFe/Entrada/{PURCHASE}.xml"),
        # B got the sale in October, when August was no longer the current month.
        (B, SALE, "primary", f"2025/{b}/08/NFe/Entrada/{SALE}.xml"),
    }


def test_each_export_path_is_written_once(spark, root):
    a = jobs.company_folders(spark, root).filter(f"company_id = '{A}'").first().folder
    assert rows(jobs.export_targets(spark, root)) == {
        (f"Importar/{SALE}.xml", SALE, 2),
        (f"Importar/{PURCHASE}.xml", PURCHASE, 1),
        (f"2025/{a}/08/NFe/Saída/{SALE}_CANC.xml", SALE, 1),
        (f"Cancelados/{SALE}_CANC.xml", SALE, 1),
    }


def test_batches_report_what_became_of_their_payloads(spark, root):
    names = ["saved", "parse_errors", "info_errors", "skipped_events", "carry_backs", "delivered", "already_delivered"]
    got = {r.batch_id: tuple(r[n] for n in names) for r in jobs.ingest_stats(spark, root).collect()}
    assert got == {"b1": (3, 1, 0, 1, 1, 2, 0), "b2": (1, 0, 1, 0, 0, 0, 0), "b3": (1, 0, 0, 0, 0, 1, 0)}


def test_cancellations_are_collected_by_role(spark, root):
    assert rows(jobs.select_cancellations(spark, root)) == {(A, "cancellation", "Emitente", "NFe", "110111", AUG)}


def test_overview_of_a_month(spark, root):
    names = ["nfe_delivered", "cancellations_filed", "cancellations_waiting", "nfe_days_without_data", "visits"]
    august = jobs.company_month_overview(spark, root).filter("month = '2025-08-01'").collect()
    assert {r.company_id: tuple(r[n] for n in names) for r in august} == {A: (2, 1, 0, 29, 0), B: (1, 0, 1, 30, 0)}


def test_period_and_time_zone_follow_the_session(spark, root):
    spark.conf.set("spark.fiscalflow.firstMonth", "2024-12")
    spark.conf.set("spark.fiscalflow.lastMonth", "2025-01")
    try:
        months = {r.month for r in jobs.registry_scopes(spark, root).select("month").distinct().collect()}
        assert months == {date(2024, 12, 1), date(2025, 1, 1)}
        assert jobs.closing_dates(date(2024, 12, 1), date(2025, 1, 1)) == [date(2025, 1, 4), date(2025, 2, 4)]
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        with pytest.raises(RuntimeError, match="UTC"):
            jobs.daily_volume(spark, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.fiscalflow.firstMonth")
        spark.conf.unset("spark.fiscalflow.lastMonth")
