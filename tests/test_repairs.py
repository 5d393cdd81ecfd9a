"""Lost deliveries, borrowed copies, outages, the archive's repair and new manifests, on made-up rows with results worked out by hand."""

import io
import zipfile
from datetime import date, datetime

import pytest

from fiscal_xml import b64, event, key, made_up_root, nfe
from fiscalflow.plans import jobs

A, B, C = "01000003000100", "02000003000100", "03000003000100"
AUG, AT, LATER = date(2025, 8, 1), datetime(2025, 8, 20, 12), datetime(2025, 8, 25, 12)
SOLD, LENT, NOWHERE, ELSEWHERE, GONE = key("2508", A), key("2508", B, n=2), key("2508", A, n=3), key("2508", A, n=4), key("2508", A, n=5)


def workbook(*keys: str) -> bytes:
    """The smallest workbook that lists documents issued on 10 August by company A."""
    def row(n, *values):
        return f'<row r="{n}">' + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values) + "</row>"

    lines = [row(1, "Chave", "Dt_Emissao", "CNPJ_CPF_CnpjEmit")] + [row(i, k, "10/08/2025", A) for i, k in enumerate(keys, 2)]
    parts = {
        "xl/workbook.xml": '<workbook xmlns:r="r"><sheets><sheet r:id="one"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<x><Relationship Id="one" Target="sheet.xml"/></x>',
        "xl/sheet.xml": f"<worksheet><sheetData>{''.join(lines)}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()


def journal(name, status, *paths):
    return (name, AT, status, [("1", "move", None, list(paths), None, AT)])


@pytest.fixture(scope="module")
def root(spark):
    issued = "2025-08-10T22:30:00-03:00"
    payloads = [
        (A, "a", 0, AT, b64(nfe(SOLD, issued, A, B))), (B, "b", 0, LATER, b64(nfe(SOLD, issued, A, B))),
        (C, "c", 0, AT, b64(nfe(LENT, issued, B, A))), (B, "b", 1, LATER, b64(nfe(LENT, issued, B, A))),
        (A, "a", 1, AT, b64(nfe(ELSEWHERE, "2025-09-01T00:30:00-03:00", A, B))), (A, "a", 2, AT, b64(event(SOLD, "e1", "110111", issued))),
    ]
    ledger = ", ".join(f'"{k}"' for k in (SOLD, ELSEWHERE, GONE, NOWHERE))
    sold = f"2025/ALFA/08/NFe/Saída/{SOLD}"
    return made_up_root(
        spark, registry=[(1, A, "ALFA"), (2, B, "BETA")], payloads=payloads,
        state_files=[("state.json", AT, f'{{"processed_xml_keys": {{"{A}": {{"08-2025": {{"NFe": [{ledger}]}}}}}}}}')],
        journals=[
            journal("j1", "committed", f"Importar/{GONE}.xml", None), journal("j2", "pending", f"Importar/{SOLD}.xml"),
            journal("j3", "committed", f"2025/x/{ELSEWHERE}.xml", f"{sold}.xml"), ("j4", AT, "committed", None), ("j5", AT, "committed", []),
        ],
        manifest_rows=[
            (i, 1, A, AUG, "NFe", AT, i, k, "10/08/2025 20:00:00", A, B, None, None)
            for i, k in enumerate((SOLD, LENT, NOWHERE, ELSEWHERE), 1)
        ],
        archive_files=[
            (f"{sold}.xml", 0, AT), (f"{sold}_canc.xml", 7, AT), (f"2025/ALFA/07/NFe/Saída/{SOLD}.xml", 5, AT),
            (f"2025/ALFA/07/NFe/Saída/{GONE}_PROC.XML", 5, AT), ("2025/ALFA/Thumbs.db", 5, AT),
        ],
        run_outcomes=[
            (9, 1, A, datetime(2025, 8, 9), "success", 1.0), (10, 2, A, datetime(2025, 8, 10), "failed", 1.0),
            (11, 3, A, datetime(2025, 8, 11, 1), "timeout", None), (12, 4, A, datetime(2025, 8, 12), "no_data", 1.0),
            (13, 5, A, datetime(2025, 9, 1, 3, 30), "failed", 1.0), (14, 5, C, datetime(2025, 8, 11, 2), "failed", 1.0),
        ],
        workbooks=[
            (1, A, AUG, "NFe", AT, workbook(ELSEWHERE)), (2, A, AUG, "NFe", LATER, workbook(SOLD, GONE, GONE)),
            (3, A, AUG, "NFe", datetime(2025, 8, 28), b"damaged on purpose"), (4, B, AUG, "NFe", AT, workbook(LENT)),
        ],
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_what_outages_delayed(spark, root):
    """SOLD was issued on the 11th at 01:30 UTC; the manifest dates the missing keys at 23:00 UTC on the 10th."""
    got = {r.first_outcome_id: (r.company_id, r.ended_at, r.visits, r.documents, r.came_later, r.missing) for r in jobs.outage_impact(spark, root).collect()}
    assert got == {
        10: (A, datetime(2025, 8, 12), 2, 1, 1, 3), 13: (A, None, 1, 1, 0, 0), 14: (C, None, 1, 0, 0, 0),
    }
