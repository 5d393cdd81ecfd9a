"""Landed manifest workbooks (XLSX) as typed rows, with a status for each workbook.

Tasks only take the cells out of the files; dates, keys and ids are read by
the same column expressions as manifest rows that arrive as a table.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions import dates, ids
from fiscalflow.session import ship_by_value

KEY, ISSUED = "Chave", "Dt_Emissao"
# Party columns of each document type's workbook.
PARTIES = {
    "NFe": {"issuer_id": "CNPJ_CPF_CnpjEmit", "recipient_id": "CNPJ_CPF_Dest"},
    "CTe": {
        "issuer_id": "CNPJ_CPF_Emitente", "recipient_id": "CNPJ_CPF_Dest",
        "payer_id": "CNPJ_CPF_Tomador", "other_payer_id": "CNPJ_CPF_Outro_Tomador",
    },
}
PARTY_IDS = list(PARTIES["CTe"])
IDENTITY = ["workbook_id", "company_id", "month", "doc_type"]
_LAST_DAY = 2958465  # 9999-12-31, the last date a sheet can hold


def _text(element: ElementTree.Element | None) -> str:
    """Text of a string with its formatted runs, without phonetic hints."""
    if element is None:
        return ""
    return "".join(t.text or "" for t in [*element.findall("{*}t"), *element.findall("{*}r/{*}t")])


def _column(reference: str) -> int:
    n = 0
    for ch in reference:
        if ch.isalpha():
            n = n * 26 + ord(ch.upper()) - 64
    return n


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Rows of the first sheet: their numbers, and by column each value's text and whether it's a number."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        first = ElementTree.fromstring(book.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
        link = next(v for k, v in first.attrib.items() if k.endswith("}id"))
        links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in links if r.get("Id") == link)
        sheet = ElementTree.fromstring(book.read(posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")))
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(s) for s in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("{*}si")]
    row_no = 0
    for row in sheet.findall("{*}sheetData/{*}row"):
        row_no, column, cells = int(row.get("r") or row_no + 1), 0, {}
        for cell in row.findall("{*}c"):
            column = _column(cell.get("r") or "") or column + 1
            kind, value = cell.get("t", "n"), cell.findtext("{*}v") or ""
            if kind == "s":
                value = shared[int(value)]
            elif kind == "inlineStr":
                value = _text(cell.find("{*}is"))
            if value:
                cells[column] = (value, kind == "n")
        yield row_no, cells


def _plain(value: str, is_number: bool) -> str:
    """A number written out, without an exponent."""
    try:
        return f"{Decimal(value):f}" if is_number else value
    except InvalidOperation:
        return value


def _days(value: str) -> float | None:
    """A date's number of days; null for a cell that holds no number, such as ``#N/A``."""
    try:
        return float(value)
    except ValueError:
        return None


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [*IDENTITY, "reason", "row_no", "key_text", "issued_text", "issued_days", *PARTY_IDS]
    for batch in batches:
        out = []
        for *identity, content in batch[[*IDENTITY, "content"]].itertuples(index=False, name=None):
            nothing = [None] * (len(columns) - len(IDENTITY) - 1)
            try:
                rows = list(sheet_rows(content))
            except Exception as e:  # whatever is wrong with a landed file, the others go on
                out.append([*identity, f"not a workbook: {type(e).__name__}", *nothing])
                continue
            names = {}
            for n, cells in rows:
                if n == 1:
                    for column, (value, _) in cells.items():
                        names.setdefault(value.strip(), column)
            lacking = [name for name in (KEY, ISSUED) if name not in names]
            if lacking:
                out.append([*identity, f"no column {lacking[0]}", *nothing])
                continue
            parties = [names.get(PARTIES.get(identity[3], {}).get(p)) for p in PARTY_IDS]
            named = {names[KEY], names[ISSUED], *parties}
            found = [(n, cells) for n, cells in rows if n > 1 and named & cells.keys()]
            for n, cells in found:
                issued, is_number = cells.get(names[ISSUED], (None, False))
                out.append([
                    *identity, None, n - 1, cells.get(names[KEY], (None,))[0],
                    None if is_number else issued, _days(issued) if is_number else None,
                    *(_plain(*cells[p]) if p in cells else None for p in parties),
                ])
            if not found:
                out.append([*identity, None, *nothing])
        frame = pd.DataFrame(out, columns=columns)
        yield frame.astype({"row_no": "Int64", "issued_days": "float64"})


def read_workbooks(workbooks: DataFrame) -> DataFrame:
    """One row per sheet row; one with a null ``row_no`` for a workbook that has none, with the reason."""
    ship_by_value(__name__)
    parsed = workbooks.select(*IDENTITY, "content").mapInPandas(
        _read,
        "workbook_id long, company_id string, month date, doc_type string, reason string, row_no long, "
        "key_text string, issued_text string, issued_days double, " + ", ".join(f"{p} string" for p in PARTY_IDS),
    )
    digits = F.regexp_replace("key_text", "[^0-9]", "")
    seconds = F.round(F.when(F.col("issued_days").between(0, _LAST_DAY), F.col("issued_days")) * 86400).cast("long")
    day = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(seconds / 86400).cast("int")).cast("timestamp_ntz")
    from_days = day + F.make_dt_interval(secs=(seconds % 86400).cast("decimal(18,6)"))
    return parsed.select(
        "workbook_id", "row_no", "company_id", "month", "doc_type",
        F.when(F.length(digits) == 44, digits).alias("doc_key"),
        F.coalesce(from_days, dates.parse_manifest_date(F.col("issued_text"))).alias("issued_at"),
        *(ids.match_id(F.col(p)).alias(p) for p in PARTY_IDS), "reason",
    )


def load_manifests(workbooks: DataFrame) -> DataFrame:
    """Expected documents of every landed workbook; unreadable workbooks give no rows."""
    return read_workbooks(workbooks).filter(F.col("row_no").isNotNull()).drop("reason")


def workbook_status(workbooks: DataFrame) -> DataFrame:
    """Per workbook: ok, empty or error with its reason, its rows, and how many dates can't be read."""
    has_row = F.col("row_no").isNotNull()
    per = read_workbooks(workbooks).groupBy("workbook_id").agg(
        F.max("reason").alias("reason"), F.count("row_no").alias("rows"),
        F.count_if(has_row & F.col("issued_at").isNull()).alias("bad_dates"),
    )
    status = F.when(F.col("reason").isNotNull(), "error").when(F.col("rows") == 0, "empty").otherwise("ok")
    return per.select("workbook_id", status.alias("status"), "reason", "rows", "bad_dates")
