"""Scope reconciliation against a plain-Python computation over the sf0.01 tables.

The brute force decodes every payload with the standard library (base64,
ElementTree) and applies the ingest and reconciliation rules row by row,
independently of the Spark jobs.
"""

import base64
import binascii
import re
import xml.etree.ElementTree as ET
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from fiscalflow.plans import jobs
from fiscalflow.sources.tables import table_path

B64_ALPHABET = re.compile(r"[^A-Za-z0-9+/=]")
WALL = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:?\d{2})?$")


def local(tag):
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def child(el, *path):
    for name in path:
        if el is None:
            return None
        el = next((c for c in el if local(c.tag) == name), None)
    return el


def text(el, *path):
    e = child(el, *path)
    if e is None or e.text is None or not e.text.strip():
        return None
    return e.text.strip()


def clean_id(v):
    if v is None or not v.strip():
        return None, False
    d = re.sub(r"[^0-9]", "", re.sub(r"\.0\s*$", "", v))
    if len(d) == 13:
        d = "0" + d
    return (d, True) if len(d) in (11, 14) else (None, True)


def decode(b64):
    s = B64_ALPHABET.sub("", b64)
    if len(s) % 4:
        return None
    try:
        raw = base64.b64decode(s, validate=True)
    except binascii.Error:
        return None
    if not raw:
        return None
    head = raw[:120].decode("latin-1")
    try:
        t = raw.decode("latin-1") if re.search(r'encoding\s*=\s*["\']ISO-8859-1', head, re.I) else raw.decode("utf-8")
    except UnicodeDecodeError:
        return None
    t = t.lstrip("﻿")
    t = re.sub(r"<(/?)[A-Za-z_][\w.\-]*:", r"<\1", t)
    try:
        return ET.fromstring(t.encode("utf-8") if not t.startswith("<?xml") else re.sub(r"^<\?xml[^>]*\?>", "", t))
    except ET.ParseError:
        return None


def document(company, b64):
    root = decode(b64)
    if root is None or local(root.tag) not in ("nfeProc", "cteProc"):
        return None
    is_nfe = local(root.tag) == "nfeProc"
    inf = child(root, "NFe", "infNFe") if is_nfe else child(root, "CTe", "infCte")
    if inf is None:
        return None
    key = re.sub(r"^(?i:NFe|CTe)", "", (inf.get("Id") or "").strip())
    dh = text(inf, "ide", "dhEmi")
    if not key or dh is None or not WALL.match(dh):
        return None
    issued = datetime.fromisoformat(dh[:19])
    names = ["emit", "dest"] if is_nfe else ["emit", "dest", "rem", "exped", "receb"]
    parties, invalid = {}, False
    for n in names:
        v, present = clean_id(text(inf, n, "CNPJ"))
        parties[n] = v
        invalid |= present and v is None
    if not is_nfe:
        code = text(inf, "ide", "toma3", "toma")
        raw = {"0": text(inf, "rem", "CNPJ"), "1": text(inf, "exped", "CNPJ"), "2": text(inf, "receb", "CNPJ"),
               "3": text(inf, "dest", "CNPJ")}.get(code)
        raw = raw or text(inf, "ide", "toma4", "CNPJ") or text(inf, "ide", "toma4", "CPF")
        v, present = clean_id(raw)
        invalid |= present and v is None
        if invalid:
            return None
    return key, ("NFe" if is_nfe else "CTe"), date(issued.year, issued.month, 1)


def manifest_date(s):
    s = (s or "").strip()
    for fmt in ("%d/%m/%Y %H:%M:%S", "%d/%m/%Y", "%Y-%m-%d %H:%M:%S"):
        try:
            return datetime.strptime(s, fmt)
        except ValueError:
            pass
    return None


def pad14(v):
    if v is None:
        return None
    d = re.sub(r"[^0-9]", "", re.sub(r"\.0\s*$", "", v))
    return None if not d else d.rjust(14, "0")


def brute_reconcile(root):
    pay = pq.read_table(table_path(root, "payloads")).to_pylist()
    best = {}
    for r in pay:
        d = document(r["company_id"], r["payload_b64"])
        if d is None:
            continue
        k = (r["company_id"], d[0])
        order = (r["received_at"], r["batch_id"], r["seq"])
        if k not in best or order < best[k][0]:
            best[k] = (order, d)
    archive = {}
    for (company, key), (_, (_, doc_type, month)) in best.items():
        archive.setdefault((company, month, doc_type), set()).add(key)
    rows = pq.read_table(table_path(root, "manifest_rows")).to_pylist()
    reports = {}
    for r in rows:
        s = (r["company_id"], r["month"], r["doc_type"])
        reports.setdefault(s, {}).setdefault(r["report_id"], r["received_at"])
        reports[s][r["report_id"]] = max(reports[s][r["report_id"]], r["received_at"])
    latest = {s: max(v.items(), key=lambda kv: (kv[1], kv[0]))[0] for s, v in reports.items()}
    keys = {}
    for r in sorted(rows, key=lambda r: r["row_no"]):
        s = (r["company_id"], r["month"], r["doc_type"])
        if r["report_id"] != latest[s]:
            continue
        k = re.sub(r"[^0-9]", "", r["doc_key"])
        if len(k) != 44:
            continue
        me = pad14(r["company_id"])
        role = next((lbl for col, lbl in (("issuer_id", "E"), ("recipient_id", "D"), ("payer_id", "T"),
                                          ("other_payer_id", "T")) if pad14(r[col]) == me), None)
        d = manifest_date(r["issued_text"])
        in_period = d is not None and (d.year, d.month) == (r["month"].year, r["month"].month)
        entry = keys.setdefault(s, {}).setdefault(k, [role, False])
        entry[1] |= in_period
    registry = pq.read_table(table_path(root, "registry")).to_pylist()
    companies = set()
    for r in registry:
        if r["cnpj_cpf"] is None or not r["cnpj_cpf"].strip() or r["nome_tratado"] is None or not r["nome_tratado"].strip():
            continue
        v, _ = clean_id(r["cnpj_cpf"])
        if v:
            companies.add(v)
    out = {}
    for c in companies:
        for m in range(1, 13):
            for t in ("NFe", "CTe"):
                s = (c, date(2025, m, 1), t)
                arch = archive.get(s, set())
                if s not in latest:
                    out[s] = (None, len(arch), None, None, None, "NAO_VALIDADO")
                    continue
                man = {k: role for k, (role, inp) in keys.get(s, {}).items() if inp}
                missing = sum(1 for k, role in man.items() if k not in arch and role)
                ignored = sum(1 for k, role in man.items() if k not in arch and not role)
                extra = len(arch - set(man))
                status = "ATENCAO" if missing or extra else "OK_IGNORADOS" if ignored else "OK"
                out[s] = (len(man), len(arch), missing, ignored, extra, status)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconcile_matches_brute_force(spark, scale):
    root = f"{data_dir()}/{scale}"
    want = brute_reconcile(root)
    got = {
        (r.company_id, r.month, r.doc_type): (r.manifest_keys, r.archived, r.missing, r.ignored, r.extra, r.status)
        for r in jobs.reconcile_scopes(spark, root).collect()
    }
    assert got.keys() == want.keys()
    bad = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not bad, list(bad.items())[:5]
