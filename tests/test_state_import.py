"""State import: every layout flattened, checked against a plain-Python walk of the same JSON."""

import datetime as dt
import json
import re

from fiscalflow.sources.state import import_state, merge_ledgers

# Made-up state snapshots for the test: one in the current layout with every
# section, one in the oldest layout, one truncated and unreadable.
CURRENT = {
    "version": "2",
    "processed_xml_keys": {
        "11222333000181": {"08-2025": {"NFe": ["k1", "k2"], "CTe": []}, "2025-09": {"CTe": ["k3"]}},
        "99888777000166": {"13-2025": {"NFe": ["k4"]}},
    },
    "xml_skip_counts": {"11222333000181": {"08-2025": {"NFe": {"Emitente": 50, "Destinatario": 7}}}},
    "report_pendencies": {
        "11222333000181": {
            "08-2025": {"NFe": {"status": "pending_api_response", "attempts": 3,
                                "last_attempt": "2025-09-01T10:00:00"}},
            "09-2025": {"CTe": {"status": "pending_processing", "attempts": 1,
                                "first_failure_timestamp": "2025-09-02T08:00:00",
                                "last_attempt_timestamp": "2025-09-03T08:00:00"}},
        }
    },
    "report_download_status": {
        "99888777000166": {"08-2025": {"CTe": {"status": "ok", "timestamp": "2025-09-01T12:00:00",
                                               "message": "done", "file_path": "r.xlsx"}}}
    },
    "failed_companies": {"99888777000166": {"month": "08-2025", "timestamp": "2025-09-05T00:00:00"}},
    "daily_xml_tracking": {
        "11222333000181": {"08-2025": {"3": {"NFe": {"Emitente": ["k1"], "Destinatario": ["k2", "k5"]}},
                                       "xx": {"CTe": {"Tomador": ["k6"]}}}}
    },
}
LEGACY = {"2025/07": {"11222333000181": {"NFe_Emitente": 4, "MDFe_Emitente": 2, "CTe_Tomador": 1}},
          "not-a-month": {"11222333000181": {"NFe_Emitente": 9}}}
TRUNCATED = json.dumps(CURRENT)[:40]


def month_of(label):
    m = re.fullmatch(r"(\d{2})-(\d{4})", label)
    if m and 1 <= int(m.group(1)) <= 12:
        return dt.date(int(m.group(2)), int(m.group(1)), 1)
    m = re.fullmatch(r"(\d{4})-(\d{2})", label)
    if m and 1 <= int(m.group(2)) <= 12:
        return dt.date(int(m.group(1)), int(m.group(2)), 1)
    return None


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def expected_rows(path, body):
    """Brute-force flattening: (kind, company, month, type, role, key, day, count, status, attempts)."""
    try:
        s = json.loads(body)
    except ValueError:
        return []
    out = []
    if "version" not in s:
        for label, comps in s.items():
            if not re.fullmatch(r"\d{4}/\d{2}", label):
                continue
            for c, counts in comps.items():
                for tr, n in counts.items():
                    t, _, r = tr.partition("_")
                    if t in ("NFe", "CTe") and r in ("Emitente", "Destinatario", "Tomador"):
                        month = dt.date(int(label[:4]), int(label[5:]), 1)
                        out.append(("legacy_count", c, month, t, r, None, None, n, None, None))
        return out
    for c, months in s["processed_xml_keys"].items():
        for label, types in months.items():
            for t, keys in types.items():
                out += [("ledger", c, month_of(label), t, None, k, None, None, None, None) for k in keys]
    for c, months in s["xml_skip_counts"].items():
        for label, types in months.items():
            for t, roles in types.items():
                out += [("cursor", c, month_of(label), t, r, None, None, n, None, None) for r, n in roles.items()]
    for c, months in s["report_pendencies"].items():
        for label, types in months.items():
            for t, p in types.items():
                out.append(("pendency", c, month_of(label), t, None, None, None, None, p["status"], p["attempts"]))
    for c, months in s["report_download_status"].items():
        for label, types in months.items():
            for t, x in types.items():
                out.append(("status", c, month_of(label), t, None, None, None, None, x["status"], None))
    for c, x in s["failed_companies"].items():
        out.append(("failed_company", c, month_of(x["month"]), None, None, None, None, None, None, None))
    for c, months in s["daily_xml_tracking"].items():
        for label, days in months.items():
            month = month_of(label)
            for day, types in days.items():
                d = month.replace(day=int(day)) if day.isdigit() else None
                for t, roles in types.items():
                    for r, keys in roles.items():
                        out += [("daily", c, month, t, r, k, d, None, None, None) for k in keys]
    return out


def test_import_state_matches_plain_walk(spark):
    files = [("a/state.json", json.dumps(CURRENT)), ("b/old.json", json.dumps(LEGACY)), ("c/cut.json", TRUNCATED)]
    df = spark.createDataFrame(
        [(p, dt.datetime(2025, 10, 1), b) for p, b in files], "path string, written_at timestamp, body string"
    )
    got = import_state(df).select(
        "kind", "company_id", "month", "doc_type", "role", "doc_key", "day", "count", "status", "attempts"
    ).collect()
    want = [row for p, b in files for row in expected_rows(p, b)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    pend = import_state(df).filter("kind = 'pendency' and doc_type = 'CTe'").first()
    assert pend.first_failure_at == ts("2025-09-02T08:00:00") and pend.last_attempt_at == ts("2025-09-03T08:00:00")


def test_merge_ledgers_drops_unreadable_months(spark):
    df = spark.createDataFrame(
        [("a/state.json", dt.datetime(2025, 10, 1), json.dumps(CURRENT))], "path string, written_at timestamp, body string"
    )
    got = {tuple(r) for r in merge_ledgers(df).select("company_id", "month", "doc_type", "doc_key").collect()}
    assert got == {
        ("11222333000181", dt.date(2025, 8, 1), "NFe", "k1"),
        ("11222333000181", dt.date(2025, 8, 1), "NFe", "k2"),
        ("11222333000181", dt.date(2025, 9, 1), "CTe", "k3"),
    }
