"""Small cases, made up for the tests, of audits, summaries, responses and replays."""

import datetime as dt
import os
import tempfile

import pytest

from fiscal_xml import b64, key, made_up_root, nfe
from fiscalflow.operators import documents
from fiscalflow.plans import jobs

JAN = dt.date(2025, 1, 1)


def test_extra_keys_are_explained(spark):
    # Made-up documents of one company; the registry also names it by a second folder.
    a, b = "01000003000100", "50000009000100"
    k = [key("2501", a, n=n) for n in range(8)]
    jan, feb = "2025-01-10T10:00:00-03:00", "2025-02-10T10:00:00Z"
    day = [dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
    bare = nfe(k[3], jan, a, b).replace("nfeProc", "other")
    payloads = [
        (a, "p", 0, day[0], b64(nfe(k[0], jan, a, b))), (a, "p", 0, day[0], b64(nfe(k[0], jan, a, b))),  # no longer in the manifest
        (a, "q", 0, day[2], b64(nfe(k[1], jan, a, b))), (a, "q", 1, day[1], b64(nfe(k[1], feb, a, b))),  # the earlier one isn't accepted
        (a, "q", 2, day[1], b64(nfe(k[2], "31/02/2025", a, b))), (a, "q", 3, day[1], b64(bare)),
        (a, "q", 4, day[1], b64(nfe(k[4], jan, a, b)[:-9])), (b, "r", 0, day[1], b64(nfe(k[5], jan, a, b))),
    ]
    archive = [(f"2025/{folder}/01/NFe/Saída/{x}.xml", 9, day[0]) for x in k[:7] for folder in ("One", "Two")]
    line = (1, 1, a, JAN, "NFe", day[0], 1, k[6], "10/01/2025", a, b, None, None)
    root = made_up_root(spark, payloads=payloads, archive_files=archive, manifest_rows=[line], registry=[(1, a, "One"), (2, a, "Two"), (3, b, "B")])
    got = {r.doc_key: (r.label, r.files, r.multiple) for r in jobs.audit_extras(spark, root).collect()}
    assert got == {
        k[0]: ("inside_period", 1, False), k[1]: ("outside_period", 2, True), k[2]: ("date_unreadable", 1, False),
        k[3]: ("inside_period", 1, False), k[4]: ("file_absent", 0, False), k[5]: ("file_absent", 0, False),
    }


def test_replay_volume(spark):
    at = [dt.datetime(2025, 1, 30), dt.datetime(2025, 2, 2)]
    rows = [("c", "b1", 0, at[0], "aaaa"), ("c", "b1", 0, at[0], "aaaa"), ("c", "b1", 1, at[0], "bb"),
            ("c", "b2", 0, at[1], "aaaa"), ("c", "b2", 1, at[1], "bb"), ("c", "b3", 0, at[1], "x")]
    payloads = spark.createDataFrame(rows, "company_id string, batch_id string, seq long, received_at timestamp, payload_b64 string")
    got = documents.replay_volume(payloads, documents.replayed_batches(payloads)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [("c", JAN, 1, 2, 0, 0, 0, 0.0), ("c", dt.date(2025, 2, 1), 2, 3, 1, 2, 6, pytest.approx(200 / 3))]
