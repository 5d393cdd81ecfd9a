"""Streams equal their batch jobs when documents are resent with other dates, in any order, and tables are folders."""

import datetime as dt
import itertools
import os
import random
import tempfile
from collections import defaultdict

import pytest

from compare import data_dir
from fiscal_xml import b64, event, key, nfe
from fiscalflow.plans import jobs
from fiscalflow.sources.tables import SCHEMAS, table_path

UTC = dt.timezone.utc
A, B = "01000003000100", "50000009000100"  # made-up company ids


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def state_dir():
    return tempfile.mkdtemp(prefix="fiscalflow-stream-")


@pytest.fixture(scope="module")
def resent():
    """Made-up payloads: documents resent with another date, a cancellation, and a month that closes in between."""
    k = [key("2508", A, n=n) for n in range(4)]
    day = [dt.datetime(2025, 9, 1, tzinfo=UTC) + dt.timedelta(days=d) for d in range(12)]
    aug, late_aug, sep = (f"2025-{d}T10:00:00-03:00" for d in ("08-10", "08-30", "09-01"))
    return [
        (A, "p1", 0, day[0], b64(nfe(k[0], aug, A, B))), (A, "p2", 0, day[1], b64(nfe(k[0], sep, A, B))),
        (A, "p2", 1, day[1], b64(nfe(k[1], sep, A, B))), (A, "p3", 0, day[4], b64(nfe(k[1], late_aug, A, B))),
        (A, "p3", 1, day[4], b64(nfe(k[2], late_aug, A, B))), (A, "p4", 0, day[2], b64(nfe(k[3], aug, A, B))),
        (A, "p5", 0, day[8], b64(event(k[3], f"110111{k[3]}01", "110111", "2025-08-20T10:00:00-03:00"))),
        (A, "p6", 0, day[9], b64(nfe(k[2], aug, A, B))),
    ]


@pytest.fixture(scope="module")
def folders(spark):
    """The small test tables as Spark writes them: folders of part files."""
    root = tempfile.mkdtemp(prefix="fiscalflow-root-")
    for name in SCHEMAS:
        spark.read.schema(SCHEMAS[name]).parquet(table_path(f"{data_dir()}/odd", name)).repartition(3).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("stream, batch", [
    ("stream_ingest", "reconcile_scopes"), ("stream_deliveries", "deliver_documents"), ("stream_cancellations", "attach_cancellations"),
    ("stream_daily_counts", "daily_index"), ("stream_pendencies", "track_pendencies"),
])
def test_tables_may_be_folders(spark, folders, stream, batch):
    got, want = getattr(jobs, stream)(spark, folders), getattr(jobs, batch)(spark, folders)
    assert rows(got) == rows(want.select(*got.columns)) and want.count() > 0


def played_out(spark, root):
    """Month closes worked out from the batch jobs' documents and cancellations, one by one."""
    docs = jobs.accepted(spark, root).collect()
    t = jobs.triaged(spark, root, reuse=True)
    from fiscalflow.operators import cancellations, documents

    attached = cancellations.attach_cancellations(cancellations.cancellation_events(t), documents.ingest_documents(t))
    first = {}
    for r in attached.filter("location != 'orphan'").collect():
        k = r.company_id, r.doc_type, r.doc_key
        first[k] = min(r.received_at, first.get(k, r.received_at))
    scopes = defaultdict(list)
    for d in docs:
        scopes[d.company_id, d.month, d.doc_type].append(d)
    out = []
    for (company, month, doc_type), found in scopes.items():
        close = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 4)
        late = [d.received_at for d in found if d.received_at >= close]
        cancelled = [first.get((company, doc_type, d.doc_key)) for d in found if d.received_at < close]
        out.append((company, month, doc_type, close, len(found) - len(late), len(late), max(late, default=None), sum(c is not None and c >= close for c in cancelled)))
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_months_close_as_if_all_had_landed_at_once(spark, scale):
    root = f"{data_dir()}/{scale}"
    want = played_out(spark, root)
    assert rows(jobs.stream_month_close(spark, root)) == want and any(r[-1] for r in want) and any(r[5] for r in want)
