"""Missing numbers of document series against a plain loop over all known keys."""

from collections import defaultdict
from datetime import date

import pytest

from compare import data_dir
from fiscalflow.operators import numbering
from fiscalflow.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gaps_equal_a_walk_through_each_series(spark, scale):
    root = f"{data_dir()}/{scale}"
    keys = {r.doc_key for job in (jobs.ingest_documents, jobs.extract_events) for r in job(spark, root).select("doc_key").collect()}
    keys |= {r.doc_key_clean for r in jobs.clean_manifest(spark, root).filter("key_valid").collect()}
    issuers = {r.company_id.zfill(14): r.company_id for r in jobs.load_companies(spark, root).collect()}
    months = defaultdict(lambda: defaultdict(list))
    for k in keys:
        if k and len(k) == 44 and k.isascii() and k.isdigit() and k[6:20] in issuers and k[20:22] in ("55", "57"):
            month = [date(2000 + int(k[2:4]), int(k[4:6]), 1)] if 1 <= int(k[4:6]) <= 12 else []
            months[issuers[k[6:20]], {"55": "NFe", "57": "CTe"}[k[20:22]], int(k[22:25])][int(k[25:34])] += month
    want = set()
    for series, numbers in months.items():
        known = sorted(numbers)
        for a, b in zip(known, known[1:]):
            if b > a + 1:
                want.add((*series, a + 1, b - 1, b - a - 1, min(numbers[a], default=None), max(numbers[b], default=None)))
    got = jobs.numbering_gaps(spark, root).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0


def test_gaps_reach_over_blocks(spark):
    rows = [("c", "NFe", 1, n, None, None) for n in (1, 2, 9, 10, 11, 35, 36)]
    df = spark.createDataFrame(rows, "company_id string, doc_type string, series int, number long, first_month date, last_month date")
    got = {(r.first_number, r.last_number) for r in numbering.numbering_gaps(df, block=10).collect()}
    assert got == {(3, 8), (12, 34)}
