"""Jobs limited to a list of companies return exactly those companies' rows of the full run."""

from compare import data_dir
from fiscalflow.plans import jobs


def test_audit_limited_to_listed_companies(spark):
    root = f"{data_dir()}/odd"
    full = jobs.audit_deliveries(spark, root).collect()
    chosen = sorted(r.cnpj for r in full)[:2] + ["00000000000000"]
    limited = jobs.audit_deliveries(spark, root, only=chosen).collect()
    assert sorted(limited) == sorted(r for r in full if r.cnpj in chosen) and len(limited) == 2
    gaps = jobs.audit_delivery_gaps(spark, root).collect()
    limited_gaps = jobs.audit_delivery_gaps(spark, root, only=chosen).collect()
    assert sorted(limited_gaps) == sorted(r for r in gaps if r.cnpj in chosen)
