"""Each job with reference SQL returns exactly the rows of that SQL."""

import duckdb
import pytest

from compare import data_dir, diff, rows_of
from fiscalflow.plans import jobs
from fiscalflow.reference_sql import reference_sql
from fiscalflow.sources.tables import SCHEMAS, table_path

SQL = reference_sql()


def run_sql(root: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_reference_sql(spark, name, scale):
    root = f"{data_dir()}/{scale}"
    df = getattr(jobs, name)(spark, root)
    got = rows_of(df.collect())
    want = rows_of(run_sql(root, SQL[name], df.columns))
    assert got == want, diff(got, want)
