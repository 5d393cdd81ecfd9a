"""Retry records, cursors, backlog, coverage gaps and row numbering on hand-built rows."""

import itertools
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from compare import data_dir
from fiscalflow.operators import  ordering

A = "01000003000100"
APR = date(2025, 4, 1)
LOG_COLS = (
    "change_id long, company_id string, month date, doc_type string, role string, action string, n long, "
    "status string, message string, at timestamp"
)


def log_rows(actions):
    t0 = datetime(2025, 4, 2)
    return [
        (i, A, APR, "NFe", role, action, n, status, None, t0 + timedelta(hours=i))
        for i, (action, role, n, status) in enumerate(actions)
    ]


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 500).selectExpr("cast((id * 37) % 500 as long) as v").repartition(7)
    got = [(r.position, r.v) for r in ordering.number_rows(df, [df.v.desc()], "position").collect()]
    assert got == [(i + 1, 499 - i) for i in range(500)]


def brute_lcs(a, b):
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, j in itertools.product(range(len(a)), range(len(b))):
        dp[i + 1][j + 1] = dp[i][j] + 1 if a[i] == b[j] else max(dp[i][j + 1], dp[i + 1][j])
    return dp[-1][-1]


def test_rank_within_equals_window_rank(spark):
    from pyspark.sql import Window

    # Generated rows: three groups of very different sizes, many ties in the
    # leading order column, a unique id last; spread over many partitions.
    rows = [(g, (i * 7919) % 13, i) for g, n in (("a", 900), ("b", 40), ("c", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v long, id long").repartition(16)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = ordering.rank_within(df, ["g"], order, "rank").select("g", "id", "rank").collect()
    want = df.select("g", "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_numbers_hold_on_many_rows_whatever_the_partition_size(spark):
    from pyspark.sql import Window

    # "wide" isn't part of the order: a second sort could cut its ranges elsewhere.
    df = spark.range(1_000_000).selectExpr("id % 3 as g", "(id * 7919) % 1000003 as v", "repeat(cast(id as string), 4) as wide")
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    names = ["spark.sql.adaptive.coalescePartitions.parallelismFirst", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {n: spark.conf.get(n, None) for n in names}
    for size in ("64k", "64m"):
        spark.conf.set(names[0], "false")
        spark.conf.set(names[1], size)
        got = ordering.rank_within(df, ["g"], [F.col("v")], "rank")
        assert got.join(want.select("v", "want"), "v").filter("rank = want").count() == 1_000_000
    for n, v in before.items():
        spark.conf.unset(n) if v is None else spark.conf.set(n, v)


def test_rank_gaps_ranks_like_a_window(spark):
    from pyspark.sql import Window

    from fiscalflow.plans import jobs

    got = jobs.rank_gaps(spark, f"{data_dir()}/sf0.01").cache()
    w = Window.partitionBy("month", "doc_type").orderBy(
        F.col("coverage_pct").asc(), F.col("significant_gaps").desc(), F.col("company_id").asc()
    )
    want = got.drop("rank").select("*", F.row_number().over(w).alias("rank"))
    assert got.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
