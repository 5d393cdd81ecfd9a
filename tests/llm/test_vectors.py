"""Operators on embeddings against brute force, with vectors that take no part."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fiscalflow.llm import embedding_duplicates, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, key string, part int, head string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1500, 24))
    base[300:400] = base[0] + rng.normal(size=(100, 24)) * 0.06  # near copies, not all near each other
    base[400:420] = base[1]
    rows = [(i, v.astype("f4").tolist(), i % 2 if i < 300 else 0, "k", 1, "h") for i, v in enumerate(base)]
    rows[5] = (5, rows[1][1], None, "k", 1, "h")
    bad = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0], []]
    rows += [(2000 + i, v, 0, None, None, None) for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows[:1500]


def unit(rows):
    m = np.array([r[1] for r in rows], np.float32).astype(float)
    return m / np.sqrt((m * m).sum(1))[:, None]


def test_duplicates_equal_all_pairs(vectors):
    df, rows = vectors
    u, label = unit(rows), np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows)])
    near = (u @ u.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    low = np.arange(len(rows))
    for _ in rows[:50]:
        low = np.minimum(low, np.where(near, low, len(rows)).min(1))
    got = {r[0]: tuple(r)[1:] for r in embedding_duplicates.near_duplicate_embeddings(df).collect()}
    assert len(got) == len(rows) + 7 and near.sum() > 400
    assert all(got[i] == (near[i].sum(), low[i], low[i] == i) for i in range(len(rows)))
    assert all(got[2000 + i] == (0, 2000 + i, True) for i in range(7))
    assert embedding_duplicates.near_duplicate_embeddings(df.filter("false")).count() == 0


def test_nearest_equal_brute_force(vectors):
    df, rows = vectors
    u = unit(rows)
    got = {}
    for r in nearest.nearest_vectors(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 50))
    for q, found in got.items():
        score = u @ u[q]
        score[q] = -2
        want = np.lexsort((np.arange(len(u)), -np.round(score, 12)))[:5]
        assert [v for v, _ in found] == want.tolist()
        assert np.allclose([s for _, s in found], score[want], atol=1e-12)
    assert nearest.nearest_vectors(df.filter("false"), F.lit(True)).count() == 0


def test_copies_find_the_smallest_ids(spark):
    base = np.random.default_rng(2).normal(size=(3000, 8))
    base[::3] = base[0]  # a third of all rows
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(df, F.col("vec_id") % 300 == 0, range_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i in range(0, 18, 3) if i != q][:5] for q in range(0, 3000, 300)}


def test_recall_where_windows_leave_rows_out(spark):
    base = np.random.default_rng(3).normal(size=(6000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    u = base / np.sqrt((base * base).sum(1))[:, None]

    def recall(**settings):
        got = {(r.query_id, r.vec_id) for r in nearest.nearest_vectors(df, F.col("vec_id") % 20 == 0, range_rows=100, **settings).collect()}
        near = u[::20] @ u.T
        near[np.arange(300), np.arange(0, 6000, 20)] = -2
        return np.mean([(20 * q, v) in got for q, row in enumerate(np.argsort(-near)[:, :5]) for v in row.tolist()])

    found, narrow = recall(), recall(share=0.05)
    assert found >= 0.95 and narrow < found


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
