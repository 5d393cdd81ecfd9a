"""What the operators on embeddings share: usable vectors, and vectors in and out of tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_lengths(rows: DataFrame, vector_col: str) -> list[int]:
    """The numbers of components that vectors have: usually one for a whole table."""
    return sorted(r[0] for r in rows.select(F.size(vector_col)).distinct().collect())


def padded(vector: Column, length: int) -> Column:
    """A vector with zeros up to ``length``, which change no cosine between vectors of equal length."""
    return F.concat(vector, F.array_repeat(F.lit(0.0), length - F.size(vector)))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of a matrix in double precision, each of length one."""
    m = np.array(vectors.tolist(), np.float64)
    m /= np.abs(m).max(axis=1, keepdims=True)  # squares of very large or small numbers stay in range
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def sample_matrix(rows: DataFrame, id_col: str, vector_col: str, size: int) -> np.ndarray:
    """At most ``size`` vectors, picked by a hash of their id, on the driver."""
    picked = rows.select(id_col, vector_col).orderBy(F.xxhash64(id_col), id_col).limit(size).collect()
    return matrix(pd.Series([r[1] for r in picked]))
