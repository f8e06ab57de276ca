"""Embedding vectors as whole numbers, and Arrow batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector that is neither null nor holds a null or non-finite entry."""
    finite = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """Each entry times ``scale``, rounded down, so that sums and products of vectors are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def of_one_length(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vectors have the most frequent length, the longest of them if lengths are equally frequent."""
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector) == sizes["size"]) if sizes else rows


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
