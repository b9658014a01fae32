"""Helpers for cleaning embeddings and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, struct, when

from tillflow.llm import arrays


def deduplicate_embeddings(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``vec_id`` with its double-precision ``vector`` and ``extra_cols``.

    Vectors with a null or non-finite component are set to null. Rows with a null id are dropped.
    For duplicate ids, the row with the lexicographically greatest vector is kept.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    row = struct(when(is_finite, vector).alias("vector"), *extra_cols)
    df = embeddings.select(col("vec_id").cast("long"), row.alias("row")).dropna(
        subset="vec_id"
    )
    return df.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack ``vectors`` as matrix rows, zero-padded to the longest vector."""
    vectors = arrays.to_contiguous_array(vectors)
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
