"""Helpers for validating embedding columns and converting them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_embedding(embedding_col: str) -> Column:
    """Return false for null, empty or all-zero vectors and any with a null or non-finite element."""
    all_finite = forall(
        embedding_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return coalesce(all_finite & exists(embedding_col, lambda x: x != 0), lit(False))


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a float64 matrix with one row per embedding, zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return matrix
