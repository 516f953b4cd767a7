"""Embedding vectors as whole numbers, so that scores and distances are exact everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.tables import stored


def whole_vectors(rows: DataFrame, scale: int, *columns: str) -> DataFrame:
    """vec_id, ``columns`` and ``vector``: each component times ``scale``, rounded down.

    Rows whose embedding is null, or holds a null or a component that is not finite, are left out.
    So are those whose embedding has another length than the one with the smallest vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = stored(rows.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", *columns, whole.alias("vector")), "whole-vectors")
    least = kept.agg(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0]
    return kept.where(F.size("vector") == (least or 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column, one a row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)
