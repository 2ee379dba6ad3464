"""Vector columns: which vectors can be compared, and Arrow lists of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: str) -> Column:
    """True for a vector that is not null or zero and has finite components only."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
