"""Adding up long vectors of counts in Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: A vector travels in so many parts, so that no task gathers whole vectors of all others.
PARTS = 64


def in_parts(counts: np.ndarray) -> dict[str, list]:
    """The columns ``part`` and ``counts`` for a vector, or for several as the rows of a matrix."""
    parts = np.array_split(counts.astype(np.int32), PARTS, axis=-1)
    return {"part": list(np.arange(PARTS, dtype=np.int32)), "counts": [part.tobytes() for part in parts]}


def added_up(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key and part with the sum of all ``counts``; collected, they are as long as one vector per key."""
    columns = [*keys, "part"]

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int32) for c in group["counts"]], axis=0, dtype=np.int32)
        return group[columns][:1].assign(counts=[total.tobytes()])

    return rows.select(*columns, "counts").groupBy(*columns).applyInPandas(add, rows.select(*columns, "counts").schema)
