"""Stored intermediate results and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrift.session import run_folder
from windrift.sources.sinks import materialize

_HASH_RANGE = 1 << 31
# A row group ends after 8 MB, looked up at every row.  By default the first look comes after 100 rows.
_FEW_ROWS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1",
             "parquet.page.size.row.check.max": "1"}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint directory and read it back.

    Later steps then neither recompute the rows nor depend on any executor that made them.
    """
    return materialize(df, run_folder(df.sparkSession, name))


def store_large_rows(df: DataFrame, name: str) -> DataFrame:
    """:func:`store` for rows of megabytes each, such as the parts of an index.

    Writers and readers hold a row group at a time, so each gets only a few rows, however many a task has.
    """
    return materialize(df, run_folder(df.sparkSession, name), **_FEW_ROWS)


def hashed_share(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_HASH_RANGE)) < F.lit(share) * _HASH_RANGE
