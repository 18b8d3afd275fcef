"""Index rows of megabytes are stored a few to a row group."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from windrift.llm.storage import store_large_rows


def test_large_rows_do_not_share_one_row_group(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(500_000)), lambda i: F.xxhash64(i, "id"))
    stored = store_large_rows(spark.range(0, 8, 1, 1).select("id", numbers.alias("numbers")), "large-rows")
    (file,) = {f.removeprefix("file://") for f in stored.inputFiles()}
    assert glob.glob(file)
    held = pq.ParquetFile(file).metadata
    assert max(held.row_group(i).num_rows for i in range(held.num_row_groups)) <= 3
    assert stored.where(F.size("numbers") == 500_000).count() == 8
