"""The library's Spark settings. They control how work is partitioned and never affect results."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key in one task before the key is split across tasks.
ROWS_PER_TASK = Setting("spark.tallyfold.rowsPerTask", 250_000)

# Input files up to WHOLE_FILE_BYTES are read whole, larger ones in blocks of BLOCK_BYTES.
WHOLE_FILE_BYTES = Setting("spark.tallyfold.wholeFileBytes", 32 * 1024**2)
BLOCK_BYTES = Setting("spark.tallyfold.blockBytes", 64 * 1024**2)

# Number of a stored table's batches, or runs of batches, to merge into one directory.
BATCHES_PER_MERGE = Setting("spark.tallyfold.batchesPerMerge", 16)

# Maximum rows per file in a stored table, which also bounds the rows scanned by a key lookup.
ROWS_PER_FILE = Setting("spark.tallyfold.rowsPerFile", 2_000_000)

# Input bytes per key range, and therefore per task, when writing a stored table.
BYTES_PER_RANGE = Setting("spark.tallyfold.bytesPerRange", 8 * 1024**2)

# Compact a stored table into a new base once its batches reach this percentage of the base size.
COMPACT_AT_PERCENT = Setting("spark.tallyfold.compactAtPercent", 25)

# Maximum bytes read from a table per micro-batch. A larger file gets its own batch.
BYTES_PER_BATCH = Setting("spark.tallyfold.bytesPerBatch", 64 * 1024**3)

# Maximum input files loaded per micro-batch.
FILES_PER_BATCH = Setting("spark.tallyfold.filesPerBatch", 10_000)


@contextmanager
def unless_set(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a built-in Spark config, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)
