"""Parquet folders that support data skipping for key lookups.

Each key hashes to one of about a million *slots* (hash buckets), and a folder is sorted by slot.
Each file therefore covers one slot range, regardless of folder size. The ranges are indexed in the
folder's hidden ``_ranges`` table. Folders too small to benefit from an index are scanned in full.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, regexp_replace, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyfold import settings
from tallyfold.functions.columns import column
from tallyfold.operators.columns import conform
from tallyfold.operators.joins import semi_join_keys
from tallyfold.operators.skew import (
    detect_hot_keys,
    is_broadcastable,
    row_salt,
    estimate_task_count,
)
from tallyfold.sources.lines import decode_file_uri
from tallyfold.sources.locations import Location
from tallyfold.sources.publish import publish
from tallyfold.sources.tables import read_parquet

NUM_SLOTS = 2**20

# The column by which ``SortedFiles.in_ranges`` partitions rows.
SLOT_RANGE_COLUMN = "_slot_range"

# Maximum number of slots to push down to the Parquet reader, so it can skip pages within a file.
_MAX_PUSHDOWN_SLOTS = 1000

_FILE_RANGES_SCHEMA = "file string, lowest int, highest int"


class SortedFiles:
    """Reads and writes Parquet folders that share a schema and are sorted by the hash of ``keys``."""

    def __init__(self, spark: SparkSession, schema: StructType, keys: Sequence[str]):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)

    def range_count(self, df: DataFrame) -> int:
        """Estimate the number of slot ranges from the size of the source tables of ``df``."""
        return estimate_task_count(df, settings.BYTES_PER_RANGE.of(self._spark))

    def in_ranges(self, df: DataFrame, num_ranges: int | None = None) -> DataFrame:
        """Repartition ``df`` into equal slot ranges, numbered in ``SLOT_RANGE_COLUMN``.

        Assumes no hot keys. Slots are hashes, so balanced boundaries need no sampling. Aggregations
        and joins whose keys include ``SLOT_RANGE_COLUMN`` need no further shuffle, and neither
        does ``write_once``.
        """
        num_ranges = num_ranges or self.range_count(df)
        range_id = (self._slot().cast("long") * num_ranges / NUM_SLOTS).cast("int")
        return df.withColumn(SLOT_RANGE_COLUMN, range_id).repartitionById(
            num_ranges, SLOT_RANGE_COLUMN
        )

    def write_once(
        self, df: DataFrame, folder: Location, likely_small: bool = False
    ) -> None:
        """Publish ``df`` to ``folder`` unless the folder already exists.

        Data partitioned by ``in_ranges`` is sorted within partitions. Otherwise, with
        ``likely_small``, it is written unsorted first and sorted only if too large to broadcast.
        """

        def write(staging_path: str) -> str:
            slotted_df = conform(df, self._schema).withColumn("_slot", self._slot())
            if SLOT_RANGE_COLUMN in df.columns:
                self._write_sorted(
                    slotted_df.sortWithinPartitions("_slot"), f"{staging_path}/sorted"
                )
                return "sorted"
            if likely_small:
                slotted_df.write.parquet(f"{staging_path}/unsorted")
                slotted_df = self._read([f"{staging_path}/unsorted"])
                if is_broadcastable(slotted_df):
                    return "unsorted"
            self._write_sorted(self._in_order(slotted_df), f"{staging_path}/sorted")
            return "sorted"

        if not folder.exists():
            publish(self._spark, str(folder), write)

    def read(
        self, folders: Sequence[Location], keys: DataFrame | None = None
    ) -> DataFrame:
        """Read ``folders``, optionally filtered to ``keys``, which must include the sort keys."""
        indexed = (
            []
            if keys is None
            else [folder for folder in folders if (folder / "_ranges").exists()]
        )
        paths = [str(folder) for folder in folders if folder not in indexed]
        if indexed:
            slots = np.sort(
                keys.select(self._slot()).distinct().toArrow()[0].to_numpy()
            )
            df = self._read(paths + self._files_holding(slots, indexed))
            if len(slots) <= _MAX_PUSHDOWN_SLOTS:
                df = df.filter(col("_slot").isin(slots.tolist()))
        else:
            df = self._read(paths)
        df = df.drop("_slot")
        return df if keys is None or not folders else semi_join_keys(df, keys)

    def _in_order(self, df: DataFrame) -> DataFrame:
        if detect_hot_keys(df, self._keys) is None:
            return (
                self.in_ranges(df).drop(SLOT_RANGE_COLUMN).sortWithinPartitions("_slot")
            )
        # Salt the sort key to spread hot keys across several tasks.
        return df.withColumn("_tie", row_salt(df)).orderBy("_slot", "_tie").drop("_tie")

    def _write_sorted(self, sorted_df: DataFrame, path: str) -> None:
        rows_per_file = settings.ROWS_PER_FILE.of(self._spark)
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        written_df = self._read([path])
        if not is_broadcastable(written_df):
            by_file = written_df.groupBy(col("_metadata.file_name").alias("file"))
            ranges = by_file.agg(
                F.min("_slot").alias("lowest"), F.max("_slot").alias("highest")
            )
            ranges.write.parquet(f"{path}/_ranges/files")

    def _files_holding(
        self, slots: np.ndarray, folders: Sequence[Location]
    ) -> list[str]:
        index_paths = [str(folder / "_ranges/files") for folder in folders]
        folder = regexp_replace(
            decode_file_uri(col("_metadata.file_path")), "(/[^/]*){3}$", "/"
        )
        # Collects one row per file, no more than Spark's own listing of these folders would hold.
        ranges = (
            read_parquet(
                self._spark, StructType.fromDDL(_FILE_RANGES_SCHEMA), *index_paths
            )
            .withColumn("file", concat(folder, "file"))
            .toArrow()
        )
        start_indices = np.searchsorted(slots, ranges["lowest"].to_numpy(), side="left")
        end_indices = np.searchsorted(slots, ranges["highest"].to_numpy(), side="right")
        return ranges["file"].filter(start_indices < end_indices).to_pylist()

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schema, StructField("_slot", IntegerType())])
        return read_parquet(self._spark, schema, *paths)

    def _slot(self) -> Column:
        typed_keys = [
            column(key).cast(self._schema[key].dataType) for key in self._keys
        ]
        return pmod(xxhash64(*typed_keys), lit(NUM_SLOTS)).cast("int")
