"""Versioned Parquet tables that are updated incrementally, without a full rewrite.

A stored table is a set of immutable folders:

    base            the initial snapshot
    batches/1-1     the rows written by each batch; the batch number is the table version
    batches/2-2
    batches/1-16    a compacted run of 16 batches (then of 16 runs), so reads open few folders
    base-32         a full snapshot at version 32, written once the batches have grown large

Large folders are sorted by key, so looking up a batch's keys reads only the files that hold them.
Each folder is committed by an atomic rename, and writing it again is a no-op. An interrupted job
therefore recovers by rerunning the same version. Only one writer per table is supported at a time.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyfold import settings
from tallyfold.functions.columns import columns
from tallyfold.operators.columns import union_by_name
from tallyfold.operators.joins import join
from tallyfold.sources.locations import Location
from tallyfold.sources.sorted_files import SLOT_RANGE_COLUMN, SortedFiles


class StoredTable(ABC):
    """Manages the folder layout. Subclasses define how the base snapshot and batches are merged."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._batches = self._root / "batches"
        self._files = SortedFiles(spark, schema, keys)

    def version(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        return max(self._longest_runs(), default=0)

    def was_created(self) -> bool:
        """Return whether ``create`` wrote an initial snapshot. A table may also start without one."""
        return self._base(0).exists()

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if the table already exists."""
        if self.version() == 0:
            self._files.write_once(df, self._base(0))

    def batch(self, version: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._files.read([self._batches / f"{version}-{version}"])

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by slot range so it is written in one pass. Assumes no hot keys."""
        return self._files.in_ranges(df)

    @abstractmethod
    def _merge(self, batches: DataFrame) -> DataFrame:
        """Compact consecutive batches into the smallest equivalent set of rows."""

    @abstractmethod
    def _as_base(self, version: int) -> DataFrame:
        """Return a full snapshot of the table at ``version``, to be written as a base."""

    def _append(self, version: int, df: DataFrame) -> None:
        if not 1 <= version <= self.version() + 1:
            raise ValueError(
                f"Version {version} cannot follow {self.version()} in {self._batches}"
            )
        self._files.write_once(
            df, self._batches / f"{version}-{version}", likely_small=True
        )
        run_length = merge_factor = max(2, settings.BATCHES_PER_MERGE.of(self._spark))
        if version % merge_factor == 0 and self._has_outgrown_base(version):
            self._files.write_once(self._as_base(version), self._base(version))
        while version % run_length == 0 and version - run_length >= self._base_version(
            version
        ):
            compacted = self._merge(
                self._files.read(self._runs(version, after=version - run_length))
            )
            self._files.write_once(
                compacted, self._batches / f"{version - run_length + 1}-{version}"
            )
            run_length *= merge_factor

    def _has_outgrown_base(self, version: int) -> bool:
        """Return whether the batches are large enough, relative to the base, to amortize a rewrite."""
        base_size, runs_size = (
            sum(f.size() for f in folders) for folders in self._folders(version)
        )
        return (
            100 * runs_size >= settings.COMPACT_AT_PERCENT.of(self._spark) * base_size
        )

    def _folders(self, version: int | None) -> tuple[list[Location], list[Location]]:
        """Return the base folder, if any, and later run folders for ``version`` (default: latest)."""
        version = self.version() if version is None else version
        base_version = self._base_version(version)
        base = [self._base(base_version)] if base_version or self.was_created() else []
        return base, self._runs(version, base_version)

    def _base(self, version: int) -> Location:
        return self._root / (f"base-{version}" if version else "base")

    def _base_version(self, version: int) -> int:
        """Return the version of the latest base snapshot at or before ``version``."""
        matches = [
            re.fullmatch(r"base-(\d+)", name) for name in self._root.child_names()
        ]
        return max(
            (int(m[1]) for m in matches if m and int(m[1]) <= version), default=0
        )

    def _runs(self, last: int, after: int) -> list[Location]:
        """Return the longest runs covering versions ``(after, last]`` as folders, newest first."""
        run_starts, runs = self._longest_runs(after), []
        while last > after:
            runs.append(self._batches / f"{run_starts[last]}-{last}")
            last = run_starts[last] - 1
        return runs

    def _longest_runs(self, after: int = 0) -> dict[int, int]:
        """Map each run's end version to the start version of the longest run ending there."""
        matches = [
            re.fullmatch(r"(\d+)-(\d+)", name) for name in self._batches.child_names()
        ]
        runs = sorted(((int(m[1]), int(m[2])) for m in matches if m), reverse=True)
        return {last: first for first, last in runs if first > after}


class KeyedTable(StoredTable):
    """A stored table in which each batch replaces all rows for the keys it contains."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        metadata_fields = [
            StructField("_version", LongType()),
            StructField("_removed", BooleanType()),
        ]
        super().__init__(spark, path, StructType([*schema, *metadata_fields]), keys)
        self._keys = list(keys)

    def replace(
        self, version: int, df: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert a batch. Rows matching ``removed`` are tombstones for their key's earlier rows."""
        metadata_columns = {"_version": lit(version), "_removed": lit(removed)}
        self._append(version, df.withColumns(metadata_columns))

    def rewrite(self, version: int, keys: DataFrame, df: DataFrame) -> None:
        """Upsert ``df`` and delete the earlier rows of all ``keys``, even those absent from ``df``."""
        tombstones = keys.distinct().withColumn("_removed", lit(True))
        if SLOT_RANGE_COLUMN in df.columns:
            tombstones = self.in_ranges(tombstones)
        self.replace(version, union_by_name([df, tombstones]), removed=col("_removed"))

    def read(
        self,
        version: int | None = None,
        keys: DataFrame | None = None,
        opening: bool = True,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to ``keys``.

        If ``opening`` is false, rows from the initial snapshot may be omitted.
        """
        base, runs = self._folders(version)
        folders = [folder for folder in base if opening or folder.name != "base"] + runs
        if len(folders) > 1 and keys is None:
            # Rows in the latest run cannot be superseded, so they bypass the join.
            older_df = self._files.read(
                [folder for folder in folders if folder is not runs[0]]
            )
            unchanged_df = self._newest(older_df, self._files.read(runs))
            df = unchanged_df.unionByName(self._files.read(runs[:1]))
        else:
            df = self._files.read(folders, keys)
            if len(folders) > 1:
                df = self._newest(df, df.filter(col("_version").isNotNull()))
        return df.filter(~col("_removed").eqNullSafe(True)).drop("_version", "_removed")

    def _merge(self, batches: DataFrame) -> DataFrame:
        return self._newest(batches, batches)

    def _as_base(self, version: int) -> DataFrame:
        return self.read(version)

    def _newest(self, df: DataFrame, batches: DataFrame) -> DataFrame:
        latest_versions = batches.groupBy(*columns(self._keys)).agg(
            F.max("_version").alias("_newest")
        )
        # Base rows have a null version, so they are kept only when no batch contains their key.
        return (
            join(df, latest_versions, self._keys, how="left", hot="left")
            .filter(col("_version").eqNullSafe(col("_newest")))
            .drop("_newest")
        )
