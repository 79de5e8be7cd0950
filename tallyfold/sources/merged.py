"""A stored table maintained from a change log (CDC), with support for out-of-order changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tallyfold.functions.columns import column, columns
from tallyfold.operators.ordering import latest_per_key
from tallyfold.sources.stored import KeyedTable


class MergedTable:
    """Stores the latest change per key, ordered by timestamp (nulls first), then by change ID.

    A key keeps all of its initial rows until its first change. Deletions are stored as
    tombstones, so an older, late-arriving update never restores a deleted key.

    Change records have the table's columns, a ``change_id`` and the column named by ``time_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time_column: str,
        is_deletion: Column,
    ):
        metadata_fields = [
            StructField("last_change_id", LongType()),
            StructField("_changed_at", TimestampType()),
            StructField("_deleted", BooleanType()),
        ]
        self._table = KeyedTable(
            spark, path, StructType([*schema, *metadata_fields]), keys
        )
        self._columns = schema.names
        self._keys = list(keys)
        self._time = time_column
        self._is_deletion = is_deletion

    def version(self) -> int:
        return self._table.version()

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if the table already exists."""
        self._table.create(
            df.select(*columns(self._columns), lit(False).alias("_deleted"))
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert changes that are newer than the stored ones as ``version`` (default: the next).

        Previously merged changes are ignored, so replaying a batch is safe.
        """
        version = self.version() + 1 if version is None else version
        incoming = changes.select(
            *columns(self._columns),
            col("change_id").alias("last_change_id"),
            column(self._time).alias("_changed_at"),
            self._is_deletion.eqNullSafe(True).alias("_deleted"),
            lit(False).alias("_is_stored"),
        )
        # Any change supersedes an unchanged row, so the initial snapshot can be skipped.
        stored = self._table.read(
            version - 1, changes.select(*columns(self._keys)), opening=False
        )
        existing = stored.withColumn("_is_stored", lit(True))
        order_columns = ["_changed_at", "last_change_id", "_is_stored"]
        latest = latest_per_key(
            incoming.unionByName(existing), self._keys, order_columns
        )
        self._table.replace(
            version, self._table.in_ranges(latest.filter(~col("_is_stored")))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the active rows with their ``last_change_id``, which is null if never changed."""
        return _drop_deleted(self._table.read(version))

    def effect(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the active rows added and removed by ``version`` as ``(added, removed)``."""
        batch = self._table.batch(version)
        replaced = self._table.read(version - 1, batch.select(*columns(self._keys)))
        return _drop_deleted(batch.select(*columns(replaced.columns))), _drop_deleted(
            replaced
        )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("_deleted")).drop("_changed_at", "_deleted")
