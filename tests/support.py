"""Test helpers for comparing results, building tables and inspecting query plans."""

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold import settings
from tallyfold.sources.locations import Location
from tallyfold.sources.tables import create_literal_table

# Ratios may differ between engines due to floating-point rounding. Other columns must match exactly.
RATIO_COLUMNS = {"share", "mean_rating"}

# Force large-data code paths on small inputs: non-broadcast joins, skew handling and block reads.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    settings.ROWS_PER_TASK.key: 20,
    settings.WHOLE_FILE_BYTES.key: 1000,
    settings.BLOCK_BYTES.key: 2000,
    settings.BATCHES_PER_MERGE.key: 2,
    settings.ROWS_PER_FILE.key: 50,
}


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return create_literal_table(
        spark, rows, StructType.fromDDL(schema) if type(schema) is str else schema
    )


def write_parquet(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    rows = expected.collect() if isinstance(expected, DataFrame) else expected
    _assert_multisets_equal(actual.collect(), rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    _assert_multisets_equal(_arrow_to_rows(actual.toArrow()), _arrow_to_rows(expected))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def largest_partition(rows: DataFrame) -> int:
    sizes_df = (
        rows.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    return max(size for _, size in sizes_df.collect())


@contextmanager
def stop_after_writes(count: int) -> Iterator[None]:
    """Simulate a crash immediately after the job commits ``count`` new output directories."""
    original_move_to = Location.move_to
    move_counter = itertools.count(1)

    def move_then_interrupt(self: Location, target: Location) -> None:
        original_move_to(self, target)
        if next(move_counter) == count:
            raise InterruptedError("stopped for the test")

    with mock.patch.object(Location, "move_to", move_then_interrupt):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def with_settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_to_rows(rows: pa.Table) -> Iterable[tuple]:
    def get_column_values(name: str) -> list:
        column_values = rows[name].to_pylist()
        if name in RATIO_COLUMNS:
            return [
                None if value is None else float(f"{value:.11g}")
                for value in column_values
            ]
        return column_values

    return zip(*map(get_column_values, rows.column_names))


def _assert_multisets_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
