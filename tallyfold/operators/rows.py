"""Row-level operators, mainly for applying user-supplied functions.

The ``*_rows`` operators call the function once, with a struct column representing the row, and
evaluate the returned expressions in the JVM. Prefer them where possible. The ``*_records``
operators are for logic that requires Python: they call the function on each row as a dict. Rows are
serialized with Arrow, so nulls become None, and longs and decimals keep their full precision.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, explode, inline, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.functions.columns import column, alias_columns, row_struct

Record = dict[str, Any]

_RECORDS_PER_BATCH = 10_000
_COPIES_PER_CHUNK = 100_000


def filter_equals(df: DataFrame, name: str, value: object) -> DataFrame:
    """Keep the rows where column ``name`` equals ``value``, using null-safe equality."""
    return df.where(column(name).eqNullSafe(value))


def map_rows(
    df: DataFrame, func: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Map each row to the named expressions returned by ``func``."""
    return df.select(*alias_columns(func(row_struct(df.columns))))


def filter_rows(df: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Keep the rows where ``predicate`` is true. Null is treated as false."""
    return df.where(predicate(row_struct(df.columns)))


def flat_map_rows(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Explode the array of structs that ``func`` builds from each row. Null yields no rows."""
    return df.select(inline(func(row_struct(df.columns))))


def map_records(
    df: DataFrame, func: Callable[[Record], Record], schema: StructType
) -> DataFrame:
    """Map each row to one record using a Python function."""
    return flat_map_records(df, lambda record: [func(record)], schema)


def filter_records(df: DataFrame, predicate: Callable[[Record], object]) -> DataFrame:
    """Keep the rows that satisfy a Python predicate."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array([bool(predicate(r)) for r in batch.to_pylist()], pa.bool_())
            )

    return df.mapInArrow(filter_batches, df.schema)


def flat_map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: StructType
) -> DataFrame:
    """Map each row to zero or more records using a Python function."""
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(row)
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to the same task. Running this
    first reduces that task's input to about one in 10,000 duplicates.
    """

    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(keep_first, df.schema)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks that are distributed across tasks.
    """
    count = column(count_col).cast("long")
    chunks_df = df.where(count > 0).withColumn(
        count_col, explode(sequence(count, lit(1), lit(-_COPIES_PER_CHUNK)))
    )
    chunk_size = least(count, lit(_COPIES_PER_CHUNK)).cast("int")
    return (
        chunks_df.repartition(row_struct(df.columns))
        .withColumn(count_col, explode(array_repeat(lit(True), chunk_size)))
        .drop(count_col)
    )
