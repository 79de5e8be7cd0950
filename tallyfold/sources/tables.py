"""Readers for Parquet tables, well-formed CSV and literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold import settings
from tallyfold.sources.locations import literal_pattern

# Matches a non-blank line that is a complete RFC 4180 record.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A(?![\x00-\x20]*+\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from ``data_dir``. The table may be a single file or a folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read zero or more Parquet paths with an explicit schema, avoiding schema inference."""
    if not paths:
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(literal_pattern, paths))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read RFC 4180 files that each start with a header, such as those written by ``publish_csv``.

    A schema is applied by position; without one, names come from the header and types are
    inferred. Empty fields are null, and a malformed record fails the read. With a schema, large
    files are split across tasks, unless a scan finds a line that is not a complete record. For
    input that may be malformed, use ``tallyfold.sources.delimited``.
    """
    should_split = (
        bool(schema)
        and _has_large_file(spark, path)
        and _has_single_line_records(spark, path)
    )
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        escape='"',
        multiLine=not should_split,
        mode="FAILFAST",
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Passing the rows as Arrow embeds them in the query plan, so Spark knows their size and can
    read them without starting a Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    (max_file_size,) = (
        spark.read.format("binaryFile").load(path).agg(F.max("length")).first()
    )
    return (max_file_size or 0) > settings.BLOCK_BYTES.of(spark)


def _has_single_line_records(spark: SparkSession, path: str) -> bool:
    is_record = is_valid_utf8("value") & col("value").rlike(_RECORD_PATTERN)
    return spark.read.text(path).where(~is_record).isEmpty()
