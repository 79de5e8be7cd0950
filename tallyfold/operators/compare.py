"""Operators for comparing two tables that should contain the same rows.

Columns are aligned by position and take the left table's names. Comparisons are null-safe, numbers
compare by value and strings compare exactly. The tables are unioned and aggregated instead of
joined, so duplicates collapse before the shuffle and cannot cause row fan-out.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    sha2,
    size,
    when,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType

from tallyfold.functions.columns import column, columns, row_hash, row_struct
from tallyfold.functions.money import nan_to_null
from tallyfold.operators.columns import require_columns
from tallyfold.operators.joins import join
from tallyfold.operators.ordering import number_within
from tallyfold.operators.rows import repeat_rows


@dataclass(frozen=True)
class Reconciliation:
    """The rows found in only one of two tables, and the row counts keyed by table name."""

    differences: DataFrame
    row_counts: Mapping[str, int]


def align(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both tables with the left table's column names, cast to comparable types.

    If either column in a pair is a string, both are cast to string. Otherwise, if either is
    floating-point, both are cast to double and NaN is replaced with null.
    """
    if len(left.columns) != len(right.columns):
        raise ValueError(
            f"Cannot align the columns {left.columns} with {right.columns}"
        )

    def cast_for_comparison(name: str, *types: DataType) -> Column:
        if any(isinstance(data_type, StringType) for data_type in types):
            return column(name).cast("string")
        if any(isinstance(data_type, FloatType | DoubleType) for data_type in types):
            return nan_to_null(column(name).cast("double")).alias(name)
        return column(name)

    aligned_cols = [
        cast_for_comparison(a.name, a.dataType, b.dataType)
        for a, b in zip(left.schema, right.schema)
    ]
    return left.select(*aligned_cols), right.toDF(*left.columns).select(*aligned_cols)


def count_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row whose counts, ``left_rows`` and ``right_rows``, differ."""
    return (
        _union_sides(left, right)
        .groupBy(*columns(left.columns))
        .agg(*_row_counts())
        .filter(col("left_rows") != col("right_rows"))
    )


def rows_not_in(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` with no equal row in ``right``, preserving duplicates."""
    left_only_df = count_differences(left, right).filter(col("right_rows") == 0)
    return repeat_rows(left_only_df.drop("right_rows"), "left_rows")


def reconcile(
    left: DataFrame, right: DataFrame, table_names: tuple[str, str] = ("left", "right")
) -> Reconciliation:
    """Count both tables and list every row that has no equal row on the other side.

    Matching ignores duplicate counts; use ``count_differences`` for a strict comparison.
    Each unmatched row has its table's name in ``side`` and that table's row count in ``side_rows``.
    """
    left_count = left.count()
    right_count = right.count()
    is_left_only = col("right_rows") == 0
    unmatched_df = (
        count_differences(left, right)
        .filter(is_left_only | (col("left_rows") == 0))
        .select(
            when(is_left_only, table_names[0]).otherwise(table_names[1]).alias("side"),
            *columns(left.columns),
            when(is_left_only, left_count)
            .otherwise(right_count)
            .cast("long")
            .alias("side_rows"),
            (col("left_rows") + col("right_rows")).alias("_copies"),
        )
    )
    return Reconciliation(
        repeat_rows(unmatched_df, "_copies"),
        {table_names[0]: left_count, table_names[1]: right_count},
    )


def field_differences(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
    table_names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the keys on which two tables differ, with an ``outcome`` and mismatched ``fields``.

    Rows are deduplicated first. The outcome is ``only_<name>``, ``ambiguous`` if a side has several
    distinct rows for the key, or ``differs``. Only ``differs`` lists fields. Numbers match if
    their absolute difference is at most the column's tolerance.
    """
    tolerances = tolerances or {}
    require_columns(left, [*keys, *tolerances])
    fields = [name for name in left.columns if name not in keys]
    in_left = col("left_rows") > 0
    in_right = col("right_rows") > 0
    # Most rows exist on both sides, and these enter the second shuffle without their field values.
    by_key_df = (
        _union_sides(left, right)
        .groupBy(*columns(left.columns))
        .agg(*_row_counts())
        .groupBy(*columns(keys))
        .agg(
            count_if(in_left).alias("_left_versions"),
            count_if(in_right).alias("_right_versions"),
            F.max(when(~in_right, row_struct(fields))).alias("_left"),
            F.max(when(~in_left, row_struct(fields))).alias("_right"),
        )
    )

    def values_match(name: str) -> Column:
        left_value = col("_left")[name]
        right_value = col("_right")[name]
        if name not in tolerances:
            return left_value.eqNullSafe(right_value)
        return left_value.eqNullSafe(right_value) | (
            F.abs(left_value - right_value) <= tolerances[name]
        ).eqNullSafe(True)

    mismatched_fields = array_compact(
        array(*[when(~values_match(name), name) for name in fields])
    )
    outcome = (
        when(col("_right_versions") == 0, f"only_{table_names[0]}")
        .when(col("_left_versions") == 0, f"only_{table_names[1]}")
        .when(greatest("_left_versions", "_right_versions") > 1, "ambiguous")
        .when(col("_left").isNotNull() & (size(mismatched_fields) > 0), "differs")
    )
    reported_fields = when(col("outcome") == "differs", mismatched_fields).otherwise(
        array()
    )
    return (
        by_key_df.withColumn("outcome", outcome)
        .filter(col("outcome").isNotNull())
        .select(*columns(keys), "outcome", reported_fields.alias("fields"))
    )


def fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's row count (``rows``) and 64-character fingerprint (``print``).

    The fingerprint is a digest of the exact sum of the 64-bit row hashes. It is order-independent,
    duplicates do not cancel out, and the collision probability is about 1e-19.
    Each system can compute its own fingerprints, so only those need to be transferred.
    """
    hash_sum = F.sum(row_hash(df.columns).cast(DecimalType(28, 0)))
    digest = sha2(
        concat_ws(":", count("*").cast("string"), hash_sum.cast("string")), 256
    )
    return df.groupBy(*columns(keys)).agg(
        count("*").alias("rows"), digest.alias("print")
    )


def compare_fingerprints(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two ``fingerprints`` results and flag matching fingerprints in ``same``."""
    joined_df = join(
        left, right, keys, how="full", suffixes=("_left", "_right"), hot="neither"
    )
    return joined_df.select(
        *columns(keys),
        coalesce("rows_left", lit(0)).alias("left_rows"),
        coalesce("rows_right", lit(0)).alias("right_rows"),
        col("print_left").alias("left_print"),
        col("print_right").alias("right_print"),
        col("print_left").eqNullSafe(col("print_right")).alias("same"),
    )


def pair_in_order(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Join one-to-one, matching the k-th left row to the k-th right row within each key."""
    return join(
        number_within(left, keys, left_order, "_turn"),
        number_within(right, keys, right_order, "_turn"),
        [*keys, "_turn"],
        hot="neither",
    ).drop("_turn")


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    left, right = align(left, right)
    return left.withColumn("_is_left", lit(True)).union(
        right.withColumn("_is_left", lit(False))
    )


def _row_counts() -> list[Column]:
    is_left = col("_is_left")
    return [
        count_if(is_left).alias("left_rows"),
        count_if(~is_left).alias("right_rows"),
    ]
