"""Exact column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructField

from tallyfold.functions.columns import column
from tallyfold.functions.money import total, sum_where
from tallyfold.operators.columns import union_by_name
from tallyfold.operators.subtotals import TOTAL_LABEL


def profile_columns(df: DataFrame, label: str = TOTAL_LABEL) -> DataFrame:
    """Return one row per column with its null count, distinct count, minimum and maximum.

    For string columns, also count the rows that are empty, space-padded or equal to ``label``. Each
    column is scanned separately and aggregated to value counts first, so a columnar table is read
    only once overall and low-cardinality columns shuffle very little data.
    """
    return union_by_name(_profile_column(df, field, label) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField, label: str) -> DataFrame:
    value, row_count = col("value"), col("count")

    def count_strings_where(condition: Column) -> Column:
        is_string = isinstance(field.dataType, StringType)
        return sum_where(condition, row_count) if is_string else lit(0).cast("long")

    return (
        df.groupBy(column(field.name).alias("value"))
        .count()
        .select(
            lit(field.name).alias("column_name"),
            total(row_count).alias("total_rows"),
            sum_where(value.isNull(), row_count).alias("null_rows"),
            count(value).alias("distinct_values"),
            count_strings_where(value == "").alias("empty_rows"),
            count_strings_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_rows"
            ),
            count_strings_where(value == label).alias("label_rows"),
            F.min(value).cast("string").alias("lowest"),
            F.max(value).cast("string").alias("highest"),
        )
    )
