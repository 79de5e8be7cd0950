"""Collect the rows for each key into arrays.

An array is a single value, so it must fit in one task's memory. If a key may have more rows than
that, pass ``page_rows`` to paginate it: the key gets as many output rows as it needs, numbered by
a 1-based ``page`` column, and no task has to hold the whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, sort_array

from tallyfold.functions.columns import column, columns, row_struct
from tallyfold.operators.columns import require_columns, union_by_name
from tallyfold.operators.ordering import number_within


def cogroup(
    tables: Mapping[str, DataFrame], keys: Sequence[str], page_rows: int | None = None
) -> DataFrame:
    """Return one row per key found in any table, with an array column named after each table.

    Each array holds that table's rows for the key, without the key columns, sorted ascending with
    nulls first. It is empty, never null, if the table has no such rows. All tables share one shuffle.
    """
    struct_dfs = []
    for name, df in tables.items():
        require_columns(df, keys, name)
        record = row_struct(field for field in df.columns if field not in keys)
        struct_dfs.append(df.select(*columns(keys), record.alias(name)))
    combined_df = union_by_name(struct_dfs)

    if page_rows is not None:
        if page_rows < 1:
            raise ValueError(f"A page must hold at least one row, not {page_rows}")
        numbered_df = number_within(combined_df, keys, list(tables), "page")
        combined_df = numbered_df.withColumn("page", ceil(col("page") / page_rows))
        keys = [*keys, "page"]
    array_exprs = [
        sort_array(collect_list(column(name))).alias(name) for name in tables
    ]
    return combined_df.groupBy(*columns(keys)).agg(*array_exprs)


def group_rows(
    df: DataFrame, keys: Sequence[str], output_col: str, page_rows: int | None = None
) -> DataFrame:
    """Apply ``cogroup`` to one table, collecting its non-key columns into the array ``output_col``."""
    return cogroup({output_col: df}, keys, page_rows)
