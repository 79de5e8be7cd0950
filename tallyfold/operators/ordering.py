"""Sorting, row numbering and as-of joins that avoid sending a large table or group to one task.

A window function processes each window partition in a single task. When a group is too large for
that, these operators range-partition the rows, process each partition independently, and carry a
small partial aggregate forward from each partition to the next.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import LongType, StructType

from tallyfold.functions.columns import column, columns, row_struct
from tallyfold.operators.columns import require_columns, union_by_name
from tallyfold.operators.skew import broadcast_left_join, detect_hot_keys, row_salt
from tallyfold.sources.scratch import materialize
from tallyfold.sources.tables import create_literal_table

Order = Sequence[str | Column]


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally. Columns given by name sort ascending, nulls last; strings by code point."""
    return df.orderBy(*_sort_keys(order_by))


def number_rows(df: DataFrame, order_by: Order, name: str = "position") -> DataFrame:
    """Prepend a consecutive global row number, starting at 1, in the given order.

    Only the row numbers reflect the ordering; the output partitions may be in any order.
    """
    sorted_df = materialize(
        df.withColumn("_tie", row_salt(df))
        .orderBy(*_sort_keys(order_by), "_tie")
        .select(
            *columns(df.columns),
            spark_partition_id().cast("long").alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        ),
        "sorted",
    )
    # Safe to collect: one row per partition, regardless of table size.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    start_positions = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets_df = create_literal_table(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(
                partition_stats, start_positions
            )
        ],
        StructType().add("_range", LongType()).add("_shift", LongType()),
    )
    return broadcast_left_join(sorted_df, ["_range"], offsets_df).select(
        (F.col("_serial") + F.col("_shift")).alias(name), *columns(df.columns)
    )


def number_within(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add a row number within each key, starting at 1, in the given order."""
    ones_df = df.withColumn(name, lit(1).cast("long"))
    return _accumulate(
        ones_df, keys, order_by, name, F.sum, lambda acc, x: coalesce(acc, lit(0)) + x
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, name: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1.

    Spark also applies the limit before the shuffle, so a large group shuffles at most ``limit``
    rows per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*columns(keys)).orderBy(*_sort_keys(order_by))
    )
    return df.withColumn(name, row_number).filter(column(name) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, with nulls ranked lowest."""
    descending = [col.desc_nulls_last() for col in columns(order_by)]
    return top_per_key(df, keys, descending, 1, "_place").drop("_place")


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct column with the version of each event's key in effect at the event time.

    The first ``version_order`` column is the effective-from time, where null means no lower bound;
    the remaining columns break ties. Events before their key's first version get null. Events and
    versions are unioned into one sorted timeline, which avoids a many-to-many join.
    """
    require_columns(events_df, [*keys, event_time], "The event table")
    require_columns(versions_df, [*keys, *version_order], "The version table")
    attribute_cols = [
        c for c in versions_df.columns if c not in keys and c not in version_order
    ]
    timeline_df = union_by_name(
        [
            events_df.withColumn("_is_event", lit(True)),
            versions_df.select(
                *columns(keys),
                column(version_order[0]).alias(event_time),
                lit(False).alias("_is_event"),
                row_struct([*version_order, *attribute_cols]).alias(name),
            ),
        ]
    )
    order_by = [column(event_time).asc_nulls_first(), "_is_event"]
    forward_filled_df = _accumulate(timeline_df, keys, order_by, name, F.max, greatest)
    return forward_filled_df.filter("_is_event").drop("_is_event")


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace column ``name`` with its running aggregate per key, including the current row.

    ``combine`` merges the aggregate of the preceding range partitions (null if there are none)
    with the running aggregate of the current partition.
    """

    def running_aggregate(*partition_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*_sort_keys(order_by))
        return aggregate(column(name)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    if detect_hot_keys(df, keys) is None:
        return df.withColumn(name, running_aggregate(*columns(keys)))

    partitioned_df = materialize(
        df.withColumn("_tie", row_salt(df))
        .repartitionByRange(*columns(keys), *_sort_keys(order_by), "_tie")
        .select(*columns(df.columns), spark_partition_id().alias("_range")),
        "ranges",
    )
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*columns(keys))
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one row per partition, since only its first key can appear in earlier partitions.
    carryover_df = (
        partitioned_df.groupBy(*columns(range_keys))
        .agg(aggregate(column(name)).alias("_part"))
        .select(
            *columns(range_keys),
            aggregate(F.col("_part")).over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        broadcast_left_join(
            partitioned_df.withColumn(name, running_aggregate(*columns(range_keys))),
            range_keys,
            carryover_df,
        )
        .withColumn(name, combine(F.col("_carried"), column(name)))
        .drop("_range", "_carried")
    )


def _sort_keys(order_by: Order) -> list[Column]:
    return [
        column(key).asc_nulls_last() if isinstance(key, str) else key
        for key in order_by
    ]
