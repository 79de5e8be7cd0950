"""Hot key detection and salting for skewed data.

Adaptive query execution only splits skewed partitions in some joins. It does not handle full outer
joins, or joins whose other side was just aggregated by the same key. These helpers cover all cases.
They affect only partitioning, never results. Skew is measured by sampled row counts rather than
bytes, because repeated keys compress very well.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyfold import settings
from tallyfold.functions.columns import columns

# Which sides of a join may contain hot keys.
HotSides = Literal["both", "left", "neither"]

# Caps the size of the broadcast hot key table. Any key beyond the cap holds under 1/10,000 of the
# rows and is processed without skew handling.
MAX_HOT_KEYS = 10_000

# Expected sample count for a key at the per-task row limit, and the minimum sample count needed
# for a reliable size estimate.
_SAMPLE_HITS_AT_LIMIT = 200
_MIN_SAMPLE_HITS = 10

# In a many-to-many join, a key with 1,000 rows on each side already produces too many pairs. This
# sampling fraction is high enough to detect such a key.
_MANY_TO_MANY_SHARE = 0.01


def max_rows_per_task(rows: DataFrame) -> int:
    """Return the maximum number of rows with the same key that one task should process."""
    return settings.ROWS_PER_TASK.of(rows.sparkSession)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def repartition_small_input(
    rows: DataFrame, keys: Sequence[str], min_bytes_per_task: int
) -> DataFrame:
    """Repartition an input with fewer scan tasks than cores, ahead of an expensive operation.

    Each task gets at least ``min_bytes_per_task``. An input that already uses every core is not
    shuffled.
    """
    spark = rows.sparkSession
    size_bytes = _estimated_bytes(rows)
    num_cores = spark.sparkContext.defaultParallelism
    scan_tasks = (
        size_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        + 1
    )
    target_tasks = min(num_cores, size_bytes // min_bytes_per_task)
    return (
        rows.repartition(target_tasks, *columns(keys))
        if target_tasks > scan_tasks
        else rows
    )


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count from the source table sizes, capped at the shuffle partition count.

    To avoid idle cores, a task may process as little as 1/16 of ``bytes_per_task``.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = size_bytes // (bytes_per_task * num_cores) + 1
    return min(
        num_waves * num_cores,
        16 * size_bytes // bytes_per_task + 1,
        _shuffle_partitions(rows),
    )


def row_salt(rows: DataFrame) -> Column:
    """Return a salt hashed from the partition ID and the row's atomic columns.

    Duplicate rows in different partitions get different salts. Unlike a random salt, it is stable
    across task retries.
    """
    hashable_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(spark_partition_id(), *columns(hashable_cols))


def null_safe_join_condition(
    left_keys: Sequence[str], right_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join keys."""
    key_pairs = zip(columns(left_keys), columns(right_keys), strict=True)
    return reduce(and_, [left.eqNullSafe(right) for left, right in key_pairs])


def broadcast_left_join(
    rows: DataFrame, keys: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Left join a broadcast lookup table of bounded size whose first columns are the join keys."""
    aliases = [f"_attached_key{index}" for index in range(len(keys))]
    renamed_df = lookup_df.toDF(*aliases, *lookup_df.columns[len(keys) :])
    return rows.join(
        broadcast(renamed_df), null_safe_join_condition(keys, aliases), "left"
    ).drop(*aliases)


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys estimated by sampling to exceed the per-task limit, or None if none do."""
    key_counts_df = (
        _sample_keys(rows, keys, "_rows")
        .groupBy(*columns(keys))
        .agg(F.sum("_rows").alias("_rows"))
    )
    hot_keys_df = _collect_largest_keys(
        key_counts_df.filter(col("_rows") > max_rows_per_task(rows)), col("_rows")
    )
    return None if hot_keys_df is None else hot_keys_df.drop("_rows")


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], salt_by: Sequence[str], salt_col: str
) -> DataFrame:
    """Repartition by key, salting hot keys with a hash of ``salt_by`` to spread them across tasks.

    The salt is added as ``salt_col``. Grouping by the keys and the salt needs no further shuffle.
    """
    hot_keys_df = detect_hot_keys(rows, keys)
    if hot_keys_df is None:
        return rows.withColumn(salt_col, lit(0)).repartition(*columns(keys))
    flagged_df = broadcast_left_join(
        rows, keys, hot_keys_df.withColumn("_is_hot", lit(True))
    )
    salt = pmod(F.hash(*columns(salt_by)), lit(_shuffle_partitions(rows)))
    salted_df = flagged_df.withColumn(salt_col, when(col("_is_hot"), salt).otherwise(0))
    return salted_df.drop("_is_hot").repartition(*columns([*keys, salt_col]))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    hot: HotSides,
) -> DataFrame:
    """Perform a null-safe join, salting hot keys. The inputs must not share column names.

    Each hot key gets a two-dimensional salt grid. A left row is replicated across one grid row and
    a right row across one grid column, so every pair is joined exactly once. In ``semi`` and
    ``anti`` joins, only the left side may be ``hot``.
    """
    grids_df = _build_salt_grids(left_df, right_df, left_keys, right_keys, how, hot)
    if grids_df is None:
        return left_df.join(
            right_df, null_safe_join_condition(left_keys, right_keys), how
        )

    key_schema = (
        left_df.select(*columns(left_keys))
        .union(right_df.select(*columns(right_keys)))
        .schema
    )

    def repartition_by_cell(
        rows: DataFrame, keys: Sequence[str], salt_cols: list[str], cell_col: str
    ) -> DataFrame:
        typed_keys = [
            key.cast(field.dataType) for key, field in zip(columns(keys), key_schema)
        ]
        # An explicit partition count prevents AQE from coalescing small partitions.
        cells_df = rows.withColumn(cell_col, xxhash64(*typed_keys, *salt_cols))
        return cells_df.repartition(_shuffle_partitions(rows), cell_col)

    left_salt_cols = ["_left_pick", "_left_copy"]
    right_salt_cols = ["_right_copy", "_right_pick"]
    salted_left_df = _add_salt_columns(left_df, left_keys, grids_df, "_left", "_right")
    salted_right_df = _add_salt_columns(
        right_df, right_keys, grids_df, "_right", "_left"
    )
    # The cell hash must be the only equi-join key visible to Spark, or it reshuffles both sides.
    is_match = null_safe_join_condition(
        [*left_keys, *left_salt_cols], [*right_keys, *right_salt_cols]
    )
    joined_df = repartition_by_cell(
        salted_left_df, left_keys, left_salt_cols, "_left_cell"
    ).join(
        repartition_by_cell(
            salted_right_df, right_keys, right_salt_cols, "_right_cell"
        ),
        (col("_left_cell") == col("_right_cell")) & greatest(is_match, lit(False)),
        how,
    )
    if how in ("semi", "anti"):
        return joined_df.select(*columns(left_df.columns))
    # A row is only replicated if its key was sampled on the other side. An unmatched replica just
    # landed in an empty grid cell, so it must not be emitted as an unmatched outer join row.
    is_unmatched_left_replica = col("_right_pick").isNull() & col("_left_is_copied")
    is_unmatched_right_replica = col("_left_pick").isNull() & col("_right_is_copied")
    return joined_df.filter(
        ~(is_unmatched_left_replica | is_unmatched_right_replica)
    ).select(*columns(left_df.columns + right_df.columns))


def _build_salt_grids(
    left_df: DataFrame,
    right_df: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    hot: HotSides,
) -> DataFrame | None:
    """Return the keys that need salting, with the number of salt buckets for each side."""
    # A broadcast join does not shuffle by key, so only join fan-out can overload a task.
    if hot == "neither" or (
        hot == "left" and how != "full" and is_broadcastable(right_df)
    ):
        return None
    broadcast_candidates = {"inner": [right_df, left_df], "full": []}.get(
        how, [right_df]
    )
    fanout_only = hot == "both" and any(map(is_broadcastable, broadcast_candidates))

    row_limit = max_rows_per_task(left_df)
    max_buckets = _shuffle_partitions(left_df)
    min_fraction = _MANY_TO_MANY_SHARE if hot == "both" else 0.0
    right_sample_df = _sample_keys(
        right_df if hot == "both" else right_df.limit(0),
        right_keys,
        "_right",
        min_fraction,
    )
    samples_df = _sample_keys(left_df, left_keys, "_left", min_fraction).unionByName(
        right_sample_df.toDF(*left_keys, "_right"), allowMissingColumns=True
    )

    def estimate_rows(side: str) -> Column:
        return when(count(side) >= _MIN_SAMPLE_HITS, F.sum(side)).otherwise(0)

    def compute_bucket_count(side: str) -> Column:
        # Two moderately sized sides can still produce too many output rows for one task.
        fanout_buckets = sqrt(
            estimate_rows("_left") * estimate_rows("_right") / row_limit
        )
        required_buckets = (
            fanout_buckets
            if fanout_only
            else greatest(estimate_rows(side) / row_limit, fanout_buckets)
        )
        return least(greatest(ceil(required_buckets), lit(1)), lit(max_buckets)).cast(
            "int"
        )

    grids_df = samples_df.groupBy(*columns(left_keys)).agg(
        compute_bucket_count("_left").alias("_left_parts"),
        compute_bucket_count("_right").alias("_right_parts"),
    )
    num_cells = col("_left_parts").cast("long") * col("_right_parts")
    return _collect_largest_keys(grids_df.filter(num_cells > 1), num_cells)


def _add_salt_columns(
    rows: DataFrame,
    keys: Sequence[str],
    grids_df: DataFrame,
    side: str,
    other_side: str,
) -> DataFrame:
    if is_broadcastable(rows):
        # Salts of duplicate rows differ only by partition, and a small input may have just one.
        rows = rows.repartition(_shuffle_partitions(rows))
    num_buckets = coalesce(f"{side}_parts", lit(1))
    num_replicas = coalesce(f"{other_side}_parts", lit(1))
    return broadcast_left_join(rows, keys, grids_df).select(
        *columns(rows.columns),
        when(num_buckets > 1, pmod(row_salt(rows), num_buckets))
        .otherwise(0)
        .alias(f"{side}_pick"),
        (num_replicas > 1).alias(f"{side}_is_copied"),
        explode(sequence(lit(0).cast("long"), num_replicas - 1)).alias(f"{side}_copy"),
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_keys(
    rows: DataFrame, keys: Sequence[str], weight_col: str, min_fraction: float = 0.0
) -> DataFrame:
    """Sample the key columns, weighting each row by the inverse of the sampling fraction."""
    fraction = min(
        1.0, max(min_fraction, _SAMPLE_HITS_AT_LIMIT / max_rows_per_task(rows))
    )
    sampled_df = rows.select(*columns(keys)).sample(fraction, seed=0)
    return sampled_df.withColumn(weight_col, lit(1 / fraction))


def _collect_largest_keys(keys_df: DataFrame, size: Column) -> DataFrame | None:
    """Collect the largest keys into a literal DataFrame so every consumer sees the same rows."""
    largest_keys = keys_df.orderBy(size.desc()).limit(MAX_HOT_KEYS).toArrow()
    return (
        keys_df.sparkSession.createDataFrame(largest_keys, keys_df.schema)
        if largest_keys.num_rows
        else None
    )
