"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType

from tallyfold.functions.columns import column, columns
from tallyfold.operators.skew import (
    broadcast_left_join,
    detect_hot_keys,
    max_rows_per_task,
)
from tallyfold.sources.scratch import materialize

# Histogram buckets are log-scaled: each spans about 1/256 of its distance from the origin.
# Covering 18 digits on either side of the origin takes about 21,000 buckets.
_BUCKETS_PER_E_FOLD = 256


def lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column, output_col: str
) -> DataFrame:
    """Return the weighted lower median per key, counting each row ``weight`` times.

    Values must be decimals or integers. Nulls are ignored, and keys with only nulls are omitted.

    Each key is sorted in a single task. To keep that sort small for hot keys, a histogram first
    finds a narrow range containing the median. Clipping values to that range preserves the median
    and lets the rows be pre-aggregated into a few counts before the shuffle.
    """
    value_type = df.schema[value_col].dataType
    if not isinstance(value_type, DecimalType | IntegralType):
        raise TypeError(
            f"{value_col} must be a decimal or an integer, not {value_type.simpleString()}"
        )
    values_df = df.filter(column(value_col).isNotNull()).select(
        *columns(keys), column(value_col).alias("_value"), weight.alias("_weight")
    )
    hot_keys_df = detect_hot_keys(values_df, keys)
    if hot_keys_df is not None:
        ranges_df = _narrow_median_ranges(
            values_df, keys, hot_keys_df, scale=getattr(value_type, "scale", 0)
        )
        clipped_df = _clip_to_ranges(values_df, keys, ranges_df)
        hot_counts_df = (
            clipped_df.filter("_is_hot")
            .groupBy(*columns(keys), "_value")
            .agg(F.sum("_weight"))
        )
        non_hot_df = clipped_df.filter(col("_is_hot").isNull()).select(
            *columns(values_df.columns)
        )
        values_df = non_hot_df.union(hot_counts_df)
    return _select_median_rows(values_df, keys, "_value").select(
        *columns(keys), col("_value").alias(output_col)
    )


def _narrow_median_ranges(
    values_df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, scale: int
) -> DataFrame:
    """Narrow the range around each hot key's median until its possible values fit in one task."""

    def offset_from_low(col_name: str) -> Column:
        decimal_type = DecimalType(38, scale)
        return (col(col_name).cast(decimal_type) - coalesce("_low", lit(0))).cast(
            "double"
        ) * 10.0**scale

    offset = offset_from_low("_value")
    bucket = floor(signum(offset) * log1p(F.abs(offset)) * _BUCKETS_PER_E_FOLD)
    unbounded = lit(None).cast(values_df.schema["_value"].dataType)
    ranges_df = hot_keys_df.withColumns(
        {"_low": unbounded, "_high": unbounded, "_is_hot": lit(True)}
    )
    while True:
        histogram_df = (
            _clip_to_ranges(values_df, keys, ranges_df)
            .filter("_is_hot")
            .groupBy(*columns(keys), "_is_hot", bucket.alias("_bucket"))
            .agg(
                F.sum("_weight").alias("_weight"),
                F.min("_value").alias("_low"),
                F.max("_value").alias("_high"),
            )
        )
        median_buckets_df = _select_median_rows(histogram_df, keys, "_bucket").select(
            *columns(ranges_df.columns)
        )
        ranges_df = materialize(median_buckets_df, "median-ranges")
        if ranges_df.filter(
            offset_from_low("_high") > max_rows_per_task(values_df)
        ).isEmpty():
            return ranges_df


def _clip_to_ranges(
    values_df: DataFrame, keys: Sequence[str], ranges_df: DataFrame
) -> DataFrame:
    # least and greatest skip nulls, so values without a range are unchanged.
    clipped_value = least(greatest("_value", "_low"), "_high")
    return broadcast_left_join(values_df, keys, ranges_df).withColumn(
        "_value", clipped_value
    )


def _select_median_rows(
    weighted_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row per key at which the cumulative weight reaches half of the key's total."""
    # Sorts compare the first column fastest, so lead with a hash that distinguishes most keys.
    window = Window.partitionBy(xxhash64(*columns(keys)), *columns(keys)).orderBy(
        order_col
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    past_half = 2 * F.sum("_weight").over(running_window) - F.sum("_weight").over(
        full_window
    )
    return weighted_df.withColumn("_past_half", past_half).filter(
        (col("_past_half") >= 0) & (col("_past_half") < 2 * col("_weight"))
    )
