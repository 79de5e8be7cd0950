"""Spark's mergeable sketches as measures, so that each row is sketched once for all subtotals."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_merge_bigint,
    lit,
    pmod,
    size,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from tallyfold.functions.columns import columns
from tallyfold.operators.subtotals import (
    Measure,
    grouping_sets,
    merge_aggregates,
    row_aggregates,
    with_rollup_labels,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_RANK_SKETCH_SIZE = 8192

# A frequent-items sketch with n counters has a maximum error of (factor / n) * row count.
_FREQUENCY_ERROR_FACTOR = 3.5

_MERGE_BUCKETS = 64


def distinct_values(col: Column) -> Measure:
    """Return an HLL sketch measure of distinct non-null values, for ``F.hll_sketch_estimate``."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    hashed = when(col.isNotNull(), xxhash64(col))
    return Measure(hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS), hll_union_agg)


def ranks(col: Column) -> Measure:
    """Return a KLL sketch measure of integer values, for ``F.kll_sketch_get_quantile_bigint``."""
    return Measure(
        kll_sketch_agg_bigint(col, _RANK_SKETCH_SIZE),
        lambda partials: kll_merge_agg_bigint(partials, _RANK_SKETCH_SIZE),
    )


def scale_rank_sketch(sketch: Column, weight: Column) -> Column:
    """Scale a ``ranks`` sketch so each value counts ``weight`` times, using double-and-add."""

    def double_and_add(acc: Column, bit: Column) -> Column:
        doubled = kll_sketch_merge_bigint(acc, acc)
        return when(bit == "1", kll_sketch_merge_bigint(doubled, sketch)).otherwise(
            doubled
        )

    bits = split(F.bin(weight), "")
    return aggregate(F.slice(bits, 2, size(bits)), sketch, double_and_add)


def frequent_values(col: Column, error: float) -> Measure:
    """Return a frequent-items sketch measure for ``most_frequent``.

    ``error`` is the maximum count error as a fraction of the row count.
    """
    num_counters = lit(math.ceil(_FREQUENCY_ERROR_FACTOR / error))
    return Measure(
        call_function("approx_top_k_accumulate", col, num_counters),
        lambda partials: call_function("approx_top_k_combine", partials, num_counters),
    )


def most_frequent(sketch: Column, count: int) -> Column:
    """Return an array of the top values in a ``frequent_values`` sketch, with estimated counts."""
    return call_function("approx_top_k_estimate", sketch, lit(count))


def build_partial_sketches(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each key's rows into a bounded number of partial sketches.

    Every task produces a sketch for a hot key. Merging them by bucket first prevents a single task
    from receiving all of them.
    """
    bucketed_df = df.withColumn(
        "_lane", pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
    )
    return (
        bucketed_df.groupBy(*columns(keys), "_lane")
        .agg(*row_aggregates(measures))
        .drop("_lane")
    )


def merge_into_subtotals(
    partials_df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge ``build_partial_sketches`` output into labelled subtotals per dimension combination."""
    return with_rollup_labels(
        grouping_sets(partials_df, dimensions, merge_aggregates(measures)), dimensions
    )
