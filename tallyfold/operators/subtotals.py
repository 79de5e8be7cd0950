"""Labelled subtotals over combinations of dimensions.

Every result has a ``grain`` bitmask column with one bit per dimension, where the first dimension is
the most significant bit. A set bit means that the dimension is rolled up. The grain distinguishes a
subtotal from a data value that happens to equal the label, and nulls in the data stay null.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, grouping_id, lit, when

from tallyfold.functions.columns import column, columns, alias_columns
from tallyfold.functions.money import total
from tallyfold.operators.columns import require_columns

TOTAL_LABEL = "Total"

DimensionSets = Sequence[Sequence[str]]


class Measure(NamedTuple):
    """An aggregate that can be computed by merging partial aggregates."""

    of_rows: Column
    of_parts: Callable[[Column], Column]


def sum_measure(col: Column | str) -> Measure:
    """Return a measure for the exact sum of the non-null values, or 0 if there are none."""
    return Measure(total(col), total)


def highest(col: Column | str) -> Measure:
    """Return a measure for the maximum non-null value, or null if there is none."""
    return Measure(F.max(col), F.max)


def counted() -> Measure:
    """Return a row count measure."""
    return Measure(count("*"), total)


def row_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return aliased aggregate expressions that compute the measures from input rows."""
    return alias_columns({name: measure.of_rows for name, measure in measures.items()})


def merge_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return aliased expressions that merge partial aggregates stored under the measure names."""
    return alias_columns(
        {name: measure.of_parts(column(name)) for name, measure in measures.items()}
    )


def dimension_combinations(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return all non-empty subsets of the dimensions. The empty set (grand total) is excluded."""
    sizes = range(len(dimensions), 0, -1)
    return [subset for size in sizes for subset in combinations(dimensions, size)]


def dimensions_to_grain(grouping_set: Sequence[str], dimensions: Sequence[str]) -> int:
    """Return the grain bitmask for rows grouped by ``grouping_set``."""
    return sum(
        grain_bit(name, dimensions) for name in dimensions if name not in grouping_set
    )


def grain_to_dimensions(grain: int, dimensions: Sequence[str]) -> list[str]:
    """Return the grouping dimensions for a grain bitmask."""
    return [name for name in dimensions if not grain & grain_bit(name, dimensions)]


def compute_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Measure],
    sets: DimensionSets | None = None,
    label: str = TOTAL_LABEL,
    pre_aggregate: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the measures for each grouping set, defaulting to all non-empty combinations.

    The input is pre-aggregated by all dimensions, and only that result is expanded into the
    grouping sets. Disable ``pre_aggregate`` to skip this shuffle if the input is already at that
    grain.

    The ``within`` columns belong to every grouping set and come last in the output. Input already
    partitioned by them is not shuffled. When they are given, measures must not read a dimension.
    """
    require_columns(df, dimensions)
    keys = columns([*dimensions, *within])
    aggregates = row_aggregates(measures)
    if pre_aggregate:
        df = df.groupBy(*keys).agg(*aggregates)
        aggregates = merge_aggregates(measures)
    if not within:
        return with_rollup_labels(
            grouping_sets(df, dimensions, aggregates, sets), dimensions, label
        )
    # Spark's built-in grouping sets do not preserve the input partitioning.
    subtotals_df = (
        expand_grouping_sets(df, dimensions, sets)
        .groupBy("grain", *keys)
        .agg(*aggregates)
    )
    reordered_df = subtotals_df.select(
        "grain", *columns([*dimensions, *measures, *within])
    )
    return with_rollup_labels(reordered_df, dimensions, label)


def grouping_sets(
    df: DataFrame,
    dimensions: Sequence[str],
    aggregates: Sequence[Column],
    sets: DimensionSets | None = None,
) -> DataFrame:
    """Aggregate all sets in one shuffle. Dimensions keep their types and are null if rolled up."""
    aggregated_df = df.groupingSets(
        [
            columns(grouping_set)
            for grouping_set in _deduplicate_grouping_sets(dimensions, sets)
        ],
        *columns(dimensions),
    ).agg(grouping_id().cast("int").alias("grain"), *aggregates)
    return aggregated_df.select(
        "grain", *columns(name for name in aggregated_df.columns if name != "grain")
    )


def expand_grouping_sets(
    df: DataFrame, dimensions: Sequence[str], sets: DimensionSets | None = None
) -> DataFrame:
    """Replicate each row per grouping set, adding its grain and nulling rolled-up dimensions."""
    grains = [
        dimensions_to_grain(grouping_set, dimensions)
        for grouping_set in _deduplicate_grouping_sets(dimensions, sets)
    ]
    return df.withColumn("grain", explode(lit(grains))).withColumns(
        {
            name: when(~is_rolled_up(name, dimensions), column(name))
            for name in dimensions
        }
    )


def with_rollup_labels(
    df: DataFrame, dimensions: Sequence[str], label: str = TOTAL_LABEL
) -> DataFrame:
    """Cast the dimensions to strings, using ``label`` where the grain marks one as rolled up."""
    return df.withColumns(
        {
            name: when(is_rolled_up(name, dimensions), label).otherwise(
                column(name).cast("string")
            )
            for name in dimensions
        }
    )


def is_rolled_up(name: str, dimensions: Sequence[str]) -> Column:
    """Return a boolean column indicating whether the dimension is rolled up in the row's grain."""
    return F.col("grain").bitwiseAND(grain_bit(name, dimensions)) != 0


def grain_bit(name: str, dimensions: Sequence[str]) -> int:
    """Return the grain bit that is set when the dimension is rolled up."""
    return 1 << (len(dimensions) - 1 - list(dimensions).index(name))


def _deduplicate_grouping_sets(
    dimensions: Sequence[str], sets: DimensionSets | None
) -> DimensionSets:
    if not dimensions or len(set(dimensions)) < len(dimensions):
        raise ValueError(
            f"Expected one or more different dimensions, got {list(dimensions)}"
        )
    if sets is None:
        return dimension_combinations(dimensions)
    if not sets or any(
        name not in dimensions for grouping_set in sets for name in grouping_set
    ):
        raise ValueError(
            f"Expected one or more subsets of {list(dimensions)}, got {list(sets)}"
        )
    return list(
        dict.fromkeys(
            tuple(d for d in dimensions if d in grouping_set) for grouping_set in sets
        )
    )
