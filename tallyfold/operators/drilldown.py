"""Drill-down analysis: find the top subtotal cells, or all cells, where an amount is concentrated."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    least,
    lit,
    log,
    octet_length,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallyfold.functions.columns import column, columns
from tallyfold.functions.money import total
from tallyfold.operators.joins import MAX_LOOKUP_BYTES, join
from tallyfold.operators.subtotals import (
    expand_grouping_sets,
    grain_bit,
    dimensions_to_grain,
    grouping_sets,
    grain_to_dimensions,
    with_rollup_labels,
)
from tallyfold.sources.scratch import materialize
from tallyfold.sources.tables import create_literal_table

REST_LABEL = "Rest"

# Hash table overhead per slice, excluding the string size of its dimension values.
_BYTES_PER_SLICE = 128


def drill_down(
    leaves: DataFrame,
    dimensions: Sequence[str],
    amount: Column,
    size: Column,
    extra_measures: Sequence[str] = (),
    coverage: float = 0.8,
    max_cells: int = 20,
    min_share: float = 0.005,
) -> DataFrame:
    """Greedily select cells of any grain until they explain ``coverage`` of a non-negative amount.

    ``leaves`` has one row per finest-grain cell, each with a positive ``size``. Each step considers
    the cells large enough to reach the coverage in the remaining steps, and selects the most
    concentrated: the one that maximizes p * log(p / q), where p is its share of the remaining
    amount and q its share of the remaining size. A coarse cell is therefore selected only if the
    amount is spread across it. Its leaves are then excluded, so nothing is double-counted. Cells
    with less than ``min_share`` of the total amount are skipped, as are coarse cells whose amount
    comes from a minority of their leaves, few enough to be reported individually.

    Returns the labelled cells with their ``step``, the totals of ``extra_measures``, how many
    of their ``finest_cells`` are ``affected_cells``, their ``amount``, and its ``share`` and
    ``cumulative_share`` of the total. Any remainder goes in a final row labelled ``Rest``.
    """
    metrics = {
        "finest_cells": lit(1),
        "affected_cells": (amount > 0).cast("int"),
        "amount": amount,
        "_size": size,
    }
    leaves = materialize(leaves.withColumns(metrics), "leaves")
    sum_exprs = [
        total(column(name)).alias(name) for name in [*extra_measures, *metrics]
    ]
    grand_totals = leaves.agg(*sum_exprs).first()
    is_significant = (col("amount") > 0) & (
        col("amount") >= min_share * float(grand_totals["amount"])
    )
    remaining_df = _pool_minor_values(leaves, dimensions, sum_exprs, is_significant)

    def get_candidates() -> DataFrame:
        expanded_df = expand_grouping_sets(remaining_df, dimensions).filter(
            ~_is_pooled_in(col("grain"))
        )
        affected_count = col("affected_cells")
        is_widely_affected = (affected_count > max_cells) | (
            2 * affected_count > col("finest_cells")
        )
        return (
            expanded_df.groupBy("grain", *columns(dimensions))
            .agg(*sum_exprs)
            .filter(is_significant & is_widely_affected)
        )

    steps = []
    remaining_amount = grand_totals["amount"]
    remaining_size = grand_totals["_size"]
    max_residual = (1 - coverage) * float(grand_totals["amount"])
    while len(steps) < max_cells and remaining_amount > max_residual:
        required_per_step = (float(remaining_amount) - max_residual) / (
            max_cells - len(steps)
        )
        p = col("amount") / float(remaining_amount)
        q = col("_size") / float(remaining_size)
        concentration = when(col("amount") >= required_per_step, p * log(p / q))
        sort_order = [
            concentration.desc(),
            desc("amount"),
            "grain",
            *columns(dimensions),
        ]
        cell = get_candidates().orderBy(*sort_order).first()
        if cell is None:
            break
        remaining_amount = remaining_amount - cell["amount"]
        remaining_size = remaining_size - cell["_size"]
        shares = (
            cell["amount"] / grand_totals["amount"],
            1 - remaining_amount / grand_totals["amount"],
        )
        steps.append((len(steps) + 1, *cell, *map(float, shares)))
        cell_predicates = [
            column(name).eqNullSafe(cell[name])
            for name in grain_to_dimensions(cell.grain, dimensions)
        ]
        remaining_df = remaining_df.filter(
            ~reduce(and_, cell_predicates) | _is_pooled_in(cell.grain)
        )

    grand_total_grain = dimensions_to_grain([], dimensions)
    if remaining_amount > 0:
        residual_row = (
            grand_total_grain,
            *[None] * len(dimensions),
            *remaining_df.agg(*sum_exprs).first(),
        )
        steps.append(
            (
                len(steps) + 1,
                *residual_row,
                float(remaining_amount / grand_totals["amount"]),
                1.0,
            )
        )

    schema = StructType(
        [
            StructField("step", IntegerType()),
            *get_candidates().schema,
            StructField("share", DoubleType()),
            StructField("cumulative_share", DoubleType()),
        ]
    )
    return _label_cells(
        create_literal_table(leaves.sparkSession, steps, schema).drop("_size"),
        dimensions,
    )


def find_affected_slices(
    leaves: DataFrame,
    dimensions: Sequence[str],
    amount: Column,
    is_systematic: Column,
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Find every slice: a cell of any grain where most leaves have a positive amount, however small.

    A single affected leaf is an isolated error and forms a slice only if ``is_systematic`` is true.
    Each leaf is assigned to the slice with the largest margin of affected over unaffected leaves,
    with ties going to the finer grain. Slices that still qualify on their assigned leaves are
    removed together, and the search repeats until none remain. The output format is ``drill_down``'s.
    """
    metrics = {
        "finest_cells": lit(1),
        "affected_cells": (amount > 0).cast("int"),
        "amount": amount,
        "_systematic": ((amount > 0) & is_systematic).cast("int"),
    }
    measure_names = [*extra_measures, *metrics]
    remaining_df = leaves.withColumns(metrics).select(
        *columns([*dimensions, *measure_names])
    )
    sum_exprs = [total(column(name)).alias(name) for name in measure_names]
    total_amount = float(remaining_df.agg(total("amount")).first()[0])
    affected_count = col("affected_cells")
    affected_margin = 2 * affected_count - col("finest_cells")
    is_candidate = (affected_count > 1) | (col("_systematic") > 0)
    is_slice = (affected_margin > 0) & is_candidate
    cell_keys = ["grain", *columns(dimensions)]
    count_names = [name for name in metrics if name != "amount"]
    count_exprs = [total(name).alias(name) for name in count_names]

    slice_dfs = []
    cells = grouping_sets(remaining_df, dimensions, count_exprs)
    while True:
        # Counts only decrease as leaves are removed, so a non-candidate never becomes a candidate.
        candidates = materialize(cells.filter(is_candidate), "suspects")
        slices = candidates.filter(is_slice).select(
            (-affected_margin).alias("_rank"), *cell_keys
        )
        if slices.isEmpty():
            break
        provisional_assignments = _assign_leaves_to_slices(
            remaining_df, _drop_dominated_slices(slices, dimensions), dimensions
        )
        confirmed_slices = (
            provisional_assignments.groupBy("_slice").agg(*count_exprs).filter(is_slice)
        )
        slices = materialize(
            confirmed_slices.select("_slice._rank", "_slice.cell.*"), "slices"
        )
        assignments = materialize(
            _assign_leaves_to_slices(remaining_df, slices, dimensions), "leaves"
        )
        assigned_df = assignments.filter("_slice IS NOT NULL")
        slice_dfs.append(
            assigned_df.groupBy("_slice")
            .agg(*sum_exprs)
            .withColumn("_pass", lit(len(slice_dfs)))
        )
        remaining_df = assignments.filter("_slice IS NULL").drop("_slice")
        count_deltas = assigned_df.select(
            *columns(dimensions), *[(-col(name)).alias(name) for name in count_names]
        )
        signed_counts = candidates.unionByName(
            expand_grouping_sets(count_deltas, dimensions)
        )
        cells = signed_counts.groupBy(*cell_keys).agg(*count_exprs)

    slice_field = slices.select(_slice(col("_rank"), col("grain"), dimensions)).schema[
        0
    ]
    residual_cols = {
        "_pass": lit(len(slice_dfs)),
        "_slice": lit(None).cast(slice_field.dataType),
    }
    residual_df = (
        remaining_df.agg(*sum_exprs).filter("amount > 0").withColumns(residual_cols)
    )
    step_window = Window.orderBy("_pass", "_slice")
    steps = reduce(DataFrame.unionByName, [*slice_dfs, residual_df]).select(
        row_number().over(step_window).alias("step"),
        "_slice.cell.*",
        *columns(measure_names),
        (col("amount") / total_amount).alias("share"),
        (F.sum("amount").over(step_window) / total_amount).alias("cumulative_share"),
    )
    steps = steps.fillna({"grain": dimensions_to_grain([], dimensions)}).drop(
        "_systematic"
    )
    return _label_cells(steps, dimensions).orderBy("step")


def _drop_dominated_slices(slices: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Drop slices contained in a better-ranked slice, since no leaf can be assigned to them.

    A widespread error turns nearly every cell below it into a slice, so coarse grains prune first.
    """
    for rollup_level in range(len(dimensions) - 1, 0, -1):
        level_slices = slices.filter(bit_count("grain") == rollup_level)
        ranked_df = _with_best_slice(slices, col("grain"), level_slices, dimensions)
        is_undominated = col("_best").isNull() | (col("_rank") <= col("_best.rank"))
        slices = materialize(ranked_df.filter(is_undominated).drop("_best"), "slices")
    return slices


def _assign_leaves_to_slices(
    leaves: DataFrame, slices: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add ``_slice``: the best-ranked slice containing each leaf, or null if there is none."""
    best = col("_best")
    assigned_slice = when(
        best.isNotNull(), _slice(best["rank"], best["grain"], dimensions)
    )
    ranked_df = _with_best_slice(leaves, lit(0), slices, dimensions)
    return ranked_df.withColumn("_slice", assigned_slice).drop("_best")


def _with_best_slice(
    cells: DataFrame, cell_grain: Column, slices: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add ``_best``: the rank and grain of the best slice containing each cell, or null if none.

    A cell belongs to at most one slice per grain, so the joins never fan out. Cells are shuffled
    only for grains whose slices are too large to broadcast.
    """
    concatenated_values = concat_ws(
        "", *[value.cast("string") for value in columns(dimensions)]
    )
    size = F.sum(octet_length(concatenated_values) + _BYTES_PER_SLICE)
    grain_sizes = sorted(
        slices.dropna(subset="grain").groupBy("grain").agg(size).collect()
    )
    input_cols = cells.columns
    null_slice = lit(None).cast("struct<rank:long,grain:int>")
    matches = []
    for grain, size in grain_sizes:
        join_keys = grain_to_dimensions(grain, dimensions)
        rank_col = f"_rank{grain}"
        ranks_df = slices.filter(col("grain") == grain)
        ranks_df = ranks_df.select(*columns(join_keys), col("_rank").alias(rank_col))
        if size * len(grain_sizes) <= MAX_LOOKUP_BYTES:
            cells = join(
                cells, broadcast(ranks_df), join_keys, how="left", hot="neither"
            )
        else:
            cells = join(cells, ranks_df, join_keys, how="left", hot="left")
        is_contained = col(rank_col).isNotNull() & (
            cell_grain.bitwiseOR(grain) == grain
        )
        candidate = struct(col(rank_col).alias("rank"), lit(grain).alias("grain"))
        matches.append(when(is_contained, candidate))
    return cells.select(
        *columns(input_cols), reduce(least, matches, null_slice).alias("_best")
    )


def _slice(rank: Column, grain: Column, dimensions: Sequence[str]) -> Column:
    """Build a struct identifying a row's slice at this grain. The best slice sorts first."""
    values = [
        when(grain.bitwiseAND(grain_bit(name, dimensions)) == 0, column(name)).alias(
            name
        )
        for name in dimensions
    ]
    return struct(
        rank.alias("_rank"), struct(grain.alias("grain"), *values).alias("cell")
    )


def _label_cells(steps: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    cells = with_rollup_labels(steps, dimensions)
    rest_label = when(col("grain") == dimensions_to_grain([], dimensions), REST_LABEL)
    return cells.withColumns(
        {name: coalesce(rest_label, column(name)) for name in dimensions}
    )


def _pool_minor_values(
    leaves: DataFrame,
    dimensions: Sequence[str],
    sum_exprs: Sequence[Column],
    is_significant: Column,
) -> DataFrame:
    """Merge the values of each dimension whose totals across all leaves are not significant.

    No cell with such a value can be significant either, so pooling shrinks the table being searched
    without changing the result. A pooled value is null, with its grain bit set in ``_pooled``.
    """
    dimension_totals = grouping_sets(
        leaves, dimensions, sum_exprs, [[name] for name in dimensions]
    )
    # Collects at most 1 / min_share values per dimension.
    major_rows = dimension_totals.filter(is_significant).collect()
    keys, pooled_mask = [], lit(0)
    for name in dimensions:
        major_values = [
            cell[name]
            for cell in major_rows
            if grain_to_dimensions(cell.grain, dimensions) == [name]
        ]
        in_major_values = column(name).isin(
            [value for value in major_values if value is not None]
        )
        is_major = when(column(name).isNull(), None in major_values).otherwise(
            in_major_values
        )
        keys.append(when(is_major, column(name)).alias(name))
        pooled_mask += when(is_major, 0).otherwise(grain_bit(name, dimensions))
    return materialize(
        leaves.groupBy(*keys, pooled_mask.alias("_pooled")).agg(*sum_exprs),
        "pooled-leaves",
    )


def _is_pooled_in(grain: Column | int) -> Column:
    """Check whether a leaf has a pooled value in a dimension that the grain does not roll up."""
    return col("_pooled").bitwiseAND(grain) != col("_pooled")
