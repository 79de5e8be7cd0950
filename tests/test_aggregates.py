"""Tests for aggregates, folds and subtotals."""

import math
from collections import defaultdict
from decimal import Decimal
from functools import reduce
from random import Random

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tallyfold.operators.aggregates import aggregate_by_key, conditional_sums
from tallyfold.operators.folds import Pairwise, Vectorized, fold_by_key
from tallyfold.operators.subtotals import counted, compute_subtotals, sum_measure
from tests.support import assert_rows_equal, get_physical_plan, table, with_settings


@pytest.mark.parametrize(
    ("aggregate", "reducer"),
    [
        (aggregate_by_key, F.sum),
        (fold_by_key, lambda x, y: x + y),
        (fold_by_key, Vectorized(pc.add)),
    ],
    ids=["built in", "plain", "vectorized"],
)
def test_deduplicates_grouping_keys_and_drops_unused_columns(spark, aggregate, reducer):
    df = table(spark, "a int, b int, c int", [(1, 1, 0), (1, 2, 0), (2, 3, 0)])
    result_df = aggregate(df, ["a", "a"], {"b": reducer})
    assert result_df.columns == ["a", "b"]
    assert_rows_equal(result_df, [(1, 3), (2, 3)])


def test_fold_by_key_merges_groups_across_arrow_batches(spark):
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "", None, f"k{i % 40}"]),
            rng.choice([1.5, math.nan, None]),
            rng.choice([None, Decimal(rng.randrange(10**15)).scaleb(-2)]),
            rng.choice([None, 6 * rng.randrange(2**60)]),
        )
        for i in range(800)
    ]
    rows.append(("only nulls", None, None, None))
    reducers = {"amount": lambda x, y: x + y, "number": math.gcd}
    groups = defaultdict(list)
    for row in rows:
        groups[row[:2]].append(row[2:])

    def reduce_non_null(reducer, values):
        non_null = [value for value in values if value is not None]
        return reduce(reducer, non_null) if non_null else None

    df = table(spark, "k string, j double, amount decimal(18,2), number long", rows)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_rows_equal(
            fold_by_key(df, ["k", "j"], reducers),
            [
                (*key, *map(reduce_non_null, reducers.values(), zip(*group)))
                for key, group in groups.items()
            ],
        )


def test_conditional_sums_support_custom_categories(spark):
    rows = [(1, "A", 1), (1, "a", 2), (1, None, 4), (2, "B", None)]
    df = table(spark, "k int, s string, v int", rows)
    sums_df = conditional_sums(df, ["k"], "s", ["B", "A"], "v")
    assert sums_df.columns == ["k", "sum_b", "sum_a", "sum_other"]
    assert_rows_equal(sums_df, [(1, 0, 1, 6), (2, 0, 0, 0)])
    with pytest.raises(ValueError, match="different column names"):
        conditional_sums(df, ["k"], "s", ["A", "a"], "v")


def test_subtotals_preserve_null_keys_and_support_custom_label(spark):
    df = table(spark, "`a.b` int, c boolean, v int", [(1, True, 1), (None, True, 2)])
    assert_rows_equal(
        compute_subtotals(df, ["a.b", "c"], {"v": sum_measure("v")}, label="*"),
        [
            (0, "1", "true", 1),
            (0, None, "true", 2),
            (1, "1", "*", 1),
            (1, None, "*", 2),
            (2, "*", "true", 3),
        ],
    )


def test_grouping_sets_are_deduplicated_and_support_grand_total(spark):
    df = table(spark, "a int, b int", [(1, 1), (1, 2)])
    grouping_sets = [["a"], [], ["a", "a"]]
    assert_rows_equal(
        compute_subtotals(df, ["a", "b"], {"n": counted()}, grouping_sets),
        [(1, "1", "Total", 2), (3, "Total", "Total", 2)],
    )
    for dimensions, invalid_sets in [
        ([], None),
        (["a", "a"], None),
        (["a"], [["b"]]),
        (["a"], []),
    ]:
        with pytest.raises(ValueError):
            compute_subtotals(df, dimensions, {"n": counted()}, invalid_sets)


def test_mixed_aggregation_runs_only_custom_reducers_in_python(spark):
    df = table(
        spark, "k int, amount int, code int", [(1, 2, 12), (1, 3, 18), (None, 4, None)]
    )
    result_df = aggregate_by_key(
        df, ["k"], {"code": Pairwise(math.gcd), "amount": F.sum}
    )
    python_nodes = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "MapInArrow" in line
    ]
    assert python_nodes and not any("amount" in line for line in python_nodes)
    assert_rows_equal(result_df, [(1, 6, 5), (None, None, 4)])
