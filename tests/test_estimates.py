"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import (
    col,
    get,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tallyfold.operators import sketches
from tallyfold.operators.subtotals import merge_aggregates
from tallyfold.plans import estimates
from tallyfold.plans.report_sql import group_by_all_subsets, grain_and_labels
from tests.support import connect_duckdb


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str, key_width: int) -> dict:
    with connect_duckdb(data_dir) as connection:
        return {
            row[:key_width]: row[key_width:] for row in connection.sql(sql).fetchall()
        }


def test_distinct_counts(spark, data_dir):
    dimensions = ("legal_entity", "status", "rating")
    exact_counts = exact(
        data_dir,
        f"""
        SELECT {grain_and_labels(*dimensions)},
            count(*), count(DISTINCT counter_party), count(DISTINCT invoice_id)
        FROM invoices {group_by_all_subsets(*dimensions)}
        """,
        key_width=4,
    )
    for row in estimates.approx_distinct_subtotals(spark, data_dir).collect():
        row_count, *distinct_counts = exact_counts.pop(row[:4])
        assert row.invoice_rows == row_count
        assert [row.counterparties, row.distinct_invoices] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not exact_counts


def test_quantiles(spark, data_dir):
    values_by_cell = exact(
        data_dir,
        f"""
        SELECT {grain_and_labels("legal_entity", "tier")}, list(value ORDER BY value)
        FROM invoices JOIN tiers USING (counter_party)
        WHERE legal_entity IS NOT NULL AND tier IS NOT NULL AND value IS NOT NULL
        {group_by_all_subsets("legal_entity", "tier")}
        """,
        key_width=3,
    )
    for row in estimates.approx_value_quantiles(spark, data_dir).collect():
        (values,) = values_by_cell.pop(row[:3])
        assert row.invoice_rows == len(values)
        assert row.p50 <= row.p90 <= row.p99
        rank_tolerance = 0.001 * len(values) + 1
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )
    assert not values_by_cell


def test_scaled_rank_sketch_weights_values_by_scale_factor(spark):
    group_size = 100_000
    weights = [1_000_003, 6, 3_000_000]
    weight_col = get(lit(weights), (col("id") / group_size).cast("int"))
    values_df = spark.range(3 * group_size).withColumn("times", weight_col)
    measures = {"sketch": sketches.ranks(col("id"))}
    partials_df = sketches.build_partial_sketches(values_df, ["times"], measures)
    scaled_df = partials_df.select(
        sketches.scale_rank_sketch(col("sketch"), col("times")).alias("sketch")
    )
    count, median = (
        scaled_df.agg(*merge_aggregates(measures))
        .select(
            kll_sketch_get_n_bigint("sketch"),
            kll_sketch_get_quantile_bigint("sketch", lit(0.5)),
        )
        .first()
    )
    assert count == group_size * sum(weights)
    assert (3 * group_size - median) * weights[-1] == pytest.approx(
        count / 2, abs=0.001 * count
    )


@pytest.mark.parametrize("share", [0.01, 0.1])
def test_heavy_counterparties(spark, data_dir, share):
    exact_counts = exact(
        data_dir,
        """
        SELECT legal_entity, counter_party, count(*), sum(count(*)) OVER (PARTITION BY legal_entity)
        FROM invoices WHERE legal_entity IS NOT NULL AND counter_party IS NOT NULL GROUP BY 1, 2
        """,
        key_width=2,
    )
    for row in estimates.heavy_counterparties(spark, data_dir, share).collect():
        row_count, entity_rows = exact_counts.pop(row[:2])
        assert row.entity_rows == entity_rows
        assert row_count >= share / 2 * entity_rows
        assert abs(row.estimated_rows - row_count) <= share / 2 * entity_rows
    assert all(
        row_count < share * entity_rows
        for row_count, entity_rows in exact_counts.values()
    )
