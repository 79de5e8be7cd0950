"""Tests for join operators, checked against a nested-loop reference implementation."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from tallyfold import settings
from tallyfold.operators import joins
from tallyfold.operators.joins import anti_join, join, semi_join_keys, semi_join
from tallyfold.operators.skew import is_broadcastable
from tallyfold.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    largest_partition,
    get_physical_plan,
    table,
    with_settings,
)


def generate_skewed_rows(seed: int, key_counts: dict) -> list[tuple]:
    rng = Random(seed)
    rows = [
        (key, rng.randrange(3))
        for key, count in key_counts.items()
        for _ in range(count)
    ]
    return rows + [(f"k{rng.randrange(30)}", i) for i in range(30)]


LEFT_ROWS = generate_skewed_rows(
    1, {"both": 45, "left hot": 90, "right hot": 2, "left only": 70, None: 50}
)
RIGHT_ROWS = generate_skewed_rows(
    2, {"both": 45, "left hot": 2, "right hot": 90, "right only": 70, None: 1}
)


def test_full_join_null_pads_unmatched_rows_and_coalesces_join_key(spark):
    left = table(spark, "a int, b int", [(2, 2), (3, 4)])
    right = table(spark, "a int, c int", [(1, 5), (1, 6), (3, 7)])
    joined_df = join(left, right, ["a"], how="full")
    assert joined_df.columns == ["a", "b", "c"]
    assert_rows_equal(joined_df, [(1, None, 5), (1, None, 6), (2, 2, None), (3, 4, 7)])


def test_overlapping_columns_are_suffixed_unless_right_wins(spark):
    left = table(spark, "k int, v int", [(1, 5), (2, 6)])
    right = table(spark, "k int, v int", [(1, None), (3, 7)])
    suffixed_df = join(left, right, ["k"], how="full")
    assert suffixed_df.columns == ["k", "v_x", "v_y"]
    assert_rows_equal(suffixed_df, [(1, 5, None), (2, 6, None), (3, None, 7)])
    assert_rows_equal(
        join(left, right, ["k"], how="full", right_wins=True),
        [(1, None), (2, 6), (3, 7)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_join_emits_each_matching_pair_exactly_once(spark, at_any_size, how):
    expected = [(*a, *b) for a in LEFT_ROWS for b in RIGHT_ROWS if a[0] == b[0]]
    if how != "inner":
        expected += [
            (*a, None, None) for a in LEFT_ROWS if a[0] not in dict(RIGHT_ROWS)
        ]
    if how == "full":
        expected += [
            (None, None, *b) for b in RIGHT_ROWS if b[0] not in dict(LEFT_ROWS)
        ]
    left = table(spark, "k string, a int", LEFT_ROWS)
    right = table(spark, "j string, b int", RIGHT_ROWS)
    assert_rows_equal(join(left, right, ["k"], ["j"], how), expected)


def test_semi_and_anti_joins_split_left_rows(spark, at_any_size):
    left = table(spark, "k string, a int", LEFT_ROWS)
    right = table(spark, "k string, b int", RIGHT_ROWS)
    assert_rows_equal(
        semi_join(left, right, ["k"]),
        [a for a in LEFT_ROWS if a[0] in dict(RIGHT_ROWS)],
    )
    assert_rows_equal(
        anti_join(left, right, ["k"]),
        [a for a in LEFT_ROWS if a[0] not in dict(RIGHT_ROWS)],
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("k")
    left = spark.range(60_000, numPartitions=40).select(skewed_key)
    right = spark.range(-1, 60_000).select(col("id").alias("k"))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 20,
        settings.ROWS_PER_TASK.key: 1000,
    }
    with with_settings(spark, shuffle_conf):
        assert (
            largest_partition(join(left, right, ["k"], how="full", hot="neither"))
            > 20_000
        )
        assert (
            largest_partition(join(left, right, ["k"], how="full", hot="left")) < 10_000
        )
        assert largest_partition(join(right, left, ["k"], how="full")) < 10_000
        assert largest_partition(semi_join(left, right, ["k"])) < 10_000


def test_hot_key_is_distributed_regardless_of_compressed_size(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100).alias("k")
    left = materialize(
        spark.range(3_000_000, numPartitions=8).select(skewed_key), "repetitive"
    )
    assert is_broadcastable(left)
    with with_settings(spark, {"spark.sql.shuffle.partitions": 50}):
        joined_df = join(left, spark.range(-1, 100).toDF("k"), ["k"], how="full")
        assert largest_partition(joined_df) < 600_000


@pytest.mark.parametrize("how", ["inner", "full"])
def test_many_to_many_join_of_small_tables_is_distributed(spark, how):
    df = spark.range(2500, numPartitions=1).select(lit(1).alias("k"), "id")
    with with_settings(spark, {"spark.sql.shuffle.partitions": 20}):
        assert largest_partition(join(df, df, ["k"], how=how)) < 2500**2 / 3


def test_skewed_join_with_small_lookup_table_avoids_shuffle(spark):
    left = spark.range(2_000_000).select((col("id") % 2).alias("k"))
    assert "hashpartitioning" not in get_physical_plan(
        join(left, spark.range(9).toDF("k"), ["k"])
    )


@pytest.mark.parametrize("limit", [1000, 10])
def test_keys_are_broadcast_only_below_limit(spark, as_if_large, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    keys_df = table(spark, "id int", [(None,), *[(n,) for n in range(0, 200, 10)]])
    matched_df = semi_join_keys(
        table(spark, "id long", [(None,), *[(n,) for n in range(35)]]), keys_df
    )
    assert ("Broadcast" in get_physical_plan(matched_df)) == (limit == 1000)
    assert_rows_equal(matched_df, [(None,), (0,), (10,), (20,), (30,)])


def test_semi_join_on_integer_keys_avoids_shuffle(spark, as_if_large):
    keys_df = table(spark, "id int", [(1,), (1,), (3,), (9,)])
    matched_df = semi_join_keys(
        table(spark, "id long", [(None,), (1,), (2,), (3,), (3,)]), keys_df
    )
    assert "hashpartitioning" not in get_physical_plan(matched_df)
    assert_rows_equal(matched_df, [(1,), (3,), (3,)])


@pytest.mark.parametrize("text", ["short", "long" * 300], ids=len)
def test_lookup_table_is_broadcast_only_below_size_limit(
    spark, as_if_large, monkeypatch, text
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 1000)
    joined_df = joins.join_lookup(
        spark.range(2), table(spark, "id long, text string", [(1, text)]), "left"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (text == "short")
    assert_rows_equal(joined_df, [(0, None), (1, text)])


def test_join_rejects_invalid_arguments(spark):
    df = table(spark, "k int", [])
    for args in ([[]], [["k"], ["k", "k"]], [["missing"]], [["k"], None, "cross"]):
        with pytest.raises(ValueError):
            join(df, df, *args)
