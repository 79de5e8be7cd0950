"""Tests for semi and anti joins on document IDs when the ID set is too large to broadcast."""

import pytest

from tallyfold.llm import corpus
from tests.llm.support import documents
from tests.support import assert_rows_equal, largest_partition, table, with_settings


@pytest.mark.parametrize("hot_id", [None, 7])
def test_skewed_id_is_spread_across_partitions(spark, as_if_large, monkeypatch, hot_id):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    hot_rows = [(hot_id, f"text {n}") for n in range(600)]
    other_rows = [(n, None) for n in range(10, 50)]
    docs_df = documents(spark, hot_rows + other_rows)
    with with_settings(spark, {"spark.sql.shuffle.partitions": 8}):
        matched_df = corpus.semi_join_ids(
            docs_df, table(spark, "doc_id long", [(hot_id,), (hot_id,), (10,)])
        )
        unmatched_df = corpus.anti_join_ids(
            docs_df, table(spark, "doc_id long", [(10,)])
        )
        assert_rows_equal(matched_df, documents(spark, hot_rows + other_rows[:1]))
        assert_rows_equal(unmatched_df, documents(spark, hot_rows + other_rows[1:]))
        assert (
            max(map(largest_partition, (matched_df, unmatched_df))) < len(hot_rows) / 2
        )
