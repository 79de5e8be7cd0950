"""Tests for how archives of delivered files are partitioned for parsing."""

from tallyfold.sources.files import split_archive_lines, read_archives
from tallyfold.sources.lines import split_lines
from tests.support import (
    assert_rows_equal,
    largest_partition,
    get_physical_plan,
    with_settings,
)


def test_single_partition_archive_is_repartitioned_for_parsing(spark, large_tables):
    archive_df = read_archives(spark, large_tables, "invoice_files")
    lines_df = split_archive_lines(archive_df)
    assert largest_partition(archive_df) == archive_df.count()
    assert largest_partition(lines_df) < lines_df.count() / 2
    assert_rows_equal(lines_df, split_lines(archive_df))


def test_archive_with_enough_partitions_is_not_shuffled(spark, large_tables):
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        lines_df = split_archive_lines(
            read_archives(spark, large_tables, "invoice_files")
        )
        assert "Exchange" not in get_physical_plan(lines_df)
