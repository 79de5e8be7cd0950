"""Test output publishing and scratch storage."""

import csv
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col

from tallyfold.plans.exports import export_csv
from tallyfold.sources import scratch
from tallyfold.sources.locations import Location
from tallyfold.sources.publish import (
    publish_csv,
    publish_table,
    publish_table_if_absent,
    publish_text,
)
from tests.support import assert_rows_equal, table, with_settings

# Synthetic strings that CSV writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    *[
        "a,b",
        'q"q',
        '"',
        '""',
        "back\\",
        '\\"',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\r",
        " pad ",
        "\t",
        " ",
    ],
    *["NA", "None", "null", "#x", "\0", "\N{ZERO WIDTH NO-BREAK SPACE}x", "\U00020bb7"],
    "x" * 50_000,
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, Decimal("9999999999999999.99"), text) for text in EDGE_CASE_STRINGS]
    schema = "`first (a=b)` string, amount decimal(18,2), last string"
    source_df = table(spark, schema, [*rows, (None, None, None), ("", Decimal(0), "")])
    round_trip_df = export_csv(source_df, str(tmp_path / "out"))
    assert_rows_equal(round_trip_df, [*rows, (None, None, None), (None, 0, None)])

    stdlib_records = []
    for part_file in (tmp_path / "out").glob("part-*"):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == source_df.columns
        stdlib_records += records
    expected = [[text, str(amount), text] for text, amount, _ in rows]
    assert sorted(stdlib_records) == sorted([*expected, ["", "", ""], ["", "0.00", ""]])


@pytest.mark.parametrize(("kind", "value"), [("string", "a"), ("int", 7)])
def test_single_column_csv_round_trip_preserves_nulls(spark, tmp_path, kind, value):
    rows = [(None,), (value,), (None,), (None,)]
    assert_rows_equal(
        export_csv(table(spark, f"only {kind}", rows), str(tmp_path / "out")), rows
    )


def test_empty_table_is_written_with_header(spark, tmp_path):
    empty_df = table(spark, "line string", [])
    publish_csv(empty_df, str(tmp_path / "one.csv"), single_file=True)
    publish_text(empty_df, str(tmp_path / "text"), "head")
    assert (tmp_path / "one.csv").read_text() == "line\n"
    assert [
        part_file.read_text() for part_file in (tmp_path / "text").glob("part-*")
    ] == ["head\n"]


def test_every_text_part_file_starts_with_header(spark, tmp_path):
    lines_df = spark.range(4, numPartitions=2).select(
        col("id").cast("string").alias("line")
    )
    publish_text(lines_df, str(tmp_path / "text"), "head")
    contents = sorted(
        part_file.read_text() for part_file in (tmp_path / "text").glob("part-*")
    )
    assert contents == ["head\n0\n1\n", "head\n2\n3\n"]


def test_overwrite_keeps_previous_output_in_history(spark, tmp_path):
    path = str(tmp_path / "out")
    original_df = publish_table(spark.range(3), path)
    assert_rows_equal(publish_table(original_df.filter("id > 1"), path), [(2,)])
    (previous_output_dir,) = (tmp_path / "_out.history").iterdir()
    assert_rows_equal(spark.read.parquet(str(previous_output_dir)), [(0,), (1,), (2,)])


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out [1]")
    publish_table(spark.range(2), path)
    with pytest.raises(Exception, match="broken"):
        publish_table(
            spark.range(9).filter(assert_true(col("id") < 8, "broken").isNull()), path
        )
    assert_rows_equal(publish_table_if_absent(spark.range(5), path), [(0,), (1,)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["out [1]"]


def test_location_handles_filesystem_root(spark):
    root = Location(spark, "file:///report").parent
    assert str(root / "a" / "b:c") == "file:/a/b:c"
    assert root.contains(root / "a") and not (root / "a").contains(root / "ab")


def test_scratch_data_is_written_to_shared_directory(spark, tmp_path):
    with with_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with with_settings(spark, {scratch.SHARED_FOLDER_SETTING: tmp_path}):
            materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_local_mode_does_not_require_shared_directory(spark):
    with (
        mock.patch.object(type(spark.conf), "get", return_value=None),
        mock.patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        mock.patch.object(
            spark.sparkContext, "setCheckpointDir"
        ) as mock_set_checkpoint_dir,
    ):
        path = scratch.scratch_path(spark, "numbers")
    assert Location(spark, path).parent.exists() and not mock_set_checkpoint_dir.called


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    unscoped_dir = get_data_dir(scratch.materialize(spark.range(3), "numbers"))
    with scratch.scratch_scope(spark):
        scoped_dir = get_data_dir(scratch.materialize(spark.range(3), "numbers"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_directory(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.scratch_path(session, "anything")
