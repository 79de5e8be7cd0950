"""End-to-end CLI tests for the file-based jobs."""

import csv
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest

from tallyfold.cli import main
from tallyfold.plans import file_reports
from tallyfold.schemas import INVOICE_CHANGES_SCHEMA, INVOICES_SCHEMA, TIERS_SCHEMA
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    plans_of_writes,
    stop_after_writes,
    write_files,
    write_parquet,
)
from tests.worked_example import (
    INVOICE_CSV,
    INVOICE_HEADER,
    INVOICE_ROWS,
    REPORT_CSV_LINES,
    REPORT_HEADER,
    REPORT_ROWS,
    TIER_CSV,
    TIER_ROWS,
)

# Synthetic input file whose second invoice has a malformed value.
MALFORMED_LINE = "21,L1,C1,1,ARAP,ten"
DIRTY_CSV = f"{INVOICE_HEADER}\n20,L7,C1,2,ARAP,12345678901.5\n{MALFORMED_LINE}\n"


@pytest.fixture
def folders(spark, tmp_path):
    return [
        write_files(tmp_path / "invoices", {"january.csv": INVOICE_CSV}),
        write_files(tmp_path / "tiers", {"tiers.csv": TIER_CSV}),
    ]


def run(*args) -> int:
    return main(list(map(str, args)))


def read_data_lines(path: Path, expected_header: str = REPORT_HEADER) -> list[str]:
    lines = []
    for part_file in [path] if path.is_file() else sorted(path.glob("part-*")):
        header, *data_lines = part_file.read_text().splitlines()
        assert header == expected_header
        lines += data_lines
    return lines


@pytest.mark.parametrize("flags", [[], ["--outer"], ["--single-file", "--strict"]])
def test_report_from_folders(folders, tmp_path, flags):
    output = tmp_path / "report.csv"
    assert run("report", *folders, output, *flags) == 0
    assert output.is_file() == ("--single-file" in flags)
    assert sorted(read_data_lines(output)) == sorted(REPORT_CSV_LINES)


def test_report_quarantines_rejects_and_writes_fixed_point_amounts(
    spark, folders, tmp_path
):
    write_files(tmp_path / "invoices", {"late.csv": DIRTY_CSV})
    run("report", *folders, tmp_path / "report")
    assert "L7,C1,1,2,12345678901.50,0.00" in read_data_lines(tmp_path / "report")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report.rejects")),
        [(f"file:{tmp_path}/invoices/late.csv", 3, "bad_value", MALFORMED_LINE)],
    )


@pytest.mark.parametrize("command", ["report", "report --outer", "load"])
def test_strict_mode_writes_no_output_on_malformed_input(
    folders, tmp_path, capsys, command
):
    write_files(tmp_path / "invoices", {"late.csv": DIRTY_CSV})
    inputs = folders[:1] if command == "load" else folders
    assert run(*command.split(), *inputs, tmp_path / "out" / "result", "--strict") == 1
    assert "line 3" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_rerun_after_interruption_overwrites_entire_report(spark, folders, tmp_path):
    output = tmp_path / "report"
    write_files(output, {"part-left-over.csv": "half a line"})
    with stop_after_writes(2):
        file_reports.run_report(spark, *folders, str(output))
    file_reports.run_report(spark, *folders, str(output))
    assert sorted(read_data_lines(output)) == sorted(REPORT_CSV_LINES)


def test_failed_run_preserves_previous_report_and_rejects(spark, folders, tmp_path):
    output = tmp_path / "report"
    run("report", *folders, output)
    write_files(tmp_path / "invoices", {"late.csv": DIRTY_CSV})

    def assert_unchanged():
        assert sorted(read_data_lines(output)) == sorted(REPORT_CSV_LINES)
        assert spark.read.parquet(f"{output}.rejects").isEmpty()

    with mock.patch.object(
        file_reports, "write_csv", side_effect=OSError
    ), pytest.raises(OSError):
        run("report", *folders, output)
    assert_unchanged()
    for num_writes in (1, 3):
        with stop_after_writes(num_writes):
            run("report", *folders, output)
        assert_unchanged()


def test_load_and_compare_scan_each_input_once(spark, folders, tmp_path):
    write_files(tmp_path / "invoices", {"late.csv": DIRTY_CSV})
    with plans_of_writes() as plans:
        run("load", folders[0], tmp_path / "table")
    assert "".join(plans).count("FileScan binaryFile") == 1
    assert spark.read.parquet(str(tmp_path / "table")).columns == [
        "file",
        *INVOICES_SCHEMA.names,
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "table.rejects")),
        [(f"file:{tmp_path}/invoices/late.csv", 3, "bad_value", MALFORMED_LINE)],
    )

    report_dir = write_files(tmp_path / "report", {"a.csv": REPORT_HEADER})
    with plans_of_writes() as plans:
        plans.append(
            get_physical_plan(
                file_reports.compare_reports(spark, report_dir, report_dir).differences
            )
        )
    assert "".join(plans).count("FileScan csv") == 2


def test_infer_schema_merges_schemas_across_files(spark, tmp_path):
    contents = {
        "a": "n,x,n\n1,,a",
        "b": "n\n2",
        "old/c": "n,x\n2.5,y",
        "empty": "",
        "_hidden": "z",
    }
    run("infer-schema", write_files(tmp_path / "in", contents), tmp_path / "schema")
    header = "column_name,merged_type,usual_type,files,lacking_files,wider_files"
    merged_schema = sorted(read_data_lines(tmp_path / "schema", header))
    assert merged_schema == ["n,float,integer,3,1,1", "x,text,empty,2,2,1"]
    float_columns_df = spark.read.parquet(str(tmp_path / "schema.files")).filter(
        "inferred_type = 'float'"
    )
    assert_rows_equal(
        float_columns_df, [(f"file:{tmp_path}/in/old/c", 1, "n", "float", 1)]
    )


def test_output_path_must_not_overlap_input_paths(spark, folders, tmp_path):
    for output in (folders[0], f"{folders[1]}/report", str(tmp_path)):
        with pytest.raises(ValueError, match="overlaps"):
            file_reports.run_report(spark, *folders, output)


def test_reports_are_compared_by_column_position_and_value(spark, tmp_path, capsys):
    first = {
        "a.csv": "a,b,c,d,e,f\nL2,C1,1,3,7,0\nL1,C1,1,3,40,0\n",
        "b.csv": "a,b,c,d,e,f\nL1,,1,,1,0\n",
    }
    second = {"a.csv": f'{REPORT_HEADER}\nL1,"",1,,1.00,0.00\nL1,C1,1,3.0,4e1,0.00\n'}
    paths = write_files(tmp_path / "first", first), write_files(
        tmp_path / "second", second
    )
    assert run("compare", *paths, tmp_path / "differences") == 0
    assert capsys.readouterr().out == "first: 3 rows\nsecond: 2 rows\n"
    (part_file,) = (tmp_path / "differences").glob("part-*")
    rows = list(csv.DictReader(part_file.read_text().splitlines()))
    assert [(row["side"], row["legal_entity"]) for row in rows] == [("first", "L2")]

    self_comparison = file_reports.compare_reports(spark, paths[0], paths[0])
    assert self_comparison.differences.isEmpty() and self_comparison.row_counts == {
        "first": 3,
        "second": 3,
    }


def test_report_differences_are_sorted(spark, tmp_path):
    content = "\n".join([REPORT_HEADER, *reversed(REPORT_CSV_LINES)])
    full_report_dir = write_files(tmp_path / "full", {"a.csv": content})
    empty_report_dir = write_files(tmp_path / "empty", {"a.csv": REPORT_HEADER})
    differences = file_reports.compare_reports(
        spark, full_report_dir, empty_report_dir
    ).differences
    assert [row[1:4] for row in differences.collect()] == sorted(
        row[:3] for row in REPORT_ROWS
    )


def test_load_then_report_from_tables(spark, folders, tmp_path):
    run("load", folders[0], tmp_path / "invoice_table", "--by-header", "--strict")
    run("load", folders[1], tmp_path / "tier_table", "--tier-files")
    run(
        "table-report",
        tmp_path / "invoice_table",
        tmp_path / "tier_table",
        tmp_path / "report",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")).drop("grain"), REPORT_ROWS
    )


def test_validate_quarantines_invalid_lines(spark, folders, tmp_path, capsys):
    write_files(tmp_path / "invoices", {"late.csv": DIRTY_CSV})
    write_files(tmp_path / "tiers", {"more.csv": "header\r\rC7\r"})
    run("validate", *folders, tmp_path / "quarantine")
    assert capsys.readouterr().out == "failing lines: 3\n"
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("file"),
        [(3, "bad_value", MALFORMED_LINE), (2, "empty", ""), (3, "short", "C7")],
    )


def test_book_report_reflects_applied_changes(spark, tmp_path):
    change_time = datetime(2025, 1, 2, 12, tzinfo=UTC)
    tables = {
        "invoices": (INVOICES_SCHEMA, INVOICE_ROWS[1:]),
        "tiers": (TIERS_SCHEMA, TIER_ROWS),
        "changes": (
            INVOICE_CHANGES_SCHEMA,
            [(1, "insert", *INVOICE_ROWS[0], change_time, change_time)],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(tmp_path / name, schema, rows)
    run("open-book", tmp_path / "invoices", tmp_path / "tiers", tmp_path / "book")
    run("apply-changes", tmp_path / "changes", tmp_path / "book")
    run("book-report", tmp_path / "book", tmp_path / "report")
    assert sorted(read_data_lines(tmp_path / "report")) == sorted(REPORT_CSV_LINES)


def test_incremental_load_is_idempotent(spark, folders, tmp_path):
    for _ in range(2):
        run("load-arrived", folders[0], tmp_path / "job")
    assert spark.read.parquet(str(tmp_path / "job" / "invoices")).count() == len(
        INVOICE_ROWS
    )


def test_table_commands(spark, tmp_path, capsys):
    data_dir = tmp_path / "data"
    write_parquet(data_dir / "invoices.parquet", INVOICES_SCHEMA, INVOICE_ROWS)
    write_parquet(data_dir / "fewer.parquet", INVOICES_SCHEMA, INVOICE_ROWS[1:])
    write_parquet(data_dir / "tiers.parquet", TIERS_SCHEMA, [*TIER_ROWS, ("a,b", None)])
    lines = list(map(",".join, TIER_ROWS))

    run(
        "export-csv",
        data_dir / "tiers.parquet",
        tmp_path / "tiers.csv",
        "--single-file",
    )
    assert read_data_lines(tmp_path / "tiers.csv", "counter_party,tier") == [
        *lines,
        '"a,b",',
    ]
    run("export-text", data_dir / "tiers.parquet", tmp_path / "text")
    assert read_data_lines(tmp_path / "text", "counter_party,tier") == [
        *lines,
        "a,b,None",
    ]

    table_paths = data_dir / "invoices.parquet", data_dir / "fewer.parquet"
    assert run("reconcile", *table_paths, tmp_path / "gaps") == 0
    assert capsys.readouterr().out == "left: 18 rows\nright: 17 rows\n"

    run("query", "invoice_report_from_tables", data_dir, tmp_path / "report")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")).drop("grain"), REPORT_ROWS
    )
