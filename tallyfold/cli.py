"""Command-line interface: ``python -m tallyfold COMMAND ...``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold import plans, streaming
from tallyfold.operators.compare import Reconciliation, reconcile
from tallyfold.plans import exports, file_reports, ingest, report
from tallyfold.plans.changes import InvoiceBook
from tallyfold.schemas import INVOICE_FILE_SCHEMA, TIERS_SCHEMA
from tallyfold.sources.delimited import RejectedLinesError
from tallyfold.sources.files import normalize_folder
from tallyfold.sources.publish import publish_csv, publish_table, require_disjoint_paths
from tallyfold.streaming.inbox import load_arrived

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if a strict job rejects a line; table differences still return 0."""
    args = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tallyfold").config(
        "spark.ui.enabled", False
    )
    try:
        args.pop("run")(builder.getOrCreate(), **args)
    except RejectedLinesError as error:
        print(f"Nothing was published. {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Query]:
    """Find all public functions taking ``(spark, data_dir)`` in ``plans`` and ``streaming``."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _report(
    spark: SparkSession,
    invoices: str,
    tiers: str,
    output: str,
    outer: bool,
    **options: bool,
) -> None:
    """Build the CSV report from folders of invoice and tier files."""
    report_fn = file_reports.run_outer_report if outer else file_reports.run_report
    report_fn(spark, invoices, tiers, output, as_table=False, **options)


def _table_report(
    spark: SparkSession, invoices: str, tiers: str, output: str, outer: bool
) -> None:
    """Build the report as a Parquet table from two Parquet tables."""
    require_disjoint_paths(spark, [output], [invoices, tiers])
    report.publish_report(
        spark.read.parquet(invoices), spark.read.parquet(tiers), output, outer
    )


def _compare(spark: SparkSession, first: str, second: str, output: str) -> None:
    """Write the rows found in only one of two CSV reports, and print both row counts."""
    require_disjoint_paths(spark, [output], [first, second])
    _write_differences(file_reports.compare_reports(spark, first, second), output)


def _reconcile(spark: SparkSession, left: str, right: str, output: str) -> None:
    """Write the rows found in only one of two Parquet tables, and print both row counts."""
    require_disjoint_paths(spark, [output], [left, right])
    _write_differences(
        reconcile(spark.read.parquet(left), spark.read.parquet(right)), output
    )


def _load(
    spark: SparkSession, folder: str, output: str, tier_files: bool, **options: bool
) -> None:
    """Load a folder of input files into a typed Parquet table."""
    ingest.load_files(
        spark,
        folder,
        output,
        TIERS_SCHEMA if tier_files else INVOICE_FILE_SCHEMA,
        **options,
    )


def _validate(spark: SparkSession, invoices: str, tiers: str, output: str) -> None:
    """Write the lines in the invoice and tier folders that a positional load would reject."""
    print(
        "failing lines:",
        ingest.validate_folders(spark, invoices, tiers, output).count(),
    )


def _infer_schema(spark: SparkSession, folder: str, output: str) -> None:
    """Write the merged schema of a folder of CSV files, and per-file schemas to OUTPUT.files."""
    require_disjoint_paths(spark, [output], [folder])
    publish_csv(
        ingest.infer_folder(spark, folder, f"{output.rstrip('/')}.files"), output
    )


def _normalize(spark: SparkSession, folder: str, output: str) -> None:
    """Copy a folder of text files, converting to Unix line endings."""
    normalize_folder(spark, folder, output)


def _export_csv(
    spark: SparkSession, table: str, output: str, single_file: bool
) -> None:
    """Write a Parquet table as quoted CSV."""
    require_disjoint_paths(spark, [output], [table])
    publish_csv(spark.read.parquet(table), output, single_file)


def _export_text(spark: SparkSession, table: str, output: str) -> None:
    """Write a Parquet table as unquoted comma-separated lines."""
    require_disjoint_paths(spark, [output], [table])
    exports.export_text(spark.read.parquet(table), output)


def _load_arrived(spark: SparkSession, inbox: str, folder: str) -> None:
    """Load the invoice files added to an inbox since the last run, each exactly once."""
    load_arrived(spark, inbox, folder)


def _open_book(spark: SparkSession, invoices: str, tiers: str, book: str) -> None:
    """Initialize an invoice store and its report from Parquet tables, for incremental updates."""
    require_disjoint_paths(spark, [book], [invoices, tiers])
    InvoiceBook(spark, book).create(
        spark.read.parquet(invoices), spark.read.parquet(tiers)
    )


def _apply_changes(spark: SparkSession, changes: str, book: str) -> None:
    """Merge a Parquet batch of changes into the invoice store at BOOK, and refresh its report."""
    InvoiceBook(spark, book).apply(spark.read.parquet(changes))


def _book_report(
    spark: SparkSession, book: str, output: str, single_file: bool
) -> None:
    """Write the current report of the invoice store at BOOK as CSV."""
    require_disjoint_paths(spark, [output], [book])
    file_reports.publish_report_csv(
        InvoiceBook(spark, book).read_report(), output, single_file
    )


def _query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query over a folder of tables, and write its result as Parquet."""
    require_disjoint_paths(spark, [output], [data_dir])
    publish_table(discover_queries()[name](spark, data_dir), output)


def _write_differences(result: Reconciliation, output: str) -> None:
    publish_csv(result.differences, output)
    for side, count in result.row_counts.items():
        print(f"{side}: {count} rows")


_FLAGS = {
    "outer": "keep unmatched invoices and tiers; files are then read by position",
    "strict": "fail on a rejected line and publish nothing",
    "single-file": "write one file instead of a folder of shards",
    "by-header": "read quoted CSV by its header names instead of by position",
    "tier-files": "the files hold tiers, not invoices",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfold")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, arg_spec: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arg_spec.split():
            if argument.startswith("--"):
                subparser.add_argument(
                    argument, action="store_true", help=_FLAGS[argument[2:]]
                )
            else:
                subparser.add_argument(argument)
        return subparser

    add_command(
        "report", _report, "invoices tiers output --outer --strict --single-file"
    )
    add_command("table-report", _table_report, "invoices tiers output --outer")
    add_command("compare", _compare, "first second output")
    add_command("reconcile", _reconcile, "left right output")
    add_command("load", _load, "folder output --by-header --tier-files --strict")
    add_command("validate", _validate, "invoices tiers output")
    add_command("infer-schema", _infer_schema, "folder output")
    add_command("normalize", _normalize, "folder output")
    add_command("export-csv", _export_csv, "table output --single-file")
    add_command("export-text", _export_text, "table output")
    add_command("load-arrived", _load_arrived, "inbox folder")
    add_command("open-book", _open_book, "invoices tiers book")
    add_command("apply-changes", _apply_changes, "changes book")
    add_command("book-report", _book_report, "book output --single-file")
    query_parser = add_command("query", _query, "")
    query_names = sorted(discover_queries())
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output")
    return parser
