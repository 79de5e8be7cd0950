"""End-to-end jobs that build CSV reports from input files and reconcile two such reports."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import DecimalType, StringType

from tallyfold.operators.columns import rename_columns, union_by_name
from tallyfold.operators.compare import Reconciliation, reconcile
from tallyfold.operators.ordering import sort_rows
from tallyfold.plans import report
from tallyfold.schemas import INVOICE_FILE_SCHEMA, TIERS_SCHEMA, make_schema
from tallyfold.sources import delimited
from tallyfold.sources.concurrent import run_concurrently
from tallyfold.sources.files import restore_deliveries
from tallyfold.sources.lines import small_file_packing
from tallyfold.sources.publish import (
    publish_csv,
    publish_together,
    rejects_path,
    require_disjoint_paths,
    write_csv,
)
from tallyfold.sources.scratch import materialize, scratch_path
from tallyfold.sources.tables import read_csv

log = logging.getLogger(__name__)

# CSV header names for the report's measure columns.
CSV_HEADINGS = {
    "max_rating": "max(rating by counterparty)",
    "sum_arap": "sum(value where status=ARAP)",
    "sum_accr": "sum(value where status=ACCR)",
}

# Reports from other tools may print 40 as 40.0, or a sum with floating-point noise. Parse every
# number to six decimal places so that they are compared numerically.
_REPORT_CSV_SCHEMA = make_schema(
    **dict.fromkeys(report.DIMENSIONS, StringType()),
    **dict.fromkeys(CSV_HEADINGS.values(), DecimalType(38, 6)),
)


def run_report(
    spark: SparkSession,
    invoice_folder: str,
    tier_folder: str,
    output: str,
    *,
    strict: bool = False,
    single_file: bool = False,
    as_table: bool = True,
) -> DataFrame | None:
    """Publish the main report as CSV, from quoted CSV input with columns matched by header.

    Rejected lines go to the table ``<output>.rejects``, which is published together with the
    report. With ``strict`` they raise ``RejectedLinesError`` instead, and nothing is published.
    With ``as_table``, the report is also materialized with its ``grain`` column and returned.
    """
    require_disjoint_paths(
        spark, [output, rejects_path(output)], [invoice_folder, tier_folder]
    )
    return _publish(
        delimited.read_by_header(spark, invoice_folder, INVOICE_FILE_SCHEMA),
        delimited.read_by_header(spark, tier_folder, TIERS_SCHEMA),
        output,
        keep_unmatched=False,
        strict=strict,
        single_file=single_file,
        as_table=as_table,
    )


def run_outer_report(
    spark: SparkSession,
    invoice_folder: str,
    tier_folder: str,
    output: str,
    *,
    strict: bool = False,
    single_file: bool = False,
    as_table: bool = True,
) -> DataFrame | None:
    """Like ``run_report``, but read unquoted files by column position and keep unmatched rows."""
    require_disjoint_paths(
        spark, [output, rejects_path(output)], [invoice_folder, tier_folder]
    )
    return _publish(
        delimited.read_by_position(spark, invoice_folder, INVOICE_FILE_SCHEMA),
        delimited.read_by_position(spark, tier_folder, TIERS_SCHEMA),
        output,
        keep_unmatched=True,
        strict=strict,
        single_file=single_file,
        as_table=as_table,
    )


def publish_report_csv(
    report_df: DataFrame, output: str, single_file: bool = False
) -> None:
    """Publish a report with its CSV header names, dropping the ``grain`` column."""
    publish_csv(_to_csv_columns(report_df), output, single_file)


def compare_reports(
    spark: SparkSession,
    first: str,
    second: str,
    names: tuple[str, str] = ("first", "second"),
) -> Reconciliation:
    """Compare two CSV reports by column position, ignoring headers, row order and partitioning.

    Differences are returned, sorted by side and dimensions, rather than raised as an error.
    """
    header_to_column = {header: name for name, header in CSV_HEADINGS.items()}

    def read_report(path: str) -> DataFrame:
        report_df = rename_columns(
            read_csv(spark, path, _REPORT_CSV_SCHEMA), header_to_column
        )
        return materialize(report_df, "report")

    result = reconcile(
        *run_concurrently(
            spark, lambda: read_report(first), lambda: read_report(second)
        ),
        names,
    )
    log.info("Report rows: %s", result.row_counts)
    differences = result.differences.withColumn(
        "max_rating", col("max_rating").cast("int")
    )
    return replace(
        result, differences=sort_rows(differences, ["side", *report.DIMENSIONS])
    )


def _to_csv_columns(report_df: DataFrame) -> DataFrame:
    return rename_columns(report_df.drop("grain"), CSV_HEADINGS)


def _publish(
    invoice_lines: DataFrame,
    tier_lines: DataFrame,
    output: str,
    keep_unmatched: bool,
    strict: bool,
    single_file: bool,
    as_table: bool,
) -> DataFrame | None:
    spark = invoice_lines.sparkSession
    # Each rejected line gets its own grouping key, so a single scan of the input yields both the
    # totals and the rejects.
    reject_key = when(col("reason").isNotNull(), struct(*delimited.REJECT_COLUMNS))
    totals = report.invoice_totals(
        invoice_lines, [*report.PAIR_KEYS, reject_key.alias("reject")]
    )
    tiers = report.count_tiers(
        tier_lines, [*TIERS_SCHEMA.names, reject_key.alias("reject")]
    )
    with small_file_packing(spark):
        steps = partial(materialize, totals, "invoice-totals"), partial(
            materialize, tiers, "tiers"
        )
        totals, tiers = run_concurrently(spark, *steps)

    is_reject = col("reject").isNotNull()
    rejects = union_by_name(
        df.filter(is_reject).select("reject.*") for df in (totals, tiers)
    )
    if strict:
        delimited.fail_on_rejects(rejects)

    totals, tiers = (df.filter(~is_reject).drop("reject") for df in (totals, tiers))
    report_df = report.add_subtotals(
        report.build_leaf_rows(totals, tiers, keep_unmatched)
    )
    if as_table:
        report_df = materialize(report_df, "report")

    def write_outputs(staging_dir: str) -> list[str]:
        csv_subpath, _ = run_concurrently(
            spark,
            lambda: write_csv(
                _to_csv_columns(report_df), f"{staging_dir}/report", single_file
            ),
            lambda: rejects.write.parquet(f"{staging_dir}/rejects"),
        )
        return [f"report/{csv_subpath}", "rejects"]

    publish_together(spark, [output, rejects_path(output)], write_outputs)
    return report_df if as_table else None


def invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main CSV report job on the archived input files."""
    input_dirs = restore_deliveries(spark, data_dir, "invoice_files", "tier_files")
    return report.with_double_sums(
        run_report(spark, *input_dirs, scratch_path(spark, "report"))
    )


def invoice_report_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outer-join CSV report job on the archived input files, keeping unmatched rows."""
    input_dirs = restore_deliveries(spark, data_dir, "invoice_files", "tier_files")
    return report.with_double_sums(
        run_outer_report(spark, *input_dirs, scratch_path(spark, "report"))
    )


def compare_report_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports from the same input files, read them back, and return the differences."""
    input_dirs = restore_deliveries(spark, data_dir, "invoice_files", "tier_files")
    inner_path = scratch_path(spark, "inner-report")
    outer_path = scratch_path(spark, "outer-report")
    with small_file_packing(spark):
        run_concurrently(
            spark,
            lambda: run_report(spark, *input_dirs, inner_path, as_table=False),
            lambda: run_outer_report(spark, *input_dirs, outer_path, as_table=False),
        )
    differences = compare_reports(
        spark, inner_path, outer_path, ("inner", "outer")
    ).differences
    return report.with_double_sums(differences)
