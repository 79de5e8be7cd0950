"""Test that physical plans have the properties needed to scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tallyfold.plans import (
    changes,
    quality,
    reconciliation,
    report,
    reshaping,
    summaries,
)
from tallyfold.schemas import INVOICE_FILE_SCHEMA
from tallyfold.sources import delimited
from tallyfold.sources.tables import read_tables
from tests.support import get_physical_plan, write_files
from tests.worked_example import INVOICE_CSV


def test_report_scans_each_table_once_and_aggregates_before_join(
    spark, as_if_large, small_tables
):
    invoices_df, tiers_df = read_tables(spark, small_tables, "invoices", "tiers")
    plan = get_physical_plan(report.build_report(invoices_df, tiers_df))
    assert plan.count("FileScan") == 2
    assert plan.count("Expand") == 1
    assert "invoice_id" not in plan
    assert (
        plan.index("Expand")
        < plan.index("SortMergeJoin")
        < plan.index("partial_max(rating")
    )


@pytest.mark.parametrize(
    "query",
    [
        report.counterparty_wide_rating,
        report.top_counterparties,
        summaries.subtotals_chosen_sets,
        quality.report_control_totals,
        quality.cleaned_invoice_report,
        reconciliation.reconcile_tables,
        changes.retier_impact,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_broadcast_cross_join_or_single_partition(
    spark, as_if_large, small_tables, query
):
    plan = get_physical_plan(query(spark, small_tables))
    for forbidden in ("Python", "Arrow", "Broadcast", "Cartesian", "SinglePartition"):
        assert forbidden not in plan


@pytest.mark.parametrize("read", [delimited.read_by_position, delimited.read_by_header])
def test_small_files_are_parsed_without_shuffle_and_lines_split_once(
    spark, tmp_path, read
):
    parsed_df = read(
        spark, write_files(tmp_path, {"a.csv": INVOICE_CSV}), INVOICE_FILE_SCHEMA
    )
    plan = get_physical_plan(delimited.get_accepted_rows(parsed_df))
    assert "Exchange" not in plan
    assert plan.count("split(line") == 1


@pytest.mark.parametrize("read", [delimited.read_by_position, delimited.read_by_header])
def test_parser_codegen_stays_below_jit_method_size_limit(spark, tmp_path, read):
    parsed_df = read(
        spark, write_files(tmp_path, {"a.csv": INVOICE_CSV}), INVOICE_FILE_SCHEMA
    )
    with redirect_stdout(io.StringIO()) as explain_output:
        delimited.get_accepted_rows(parsed_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue())))
        < 8000
    )


def test_custom_predicate_is_pushed_down_to_scan(spark, small_tables):
    plan = get_physical_plan(reshaping.invoices_to_watch(spark, small_tables))
    assert "In(status" in plan.partition("PushedFilters")[2]


def test_top_n_applies_partial_limit_before_shuffle(spark, small_tables):
    plan = get_physical_plan(report.top_counterparties(spark, small_tables))
    assert "10, Partial" in plan and "PushedFilters: [In(status" in plan


def test_reconcile_multiplicity_uses_one_shuffle_and_no_join(spark, small_tables):
    plan = get_physical_plan(reconciliation.reconcile_multiplicity(spark, small_tables))
    assert plan.count("Exchange") == 1 and "Join" not in plan
