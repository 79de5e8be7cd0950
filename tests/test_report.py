"""Test the report's business rules using the worked example."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tallyfold.plans import quality
from tallyfold.plans.report import build_report, publish_report
from tallyfold.schemas import INVOICES_SCHEMA, TIERS_SCHEMA
from tallyfold.sources.tables import read_tables
from tests.support import assert_rows_equal, table
from tests.worked_example import INVOICE_ROWS, REPORT_ROWS, TIER_ROWS


def build_report_with_extra_rows(
    spark, extra_invoices=(), extra_tiers=(), keep_unmatched=False
):
    extra_invoice_rows = [
        (99, *fields, Decimal(value)) for *fields, value in extra_invoices
    ]
    return build_report(
        table(spark, INVOICES_SCHEMA, [*INVOICE_ROWS, *extra_invoice_rows]),
        table(spark, TIERS_SCHEMA, [*TIER_ROWS, *extra_tiers]),
        keep_unmatched,
    )


def get_new_detail_rows(report_df):
    return set(report_df.filter("grain = 0").drop("grain").collect()) - set(REPORT_ROWS)


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_report_matches_worked_example(spark, keep_unmatched):
    assert_rows_equal(
        build_report_with_extra_rows(spark, keep_unmatched=keep_unmatched).drop(
            "grain"
        ),
        REPORT_ROWS,
    )


def test_integer_tiers_and_double_values_are_accepted(spark):
    invoices_df = table(spark, INVOICES_SCHEMA, INVOICE_ROWS).withColumn(
        "value", expr("double(value)")
    )
    tiers_df = table(spark, TIERS_SCHEMA, TIER_ROWS).withColumn(
        "tier", expr("int(tier)")
    )
    assert_rows_equal(build_report(invoices_df, tiers_df).drop("grain"), REPORT_ROWS)


@pytest.mark.parametrize(
    ("invoices", "tiers", "row"),
    [
        ([("L1", "C1", 9, "PEND", "7")], [], ("L1", "C1", "1", 9, 40, 0)),
        ([("L1", "C2", 1, "ARAP", "0")], [], ("L1", "C2", "2", 1, 0, 0)),
        ([], [("C1", "1")], ("L1", "C1", "1", 3, 80, 0)),
        (
            [("L9", "C1", 1, "ACCR", "0.10"), ("L9", "C1", 1, "ACCR", "0.20")],
            [],
            ("L9", "C1", "1", 1, 0, Decimal("0.30")),
        ),
    ],
    ids=[
        "rating of any status",
        "zero sum stays",
        "repeated tier multiplies",
        "exact cents",
    ],
)
def test_main_report_applies_business_rules(spark, invoices, tiers, row):
    assert get_new_detail_rows(
        build_report_with_extra_rows(spark, invoices, tiers)
    ) == {row}


def test_only_outer_report_keeps_unmatched_rows(spark):
    invoices = [
        ("L1", "C2", 9, "PEND", "7"),
        ("L1", "C9", 1, "ARAP", "7"),
        ("L1", None, 2, "ACCR", "3"),
    ]
    tiers = [("C7", "7"), (None, "8")]
    assert_rows_equal(
        build_report_with_extra_rows(spark, invoices, tiers).drop("grain"), REPORT_ROWS
    )
    assert get_new_detail_rows(
        build_report_with_extra_rows(spark, invoices, tiers, keep_unmatched=True)
    ) == {
        ("L1", "C2", "2", 9, 0, 0),
        ("L1", "C9", None, 1, 7, 0),
        ("L1", None, None, 2, 0, 3),
        (None, "C7", "7", None, 0, 0),
        (None, None, "8", None, 0, 0),
    }


def test_entity_named_total_is_distinct_from_subtotal(spark):
    report_df = build_report_with_extra_rows(spark, [("Total", "C1", 1, "ARAP", "2")])
    same_label_df = report_df.filter(
        "legal_entity = 'Total' AND counter_party = 'C1' AND tier = '1'"
    )
    assert_rows_equal(same_label_df.select("grain", "sum_arap"), [(0, 2), (4, 42)])


def test_missing_column_fails_before_publishing(spark, tmp_path):
    invoices_df = table(spark, INVOICES_SCHEMA, INVOICE_ROWS).drop("rating")
    with pytest.raises(ValueError, match="invoice table lacks the columns .'rating'."):
        publish_report(
            invoices_df, table(spark, TIERS_SCHEMA, TIER_ROWS), str(tmp_path / "report")
        )
    assert not list(tmp_path.iterdir())


def test_every_grain_sums_to_control_total(spark, small_tables):
    report_df = build_report(*read_tables(spark, small_tables, "invoices", "tiers"))
    grain_totals_df = report_df.groupBy("grain").agg(
        expr("double(sum(sum_arap + sum_accr))")
    )
    control_totals_df = quality.report_control_totals(spark, small_tables)
    expected = control_totals_df.filter("outcome = 'reported'").first().reported_value
    assert_rows_equal(grain_totals_df, [(grain, expected) for grain in range(7)])
