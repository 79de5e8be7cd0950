"""Tests for the queries with the most business rules, using synthetic rows and hand-computed results."""

from datetime import UTC, datetime

import pytest

from tallyfold import schemas
from tallyfold.plans import (
    changes,
    history,
    ingest,
    ownership,
    quality,
    reconciliation,
    report,
)
from tests.support import assert_rows_equal, stop_after_writes, table, write_parquet

JANUARY, FEBRUARY, APRIL = (
    datetime(2025, month, 15, tzinfo=UTC) for month in (1, 2, 4)
)

INVOICES = [
    (1, "L1", "A", 2, "ARAP", 10),
    (1, "L1", "A", 2, "ARAP", 10),
    (2, "L1", "B", 3, "ACCR", 30),
    (2, "L2", "B", 8, "PAID", 7),
    (3, "L1", " a", 5, "arap", 4),
    (4, None, "A", 9, "ARAP", 100),
    (5, "Total", "C", None, "ARAP", None),
    (6, "", "b", 1, "ARAP", -6),
]
CHANGES = [
    (1, "delete", 1, None, None, None, None, None, APRIL, APRIL),
    (2, "update", 1, "L1", "A", 2, "ARAP", 15, JANUARY, APRIL),
    (3, "insert", 7, "L1", "B", 1, "ACCR", 5, JANUARY, APRIL),
    (4, "update", 4, None, "A", 9, "ARAP", 90, None, APRIL),
]
TABLES = {
    "invoices": (schemas.INVOICES_SCHEMA, INVOICES),
    "invoice_changes": (schemas.INVOICE_CHANGES_SCHEMA, CHANGES * 2),
    "tiers": (
        schemas.TIERS_SCHEMA,
        [
            ("A", "1"),
            ("B", "1"),
            ("B", "1"),
            ("C", "2"),
            ("C", "10"),
            ("D", "3"),
            ("b", None),
        ],
    ),
    "tier_changes": (
        schemas.TIER_CHANGES_SCHEMA,
        [(1, "A", "4", FEBRUARY), (2, "A", "5", JANUARY)]
        + [(3, "B", "2", None), (4, "B", None, None)],
    ),
    "ledger_entries": (
        schemas.LEDGER_ENTRIES_SCHEMA,
        [
            *INVOICES[:2],
            (2, "L1", "B", 3, "ACCR", 30.004),
            (2, "L2", "B", 8, "PAID", 7.005),
        ]
        + INVOICES[4:],
    ),
    "counterparty_owners": (
        schemas.COUNTERPARTY_OWNERS_SCHEMA,
        [("A", "B"), ("B", "Z"), ("B", "G")],
    ),
    "invoice_files": (
        schemas.ARCHIVE_TABLE_SCHEMA,
        [
            (1, APRIL, 'n,"x,y",z\n1,2\n-3,.5e1,\n1,2,3,4\n"open,a\n'),
            (2, APRIL, ""),
            (3, APRIL, "n\r\n 1\r\n"),
            (4, APRIL, "\ufeffn\r 1\r"),
        ],
    ),
    "tier_files": (schemas.ARCHIVE_TABLE_SCHEMA, [(1, APRIL, "n\n 1\n")]),
}


def build_expected_report(entity, counterparty, tier, *measures):
    """Return the seven expected report rows: one detail row and its six subtotals."""
    dimension_values = entity, counterparty, tier
    return [
        (
            grain,
            *[
                "Total" if grain & bit else value
                for value, bit in zip(dimension_values, (4, 2, 1))
            ],
            *measures,
        )
        for grain in range(7)
    ]


EXPECTED = {
    quality.tier_coverage: [
        ("A", 3, 1, 1, "ok"),
        ("B", 2, 2, 1, "repeated"),
        ("C", 1, 2, 2, "conflicting"),
        ("D", 0, 1, 1, "no_invoices"),
        (" a", 1, 0, 0, "no_tier"),
        ("b", 1, 0, 0, "no_tier"),
    ],
    quality.repeated_invoices: [(1, 2, 1, 10), (2, 2, 2, 0)],
    quality.misspelt_counterparties: [(" a", "A", 1, 0), ("b", "B", 1, -6)],
    quality.profile_invoices: [
        ("invoice_id", 8, 0, 6, 0, 0, 0, "1", "6"),
        ("legal_entity", 8, 1, 4, 1, 0, 1, "", "Total"),
        ("counter_party", 8, 0, 5, 0, 1, 0, " a", "b"),
        ("rating", 8, 1, 6, 0, 0, 0, "1", "9"),
        ("status", 8, 0, 4, 0, 0, 0, "ACCR", "arap"),
        ("value", 8, 1, 6, 0, 0, 0, "-6.00", "100.00"),
    ],
    quality.cleaned_invoice_report: [
        *[
            row
            for row in build_expected_report("L1", "A", "1", 5, 14, 0)
            if not row[0] & 2
        ],
        *[
            row
            for row in build_expected_report("L1", "B", "1", 3, 0, 30)
            if not row[0] & 2
        ],
        *[
            row
            for row in build_expected_report("L1", None, "1", 5, 14, 30)
            if row[0] & 2
        ],
        *build_expected_report("TOTAL", "C", "10", None, 0, 0),
    ],
    report.counterparty_wide_rating: [
        ("L1", "A", "1", 2, 20, 0, 9),
        ("L1", "B", "1", 3, 0, 60, 8),
        ("Total", "C", "2", None, 0, 0, None),
        ("Total", "C", "10", None, 0, 0, None),
    ],
    report.top_counterparties: [
        ("L1", "1", 1, "B", 60, 0.75),
        ("L1", "1", 2, "A", 20, 0.25),
        ("Total", "2", 1, "C", 0, None),
        ("Total", "10", 1, "C", 0, None),
    ],
    changes.retier_impact: [
        ("1", "4", 1, 120, 0),
        ("1", None, 1, 0, 30),
        ("10", "10", 1, 0, 0),
        (None, None, 2, -6, 0),
    ],
    reconciliation.reconcile_subtotals: [
        row if row[0] != 5 else (5, "Total", "B", "Total", 2, 2, 37, 37.01, 0.01)
        for row in build_expected_report("L2", "B", "PAID", 1, 1, 7, 7.01, 0.01)
    ],
    ownership.company_group_report: {
        *build_expected_report("L1", "G", "1", 3, 20, 60),
        *build_expected_report("Total", "C", "2", None, 0, 0),
        *build_expected_report("Total", "C", "10", None, 0, 0),
    },
    ingest.infer_file_schemas: [
        ("invoice_files", 1, 1, "n", "integer", 2),
        ("invoice_files", 1, 2, "x,y", "float", 2),
        ("invoice_files", 1, 3, "z", "empty", 0),
        ("invoice_files", 3, 1, "n", "text", 1),
        ("invoice_files", 4, 1, "n", "text", 1),
        ("tier_files", 1, 1, "n", "text", 1),
    ],
    ingest.repeated_deliveries: [("invoice_files", 4, 3, 2)],
    history.balance_roll_forward: [
        (month.date().replace(day=1), *values)
        for month, *values in [
            (JANUARY, "L1", "ARAP", 20, 0, -5, 0, 15),
            (APRIL, "L1", "ARAP", 15, 0, 0, -15, 0),
            (JANUARY, "L1", "ACCR", 30, 5, 0, 0, 35),
            (APRIL, "L1", "ACCR", 35, 0, 0, 0, 35),
            *[(month, None, "ARAP", 90, 0, 0, 0, 90) for month in (JANUARY, APRIL)],
            *[(month, "Total", "ARAP", 0, 0, 0, 0, 0) for month in (JANUARY, APRIL)],
            *[(month, "", "ARAP", -6, 0, 0, 0, -6) for month in (JANUARY, APRIL)],
        ]
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, (schema, rows) in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, tables, query):
    assert_rows_equal(query(spark, tables), EXPECTED[query])


def test_history_merges_late_arriving_change_after_crash(spark, tmp_path):
    invoice_history = history.InvoiceHistory(spark, str(tmp_path))
    invoice_history.create(table(spark, schemas.INVOICES_SCHEMA, INVOICES[:2]))
    with stop_after_writes(1):
        invoice_history.merge(table(spark, schemas.INVOICE_CHANGES_SCHEMA, CHANGES[:1]))
    invoice_history.merge(table(spark, schemas.INVOICE_CHANGES_SCHEMA, CHANGES[:2]))
    assert_rows_equal(
        invoice_history.read().selectExpr(
            "value", "change_id", "ended_by", "month(valid_to)"
        ),
        [(10, None, 2, 1), (10, None, 2, 1), (15, 2, 1, 4)],
    )
