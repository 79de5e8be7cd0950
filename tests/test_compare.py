"""Tests for table reconciliation and drill-down into differences."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyfold.operators import compare, drilldown
from tallyfold.operators.subtotals import grain_to_dimensions
from tallyfold.plans import reconciliation
from tallyfold.plans.reconciliation_sql import UNBALANCED_CELLS
from tallyfold.schemas import INVOICES_SCHEMA, LEDGER_ENTRIES_SCHEMA
from tallyfold.sources.tables import read_tables
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    plans_of_writes,
    table,
    write_parquet,
)


def numbers(spark, values, schema="n int"):
    return table(spark, schema, [(value,) for value in values])


def test_row_matching_ignores_duplicate_counts(spark):
    left = numbers(spark, [1, 1, 2, 2, None])
    right = numbers(spark, [1.0, math.nan], "x double")
    result = compare.reconcile(left, right)
    assert result.row_counts == {"left": 5, "right": 2}
    assert_rows_equal(result.differences, [("left", 2, 5), ("left", 2, 5)])
    assert_rows_equal(compare.rows_not_in(left, right), [(2,), (2,)])
    assert_rows_equal(compare.count_differences(left, right), [(1, 2, 1), (2, 2, 0)])


def test_reconcile_rejects_mismatched_column_counts(spark):
    with pytest.raises(ValueError, match="align"):
        compare.reconcile(numbers(spark, []), table(spark, "a int, b int", []))


def test_field_differences(spark):
    schema = "id int, name string, amount double"
    left_rows = [(3, None, None), *[(row_id, "a", 1.0) for row_id in (1, 1, 2, 4, 5)]]
    right_rows = [
        (1, "a", 1.004),
        (2, "A", 1.006),
        (3, None, 0.0),
        (4, "a", 1.0),
        (4, "b", 1.0),
    ]
    assert_rows_equal(
        compare.field_differences(
            table(spark, schema, left_rows),
            table(spark, schema, right_rows),
            ["id"],
            {"amount": 0.005},
        ),
        [
            (2, "differs", ["name", "amount"]),
            (3, "differs", ["amount"]),
            (4, "ambiguous", []),
            (5, "only_left", []),
        ],
    )


def test_fingerprints_detect_differences_that_simple_checksums_miss(spark):
    cases = {
        "order": (
            [("a", "b", 1.0), ("c", "d", 0.0)],
            [("c", "d", -0.0), ("a", "b", 1.0)],
            True,
        ),
        "moved null": ([("a", None, 1.0)], [(None, "a", 1.0)], False),
        "empty text": ([("a", None, 1.0)], [("a", "", 1.0)], False),
        "moved letter": ([("ab", "c", 1.0)], [("a", "bc", 1.0)], False),
        "other twins": ([("a", "a", 1.0)] * 2, [("b", "b", 1.0)] * 2, False),
        "swapped": (
            [("a", "x", 1.0), ("b", "y", 1.0)],
            [("a", "y", 1.0), ("b", "x", 1.0)],
            False,
        ),
    }

    def compute_fingerprints(side):
        rows = [(name, *row) for name, case in cases.items() for row in case[side]]
        schema = "k string, a string, b string, v double"
        return compare.fingerprints(table(spark, schema, rows), ["k"])

    comparison_df = compare.compare_fingerprints(
        compute_fingerprints(0), compute_fingerprints(1), ["k"]
    )
    assert_rows_equal(
        comparison_df.select("k", "same"),
        [(name, case[2]) for name, case in cases.items()],
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_fingerprints_match_full_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    row_counts_by_party = defaultdict(lambda: (Counter(), Counter()))
    for side, df in enumerate(
        read_tables(spark, data_dir, "invoices", "ledger_entries")
    ):
        for *fields, value in df.collect():
            amount = None if value is None or math.isnan(value) else float(value)
            row_counts_by_party[fields[2]][side][(*fields, amount)] += 1

    result = reconciliation.reconcile_fingerprints(spark, data_dir)
    assert_rows_equal(
        result.selectExpr(
            "counter_party",
            "invoice_rows",
            "ledger_rows",
            "length(invoice_print)",
            "same",
        ),
        [
            (key, a.total(), b.total(), 64 if a else None, a == b)
            for key, (a, b) in row_counts_by_party.items()
        ],
    )


def test_drilldown_finds_injected_errors_at_correct_grain(spark, tmp_path):
    rng, invoices, ledger = Random(0), [], []
    for invoice_id in range(4000):
        entity = rng.choice(["L1", "L2", "L3", "L4", None])
        party = f"C{rng.randrange(400)}"
        status = rng.choice(["ARAP", "ACCR", "PAID"])
        invoices.append((invoice_id, entity, party, 1, status, Decimal(100)))
        if (entity, status) != (None, "ACCR"):
            ledger.append(
                (invoice_id, entity, party, 1, status, rng.choice([100.0, 100.01]))
            )
    ledger += [
        (None, "L2", "C7", 1, "ARAP", 15_000.0),
        (None, "L2", "C8", 1, "ARAP", 14_000.0),
    ]
    write_parquet(tmp_path / "invoices.parquet", INVOICES_SCHEMA, invoices)
    write_parquet(tmp_path / "ledger_entries.parquet", LEDGER_ENTRIES_SCHEMA, ledger)

    *steps, remainder = reconciliation.explain_report_differences(
        spark, str(tmp_path)
    ).collect()
    assert remainder[:5] == (4, 7, "Rest", "Rest", "Rest")
    assert {step[1:5]: step.gap > 0 for step in steps} == {
        (2, None, "Total", "ACCR"): False,
        (0, "L2", "C7", "ARAP"): True,
        (0, "L2", "C8", "ARAP"): True,
    }
    assert [step.step for step in steps] == [1, 2, 3]
    assert steps[-1].cumulative_share > 0.99


def explain_surplus_rows(spark, surplus_rows):
    statuses = ["ARAP", "ACCR", "PAID"]
    rows = [
        (n, f"L{n % 7}", f"C{n % 400}", 1, statuses[n % 3], 100) for n in range(4000)
    ]
    source_dfs = table(spark, INVOICES_SCHEMA, rows), table(
        spark, LEDGER_ENTRIES_SCHEMA, rows + surplus_rows
    )
    return reconciliation.explain_differences(
        reconciliation.union_invoices_and_ledger(*source_dfs)
    ).collect()


def test_surplus_rows_with_null_amounts_are_explained(spark):
    (step,) = explain_surplus_rows(spark, [(None, "L1", "C1", 1, "ACCR", None)] * 500)
    assert step[1:5] == (0, "L1", "C1", "ACCR")
    assert (step.ledger_rows - step.invoice_rows, step.gap, step.share) == (500, 0, 1)


def test_isolated_errors_are_reported_individually(spark):
    surplus_rows = [(None, "L1", f"C{n}", 1, "PAID", 900) for n in range(20)]
    *steps, remainder = explain_surplus_rows(spark, surplus_rows)
    assert {(step.grain, step.affected_cells) for step in steps} == {(0, 1)}
    assert len(steps) >= 16 and len(steps) + remainder.affected_cells == 20


def test_migration_errors_are_explained_by_coarse_slices(spark, medium_tables):
    *steps, _ = reconciliation.explain_migration_faults(spark, medium_tables).collect()
    assert steps[-1].cumulative_share >= 0.8
    assert any(step.affected_cells > max(20, step.finest_cells / 2) for step in steps)


def test_migration_drilldown_reports_every_affected_slice(spark, tmp_path):
    cells = product(
        ["L1", "L2", "L3", "L4", None], range(200), ["ARAP", "ACCR", "PAID"]
    )
    cells = [*cells, *[("L2", 150, "PAID")] * 3]
    isolated_cells = [("L1", 100, "ARAP"), ("L2", 101, "ACCR"), ("L3", 102, "PAID")]
    invoices, migrated = [], []
    for invoice_id, cell in enumerate(cells):
        entity, party, status = cell
        fields = (invoice_id, entity, f"C{party}", 1, status)
        invoices.append((*fields, Decimal(100)))
        is_altered = party < 25 or cell in [*isolated_cells, ("L2", 150, "PAID")]
        copies = 0 if entity is None else 2 if (entity, status) == ("L4", "ACCR") else 1
        migrated += [(*fields, Decimal("100.01" if is_altered else 100))] * copies
    write_parquet(tmp_path / "invoices.parquet", INVOICES_SCHEMA, invoices)
    write_parquet(tmp_path / "migrated_ledger.parquet", INVOICES_SCHEMA, migrated)

    *steps, remainder = reconciliation.explain_migration_faults(
        spark, str(tmp_path)
    ).collect()
    expected_slices = [
        (None, "Total", "Total"),
        ("L4", "Total", "ACCR"),
        ("L2", "C150", "PAID"),
    ]
    expected_slices += [("Total", f"C{party}", "Total") for party in range(25)]
    assert Counter(step[2:5] for step in steps) == Counter(expected_slices)
    assert remainder[:5] == (29, 7, "Rest", "Rest", "Rest")
    assert (
        remainder.affected_cells,
        remainder.disagreement,
        remainder.cumulative_share,
    ) == (3, 0.03, 1)
    assert sum(step.invoice_rows for step in [*steps, remainder]) == len(invoices)


def test_skewed_migration_drilldown_expands_grouping_sets_once(
    spark, as_if_large, tmp_path
):
    cells = [
        *product(["L1", "L2", None], range(9), ["ARAP", "ACCR"]),
        *[("L1", 0, "PAID")] * 300,
    ]
    invoices, migrated = [], []
    for invoice_id, (entity, party, status) in enumerate(cells):
        fields = (invoice_id, entity, f"C{party}", 1, status)
        is_altered = entity is None or (status == "PAID" and invoice_id % 3 > 0)
        invoices.append((*fields, Decimal(100)))
        migrated.append((*fields, Decimal(100 + is_altered)))
    write_parquet(tmp_path / "invoices.parquet", INVOICES_SCHEMA, invoices)
    write_parquet(tmp_path / "migrated_ledger.parquet", INVOICES_SCHEMA, migrated)

    with plans_of_writes() as plans:
        steps = reconciliation.explain_migration_faults(spark, str(tmp_path))
    assert_rows_equal(
        steps.select(*reconciliation.CELL_KEYS, "invoice_rows", "gap"),
        [(None, "Total", "Total", 18, 18), ("L1", "C0", "PAID", 300, 200)],
    )
    assert sum("Expand" in plan for plan in plans) == 1
    assert not any("SortMergeJoin" in plan for plan in plans)


@pytest.mark.parametrize("limit", [10**6, 0])
def test_overlapping_slice_is_found_in_later_pass(spark, monkeypatch, limit):
    monkeypatch.setattr(drilldown, "MAX_LOOKUP_BYTES", limit)
    grid = {None: "01111", "b": "10000", "c": "10000", "d": "00001"}
    rows = [
        (key, n, int(flag))
        for key, flags in grid.items()
        for n, flag in enumerate(flags)
    ]
    leaves = table(spark, "x string, y int, faults int", rows)
    steps = drilldown.find_affected_slices(
        leaves, ["x", "y"], col("faults"), lit(False)
    )
    assert_rows_equal(
        steps.select("step", "x", "y", "finest_cells", "affected_cells"),
        [(1, None, "Total", 5, 4), (2, "Total", "0", 3, 2), (3, "Rest", "Rest", 12, 1)],
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables", "empty_tables"])
def test_drilldown_steps_sum_to_total_without_double_counting(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:
        leaves = connection.sql(f"FROM ({UNBALANCED_CELLS}) WHERE grain = 0")
        leaves = [dict(zip(leaves.columns, row)) for row in leaves.fetchall()]
    combined_df = reconciliation.union_invoices_and_ledger(
        *read_tables(spark, data_dir, "invoices", "ledger_entries")
    )
    amounts = [
        abs(value) for (value,) in combined_df.select("value").dropna().collect()
    ]
    mean_abs_amount = round(sum(amounts) / max(len(amounts), 1))

    def compute_disagreement(leaf):
        return max(
            abs(leaf["gap"]),
            abs(leaf["invoice_rows"] - leaf["ledger_rows"]) * mean_abs_amount,
        )

    total_disagreement = sum(map(compute_disagreement, leaves))

    steps = reconciliation.explain_report_differences(spark, data_dir).collect()
    for step in steps:
        dimensions = grain_to_dimensions(step.grain, reconciliation.CELL_KEYS)
        slice_leaves = [
            leaf
            for leaf in leaves
            if all(leaf[name] == step[name] for name in dimensions)
        ]
        leaves = [leaf for leaf in leaves if leaf not in slice_leaves]
        assert step.disagreement == pytest.approx(
            sum(map(compute_disagreement, slice_leaves))
        )
        assert step.affected_cells == len(slice_leaves)
        assert step.share == pytest.approx(step.disagreement / total_disagreement)
    assert not leaves and len(steps) <= 21
    assert (
        sum(step.disagreement for step in steps if step.grain < 7)
        >= 0.8 * total_disagreement
    )
    assert sum(step.share for step in steps) == pytest.approx(
        1 if total_disagreement else 0
    )
