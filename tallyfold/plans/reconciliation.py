"""Reconcile invoices against the ledger, which records them in a second system."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from tallyfold.functions.money import MONEY_TOTAL, as_doubles, nan_to_null, to_money
from tallyfold.operators import compare
from tallyfold.operators.columns import rename_columns
from tallyfold.operators.drilldown import find_affected_slices, drill_down
from tallyfold.operators.joins import anti_join
from tallyfold.operators.skew import repartition_with_salt
from tallyfold.operators.subtotals import (
    Measure,
    merge_aggregates,
    row_aggregates,
    compute_subtotals,
    sum_measure,
)
from tallyfold.plans.report import PAIR_KEYS
from tallyfold.schemas import LEDGER_TO_INVOICE_NAMES
from tallyfold.sources.scratch import materialize
from tallyfold.sources.tables import read_tables

log = logging.getLogger(__name__)

SIDES = ("invoices", "ledger")
CELL_KEYS = [*PAIR_KEYS, "status"]

_ROW_COUNT_NAMES = {"left_rows": "invoice_rows", "right_rows": "ledger_rows"}
_EXPLANATION_MEASURES = ["invoice_rows", "ledger_rows", "gap"]


def union_invoices_and_ledger(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union invoices and ledger entries, using the invoice column names and rounding to cents.

    Supports both batch and streaming DataFrames.
    """
    entries = rename_columns(ledger, LEDGER_TO_INVOICE_NAMES).withColumns(
        {"value": to_money(col("value")), "in_ledger": lit(True)}
    )
    return invoices.withColumn("in_ledger", lit(False)).unionByName(entries)


def side_measures(*total_names: str) -> dict[str, Measure]:
    """Return measures for each side's row count and the requested totals.

    The measures apply to the output of ``union_invoices_and_ledger``. The available totals are
    ``invoice_total``, ``ledger_total`` and ``gap`` (ledger total minus invoice total).
    """
    in_ledger = col("in_ledger")
    value = col("value")
    measures = {
        "invoice_rows": sum_measure((~in_ledger).cast("int")),
        "ledger_rows": sum_measure(in_ledger.cast("int")),
        "invoice_total": sum_measure(when(~in_ledger, value)),
        "ledger_total": sum_measure(when(in_ledger, value)),
        "gap": sum_measure(when(in_ledger, value).otherwise(-value)),
    }
    return {
        name: measures[name] for name in ("invoice_rows", "ledger_rows", *total_names)
    }


def is_unbalanced() -> Column:
    """Return whether the two sides' row counts or totals differ."""
    return (col("invoice_rows") != col("ledger_rows")) | (col("gap") != 0)


def _read_invoices_and_ledger(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "invoices", "ledger_entries")


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows present in only one of the two systems, with that system's row count."""
    result = compare.reconcile(*_read_invoices_and_ledger(spark, data_dir), SIDES)
    log.info("Rows compared: %s", result.row_counts)
    return result.differences


def invoices_not_in_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that have no ledger entry matching on every column."""
    return compare.rows_not_in(*_read_invoices_and_ledger(spark, data_dir))


def reconcile_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare occurrence counts per row, which also detects rows posted too many or too few times."""
    count_mismatches = compare.count_differences(
        *_read_invoices_and_ledger(spark, data_dir)
    )
    return count_mismatches.withColumnsRenamed(_ROW_COUNT_NAMES)


def reconcile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched fields per invoice ID, with a half-cent tolerance on the value."""
    invoices, ledger = _read_invoices_and_ledger(spark, data_dir)
    entries_with_id = ledger.dropna(subset="doc_no")
    return compare.field_differences(
        invoices, entries_with_id, ["invoice_id"], {"value": 0.005}, SIDES
    )


def reconcile_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells at every subtotal level whose row counts or totals differ between the systems."""
    total_names = ["invoice_total", "ledger_total"]
    return (
        compute_subtotals(
            union_invoices_and_ledger(*_read_invoices_and_ledger(spark, data_dir)),
            CELL_KEYS,
            side_measures(*total_names),
        )
        .withColumn("gap", col("ledger_total") - col("invoice_total"))
        .filter(is_unbalanced())
        .withColumns(as_doubles(*total_names, "gap"))
    )


def reconcile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the systems match for each counterparty, using one short fingerprint per side."""
    keys = ["counter_party"]
    fingerprints = [
        compare.fingerprints(side, keys)
        for side in compare.align(*_read_invoices_and_ledger(spark, data_dir))
    ]
    return compare.compare_fingerprints(*fingerprints, keys).withColumnsRenamed(
        {
            **_ROW_COUNT_NAMES,
            "left_print": "invoice_print",
            "right_print": "ledger_print",
        }
    )


def match_renumbered_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match invoices whose ID is not in the ledger one-to-one to entries with the same content.

    Only entries whose ``doc_no`` is null or matches no invoice are considered, and the rating is
    ignored. Rows with identical content are paired in ID order.
    """
    invoices, ledger = _read_invoices_and_ledger(spark, data_dir)
    invoice_amounts = invoices.drop("rating").withColumn(
        "amount", col("value").cast("double")
    )
    entries = ledger.select(
        "doc_no",
        col("entity").alias("legal_entity"),
        col("account").alias("counter_party"),
        "status",
        nan_to_null(col("amount")).alias("amount"),
    )
    unmatched_invoices = anti_join(
        invoice_amounts.dropna(subset="value"), ledger, ["invoice_id"], ["doc_no"]
    )
    unmatched_entries = anti_join(
        entries.dropna(subset="amount"), invoices, ["doc_no"], ["invoice_id"]
    )
    pairs = compare.pair_in_order(
        materialize(unmatched_invoices, "open-invoices"),
        materialize(unmatched_entries, "open-entries"),
        keys=[*CELL_KEYS, "amount"],
        left_order=["invoice_id", "value"],
        right_order=["doc_no"],
    )
    return pairs.select("invoice_id", "doc_no", *CELL_KEYS, "value")


def explain_differences(combined: DataFrame) -> DataFrame:
    """Return the few cells, at any subtotal level, that account for most of the discrepancy.

    Expects the output of ``union_invoices_and_ledger``. A leaf cell's discrepancy is the greater of
    its absolute gap and its absolute row count difference times the mean absolute amount. This
    covers rows with null amounts and prevents opposite errors from canceling out. Each output row
    excludes what earlier rows account for, and a final row holds the remainder.
    """
    leaves = materialize(
        combined.groupBy(*CELL_KEYS).agg(*row_aggregates(_leaf_measures())), "leaves"
    )
    row_count = col("invoice_rows") + col("ledger_rows")
    return _format_explanation(
        drill_down(
            leaves, CELL_KEYS, _discrepancy(leaves), row_count, _EXPLANATION_MEASURES
        )
    )


def explain_report_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and row count mismatches between invoices and the ledger in a few cells."""
    return explain_differences(
        union_invoices_and_ledger(*_read_invoices_and_ledger(spark, data_dir))
    )


def explain_migration_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all invoice slices, of any size, that a migration dropped, duplicated or modified.

    A slice is reported if most of its leaf cells have a discrepancy, as defined in
    ``explain_differences``. A single leaf cell qualifies if it has multiple invoices and most of
    them are mismatched. The last row holds the remaining isolated errors.
    """
    invoices, migrated = read_tables(spark, data_dir, "invoices", "migrated_ledger")
    ledger_names = {
        invoice_name: ledger_name
        for ledger_name, invoice_name in LEDGER_TO_INVOICE_NAMES.items()
    }
    combined = union_invoices_and_ledger(
        invoices, rename_columns(migrated, ledger_names)
    )
    measures = _leaf_measures()
    mismatch_count = count_if("_is_wrong")
    # Each invoice has about one row per side, so map-side aggregation would only widen the rows.
    leaves = (
        repartition_with_salt(combined, CELL_KEYS, ["invoice_id"], "_part")
        .groupBy(*CELL_KEYS, "_part", "invoice_id")
        .agg(*row_aggregates(measures))
        .withColumn("_is_wrong", is_unbalanced())
        .groupBy(*CELL_KEYS)
        .agg(
            *merge_aggregates(measures),
            ((mismatch_count > 1) & (2 * mismatch_count > count("*"))).alias(
                "_throughout"
            )
        )
    )
    leaves = materialize(leaves, "leaves")
    slices = find_affected_slices(
        leaves,
        CELL_KEYS,
        _discrepancy(leaves),
        col("_throughout"),
        _EXPLANATION_MEASURES,
    )
    return _format_explanation(slices)


def _leaf_measures() -> dict[str, Measure]:
    volume = sum_measure(F.abs("value"))
    amount_count = sum_measure(col("value").isNotNull().cast("int"))
    return {**side_measures("gap"), "_volume": volume, "_amounts": amount_count}


def _discrepancy(leaves: DataFrame) -> Column:
    volume, amount_count = leaves.agg(F.sum("_volume"), F.sum("_amounts")).first()
    row_weight = max(round(volume / amount_count), 1) if amount_count else 1
    weighted_count_diff = (
        F.abs(col("invoice_rows") - col("ledger_rows")).cast("decimal(18,0)")
        * row_weight
    )
    return greatest(F.abs("gap"), weighted_count_diff.cast(MONEY_TOTAL))


def _format_explanation(cells: DataFrame) -> DataFrame:
    return cells.withColumnRenamed("amount", "disagreement").withColumns(
        as_doubles("gap", "disagreement")
    )
