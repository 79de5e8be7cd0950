"""Test incremental batch updates and crash recovery for stored tables and reports."""

from datetime import UTC, datetime
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyfold import settings
from tallyfold.plans.changes import InvoiceBook, invoice_table, tier_table
from tallyfold.plans.report import build_report
from tallyfold.schemas import (
    INVOICE_CHANGES_SCHEMA,
    INVOICES_SCHEMA,
    TIER_CHANGES_SCHEMA,
    TIERS_SCHEMA,
)
from tallyfold.sources.stored import KeyedTable
from tests.support import (
    assert_rows_equal,
    plans_of_writes,
    stop_after_writes,
    table,
    with_settings,
)
from tests.worked_example import INVOICE_ROWS, REPORT_ROWS, TIER_ROWS


def day_to_timestamp(day: int | None) -> datetime | None:
    return day and datetime(2025, 1, day, tzinfo=UTC)


def update(change_id, day, invoice_id, entity="L1", party="C1", rating=1, value=1):
    fields = (invoice_id, entity, party, rating, "ARAP", Decimal(value))
    return (change_id, "update", *fields, day_to_timestamp(day), day_to_timestamp(28))


def delete(change_id, day, invoice_id):
    return (
        change_id,
        "delete",
        invoice_id,
        *[None] * 5,
        day_to_timestamp(day),
        day_to_timestamp(28),
    )


@pytest.mark.parametrize(
    ("compact_at", "folders"), [(10**6, {"base", "1-4", "5-6"}), (0, {"base-6"})]
)
def test_keyed_table_compacts_batches_and_keeps_all_versions_readable(
    spark, tmp_path, compact_at, folders
):
    schema = StructType.fromDDL("k int, v int")
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["k"])
    rng = Random(0)
    snapshots = [{key: 0 for key in [None, *range(6)]}]
    keyed_table.create(table(spark, schema, snapshots[0].items()))
    compaction_conf = {
        settings.BATCHES_PER_MERGE.key: 2,
        settings.COMPACT_AT_PERCENT.key: compact_at,
    }
    with with_settings(spark, compaction_conf):
        for version in range(1, 7):
            keys = rng.sample([None, *range(9)], 3)
            batch = {key: rng.choice([None, version]) for key in keys}
            keyed_table.replace(
                version, table(spark, schema, batch.items()), col("v").isNull()
            )
            snapshots.append(snapshots[-1] | batch)

    for version, snapshot in enumerate(snapshots):
        assert_rows_equal(
            keyed_table.read(version),
            [item for item in snapshot.items() if item[1] is not None],
        )
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == folders


def test_small_batch_prunes_files_and_does_not_rewrite_base(
    spark, as_if_large, tmp_path
):
    def count_base_files(df):
        return sum("/base/" in path for path in df.inputFiles())

    invoices = invoice_table(spark, str(tmp_path / "my [book]"))
    invoices.create(
        table(spark, INVOICES_SCHEMA, [(n, *INVOICE_ROWS[0][1:]) for n in range(2000)])
    )
    for invoice_id in (7, 1234):
        invoices.merge(
            table(
                spark,
                INVOICE_CHANGES_SCHEMA,
                [update(invoice_id, 1, invoice_id), delete(1, 1, -1)],
            )
        )
    _, replaced_df = invoices.effect(2)
    assert_rows_equal(replaced_df.select("invoice_id"), [(1234,)])
    assert (
        count_base_files(replaced_df) == 1 and count_base_files(invoices.read()) >= 40
    )


def test_large_batch_is_written_sorted_in_single_pass(spark, as_if_large, tmp_path):
    invoices = [
        (n, f"L{n % 3}", f"C{n % 100}", n % 7, "ARAP", Decimal(n)) for n in range(400)
    ]
    tiers_df = table(
        spark, TIERS_SCHEMA, [(f"C{n % 90}", str(n % 4)) for n in range(200)]
    )
    changes = [
        update(n, 1, n, party=f"C{n}") if n % 2 else delete(n, 1, n) for n in range(80)
    ]
    store = InvoiceBook(spark, str(tmp_path))
    with with_settings(spark, {"spark.tallyfold.bytesPerRange": 100}):
        store.create(table(spark, INVOICES_SCHEMA, invoices), tiers_df)
        with plans_of_writes() as plans:
            store.apply(table(spark, INVOICE_CHANGES_SCHEMA, changes))

    # Nine writes: four tables, a file manifest for each, and the counterparties affected by the batch.
    assert len(plans) == 9
    assert not any("rangepartitioning" in plan for plan in plans)
    (report_plan,) = [plan for plan in plans if "copies" in plan]
    assert "Exchange" not in report_plan.partition("SortMergeJoin")[0]
    assert_rows_equal(
        store.read_report(), build_report(store.invoices.read(), tiers_df)
    )

    stored_df = spark.read.parquet(f"{tmp_path}/report/rows/batches/1-1").filter(
        "grain IS NOT NULL"
    )
    file_stats = (
        stored_df.groupBy("_metadata.file_name")
        .agg(F.min("_slot"), F.max("_slot"))
        .collect()
    )
    slot_ranges = sorted(stats[1:] for stats in file_stats)
    assert len(slot_ranges) > 4 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(slot_ranges)
    )


def test_versions_are_immutable_and_sequential(spark, tmp_path):
    schema = StructType.fromDDL("k int, v int")
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["k"])
    assert_rows_equal(keyed_table.read(), [])
    keyed_table.replace(1, table(spark, schema, [(1, 1)]))
    keyed_table.replace(1, table(spark, schema, [(1, 2)]))
    keyed_table.create(table(spark, schema, [(2, 2)]))
    assert_rows_equal(keyed_table.read(), [(1, 1)])
    with pytest.raises(ValueError, match="cannot follow"):
        keyed_table.replace(3, table(spark, schema, [(1, 3)]))


def test_merge_ignores_stale_and_duplicate_changes(spark, at_any_size, tmp_path):
    invoices = invoice_table(spark, str(tmp_path))
    invoices.create(table(spark, INVOICES_SCHEMA, INVOICE_ROWS[:3] * 2))
    newer_changes_df = table(
        spark, INVOICE_CHANGES_SCHEMA, [delete(5, 9, 1), update(6, 9, 2, value=6)]
    )
    older_changes = [
        update(7, 8, 1),
        update(4, 9, 2),
        update(8, None, 2),
        update(9, None, 77, value=9),
    ]
    for batch_df in [
        newer_changes_df,
        table(spark, INVOICE_CHANGES_SCHEMA, older_changes),
    ] * 2:
        invoices.merge(batch_df)
    assert_rows_equal(
        invoices.read(),
        [
            (2, "L1", "C1", 1, "ARAP", 6, 6),
            (77, "L1", "C1", 1, "ARAP", 9, 9),
            *[(*INVOICE_ROWS[2], None)] * 2,
        ],
    )
    assert all(df.isEmpty() for df in invoices.effect(3))


def test_deleted_tier_stays_deleted_after_crash(spark, tmp_path):
    tiers = tier_table(spark, str(tmp_path))
    tiers.create(table(spark, TIERS_SCHEMA, TIER_ROWS[:2]))
    deletion_df = table(
        spark, TIER_CHANGES_SCHEMA, [(1, "C1", None, day_to_timestamp(9))]
    )
    with stop_after_writes(1):
        tiers.merge(deletion_df)
    tiers.merge(deletion_df)
    tiers.merge(
        table(spark, TIER_CHANGES_SCHEMA, [(2, "C1", "5", day_to_timestamp(8))])
    )
    assert_rows_equal(tiers.read(), [("C2", "2", None)])


def test_stored_report_matches_full_rebuild_after_crash_recovery(spark, tmp_path):
    tiers_df = table(spark, TIERS_SCHEMA, TIER_ROWS)

    def open_store() -> InvoiceBook:
        store = InvoiceBook(spark, str(tmp_path))
        store.create(table(spark, INVOICES_SCHEMA, INVOICE_ROWS), tiers_df)
        return store

    with stop_after_writes(3):
        open_store()
    with pytest.raises(ValueError, match="no complete book"):
        InvoiceBook(spark, str(tmp_path)).apply(
            table(spark, INVOICE_CHANGES_SCHEMA, [delete(9, 9, 1)])
        )
    assert_rows_equal(open_store().read_report().drop("grain"), REPORT_ROWS)

    lower_max_ratings_batch = [delete(1, 2, 4), update(2, 2, 16, party="C3", rating=1)]
    clear_tier_batch = [delete(3, 2, 2), delete(4, 2, 8)]
    reassign_invoice_batch = [
        update(5, 3, 11, entity="L9", party="C6", rating=8, value=3)
    ]
    with with_settings(spark, {settings.BATCHES_PER_MERGE.key: 2}):
        for changes in (
            lower_max_ratings_batch,
            clear_tier_batch,
            reassign_invoice_batch,
        ):
            with stop_after_writes(2):
                open_store().apply(table(spark, INVOICE_CHANGES_SCHEMA, changes))
            assert_rows_equal(open_store().read_report().drop("grain"), REPORT_ROWS)
        store = open_store()
        store.apply(table(spark, INVOICE_CHANGES_SCHEMA, reassign_invoice_batch))

    report_rows = store.read_report().collect()
    assert_rows_equal(build_report(store.invoices.read(), tiers_df), report_rows)
    assert (3, "L1", "Total", "Total", 5, 41, 100) in report_rows
    assert "2" not in {row.tier for row in report_rows}
