"""Test that user-defined Python row functions match the equivalent column expressions."""

from pyspark.sql.functions import count, expr

from tallyfold.operators import rows
from tallyfold.plans import reshaping
from tallyfold.sources.tables import read_table
from tests.support import assert_rows_equal, largest_partition, table


def test_map_records_preserves_nulls_and_precision(spark, awkward_tables):
    def add_weighted_value(invoice):
        value = invoice["value"]
        rating = invoice["rating"]
        return {
            **invoice,
            "weighted_value": None if None in (value, rating) else value * rating,
        }

    expected_df = reshaping.weighted_invoices(spark, awkward_tables)
    invoices_df = read_table(spark, awkward_tables, "invoices")
    assert_rows_equal(
        rows.map_records(invoices_df, add_weighted_value, expected_df.schema),
        expected_df,
    )


def test_filter_records_matches_native_query(spark, awkward_tables):
    def meets_watchlist_criteria(invoice):
        is_large = abs(invoice["value"] or 0) >= 1000
        return (
            invoice["status"] in ("ARAP", "ACCR")
            and (invoice["rating"] or 0) >= 6
            and is_large
        )

    filtered_df = rows.filter_records(
        read_table(spark, awkward_tables, "invoices"), meets_watchlist_criteria
    )
    assert_rows_equal(filtered_df, reshaping.invoices_to_watch(spark, awkward_tables))


def test_flat_map_records_matches_native_query(spark, awkward_tables):
    legs_by_status = {"ARAP": {"debit": 1, "credit": -1}, "ACCR": {"accrual": 1}}

    def generate_postings(invoice):
        if invoice["value"] is not None:
            for leg, sign in legs_by_status.get(invoice["status"], {}).items():
                yield {**invoice, "leg": leg, "amount": sign * invoice["value"]}

    expected_df = reshaping.invoice_postings(spark, awkward_tables)
    invoices_df = read_table(spark, awkward_tables, "invoices")
    assert_rows_equal(
        rows.flat_map_records(invoices_df, generate_postings, expected_df.schema),
        expected_df,
    )


def test_filter_equals_is_exact_and_null_safe(spark):
    statuses_df = table(
        spark, "status string", [("ARAP",), ("arap",), ("ARAP ",), (None,)]
    )
    assert_rows_equal(rows.filter_equals(statuses_df, "status", "ARAP"), [("ARAP",)])
    assert_rows_equal(rows.filter_equals(statuses_df, "status", None), [(None,)])


def test_deduplicate_within_batches_keeps_every_key(spark):
    duplicates_df = spark.range(30_000, numPartitions=1).select(
        expr("nullif(least(id, 3), 0) AS key")
    )
    deduplicated_df = rows.deduplicate_within_batches(duplicates_df, "key")
    assert_rows_equal(deduplicated_df, [(None,), (1,), (2,), (3,), (3,), (3,)])


def test_repeat_rows_distributes_large_counts_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(rows, "_COPIES_PER_CHUNK", 100)
    counts = [("many", 5001), ("even", 200), ("one", 1)]
    repeated_df = rows.repeat_rows(
        table(spark, "k string, n long", [*counts, ("none", 0)]), "n"
    )
    assert_rows_equal(repeated_df.groupBy("k").agg(count("*")), counts)
    assert largest_partition(repeated_df) < 2500
