"""Reshape tables for downstream jobs. None of these queries aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct, when
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyfold.functions.columns import evaluate_once
from tallyfold.functions.text import fully_matches, plain_fields
from tallyfold.operators import columns, rows
from tallyfold.operators.ordering import number_rows
from tallyfold.schemas import (
    INVOICE_FILE_SCHEMA,
    INVOICES_SCHEMA,
    LEDGER_TO_INVOICE_NAMES,
    make_schema,
)
from tallyfold.sources.files import split_archive_lines, read_archives
from tallyfold.sources.tables import read_table

LEDGER_DEFAULTS = {"rating": 1, "status": "UNKNOWN", "amount": 0}

DETAIL_SCHEMA = make_schema(
    legal_entity=StringType(),
    counter_party=StringType(),
    tier=StringType(),
    invoice_id=LongType(),
    value=DoubleType(),
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the invoice columns the report needs, keys first. The rest are pruned from the scan."""
    required_columns = ["legal_entity", "counter_party", "status", "rating", "value"]
    return columns.project(read_table(spark, data_dir, "invoices"), required_columns)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the ledger to the report's detail schema, adding the missing tier column as null."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return columns.conform(ledger, DETAIL_SCHEMA, LEDGER_TO_INVOICE_NAMES)


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``received_at`` to ``changed_at`` in the change log, replacing the existing column."""
    changes = read_table(spark, data_dir, "invoice_changes")
    return columns.rename_column(changes, "received_at", "changed_at")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ledger columns to the invoice column names so any invoice job can use them."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return columns.rename_columns(ledger, LEDGER_TO_INVOICE_NAMES)


def add_constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all invoices as inserts to seed a new change log."""
    return columns.add_constant(
        read_table(spark, data_dir, "invoices"), "change_type", "insert"
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the rating and value of each non-header line in the invoice files to numeric types.

    A field that is missing or not a plain number becomes null, and its line has ``convertible`` set
    to false. Numeric overflow fails the job instead of producing null.
    """

    def extract_if_matches(name: str, pattern: str) -> Column:
        raw_value = get("fields", INVOICE_FILE_SCHEMA.names.index(name))
        return when(fully_matches(raw_value, pattern), raw_value).alias(name)

    numeric_fields = [
        extract_if_matches("rating", "[+-]?[0-9]+"),
        extract_if_matches("value", "[+-]?[0-9]+([.][0-9]+)?"),
    ]
    parsed_lines = (
        split_archive_lines(read_archives(spark, data_dir, "invoice_files"))
        .filter(col("line_no") > 1)
        .withColumn("fields", evaluate_once(plain_fields(col("line"))))
        .select("file_id", "line_no", *numeric_fields)
        .withColumn("convertible", col("rating").isNotNull() & col("value").isNotNull())
    )
    return columns.cast_columns(
        parsed_lines, {"rating": LongType(), "value": DoubleType()}
    )


def union_all_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union invoices, invoice changes and the ledger into one audit table, tagged by source."""
    table_names = ["invoices", "invoice_changes", "ledger_entries"]
    return columns.union_tagged(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ledger values with defaults, preserving zeros and empty strings."""
    return columns.fill_null(
        read_table(spark, data_dir, "ledger_entries"), LEDGER_DEFAULTS
    )


def fill_falsy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls, zeros and empty strings in the ledger with defaults, and add a default tier."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return columns.fill_falsy(ledger, {**LEDGER_DEFAULTS, "tier": "unrated"})


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key each invoice and its value by legal entity and counterparty."""
    invoices = read_table(spark, data_dir, "invoices")
    return columns.key_by(invoices, ["legal_entity", "counter_party"], "value")


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice register, numbering rows by legal entity, counterparty and invoice ID."""
    sort_keys = [
        "legal_entity",
        "counter_party",
        "invoice_id",
        "rating",
        "status",
        "value",
    ]
    return number_rows(read_table(spark, data_dir, "invoices"), sort_keys)


def accrued_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose status is exactly ACCR. The filter is pushed down to the scan."""
    return rows.filter_equals(read_table(spark, data_dir, "invoices"), "status", "ACCR")


def weighted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``weighted_value``, the value multiplied by the rating, to each invoice."""

    def add_weighted_value(invoice: Column) -> dict[str, Column]:
        invoice_fields = {name: invoice[name] for name in INVOICES_SCHEMA.names}
        return {
            **invoice_fields,
            "weighted_value": invoice["value"] * invoice["rating"],
        }

    return rows.map_rows(read_table(spark, data_dir, "invoices"), add_weighted_value)


def invoices_to_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARAP and ACCR invoices rated 6 or higher with an absolute value of at least 1,000."""

    def meets_watchlist_criteria(invoice: Column) -> Column:
        is_large = F.abs(invoice["value"]) >= 1000
        return (
            invoice["status"].isin("ARAP", "ACCR") & (invoice["rating"] >= 6) & is_large
        )

    return rows.filter_rows(
        read_table(spark, data_dir, "invoices"), meets_watchlist_criteria
    )


def invoice_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode invoices into postings: a debit and a credit for ARAP, one accrual for ACCR."""

    def build_postings(invoice: Column) -> Column:
        def build_leg(name: str, amount: Column) -> Column:
            key_columns = [
                invoice[c].alias(c)
                for c in ("invoice_id", "legal_entity", "counter_party")
            ]
            return struct(*key_columns, lit(name).alias("leg"), amount.alias("amount"))

        value = invoice["value"]
        return (
            when(value.isNull(), None)
            .when(
                invoice["status"] == "ARAP",
                array(build_leg("debit", value), build_leg("credit", -value)),
            )
            .when(invoice["status"] == "ACCR", array(build_leg("accrual", value)))
        )

    return rows.flat_map_rows(read_table(spark, data_dir, "invoices"), build_postings)
