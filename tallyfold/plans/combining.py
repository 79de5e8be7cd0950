"""Join and cogroup tables, and collect rows into arrays by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallyfold.functions.money import as_doubles
from tallyfold.operators import groups
from tallyfold.operators.aggregates import aggregate_by_key
from tallyfold.operators.columns import rename_column, union_tagged
from tallyfold.operators.joins import join, semi_join
from tallyfold.plans.report import PAIR_KEYS
from tallyfold.sources.tables import read_table, read_tables


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ledger entries to every tier row of their account, to compare with enriched invoices."""
    ledger, tiers = read_tables(spark, data_dir, "ledger_entries", "tiers")
    return join(ledger, rename_column(tiers, "counter_party", "account"), ["account"])


def join_inner_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the maximum invoice and ledger ratings on legal entity and counterparty."""
    invoices, ledger = read_tables(spark, data_dir, "invoices", "ledger_entries")
    ledger_keys = ["entity", "account"]
    return join(
        aggregate_by_key(invoices, PAIR_KEYS, {"rating": F.max}),
        aggregate_by_key(ledger, ledger_keys, {"rating": F.max}),
        PAIR_KEYS,
        ledger_keys,
        suffixes=("_invoices", "_ledger"),
        hot="neither",
    ).drop(*ledger_keys)


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join invoices and ledger entries on invoice ID and counterparty."""
    invoices, ledger = read_tables(spark, data_dir, "invoices", "ledger_entries")
    return join(
        invoices.select("invoice_id", "counter_party", "legal_entity", "value"),
        ledger.select("doc_no", "account", "entity", "amount"),
        ["invoice_id", "counter_party"],
        ["doc_no", "account"],
        how="full",
    )


def join_right_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join invoices and ledger entries, preferring the ledger's rating and status."""
    invoices, ledger = read_tables(spark, data_dir, "invoices", "ledger_entries")
    return join(
        invoices, ledger, ["invoice_id"], ["doc_no"], how="full", right_wins=True
    )


def join_outer_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join ARAP (``_x``) and ACCR (``_y``) aggregates on legal entity and counterparty.

    Unlike in the report, a side without invoices is null, not 0.
    """
    invoices = read_table(spark, data_dir, "invoices")
    arap_totals, accr_totals = (
        aggregate_by_key(
            invoices.filter(col("status") == status),
            PAIR_KEYS,
            {"value": F.sum, "rating": F.max},
        ).withColumns(as_doubles("value"))
        for status in ("ARAP", "ACCR")
    )
    return join(arap_totals, accr_totals, PAIR_KEYS, how="full", hot="neither")


def cogroup(
    spark: SparkSession, data_dir: str, page_rows: int | None = None
) -> DataFrame:
    """Cogroup invoices and ledger entries by invoice ID.

    All entries with a null ID share one row. If there are many, set ``page_rows`` to cap row size.
    """
    invoices, ledger = read_tables(spark, data_dir, "invoices", "ledger_entries")
    sides = {
        "invoice_rows": invoices,
        "ledger_rows": rename_column(ledger, "doc_no", "invoice_id"),
    }
    return groups.cogroup(sides, ["invoice_id"], page_rows)


def counterparty_statements(
    spark: SparkSession, data_dir: str, page_rows: int = 500
) -> DataFrame:
    """Collect each counterparty's invoices, sorted by ID, into pages of at most ``page_rows``."""
    invoices = read_table(spark, data_dir, "invoices")
    return groups.group_rows(invoices, ["counter_party"], "invoice_rows", page_rows)


def cogroup_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the invoice and tier rows of counterparties in both tables, without join fan-out."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    matched = {
        "invoices": semi_join(invoices, tiers, ["counter_party"]),
        "tiers": semi_join(tiers, invoices, ["counter_party"]),
    }
    return union_tagged(matched, "side")


def group_collect(
    spark: SparkSession, data_dir: str, page_rows: int | None = None
) -> DataFrame:
    """Collect each invoice's changes, oldest first, into one row or pages of ``page_rows``."""
    changes = read_table(spark, data_dir, "invoice_changes").select(
        "invoice_id",
        "changed_at",
        "change_id",
        "change_type",
        *PAIR_KEYS,
        "rating",
        "status",
        "value"
    )
    histories = groups.group_rows(changes, ["invoice_id"], "changes", page_rows)
    change_count = size("changes").cast("long").alias("change_rows")
    return histories.select(*histories.columns[:-1], change_count, "changes")
