"""Streaming reconciliation: tracks invoice IDs whose invoices and ledger entries do not balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tallyfold.functions.money import MONEY_TOTAL
from tallyfold.operators.subtotals import row_aggregates
from tallyfold.plans.reconciliation import (
    union_invoices_and_ledger,
    is_unbalanced,
    side_measures,
)
from tallyfold.schemas import INVOICES_SCHEMA, LEDGER_ENTRIES_SCHEMA, make_schema
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.stored import KeyedTable
from tallyfold.sources.tables import table_path
from tallyfold.streaming.runner import read_table_stream, start_streaming_aggregation

OPEN_ITEMS_SCHEMA = make_schema(
    invoice_id=LongType(),
    invoice_rows=LongType(),
    ledger_rows=LongType(),
    gap=MONEY_TOTAL,
)


def stored_open_items(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``start_open_items`` maintains in ``folder``; query it with ``read``."""
    return KeyedTable(spark, f"{folder}/open_items", OPEN_ITEMS_SCHEMA, ["invoice_id"])


def start_open_items(
    invoices: DataFrame, ledger: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``stored_open_items`` from the invoice and ledger streams.

    The streams are unioned and aggregated by invoice ID instead of joined. The state is one small
    row per ID, and either stream may lag the other by any length of time.
    """
    combined = union_invoices_and_ledger(
        invoices, ledger.filter(col("doc_no").isNotNull())
    )
    totals = combined.groupBy("invoice_id").agg(*row_aggregates(side_measures("gap")))
    table = stored_open_items(invoices.sparkSession, folder)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        stored = table.read(version - 1, batch_df.select("invoice_id"))
        previously_open = stored.select("invoice_id", lit(True).alias("was_open"))
        joined = batch_df.join(previously_open, "invoice_id", "left")
        # Most invoices balance within one batch. They were never stored, so need no tombstone.
        updates = joined.filter(is_unbalanced() | col("was_open"))
        table.replace(version, updates, removed=~is_unbalanced())

    return start_streaming_aggregation(totals, folder, table, process_batch, every)


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoices and ledger entries and return the remaining open items."""
    folder = scratch_path(spark, "open-item-stream")
    invoices = read_table_stream(
        spark, table_path(data_dir, "invoices"), INVOICES_SCHEMA
    )
    ledger = read_table_stream(
        spark, table_path(data_dir, "ledger_entries"), LEDGER_ENTRIES_SCHEMA
    )
    start_open_items(invoices, ledger, folder).awaitTermination()
    return (
        stored_open_items(spark, folder)
        .read()
        .withColumn("gap", col("gap").cast("double"))
    )
