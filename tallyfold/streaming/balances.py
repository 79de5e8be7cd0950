"""Running ARAP and ACCR balances from a stream of invoice changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from tallyfold.plans.changes import invoice_table
from tallyfold.plans.report import PAIR_KEYS, with_double_sums
from tallyfold.plans.running_totals import MEASURE_TYPES, RunningTotals, contributions
from tallyfold.schemas import INVOICE_CHANGES_SCHEMA, make_schema
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.stored import KeyedTable
from tallyfold.sources.tables import table_path
from tallyfold.streaming.runner import read_table_stream, start_foreach_batch

BALANCES_SCHEMA = make_schema(
    **dict.fromkeys(PAIR_KEYS, StringType()), live_invoices=LongType(), **MEASURE_TYPES
)


def stored_balances(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``start_balances`` maintains in ``folder``; query it with ``read``."""
    return KeyedTable(spark, f"{folder}/balances", BALANCES_SCHEMA, PAIR_KEYS)


def start_balances(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``stored_balances``, with one row per legal entity and counterparty with invoices.

    A change that becomes the latest for its invoice retracts that invoice's previous contribution.
    Late, duplicate and stale changes are handled safely, so no watermark is used to drop them.
    """
    spark = changes.sparkSession
    invoices = invoice_table(spark, f"{folder}/invoices")
    totals = RunningTotals(spark, f"{folder}/totals", PAIR_KEYS)
    balances = stored_balances(spark, folder)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        invoices.merge(batch_df, version)
        totals.add(version, *map(contributions, invoices.effect(version)))
        affected_keys = totals.batch(version).select(*PAIR_KEYS)
        current = totals.totals(version, affected_keys).withColumnRenamed(
            "row_count", "live_invoices"
        )
        balances.rewrite(version, affected_keys, current)

    return start_foreach_batch(changes, folder, process_batch, every)


def stream_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire change log, starting from empty state, and return the final balances."""
    folder = scratch_path(spark, "balance-stream")
    changes = read_table_stream(
        spark, table_path(data_dir, "invoice_changes"), INVOICE_CHANGES_SCHEMA
    )
    start_balances(changes, folder).awaitTermination()
    return with_double_sums(stored_balances(spark, folder).read())
