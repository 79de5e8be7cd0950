"""Daily totals of new invoices from a stream with late-arriving and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from tallyfold.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from tallyfold.functions.money import MONEY_TOTAL, total
from tallyfold.operators.rows import deduplicate_within_batches
from tallyfold.plans.report import SUMS, value_with_status, with_double_sums
from tallyfold.schemas import INVOICE_CHANGES_SCHEMA, make_schema
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.stored import KeyedTable
from tallyfold.sources.tables import table_path
from tallyfold.streaming.runner import read_table_stream, start_streaming_aggregation

LATE_AFTER_HOURS = 48

DAILY_TOTALS_SCHEMA = make_schema(
    day=DateType(),
    legal_entity=StringType(),
    invoice_rows=LongType(),
    late_rows=LongType(),
    **dict.fromkeys(SUMS, MONEY_TOTAL),
)


def stored_daily_totals(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``start_daily_totals`` maintains in ``folder``; query it with ``read``."""
    return KeyedTable(
        spark, f"{folder}/daily_totals", DAILY_TOTALS_SCHEMA, ["day", "legal_entity"]
    )


def start_daily_totals(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``stored_daily_totals``, counting each insert once on its UTC event date.

    A late row updates its event date regardless of the delay. No watermark is used because it
    would drop such rows, so the deduplication state retains the ``change_id`` of every insert seen.
    """
    delay_micros = micros_between(col("changed_at"), col("received_at"))
    inserts = changes.filter(col("change_type") == "insert").select(
        "change_id", "legal_entity", "status", "value", "changed_at", "received_at"
    )
    totals = (
        deduplicate_within_batches(inserts, "change_id")
        .dropDuplicates(["change_id"])
        .groupBy(utc_date(col("changed_at")).alias("day"), "legal_entity")
        .agg(
            count("*").alias("invoice_rows"),
            count_if(delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias(
                "late_rows"
            ),
            total(value_with_status("ARAP")).alias("sum_arap"),
            total(value_with_status("ACCR")).alias("sum_accr"),
        )
    )
    table = stored_daily_totals(changes.sparkSession, folder)
    return start_streaming_aggregation(
        totals, folder, table, lambda df, version: table.replace(version, df), every
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire change log and return the final daily totals."""
    folder = scratch_path(spark, "daily-stream")
    changes = read_table_stream(
        spark, table_path(data_dir, "invoice_changes"), INVOICE_CHANGES_SCHEMA
    )
    start_daily_totals(changes, folder).awaitTermination()
    return with_double_sums(stored_daily_totals(spark, folder).read())
