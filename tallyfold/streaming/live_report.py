"""The subtotal report, updated incrementally as invoices arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfold.plans.report import with_double_sums
from tallyfold.plans.running_totals import StoredReport
from tallyfold.schemas import INVOICES_SCHEMA
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.tables import read_table, table_path
from tallyfold.streaming.runner import read_table_stream, start_foreach_batch


def stored_report(spark: SparkSession, folder: str) -> StoredReport:
    """Return the report that ``start_report`` maintains in ``folder``; query it with ``read``."""
    return StoredReport(spark, f"{folder}/report")


def start_report(
    invoices: DataFrame, tiers: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``stored_report`` from a stream of invoices, using the tiers from the first run."""
    report = stored_report(invoices.sparkSession, folder)
    report.create(tiers)
    return start_foreach_batch(
        invoices, folder, lambda df, version: report.apply(version, df), every
    )


def stream_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire invoice table and return the final report."""
    folder = scratch_path(spark, "report-stream")
    invoices = read_table_stream(
        spark, table_path(data_dir, "invoices"), INVOICES_SCHEMA
    )
    start_report(
        invoices, read_table(spark, data_dir, "tiers"), folder
    ).awaitTermination()
    return with_double_sums(stored_report(spark, folder).read())
