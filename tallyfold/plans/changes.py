"""Apply the invoice and tier change logs, and measure their impact."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from tallyfold.functions.dates import utc_month
from tallyfold.operators.columns import union_by_name
from tallyfold.operators.ordering import as_of_join, latest_per_key
from tallyfold.operators.subtotals import row_aggregates
from tallyfold.plans import report
from tallyfold.plans.running_totals import StoredReport
from tallyfold.schemas import INVOICES_SCHEMA, TIERS_SCHEMA
from tallyfold.sources.merged import MergedTable
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.tables import read_table, read_tables


def invoice_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the invoice table. Any change except ``delete`` upserts one row per ``invoice_id``."""
    is_deletion = col("change_type") == "delete"
    return MergedTable(
        spark, path, INVOICES_SCHEMA, ["invoice_id"], "changed_at", is_deletion
    )


def tier_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the tier table. A change with a null tier deletes the counterparty's tier."""
    is_deletion = col("tier").isNull()
    return MergedTable(
        spark, path, TIERS_SCHEMA, ["counter_party"], "effective_at", is_deletion
    )


class InvoiceBook:
    """An invoice table and its report, stored in one directory and kept in sync incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self.invoices = invoice_table(spark, f"{path}/invoices")
        self._report = StoredReport(spark, f"{path}/report")
        self._folder = path

    def create(self, invoices: DataFrame, tiers: DataFrame) -> None:
        """Write the initial invoice snapshot and its report. No-op if the store already exists."""
        self.invoices.create(invoices)
        self._report.create(tiers, self.invoices.read(0))

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes and refresh the report.

        The report tracks invoice table versions rather than batches. If a run fails between the
        merge and the refresh, the next call catches up, whichever batch it is given.
        """
        self._require_open()
        self.invoices.merge(changes)
        for version in range(self._report.version() + 1, self.invoices.version() + 1):
            self._report.apply(version, *self.invoices.effect(version))

    def read_report(self) -> DataFrame:
        """Return the report as of the last fully applied batch."""
        self._require_open()
        return self._report.read()

    def _require_open(self) -> None:
        if not self._report.has_opening_rows():
            raise ValueError(f"{self._folder} holds no complete book; create it first")


def split_by_arrival_time(changes: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the invoice change log into batches covering equal intervals of ``received_at``."""
    received_at = col("received_at")
    min_micros, max_micros = changes.agg(
        *[unix_micros(agg_fn(received_at)) for agg_fn in (F.min, F.max)]
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            timestamp_micros(lit(micros)) for micros in (start, start + interval - 1)
        )
        yield changes.filter(received_at.between(*bounds))


def build_tier_history(tiers: DataFrame, tier_changes: DataFrame) -> DataFrame:
    """Return each counterparty's tier history: its base tier plus all subsequent changes."""
    return union_by_name(
        [report.get_min_tiers(tiers), tier_changes.dropna(subset="counter_party")]
    )


def upsert_invoices(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Store the invoices, merge the change log into them batch by batch, and return the result."""
    invoices, changes = read_tables(spark, data_dir, "invoices", "invoice_changes")
    table = invoice_table(spark, scratch_path(spark, "invoices"))
    table.create(invoices)
    for batch in split_by_arrival_time(changes, batches):
        table.merge(batch)
    return table.read()


def upsert_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one tier per counterparty, merge in the tier changes, and return the result."""
    tiers, tier_changes = read_tables(spark, data_dir, "tiers", "tier_changes")
    table = tier_table(spark, scratch_path(spark, "tiers"))
    table.create(report.get_min_tiers(tiers))
    table.merge(tier_changes.dropna(subset="counter_party"))
    return table.read()


def refresh_invoice_report(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Store the report, then refresh it incrementally from the change log."""
    invoices, changes, tiers = read_tables(
        spark, data_dir, "invoices", "invoice_changes", "tiers"
    )
    store = InvoiceBook(spark, scratch_path(spark, "book"))
    store.create(invoices, tiers)
    for batch in split_by_arrival_time(changes, batches):
        store.apply(batch)
    return report.with_double_sums(store.read_report())


def retier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterparty count and the ARAP and ACCR totals for each tier transition."""
    invoices, tiers, tier_changes = read_tables(
        spark, data_dir, "invoices", "tiers", "tier_changes"
    )
    old_tiers = report.get_min_tiers(tiers).withColumnRenamed("tier", "old_tier")
    latest_changes = latest_per_key(
        tier_changes, ["counter_party"], ["effective_at", "change_id"]
    )
    new_tier = when(col("change_id").isNull(), col("old_tier")).otherwise(col("tier"))
    transitions = (
        report.invoice_totals(
            invoices.dropna(subset="counter_party"), ["counter_party"]
        )
        .join(old_tiers, "counter_party", "left")
        .join(latest_changes, "counter_party", "left")
        .groupBy("old_tier", new_tier.alias("new_tier"))
        .agg(
            count("*").alias("counterparties"),
            *[F.sum(s).alias(s) for s in report.SUMS],
        )
    )
    return report.with_double_sums(transitions)


def monthly_totals_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inserted invoices by UTC month, legal entity and the tier as of the insert."""
    changes = read_table(spark, data_dir, "invoice_changes")
    tiers, tier_changes = read_tables(spark, data_dir, "tiers", "tier_changes")
    inserts = (
        changes.filter((col("change_type") == "insert") & col("changed_at").isNotNull())
        .drop("change_type", "invoice_id", "received_at")
        .distinct()
    )
    inserts_with_tier = as_of_join(
        inserts,
        build_tier_history(tiers, tier_changes),
        keys=["counter_party"],
        event_time="changed_at",
        version_order=["effective_at", "change_id"],
        name="in_force",
    )
    month = utc_month(col("changed_at")).alias("month")
    totals = inserts_with_tier.groupBy(
        month, "legal_entity", col("in_force.tier").alias("tier")
    ).agg(count("*").alias("invoice_rows"), *row_aggregates(report.invoice_measures()))
    return report.with_double_sums(totals)
