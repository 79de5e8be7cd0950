"""Invoice version history (SCD Type 2) and the balance roll-forward derived from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, explode, inline, lit, struct, when
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampType

from tallyfold.functions.dates import utc_month
from tallyfold.functions.money import as_doubles, total, sum_where
from tallyfold.operators.columns import conform, union_by_name
from tallyfold.operators.joins import join
from tallyfold.operators.ordering import number_within
from tallyfold.plans.changes import split_by_arrival_time
from tallyfold.plans.report import is_open
from tallyfold.schemas import INVOICES_SCHEMA, make_schema
from tallyfold.sources.scratch import materialize, scratch_path, scratch_scope
from tallyfold.sources.stored import KeyedTable
from tallyfold.sources.tables import read_tables

# Deletes are stored as tombstone versions so that they can close a late-arriving older version.
VERSION_SCHEMA = StructType(
    [
        *INVOICES_SCHEMA,
        *make_schema(
            change_id=LongType(), valid_from=TimestampType(), is_deletion=BooleanType()
        ),
        *make_schema(ended_by=LongType(), valid_to=TimestampType()),
    ]
)

ACCOUNT_KEYS = ["legal_entity", "status"]
MOVEMENT_TYPES = ["added", "amended", "deleted"]


def invoices_to_versions(invoices: DataFrame) -> DataFrame:
    return conform(invoices.withColumn("is_deletion", lit(False)), VERSION_SCHEMA)


def changes_to_versions(changes: DataFrame) -> DataFrame:
    flagged = changes.withColumn("is_deletion", col("change_type").eqNullSafe("delete"))
    return conform(flagged, VERSION_SCHEMA, {"changed_at": "valid_from"})


def with_validity_periods(versions: DataFrame) -> DataFrame:
    """Set each version's ``ended_by`` and ``valid_to`` from its invoice's next change.

    Changes are deduplicated and ordered by timestamp (nulls first), then by ``change_id``. Initial
    versions precede all changes. Ranking and joining are distributed even within a single invoice.
    """
    versions = versions.drop("ended_by", "valid_to")
    is_initial = col("change_id").isNull()
    changes = versions.filter(~is_initial).distinct()
    ranked = number_within(
        changes, ["invoice_id"], [asc("valid_from"), "change_id"], "turn"
    )
    ranked = materialize(ranked, "changes")
    next_changes = ranked.select(
        "invoice_id",
        (col("turn") - 1).alias("turn"),
        col("change_id").alias("ended_by"),
        col("valid_from").alias("valid_to"),
    )
    all_versions = (
        versions.filter(is_initial).withColumn("turn", lit(0)).unionByName(ranked)
    )
    return join(
        all_versions, next_changes, ["invoice_id", "turn"], how="left", hot="left"
    ).drop("turn")


class InvoiceHistory:
    """A persisted SCD Type 2 table of invoice versions and their validity periods."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, VERSION_SCHEMA, ["invoice_id"])

    def create(self, invoices: DataFrame) -> None:
        """Store the invoices as initial versions. No-op if the table already exists."""
        self._table.create(invoices_to_versions(invoices))

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch, rebuilding each affected invoice's history to handle late arrivals.

        The merge is atomic and idempotent.
        """
        table_version = self._table.version()
        affected_keys = changes.select("invoice_id")
        with scratch_scope(changes.sparkSession):
            versions = self._table.read(table_version, affected_keys).unionByName(
                changes_to_versions(changes)
            )
            self._table.replace(
                table_version + 1,
                with_validity_periods(materialize(versions, "versions")),
            )

    def read(self) -> DataFrame:
        """Return all versions except tombstones. Current versions have a null ``ended_by``."""
        return self._table.read().filter(~col("is_deletion")).drop("is_deletion")


def invoice_versions(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Apply the full change log and return the version history for point-in-time reporting."""
    invoices, changes = read_tables(spark, data_dir, "invoices", "invoice_changes")
    history = InvoiceHistory(spark, scratch_path(spark, "history"))
    history.create(invoices)
    for batch in split_by_arrival_time(changes, batches):
        history.merge(batch)
    return history.read()


def balance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll forward each legal entity's ARAP and ACCR balances by UTC month.

    Each row holds the opening balance, the added, amended and deleted amounts, and the closing
    balance. Every account has a row for every month in which any invoice changes. Changes with a
    null timestamp are included in the first opening balance.
    """
    invoices, changes = read_tables(spark, data_dir, "invoices", "invoice_changes")
    versions = invoices_to_versions(invoices).unionByName(changes_to_versions(changes))
    postings = _build_postings(materialize(with_validity_periods(versions), "versions"))
    amount = col("amount")
    movements = materialize(
        postings.groupBy(*ACCOUNT_KEYS, "month", "kind").agg(
            total(amount).alias("amount")
        ),
        "movements",
    )
    # Safe to collect: there is at most one row per calendar month.
    months = changes.select(utc_month(col("changed_at"))).dropna().distinct().collect()
    month_col = explode(lit([month for (month,) in months]).cast("array<date>"))
    date_spine = (
        movements.select(*ACCOUNT_KEYS).distinct().withColumn("month", month_col)
    )

    closing = F.sum("net").over(Window.partitionBy(*ACCOUNT_KEYS).orderBy("month"))
    return (
        union_by_name([movements, date_spine])
        .groupBy("month", *ACCOUNT_KEYS)
        .agg(
            total(amount).alias("net"),
            *[
                sum_where(col("kind") == kind, amount).alias(kind)
                for kind in MOVEMENT_TYPES
            ],
        )
        .withColumns({"opening": closing - col("net"), "closing": closing})
        .filter(col("month").isNotNull())
        .select("month", *ACCOUNT_KEYS, "opening", *MOVEMENT_TYPES, "closing")
        .withColumns(as_doubles("opening", *MOVEMENT_TYPES, "closing"))
    )


def _build_postings(versions: DataFrame) -> DataFrame:
    """Build a posting at ``valid_from`` and a reversal at ``valid_to`` per ARAP or ACCR version."""
    non_deletes = versions.filter(~col("is_deletion"))
    superseding_ids = (
        non_deletes.select(col("ended_by").alias("change_id")).dropna().distinct()
    )
    movement_type = (
        when(col("is_deletion"), "deleted").otherwise("amended").alias("kind")
    )
    # A change that supersedes no version is either an insert or produces no posting.
    movement_types = (
        versions.select("change_id", movement_type)
        .dropna()
        .join(superseding_ids, "change_id")
    )
    entries = array(
        struct(
            "change_id", col("valid_from").alias("at"), col("value").alias("amount")
        ),
        struct(
            col("ended_by").alias("change_id"),
            col("valid_to").alias("at"),
            when(col("ended_by").isNotNull(), -col("value")).alias("amount"),
        ),
    )
    postings = non_deletes.filter(is_open()).select(*ACCOUNT_KEYS, inline(entries))
    dated = join(
        postings.dropna(subset="at"),
        movement_types,
        ["change_id"],
        how="left",
        hot="left",
    )
    dated = dated.fillna({"kind": "added"}).withColumn("month", utc_month(col("at")))
    return union_by_name([dated, postings.filter(col("at").isNull())])
