"""Resolve each counterparty's ultimate parent and roll up report measures by owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tallyfold.operators.hierarchy import aggregate_descendants, resolve_roots
from tallyfold.operators.subtotals import row_aggregates
from tallyfold.plans import report
from tallyfold.sources.tables import read_table, read_tables


def _read_ownership_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    owners = read_table(spark, data_dir, "counterparty_owners")
    return owners.select(
        col("counter_party").alias("node"), col("owned_by").alias("parent")
    )


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty's root and depth in the ownership hierarchy.

    With multiple owners, the name that sorts first is followed. A chain that reaches a cycle has
    no root.
    """
    return resolve_roots(_read_ownership_edges(spark, data_dir)).toDF(
        "counter_party", "ultimate_parent", "depth"
    )


def ownership_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report measures over each counterparty and its direct and indirect subsidiaries."""
    measures = report.invoice_measures()
    node_totals = (
        read_table(spark, data_dir, "invoices")
        .groupBy(col("counter_party").alias("node"))
        .agg(*row_aggregates(measures))
    )
    subtotals = aggregate_descendants(
        _read_ownership_edges(spark, data_dir), node_totals, measures
    )
    return report.with_double_sums(subtotals.withColumnRenamed("node", "counter_party"))


def company_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report with counterparties grouped by ultimate parent.

    Invoices keep their original counterparty's tier. A counterparty with no ultimate parent forms
    its own group.
    """
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    leaf_rows = (
        report.build_leaf_rows(
            report.invoice_totals(invoices), report.count_tiers(tiers)
        )
        .join(ultimate_parents(spark, data_dir), "counter_party", "left")
        .withColumn("counter_party", coalesce("ultimate_parent", "counter_party"))
    )
    report_df = report.add_subtotals(leaf_rows).withColumnRenamed(
        "counter_party", "company_group"
    )
    return report.with_double_sums(report_df)
