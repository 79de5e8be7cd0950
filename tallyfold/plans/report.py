"""Build the invoice report.

The report shows the maximum rating and the ARAP and ACCR totals by legal entity, counterparty and
tier, with a subtotal for every combination of the three.

Invoices are first aggregated to one row per legal entity and counterparty. The tier join and the
subtotals operate only on those rows, so large counterparties do not cause data skew in either step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, try_divide, when

from tallyfold.functions.money import MONEY, as_doubles
from tallyfold.operators.columns import require_columns
from tallyfold.operators.joins import join
from tallyfold.operators.ordering import top_per_key
from tallyfold.operators.subtotals import (
    Measure,
    highest,
    row_aggregates,
    compute_subtotals,
    sum_measure,
)
from tallyfold.sources.publish import publish_table
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.tables import read_tables

PAIR_KEYS = ["legal_entity", "counter_party"]
DIMENSIONS = [*PAIR_KEYS, "tier"]
SUMS = ["sum_arap", "sum_accr"]

Keys = Sequence[str | Column]


def is_open() -> Column:
    """Return whether an invoice's status is ARAP or ACCR, or null if the status is null."""
    return col("status").isin("ARAP", "ACCR")


def value_with_status(status: str) -> Column:
    return when(col("status") == status, col("value").cast(MONEY))


def invoice_measures() -> dict[str, Measure]:
    """Return the report's three invoice measures. The maximum rating covers all statuses."""
    return {
        "max_rating": highest("rating"),
        "sum_arap": sum_measure(value_with_status("ARAP")),
        "sum_accr": sum_measure(value_with_status("ACCR")),
    }


def invoice_totals(invoices: DataFrame, keys: Keys = tuple(PAIR_KEYS)) -> DataFrame:
    """Aggregate the measures by key, with a ``has_open`` flag for keys with open invoices."""
    return invoices.groupBy(*keys).agg(
        *row_aggregates(invoice_measures()), bool_or(is_open()).alias("has_open")
    )


def count_tiers(tiers: DataFrame, keys: Keys = ("counter_party", "tier")) -> DataFrame:
    """Return the distinct tier rows with their occurrence counts in ``copies``."""
    return tiers.groupBy(*keys).agg(F.count("*").alias("copies"))


def get_min_tiers(tiers: DataFrame) -> DataFrame:
    """Return the minimum tier per counterparty, ignoring null counterparties and tiers."""
    non_null_tiers = tiers.filter(
        col("counter_party").isNotNull() & col("tier").isNotNull()
    )
    return non_null_tiers.groupBy("counter_party").agg(F.min("tier").alias("tier"))


def build_leaf_rows(
    pair_totals: DataFrame,
    tier_counts: DataFrame,
    keep_unmatched: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join ``invoice_totals`` and ``count_tiers`` results into report rows at the finest grain.

    Duplicate tier rows count a counterparty's invoices multiple times. This is done by multiplying
    the sums instead of duplicating rows. The ``within`` columns, by which both sides are
    partitioned, are preserved.
    """
    join_keys = ["counter_party", *within]
    if keep_unmatched:
        joined = pair_totals.join(tier_counts, join_keys, "full").fillna({"copies": 1})
    else:
        joined = pair_totals.join(tier_counts, join_keys).filter(
            col("has_open") & col("legal_entity").isNotNull() & col("tier").isNotNull()
        )
    scaled = joined.withColumns({name: col(name) * col("copies") for name in SUMS})
    measures = [
        name for name in pair_totals.columns if name not in (*PAIR_KEYS, "has_open")
    ]
    return scaled.select(*DIMENSIONS, *measures)


def add_subtotals(
    leaf_rows: DataFrame,
    grouping_sets: Sequence[Sequence[str]] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate leaf rows into the full report, or into only the given grouping sets."""
    measures = {
        "max_rating": highest("max_rating"),
        **{name: sum_measure(name) for name in SUMS},
    }
    return compute_subtotals(
        leaf_rows,
        DIMENSIONS,
        measures,
        grouping_sets,
        pre_aggregate=False,
        within=within,
    )


def build_report(
    invoices: DataFrame, tiers: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Build the report with a ``grain`` column, exact decimal sums and no grand total.

    By default, invoices without a tier or legal entity are excluded, as are groups with no ARAP or
    ACCR invoices. With ``keep_unmatched``, nothing is excluded: invoices without a tier and
    counterparties without invoices appear with nulls.
    """
    require_columns(
        invoices, [*PAIR_KEYS, "rating", "status", "value"], "The invoice table"
    )
    require_columns(tiers, ["counter_party", "tier"], "The tier table")
    return add_subtotals(
        build_leaf_rows(invoice_totals(invoices), count_tiers(tiers), keep_unmatched)
    )


def publish_report(
    invoices: DataFrame,
    tiers: DataFrame,
    output_path: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Build the report, publish it as a Parquet table at ``output_path`` and return that table."""
    return publish_table(build_report(invoices, tiers, keep_unmatched), output_path)


def with_double_sums(df: DataFrame) -> DataFrame:
    """Cast the final ARAP and ACCR sums to doubles for query output."""
    return df.withColumns(as_doubles(*SUMS))


def invoice_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the main report from the typed invoice and tier tables."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    return with_double_sums(
        publish_report(invoices, tiers, scratch_path(spark, "report"))
    )


def invoice_report_outer_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report using a full outer join to keep unmatched invoices and counterparties."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    output_path = scratch_path(spark, "report")
    return with_double_sums(
        publish_report(invoices, tiers, output_path, keep_unmatched=True)
    )


def enrich_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoices to tiers by counterparty, returning one report detail row per match."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    enriched = join(invoices, tiers, ["counter_party"])
    return enriched.select(*DIMENSIONS, "invoice_id", "rating", "value", "status")


def counterparty_wide_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's leaf rows with each counterparty's maximum rating across all invoices.

    The report's own rating is only the maximum within each row's group, although its heading
    suggests a counterparty-wide maximum.
    """
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    # Each window partition has one row per legal entity, regardless of the number of invoices.
    counterparty_rating = F.max("max_rating").over(Window.partitionBy("counter_party"))
    rated_totals = invoice_totals(invoices).withColumn(
        "counterparty_rating", counterparty_rating
    )
    return with_double_sums(build_leaf_rows(rated_totals, count_tiers(tiers)))


def top_counterparties(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top exposures (ARAP plus ACCR) per legal entity and tier, with their shares."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    group_keys = ["legal_entity", "tier"]
    exposures = build_leaf_rows(
        invoice_totals(invoices.filter(is_open())), count_tiers(tiers)
    ).select(*DIMENSIONS, (col("sum_arap") + col("sum_accr")).alias("exposure"))
    subtotal = exposures.groupBy(*group_keys).agg(F.sum("exposure").alias("subtotal"))
    return (
        top_per_key(exposures, group_keys, [desc("exposure"), "counter_party"], count)
        .join(subtotal, group_keys)
        .withColumns(as_doubles("exposure", "subtotal"))
        .select(
            *group_keys,
            "place",
            "counter_party",
            "exposure",
            try_divide("exposure", "subtotal").alias("share"),
        )
    )
