"""Exact invoice aggregates and subtotals that supplement the main report."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    when,
)

from tallyfold.functions.money import as_doubles
from tallyfold.operators import aggregates
from tallyfold.operators.columns import union_tagged
from tallyfold.operators.folds import Vectorized, fold_by_key
from tallyfold.operators.joins import join
from tallyfold.operators.medians import lower_medians
from tallyfold.operators.subtotals import (
    DimensionSets,
    expand_grouping_sets,
    counted,
    dimension_combinations,
    grain_bit,
    grouping_sets,
    highest,
    compute_subtotals,
    sum_measure,
    with_rollup_labels,
)
from tallyfold.plans.report import DIMENSIONS, PAIR_KEYS, count_tiers, invoice_totals
from tallyfold.schemas import TIERS_SCHEMA
from tallyfold.sources.scratch import materialize
from tallyfold.sources.tables import read_table, read_tables

STATUSES = ["ARAP", "ACCR", "PAID", "PEND", "VOID"]
CHECKSUM_MODULUS = 1_000_000_007


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each typed table as an initial post-load check."""
    table_names = [
        "invoices",
        "tiers",
        "ledger_entries",
        "invoice_changes",
        "tier_changes",
    ]
    counts = {
        n: read_table(spark, data_dir, n).agg(F.count("*").alias("row_count"))
        for n in table_names
    }
    return union_tagged(counts)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoice values by legal entity and status."""
    invoices = read_table(spark, data_dir, "invoices")
    totals = aggregates.aggregate_by_key(
        invoices, ["legal_entity", "status"], {"value": F.sum}
    )
    return totals.withColumns(as_doubles("value"))


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rating and invoice value per counterparty, across all statuses."""
    invoices = read_table(spark, data_dir, "invoices")
    reducers = {"rating": F.max, "value": F.max}
    return aggregates.aggregate_by_key(invoices, ["counter_party"], reducers)


def aggregate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total value and maximum rating per legal entity and counterparty."""
    invoices = read_table(spark, data_dir, "invoices")
    keys = ["legal_entity", "counter_party", "legal_entity"]
    totals = aggregates.aggregate_by_key(
        invoices, keys, {"value": F.sum, "rating": F.max}
    )
    return totals.withColumns(as_doubles("value"))


def conditional_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot totals by status per legal entity and counterparty, with a catch-all for other rows."""
    invoices = read_table(spark, data_dir, "invoices")
    sums = aggregates.conditional_sums(invoices, PAIR_KEYS, "status", STATUSES, "value")
    return sums.withColumns(as_doubles(*sums.columns[len(PAIR_KEYS) :]))


def pair_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and maximum of the ARAP and ACCR totals per legal entity and counterparty."""
    arap, accr = col("sum_arap"), col("sum_accr")
    return invoice_totals(read_table(spark, data_dir, "invoices")).select(
        *PAIR_KEYS,
        (arap + accr).cast("double").alias("exposure"),
        greatest(arap, accr).cast("double").alias("larger_part"),
    )


def farther_from_zero(left: pa.Array, right: pa.Array) -> pa.Array:
    """Select the amount with the larger magnitude element-wise. Ties go to the positive amount."""
    high = pc.max_element_wise(left, right)
    low = pc.min_element_wise(left, right)
    return pc.if_else(pc.greater_equal(high, pc.negate(low)), high, low)


def custom_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest-magnitude amount and an XOR checksum of the ratings per counterparty."""
    reducers = {
        "value": Vectorized(farther_from_zero),
        "rating": Vectorized(pc.bit_wise_xor),
    }
    return fold_by_key(
        read_table(spark, data_dir, "invoices"), ["counter_party"], reducers
    )


def add_for_check_total(left: pa.Array, right: pa.Array) -> pa.Array:
    """Add element-wise modulo ``CHECKSUM_MODULUS``, reducing operands first to avoid overflow."""
    remainders = (operand.to_numpy() % CHECKSUM_MODULUS for operand in (left, right))
    return pa.array(sum(remainders) % CHECKSUM_MODULUS)


def mixed_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total value, maximum rating and an ID checksum at the report's seven grains."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    tiered_invoices = join(
        invoices.dropna(subset=PAIR_KEYS), tiers.dropna(), ["counter_party"]
    )
    reducers = {
        "value": F.sum,
        "rating": F.max,
        "invoice_id": Vectorized(add_for_check_total),
    }
    base_totals = materialize(
        aggregates.aggregate_by_key(tiered_invoices, DIMENSIONS, reducers), "finest"
    )
    expanded = expand_grouping_sets(base_totals, DIMENSIONS)
    subtotals = aggregates.aggregate_by_key(expanded, ["grain", *DIMENSIONS], reducers)
    return with_rollup_labels(subtotals, DIMENSIONS).withColumns(as_doubles("value"))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by legal entity, change type and both, preserving types for downstream use."""
    changes = read_table(spark, data_dir, "invoice_changes")
    count = F.count("*").alias("change_rows")
    return grouping_sets(changes, ["legal_entity", "change_type"], [count])


def rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by rating, status and both, labeling the rolled-up dimension ``All``."""
    invoices = read_table(spark, data_dir, "invoices")
    return compute_subtotals(
        invoices, ["rating", "status"], {"invoice_rows": counted()}, label="All"
    )


def subtotals_any_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, total and maximum value for all fifteen combinations of four dimensions."""
    return compute_subtotals(
        read_table(spark, data_dir, "invoices"),
        [*PAIR_KEYS, "status", "rating"],
        {
            "invoice_rows": counted(),
            "total_value": sum_measure("value"),
            "max_value": highest("value"),
        },
    ).withColumns(as_doubles("total_value"))


def subtotals_chosen_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a management summary by tier, legal entity and status, including a grand total."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    partial_aggs = invoices.groupBy(*PAIR_KEYS, "status").agg(
        F.count("*").alias("rows"),
        F.sum("value").alias("value"),
        F.max("rating").alias("rating"),
    )
    dimensions = ["tier", "legal_entity", "status"]
    return compute_subtotals(
        partial_aggs.join(count_tiers(tiers), "counter_party"),
        dimensions,
        {
            "invoice_rows": sum_measure(col("rows") * col("copies")),
            "total_value": sum_measure(col("value") * col("copies")),
            "max_rating": highest("rating"),
        },
        sets=[dimensions, ["tier", "legal_entity"], ["tier"], ["status"], []],
    ).withColumns(as_doubles("total_value"))


def subtotals_non_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct invoice count, mean rating and median value at the report's seven grains.

    These measures cannot be rolled up from finer grains, so each group is computed from invoice
    detail. Duplicate tier rows act as weights instead of fanning out the invoices.
    """
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    tiers = count_tiers(tiers.dropna())
    tiered_invoices = join(
        invoices.dropna(subset=PAIR_KEYS), tiers, ["counter_party"], hot="left"
    )
    detail = materialize(tiered_invoices, "detail")
    dimension_sets = [
        PAIR_KEYS,
        ["counter_party"],
        *dimension_combinations(["legal_entity", "tier"]),
    ]
    group_keys = ["grain", *DIMENSIONS]
    medians = lower_medians(
        expand_grouping_sets(detail, DIMENSIONS, dimension_sets),
        group_keys,
        "value",
        col("copies"),
        "median_value",
    )
    subtotals = join(
        _aggregate_distinct_and_mean(detail, dimension_sets),
        medians,
        group_keys,
        how="left",
        hot="neither",
    )
    return with_rollup_labels(
        _add_counterparty_tier_grains(subtotals, tiers), DIMENSIONS
    )


def _aggregate_distinct_and_mean(
    detail: DataFrame, dimension_sets: DimensionSets
) -> DataFrame:
    """Compute the distinct invoice count and weighted mean rating for each grouping set.

    Most invoice IDs are unique and need only a plain count. Only duplicate IDs go through
    ``count_distinct``.
    """
    duplicate_ids = detail.groupBy("invoice_id").count().filter(col("count") > 1)
    duplicate_ids = materialize(
        duplicate_ids.select(col("invoice_id").alias("shared_id")), "shared-ids"
    )
    partial_aggs = (
        join(
            detail, duplicate_ids, ["invoice_id"], ["shared_id"], how="left", hot="left"
        )
        .groupBy(*DIMENSIONS, "shared_id")
        .agg(
            count_if(col("shared_id").isNull()).alias("single_ids"),
            F.sum(col("rating") * col("copies")).alias("rating_sum"),
            F.sum(when(col("rating").isNotNull(), col("copies"))).alias("rated"),
        )
    )
    measures = [
        (F.sum("single_ids") + count_distinct("shared_id")).alias("distinct_invoices"),
        (F.sum("rating_sum") / F.sum("rated")).alias("mean_rating"),
    ]
    return grouping_sets(partial_aggs, DIMENSIONS, measures, dimension_sets)


def _add_counterparty_tier_grains(subtotals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the two grains that group by both counterparty and tier.

    A counterparty has the same invoices in each of its tiers as across all of them, so its
    subtotals can be reused without another aggregation.
    """
    counterparty_tiers = grouping_sets(
        tiers, TIERS_SCHEMA.names, [], [TIERS_SCHEMA.names, ["counter_party"]]
    )
    counterparty_tiers = counterparty_tiers.select(
        "counter_party", col("tier").alias("own_tier")
    )
    has_tier = col("own_tier").isNotNull().cast("int")
    return (
        subtotals.join(counterparty_tiers, "counter_party", "left")
        .withColumn("grain", col("grain") - has_tier * grain_bit("tier", DIMENSIONS))
        .withColumn("tier", coalesce("tier", "own_tier"))
        .select(*subtotals.columns)
    )
