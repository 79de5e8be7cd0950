"""Approximate aggregates using mergeable sketches, where exact results would shuffle every invoice.

Each task summarises its rows in sketches of bounded size, and only the sketches are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    inline,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tallyfold.functions.money import from_cents, to_cents
from tallyfold.operators import sketches
from tallyfold.operators.joins import join
from tallyfold.operators.subtotals import counted
from tallyfold.plans.report import PAIR_KEYS, count_tiers
from tallyfold.sources.tables import read_table, read_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counterparty and invoice counts by legal entity, status and rating."""
    dimensions = ["legal_entity", "status", "rating"]
    distinct_measures = {
        "counterparties": sketches.distinct_values(col("counter_party")),
        "distinct_invoices": sketches.distinct_values(col("invoice_id")),
    }
    measures = {"invoice_rows": counted(), **distinct_measures}
    partials = sketches.build_partial_sketches(
        read_table(spark, data_dir, "invoices"), dimensions, measures
    )
    subtotals = sketches.merge_into_subtotals(partials, dimensions, measures)
    return subtotals.withColumns(
        {name: hll_sketch_estimate(name) for name in distinct_measures}
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice values by legal entity, tier and both.

    Values are sketched as integer cents, so every estimate is an observed amount. Duplicate tier
    rows are handled by scaling the sketch rather than duplicating the invoices.
    """
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    values = invoices.select(*PAIR_KEYS, "value").dropna()
    values_with_tier = join(
        values, count_tiers(tiers.dropna()), ["counter_party"], hot="left"
    )

    dimensions = ["legal_entity", "tier"]
    copies = col("copies")
    measures = {
        "invoice_rows": counted(),
        "sketch": sketches.ranks(to_cents(col("value"))),
    }
    partials = sketches.build_partial_sketches(
        values_with_tier, [*dimensions, "copies"], measures
    ).withColumns(
        {
            "invoice_rows": col("invoice_rows") * copies,
            "sketch": sketches.scale_rank_sketch(col("sketch"), copies),
        }
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        "sketch", lit(list(QUANTILES.values()))
    )
    return (
        sketches.merge_into_subtotals(partials, dimensions, measures)
        .withColumns(
            {
                name: from_cents(quantile_cents[index])
                for index, name in enumerate(QUANTILES)
            }
        )
        .drop("sketch")
    )


def heavy_counterparties(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: counterparties with at least ``min_share`` of a legal entity's invoices.

    Uses a frequent-items sketch per legal entity instead of counting every pair. Its error is below
    ``min_share / 20`` and the threshold is ``0.75 * min_share``, so there are no false negatives.
    """
    pairs = read_table(spark, data_dir, "invoices").select(*PAIR_KEYS).dropna()
    measures = {
        "entity_rows": counted(),
        "sketch": sketches.frequent_values(col("counter_party"), error=min_share / 20),
    }
    partials = sketches.build_partial_sketches(pairs, ["legal_entity"], measures)
    top_counterparties = sketches.most_frequent(
        col("sketch"), count=round(2 / min_share)
    )
    return (
        sketches.merge_into_subtotals(partials, ["legal_entity"], measures)
        .select(
            "*", inline(top_counterparties).alias("counter_party", "estimated_rows")
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("entity_rows"))
        .select(*PAIR_KEYS, "entity_rows", "estimated_rows")
    )
