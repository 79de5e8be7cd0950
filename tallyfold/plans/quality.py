"""Data quality checks for invoices and tiers, and a report built from the cleaned data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StringType

from tallyfold.functions.columns import column, row_struct
from tallyfold.functions.money import as_doubles, total, sum_where
from tallyfold.functions.text import normalize_code
from tallyfold.operators.joins import join
from tallyfold.operators.profile import profile_columns
from tallyfold.plans.report import (
    build_report,
    count_tiers,
    is_open,
    get_min_tiers,
    with_double_sums,
)
from tallyfold.schemas import make_schema
from tallyfold.sources.tables import create_literal_table, read_table, read_tables

STATUS_DESCRIPTIONS = {
    "ARAP": "open",
    "ACCR": "accrued",
    "PAID": "settled",
    "PEND": "pending",
    "DISP": "disputed",
}


def tidy_text(table: DataFrame) -> DataFrame:
    """Apply ``normalize_code`` to every string column."""
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    return table.withColumns(
        {name: normalize_code(column(name)) for name in string_cols}
    )


def _count_tier_rows(tiers: DataFrame) -> DataFrame:
    """Count non-null ``tier_rows`` and ``distinct_tiers`` for each non-null counterparty."""
    return (
        count_tiers(tiers.dropna(subset="counter_party"))
        .groupBy("counter_party")
        .agg(
            sum_where(col("tier").isNotNull(), col("copies")).alias("tier_rows"),
            count("tier").alias("distinct_tiers"),
        )
    )


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices to the report, showing exclusions by reason and any double counting.

    ``reported_value`` exceeds ``input_value`` by the join fan-out from multiple tier rows. It
    equals the report's ARAP plus ACCR total at any single grain.
    """
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    partial_totals = invoices.groupBy(
        "counter_party",
        col("legal_entity").isNull().alias("no_entity"),
        is_open().alias("is_open"),
    ).agg(count("*").alias("rows"), total("value").alias("value"))
    outcome = (
        when(col("counter_party").isNull(), "no_counter_party")
        .when(coalesce("tier_rows", lit(0)) == 0, "no_tier")
        .when(col("no_entity"), "no_legal_entity")
        .when(col("is_open"), "reported")
        .otherwise("other_status")
    )
    is_reported = col("outcome") == "reported"
    return (
        partial_totals.join(_count_tier_rows(tiers), "counter_party", "left")
        .withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(
            F.sum("rows").alias("invoice_rows"),
            F.sum("value").alias("input_value"),
            sum_where(is_reported, col("value") * col("tier_rows")).alias(
                "reported_value"
            ),
        )
        .withColumns(as_doubles("input_value", "reported_value"))
    )


def tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each counterparty for missing, conflicting or duplicate tiers, or no invoices."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    invoice_counts = (
        invoices.dropna(subset="counter_party")
        .groupBy("counter_party")
        .agg(count("*").alias("invoice_rows"))
    )
    finding = (
        when(col("tier_rows") == 0, "no_tier")
        .when(col("distinct_tiers") > 1, "conflicting")
        .when(col("tier_rows") > 1, "repeated")
        .when(col("invoice_rows") == 0, "no_invoices")
        .otherwise("ok")
    )
    joined = invoice_counts.join(_count_tier_rows(tiers), "counter_party", "full")
    return joined.fillna(0).withColumn("finding", finding)


def status_code_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by status. Unknown codes have a null ``meaning``; unused codes count zero."""
    known_codes = create_literal_table(
        spark,
        STATUS_DESCRIPTIONS.items(),
        make_schema(status=StringType(), meaning=StringType()),
    )
    invoices = read_table(spark, data_dir, "invoices")
    status_counts = invoices.groupBy("status").agg(count("*").alias("invoice_rows"))
    return join(
        known_codes, status_counts, ["status"], how="full", hot="neither"
    ).fillna(0)


def misspelt_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that match a tier only after normalization, with the value the report omits."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    min_tiers = get_min_tiers(tiers)
    normalized_name = normalize_code(col("counter_party")).alias("tidied")
    name_lookup = min_tiers.groupBy(normalized_name).agg(
        F.min("counter_party").alias("tiered_name")
    )
    # Avoid an anti join: Catalyst would push it below the aggregate, onto the skewed invoices.
    return (
        invoices.groupBy("counter_party")
        .agg(
            count("*").alias("invoice_rows"),
            sum_where(is_open(), col("value")).cast("double").alias("open_value"),
        )
        .join(min_tiers, "counter_party", "left")
        .filter(col("tier").isNull())
        .select("*", normalized_name)
        .join(name_lookup, "tidied")
        .select("counter_party", "tiered_name", "invoice_rows", "open_value")
    )


def repeated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice IDs.

    ``versions`` is 1 for exact duplicates and higher for conflicting rows. ``surplus_value`` is
    the amount that exact duplicates add to the totals.
    """
    invoices = read_table(spark, data_dir, "invoices")
    return (
        invoices.groupBy(*invoices.columns)
        .agg(count("*").alias("copies"))
        .groupBy("invoice_id")
        .agg(
            F.sum("copies").alias("invoice_rows"),
            count("*").alias("versions"),
            sum_where(col("copies") > 1, col("value") * (col("copies") - 1))
            .cast("double")
            .alias("surplus_value"),
        )
        .filter(col("invoice_rows") > 1)
    )


def copied_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated invoice row as a ``record`` struct, with its count in ``copies``."""
    invoices = read_table(spark, data_dir, "invoices")
    return (
        invoices.groupBy(row_struct(invoices.columns).alias("record"))
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def profile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invoice columns: nulls, empty or padded strings, total-label collisions and range."""
    return profile_columns(read_table(spark, data_dir, "invoices"))


def cleaned_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from normalized, deduplicated invoices and one tier per counterparty."""
    invoices, tiers = map(tidy_text, read_tables(spark, data_dir, "invoices", "tiers"))
    return with_double_sums(build_report(invoices.distinct(), get_min_tiers(tiers)))
