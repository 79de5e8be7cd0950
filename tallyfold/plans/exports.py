"""Export tables to downstream systems as CSV or plain text."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.columns import columns
from tallyfold.functions.text import to_delimited_line
from tallyfold.sources.publish import publish_csv, publish_text
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.tables import read_csv, read_table


def export_csv(df: DataFrame, output_path: str, single_file: bool = False) -> DataFrame:
    """Publish a DataFrame as quoted CSV, and return it as read back from the files.

    The round trip is lossless, except that empty strings are read back as null.
    """
    publish_csv(df, output_path, single_file)
    return read_csv(df.sparkSession, output_path, df.schema)


def export_text(df: DataFrame, output_path: str) -> DataFrame:
    """Publish a DataFrame as unquoted comma-delimited lines with a header, and return the lines.

    Intended for consumers that cannot parse quotes. A comma inside a value shifts later fields.
    """
    lines = df.select(to_delimited_line(columns(df.columns)).alias("line"))
    publish_text(lines, output_path, header=",".join(df.columns))
    return lines


def export_invoices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoices as CSV part files, and read them back."""
    return export_csv(
        read_table(spark, data_dir, "invoices"), scratch_path(spark, "csv")
    )


def export_tiers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tiers as CSV part files, and read them back."""
    return export_csv(read_table(spark, data_dir, "tiers"), scratch_path(spark, "csv"))


def reread_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoices as CSV, and read them back with schema inference."""
    output_path = scratch_path(spark, "csv")
    publish_csv(read_table(spark, data_dir, "invoices"), output_path)
    return read_csv(spark, output_path)


def format_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoices as plain text part files, and return the lines."""
    return export_text(
        read_table(spark, data_dir, "invoices"), scratch_path(spark, "text")
    )


def export_tiers_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tiers as plain text part files, and return the lines."""
    return export_text(
        read_table(spark, data_dir, "tiers"), scratch_path(spark, "text")
    )
