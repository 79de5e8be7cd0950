"""Validate delivered files and load them into typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, size
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tallyfold.functions.columns import evaluate_once
from tallyfold.functions.text import plain_fields, unix_newlines, strip_byte_order_mark
from tallyfold.operators.columns import parse_numeric_columns, union_tagged
from tallyfold.operators.joins import join
from tallyfold.schemas import INVOICE_FILE_SCHEMA, TIERS_SCHEMA
from tallyfold.sources import delimited
from tallyfold.sources.files import (
    archived_file_id,
    split_archive_lines,
    list_files,
    publish_archive,
    read_archives,
    restore_deliveries,
)
from tallyfold.sources.lines import small_file_packing, read_lines
from tallyfold.sources.publish import (
    publish_table,
    rejects_path,
    require_disjoint_paths,
)
from tallyfold.sources.scratch import materialize, scratch_path

ARCHIVE_SCHEMAS = {"invoice_files": INVOICE_FILE_SCHEMA, "tier_files": TIERS_SCHEMA}
NUMBER_TYPES = {"rating": IntegerType(), "value": DoubleType()}


def load_files(
    spark: SparkSession,
    folder: str,
    output: str,
    schema: StructType = INVOICE_FILE_SCHEMA,
    *,
    by_header: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish a folder's valid lines as a typed table with a source ``file`` column.

    Files are parsed by position, or as quoted CSV if ``by_header`` is set. Rejected lines are
    written to ``<output>.rejects``. In ``strict`` mode they raise ``RejectedLinesError`` instead,
    and nothing is published. Returns the typed table.
    """
    require_disjoint_paths(spark, [output, rejects_path(output)], [folder])
    reader = delimited.read_by_header if by_header else delimited.read_by_position
    parsed = reader(spark, folder, schema)
    with small_file_packing(spark):
        table, _ = delimited.publish_parsed(
            parsed, output, rejects_path(output), strict
        )
    return table


def validate_folders(
    spark: SparkSession, invoice_folder: str, tier_folder: str, output: str
) -> DataFrame:
    """Publish and return a quarantine table of the lines that a positional load would reject."""
    require_disjoint_paths(spark, [output], [invoice_folder, tier_folder])
    invoices = delimited.read_by_position(spark, invoice_folder, INVOICE_FILE_SCHEMA)
    tiers = delimited.read_by_position(spark, tier_folder, TIERS_SCHEMA)
    with small_file_packing(spark):
        return publish_table(
            delimited.get_rejected_lines(invoices).union(
                delimited.get_rejected_lines(tiers)
            ),
            output,
        )


def infer_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Publish a table of per-file inferred schemas and return the folder's merged schema."""
    require_disjoint_paths(spark, [output], [folder])
    lines = read_lines(spark, folder, delimited.header_layout())
    with small_file_packing(spark):
        schemas = publish_table(delimited.infer_schemas(lines, ["file"]), output)
    return delimited.merge_schemas(schemas, list_files(spark, folder).count())


def with_file_ids(df: DataFrame) -> DataFrame:
    """Replace each restored delivery's ``file`` path with its ``file_id``."""
    return df.withColumn("file", archived_file_id(col("file"))).withColumnRenamed(
        "file", "file_id"
    )


def _load_archive(
    spark: SparkSession, data_dir: str, name: str, by_header: bool
) -> DataFrame:
    (folder,) = restore_deliveries(spark, data_dir, name)
    output = scratch_path(spark, "loaded")
    return with_file_ids(
        load_files(spark, folder, output, ARCHIVE_SCHEMAS[name], by_header=by_header)
    )


def load_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice files by column position, quarantining malformed lines."""
    return _load_archive(spark, data_dir, "invoice_files", by_header=False)


def load_invoice_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice files by header name, tolerating reordered, extra or missing columns."""
    return _load_archive(spark, data_dir, "invoice_files", by_header=True)


def load_tier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tier files by column position, quarantining malformed lines."""
    return _load_archive(spark, data_dir, "tier_files", by_header=False)


def normalize_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of every file with Unix line endings and return the normalized contents."""
    normalized = read_archives(spark, data_dir, *ARCHIVE_SCHEMAS).withColumn(
        "content", unix_newlines(col("content"))
    )
    publish_archive(normalized, scratch_path(spark, "unix-newlines"))
    return normalized


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that a positional load would reject, with its location and reason."""
    invoice_rejects, tier_rejects = (
        delimited.parse_by_position(
            split_archive_lines(read_archives(spark, data_dir, name)), schema
        )
        .filter(col("reason").isNotNull())
        .select("source", "file_id", "line_no", "reason", "line")
        for name, schema in ARCHIVE_SCHEMAS.items()
    )
    return publish_table(
        invoice_rejects.union(tier_rejects), scratch_path(spark, "quarantine")
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types to detect schema drift among senders."""
    archives = read_archives(spark, data_dir, *ARCHIVE_SCHEMAS)
    lines = split_archive_lines(archives, delimited.header_layout())
    return delimited.infer_schemas(lines, ["source", "file_id"])


def infer_folder_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema per archive, counting files that lack a column or widen its type."""
    folders = restore_deliveries(spark, data_dir, *ARCHIVE_SCHEMAS)
    merged = [
        infer_folder(spark, folder, scratch_path(spark, "schemas"))
        for folder in folders
    ]
    return union_tagged(dict(zip(ARCHIVE_SCHEMAS, merged)))


def extract_invoice_text_fields(archive: DataFrame) -> DataFrame:
    """Extract ``rating`` and ``value`` as strings from data lines with at least six fields."""
    fields = col("fields")
    columns = INVOICE_FILE_SCHEMA.names
    return (
        split_archive_lines(archive)
        .filter(col("line_no") > 1)
        .withColumn("fields", evaluate_once(plain_fields(col("line"))))
        .filter(size(fields) >= len(columns))
        .select(
            "file_id",
            "line_no",
            *[fields[columns.index(c)].alias(c) for c in NUMBER_TYPES],
        )
    )


def convert_text_fields(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each rating and value as a number, listing unparseable columns in ``failed``.

    A load rejects the whole line if one field is invalid. This keeps the valid field, unless
    ``strict`` is set.
    """
    raw_fields = extract_invoice_text_fields(
        read_archives(spark, data_dir, "invoice_files")
    )
    return parse_numeric_columns(raw_fields, NUMBER_TYPES, strict)


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's raw lines and their line numbers, excluding the header."""
    archives = read_archives(spark, data_dir, *ARCHIVE_SCHEMAS)
    return split_archive_lines(archives).filter(col("line_no") > 1)


def field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by number of fields to detect extra delimiters."""
    field_count = size(plain_fields(col("line"))).alias("fields")
    lines = delivered_lines(spark, data_dir)
    return lines.groupBy("source", "file_id", field_count).agg(
        count("*").alias("lines")
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate one with a lower ``file_id``, which the report would double-count.

    Line endings and a byte-order mark are ignored. Only content hashes are shuffled.
    """
    archives = read_archives(spark, data_dir, *ARCHIVE_SCHEMAS)
    digests = materialize(
        archives.select("source", "file_id", _content_hash()), "digests"
    )
    originals = (
        digests.groupBy("source", "digest")
        .agg(F.min("file_id").alias("first_file_id"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    duplicates = join(digests, originals, ["source", "digest"], hot="left")
    return duplicates.filter(col("file_id") != col("first_file_id")).drop("digest")


def mailed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mailed file to the first regular delivery with the same content.

    New files have a null ``delivered_file_id``, and only those should be loaded. Line endings and
    a byte-order mark are ignored.
    """
    by_digest = read_archives(spark, data_dir, "invoice_files").groupBy(_content_hash())
    originals = by_digest.agg(F.min("file_id").alias("delivered_file_id"))
    mailed = read_archives(spark, data_dir, "mailed_files").select(
        "file_id", _content_hash()
    )
    joined = join(
        materialize(mailed, "digests"), originals, ["digest"], how="left", hot="left"
    )
    return joined.drop("digest")


def _content_hash() -> Column:
    return sha2(unix_newlines(strip_byte_order_mark(col("content"))), 256).alias(
        "digest"
    )
