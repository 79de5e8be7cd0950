"""Exactly-once ingestion of invoice files as they arrive.

The job writes three plain Parquet tables to its folder, partitioned by ``batch``: ``invoices``
with the accepted rows, ``rejects`` with the rejected lines, and ``load_log`` with one row per file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from tallyfold import settings
from tallyfold.functions.money import MONEY_TOTAL, as_doubles, total
from tallyfold.operators.columns import union_by_name
from tallyfold.plans.ingest import with_file_ids
from tallyfold.schemas import INVOICE_FILE_SCHEMA, make_schema
from tallyfold.sources import delimited
from tallyfold.sources.files import list_files, restore_deliveries
from tallyfold.sources.lines import (
    select_block_read_files,
    small_file_packing,
    read_lines,
    split_lines,
    select_whole_files,
)
from tallyfold.sources.locations import Location, literal_pattern
from tallyfold.sources.publish import publish_table_if_absent, require_disjoint_paths
from tallyfold.sources.scratch import scratch_path, scratch_scope
from tallyfold.sources.tables import read_parquet
from tallyfold.streaming.runner import KEEP_OLD_FILES, start_foreach_batch

LOAD_LOG_SCHEMA = make_schema(
    file=StringType(),
    accepted_lines=LongType(),
    rejected_lines=LongType(),
    total_value=MONEY_TOTAL,
)

_TABLES = ("invoices", "rejects", "load_log")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_loading(
    spark: SparkSession, inbox: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest every file that appears in ``inbox``, mapping columns by position.

    Move files into ``inbox`` only after they are fully written.
    """
    require_disjoint_paths(spark, [folder], [inbox])

    def process_batch(batch_df: DataFrame, version: int) -> None:
        invoices_path, rejects_path, log_path = (
            f"{folder}/{name}/batch={version}" for name in _TABLES
        )
        with scratch_scope(spark):
            parsed = delimited.parse_by_position(_lines(batch_df), INVOICE_FILE_SCHEMA)
            loaded = delimited.publish_parsed(
                parsed, invoices_path, rejects_path, replace=False
            )
            files = batch_df.select("file").union(
                _find_new_empty_files(spark, inbox, folder)
            )
            publish_table_if_absent(_build_load_log_rows(files, *loaded), log_path)

    file_stream = spark.readStream.load(
        inbox,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        maxFilesPerTrigger=settings.FILES_PER_BATCH.of(spark),
        recursiveFileLookup=True,
        **KEEP_OLD_FILES,
    )
    files = union_by_name(
        [select_whole_files(file_stream), select_block_read_files(file_stream)]
    )
    return start_foreach_batch(files, folder, process_batch, every)


def load_arrived(spark: SparkSession, inbox: str, folder: str) -> None:
    """Ingest the files that have arrived since the last run, blocking until complete."""
    # By default Spark launches one listing task per file in the batch.
    num_cores = spark.sparkContext.defaultParallelism
    with settings.unless_set(
        spark, _LISTING_TASKS_SETTING, num_cores
    ), small_file_packing(spark):
        start_loading(spark, inbox, folder).awaitTermination()


def read_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per loaded file, with its line counts and the total of its accepted values."""
    path = f"{folder}/load_log"
    paths = [path] if Location(spark, path).exists() else []
    return read_parquet(spark, LOAD_LOG_SCHEMA, *paths).select(*LOAD_LOG_SCHEMA.names)


def stream_load_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all archived invoice files to an inbox, ingest them and return the load log."""
    (inbox,) = restore_deliveries(spark, data_dir, "invoice_files")
    folder = scratch_path(spark, "load-stream")
    load_arrived(spark, inbox, folder)
    return with_file_ids(read_load_log(spark, folder)).withColumns(
        as_doubles("total_value")
    )


def _lines(batch_df: DataFrame) -> DataFrame:
    """Return the lines of all files in a batch. Files with null ``content`` are read by path."""
    lines = split_lines(batch_df.dropna(subset="content"))
    # The collect is bounded by the number of files in a batch.
    files_without_content = batch_df.filter(col("content").isNull()).collect()
    if not files_without_content:
        return lines
    paths = [literal_pattern(row.file) for row in files_without_content]
    return lines.unionByName(read_lines(batch_df.sparkSession, paths))


def _build_load_log_rows(
    files: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    lines = union_by_name([files, accepted, rejected])
    return lines.groupBy("file").agg(
        count("value").alias("accepted_lines"),
        count("reason").alias("rejected_lines"),
        total("value").cast(MONEY_TOTAL).alias("total_value"),
    )


def _find_new_empty_files(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Return empty files not yet in the load log. They trigger a batch but add no rows to it."""
    path = concat(lit(f"{Location(spark, inbox)}/"), "name").alias("file")
    logged_empty_files = read_load_log(spark, folder).filter(
        "accepted_lines = 0 AND rejected_lines = 0"
    )
    empty_files = list_files(spark, inbox).filter("size = 0").select(path)
    return empty_files.join(logged_empty_files, "file", "anti")
