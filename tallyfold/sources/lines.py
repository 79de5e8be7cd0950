"""Read text files as numbered lines.

Lines end at CRLF, CR or LF, and a trailing terminator does not add an empty line. A leading
byte-order mark is stripped. The output columns are ``file``, ``line_no`` (1-based, counting empty
lines) and ``line``. Passing ``header_parser`` adds a ``header`` column, computed once per file from
its first line. Invalid UTF-8 bytes are preserved, and the output is the same whether a file is
read whole or in blocks.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    decode,
    element_at,
    encode,
    first,
    is_valid_utf8,
    lit,
    posexplode,
    replace,
    size,
    split,
    transform,
    url_decode,
    when,
)

from tallyfold import settings
from tallyfold.functions.columns import columns, row_index_in_partition
from tallyfold.functions.text import unix_newlines, strip_byte_order_mark
from tallyfold.sources.scratch import materialize

HeaderParser = Callable[[Column], Column]

# Metadata takes about 200 bytes per block. At the default block size, this limit covers 130 TB.
MAX_BROADCAST_BLOCKS = 2_000_000

# File names that match no compression codec: no extension, or a numeric or plain-text extension.
_UNCOMPRESSED_NAME_PATTERN = r"(?i)\A[^.]*\z|\.(csv|tsv|txt|dat|[0-9]+)\z"


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    header_parser: HeaderParser | None = None,
) -> DataFrame:
    """Read numbered lines from the given files, or recursively from a directory.

    Small uncompressed files are read whole, so their lines are numbered without a shuffle. All
    others use Spark's text reader, which handles compression detection. It reads large files in
    blocks, so a single huge file does not cause a straggler task.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    lines = split_lines(select_whole_files(files), header_parser)
    if files.filter(~_is_read_whole(spark)).isEmpty():
        return lines
    return lines.unionByName(_read_large_files(spark, path, header_parser))


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack up to 256 small files into each partition instead of Spark's default 32.

    Larger partitions improve map-side aggregation and produce fewer output files.
    """
    return settings.unless_set(spark, "spark.sql.files.openCostInBytes", "512k")


def select_whole_files(files: DataFrame) -> DataFrame:
    """Select ``file`` and ``content`` for the small files in a ``binaryFile`` scan or stream."""
    small_files = files.filter(_is_read_whole(files.sparkSession))
    return small_files.select(_source_file(), col("content").cast("string"))


def select_block_read_files(files: DataFrame) -> DataFrame:
    """Select ``file`` for the files that ``select_whole_files`` excludes, without reading them."""
    return files.filter(~_is_read_whole(files.sparkSession)).select(_source_file())


def split_lines(
    files: DataFrame, header_parser: HeaderParser | None = None
) -> DataFrame:
    """Explode each file's ``content`` into numbered lines. The other columns identify the file."""
    file_cols = columns(name for name in files.columns if name != "content")
    text = unix_newlines(strip_byte_order_mark(col("content")))
    # Splitting replaces invalid UTF-8 bytes, so round-trip through Latin-1 to preserve them.
    raw_lines = transform(
        split(decode(text.cast("binary"), "ISO-8859-1"), "\n"),
        lambda line: encode(line, "ISO-8859-1").cast("string"),
    )
    lines = when(is_valid_utf8("content"), split(text, "\n")).otherwise(raw_lines)
    split_files = files.select(*file_cols, lines.alias("_lines"))
    if header_parser:
        split_files = split_files.withColumn("header", header_parser(col("_lines")[0]))
        file_cols.append(col("header"))
    line_count = size("_lines") - (element_at("_lines", -1) == "").cast("int")
    return split_files.select(
        *file_cols,
        posexplode(F.slice("_lines", 1, line_count)).alias("line_no", "line"),
    ).withColumn("line_no", col("line_no").cast("long") + 1)


def decode_file_uri(uri: Column) -> Column:
    """Percent-decode a file URI reported by Spark and remove any empty authority."""
    normalized = replace(uri, lit(":///"), lit(":/"))
    decoded = url_decode(replace(normalized, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(normalized)


def _read_large_files(
    spark: SparkSession, path: str | list[str], header_parser: HeaderParser | None
) -> DataFrame:
    """Read numbered lines from the files that are not read whole.

    Each task sees only its own block, so a first pass counts the lines per block and extracts each
    file's header. The resulting line offsets and headers are then joined back to the lines.
    """
    scan = (
        _block_reader(spark)
        .text(path, recursiveFileLookup=True)
        .filter(~_is_read_whole(spark))
    )
    lines = scan.select(
        _source_file(),
        col("_metadata.file_block_start").alias("_block"),
        (row_index_in_partition() + 1).alias("line_no"),
        col("value").alias("line"),
    )
    block_first_line = when(col("line_no") == 1, col("line")).alias("_opening")
    running_window = Window.partitionBy("file").orderBy("_block")
    blocks = (
        lines.groupBy("file", "_block", block_first_line)
        .count()
        .groupBy("file", "_block")
        .agg(F.sum("count").alias("_lines"), F.max("_opening").alias("_opening"))
        .select(
            "file",
            "_block",
            (F.sum("_lines").over(running_window) - col("_lines")).alias(
                "_lines_before"
            ),
            first("_opening").over(running_window).alias("_first_line"),
        )
    )
    if header_parser:
        blocks = blocks.withColumn("header", header_parser(col("_first_line")))
    blocks = materialize(blocks.drop("_first_line"), "blocks")
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = broadcast(blocks)
    return (
        lines.join(blocks, ["file", "_block"])
        .withColumn("line_no", col("_lines_before") + col("line_no"))
        .drop("_block", "_lines_before")
    )


def _block_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that splits files into fixed-size blocks, one per task.

    By default Spark packs blocks together and sizes them by the number of cores, which can change
    between passes. A scan takes these settings from the session that created it.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", settings.BLOCK_BYTES.of(spark)
    )
    session.conf.set("spark.sql.files.openCostInBytes", settings.BLOCK_BYTES.of(spark))
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session.read


def _is_read_whole(spark: SparkSession) -> Column:
    """Return a predicate for small files that are known to be uncompressed.

    Spark evaluates it against the file listing without opening any files.
    """
    is_small = col("_metadata.file_size") <= settings.WHOLE_FILE_BYTES.of(spark)
    return is_small & col("_metadata.file_name").rlike(_UNCOMPRESSED_NAME_PATTERN)


def _source_file() -> Column:
    return decode_file_uri(col("_metadata.file_path")).alias("file")
