"""Write files with explicit names and exact byte content from the executors.

Spark's built-in writers generate file names and append a trailing newline, so they cannot produce
an exact copy of an input file.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, substring_index

from tallyfold.operators.columns import union_by_name
from tallyfold.operators.skew import repartition_small_input
from tallyfold.sources.lines import HeaderParser, split_lines
from tallyfold.sources.locations import Location
from tallyfold.sources.publish import publish, require_disjoint_paths
from tallyfold.sources.scratch import materialize, scratch_path
from tallyfold.sources.tables import read_table

_CHUNK_BYTES = 8 * 1024 * 1024

# Target bytes of stored archive data per task, for parsing and for writing files respectively.
_BYTES_TO_PARSE = 256 * 1024
_BYTES_TO_WRITE = 2 * 1024 * 1024


def read_archives(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Union archive tables (one input file per row) as ``source``, ``file_id`` and ``content``."""
    archives = [
        read_table(spark, data_dir, name).select(
            lit(name).alias("source"), "file_id", "content"
        )
        for name in names
    ]
    return union_by_name(archives)


def split_archive_lines(
    archive: DataFrame, header_parser: HeaderParser | None = None
) -> DataFrame:
    """Apply ``split_lines`` to ``read_archives`` output, repartitioning low-parallelism scans."""
    return split_lines(
        repartition_small_input(archive, ["file_id"], _BYTES_TO_PARSE), header_parser
    )


def publish_archive(archive: DataFrame, folder: str) -> None:
    """Publish every row of ``read_archives`` as the file ``<folder>/<source>/<file_id>.csv``."""
    files = repartition_small_input(archive, ["file_id"], _BYTES_TO_WRITE).select(
        format_string("%s/%s.csv", "source", "file_id").alias("name"),
        col("content").cast("binary"),
    )
    _publish_files(files, folder, lambda file: [file["content"]])


def restore_deliveries(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Restore archived files byte for byte and return one scratch directory per archive."""
    folder = scratch_path(spark, "deliveries")
    publish_archive(read_archives(spark, data_dir, *names), folder)
    return [str(Location(spark, f"{folder}/{name}").make_folder()) for name in names]


def archived_file_id(file: Column) -> Column:
    """Extract the ``file_id`` from the path of a file written by ``publish_archive``."""
    return substring_index(substring_index(file, "/", -1), ".", 1).cast("long")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively on the executors, returning each relative ``name`` and ``size``.

    Unlike Spark's readers, this includes empty files. Like them, it skips names that start with a
    dot or an underscore.
    """
    uri = Location(spark, folder).uri

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = [
                {
                    "name": posixpath.join(parent, e.base_name),
                    "size": e.size if e.is_file else -1,
                }
                for e in filesystem.get_file_info(
                    FileSelector(posixpath.join(root, parent))
                )
                if not e.base_name.startswith((".", "_"))
            ]
            yield from pa.Table.from_pylist(entries).to_batches()

    pending_dirs = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    listings = []
    while not listings or not pending_dirs.isEmpty():
        listings.append(
            materialize(
                pending_dirs.mapInArrow(list_children, "name string, size long"),
                "files",
            )
        )
        pending_dirs = (
            listings[-1]
            .filter("size < 0")
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return union_by_name(listings).filter("size >= 0")


def normalize_folder(spark: SparkSession, source: str, target: str) -> None:
    """Publish a copy of every file under ``source`` with Unix line endings, keeping its name.

    All other bytes are preserved. Files are streamed, so they can be of any size. Names that start
    with a dot or an underscore are skipped, consistent with the readers.
    """
    require_disjoint_paths(spark, [target], [source])
    filesystem, root = resolve_filesystem(Location(spark, source).uri)
    files = list_files(spark, source).repartition(
        spark.sparkContext.defaultParallelism, "name"
    )

    def read_normalized_chunks(file: dict) -> Iterator[bytes]:
        with filesystem.open_input_stream(f"{root}/{file['name']}") as stream:
            ended_with_cr = False
            while chunk := stream.read(_CHUNK_BYTES):
                data = chunk.removeprefix(b"\n") if ended_with_cr else chunk
                ended_with_cr = chunk.endswith(b"\r")
                yield data.replace(b"\r\n", b"\n").replace(b"\r", b"\n")

    _publish_files(files, target, read_normalized_chunks)


def _publish_files(
    files: DataFrame, folder: str, get_chunks: Callable[[dict], Iterable[bytes]]
) -> None:
    """Publish a directory with one file per row, using the ``name`` column as the relative path."""
    spark = files.sparkSession

    def write(staging_path: str) -> None:
        uri = Location(spark, staging_path).make_folder().uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_filesystem(uri)
            for batch in batches:
                for file in batch.to_pylist():
                    write_file(filesystem, f"{root}/{file['name']}", get_chunks(file))
                yield batch.select(["name"])

        files.mapInArrow(write_partition, "name string").write.format("noop").mode(
            "append"
        ).save()

    publish(spark, folder, write)


def write_file(filesystem: FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write a hidden temp file and rename it, so failed or retried tasks leave no partial output."""
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{uuid4().hex}-{name}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.uri`` to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
