"""Atomic publishing of results, so readers never see partial output.

Each output is written to a hidden staging path next to its target and renamed into place once
complete. A rerun therefore replaces the entire output, regardless of what an earlier run left
behind. The previous output is not deleted: it is archived in ``_NAME.history`` next to the
target, as an audit trail of what was reported before.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, when

from tallyfold.functions.columns import row_index_in_partition
from tallyfold.sources.locations import Location
from tallyfold.sources.tables import read_parquet


def publish(spark: SparkSession, path: str, write: Callable[[str], str | None]) -> None:
    """Call ``write`` on a staging folder, then move that folder to ``path``.

    If ``write`` returns the name of a file in the folder, only that file is published.
    """
    publish_together(spark, [path], lambda staging_path: [write(staging_path) or ""])


def publish_together(
    spark: SparkSession,
    paths: Sequence[str],
    write: Callable[[str], Sequence[str]],
    replace: bool = True,
) -> None:
    """Call ``write`` on a staging folder, then move each entry it returns to the matching path.

    Nothing is moved until all outputs are written, and a failed move rolls back the replaced
    outputs. If ``replace`` is false, existing outputs are left unchanged.
    """
    targets = [Location(spark, path) for path in paths]
    staging_parent = targets[0].parent
    while not staging_parent.exists():
        staging_parent = staging_parent.parent
    with staging_parent.work_folder(
        "_staging"
    ) as staging_root, ExitStack() as rollback:
        staging_path = staging_root / "draft"
        names = write(str(staging_path))
        backup_name = f"until-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        for name, target in zip(names, targets, strict=True):
            if target.exists():
                if not replace:
                    continue
                backup = target.parent / f"_{target.name}.history" / backup_name
                rollback.callback(_restore_backup, backup, target, staging_path / name)
                target.move_to(backup)
            (staging_path / name).move_to(target)
        rollback.pop_all()


def _restore_backup(earlier: Location, target: Location, draft: Location) -> None:
    if earlier.exists():
        if target.exists():
            target.move_to(draft)
        earlier.move_to(target)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a Parquet table, and return that table."""
    spark = df.sparkSession
    publish(spark, path, df.write.parquet)
    return read_parquet(spark, df.schema, path)


def publish_table_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Like ``publish_table``, but keep an existing table at ``path``. Safe for replayed batches."""
    spark = df.sparkSession
    if Location(spark, path).exists():
        return read_parquet(spark, df.schema, path)
    return publish_table(df, path)


def publish_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Publish ``df`` as a folder of UTF-8 CSV part files with RFC 4180 quoting, each with a header.

    Nulls become empty fields, whitespace is preserved, and decimals use plain notation. With
    ``single_file``, ``path`` is one file written by a single task, so use it only for small results.
    """
    publish(
        df.sparkSession,
        path,
        lambda staging_path: write_csv(df, staging_path, single_file),
    )


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> str:
    """Write CSV for ``publish_csv``. Return the file name if ``single_file``, else an empty string."""
    (df.repartition(1) if single_file else df).write.options(
        header=True,
        escape='"',
        # A null in a single-column row would produce a blank line, which writers and readers skip.
        nullValue='""' if len(df.columns) == 1 else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0,
    ).csv(folder)
    if not single_file:
        return ""
    (part_file,) = [
        n for n in Location(df.sparkSession, folder).child_names() if n.endswith(".csv")
    ]
    return part_file


def publish_text(lines: DataFrame, path: str, header: str) -> None:
    """Publish the ``line`` column as a folder of text part files, each starting with ``header``."""
    spark = lines.sparkSession
    if lines.isEmpty():
        text = spark.range(1, numPartitions=1).select(lit(header))
    else:
        is_first_row = row_index_in_partition() == 0
        text = lines.select(
            concat(when(is_first_row, header + "\n").otherwise(""), "line")
        )
    publish(spark, path, text.write.option("maxRecordsPerFile", 0).text)


def require_disjoint_paths(
    spark: SparkSession, outputs: list[str], inputs: list[str]
) -> None:
    """Raise ``ValueError`` if an output would overwrite an input or be read as one on the next run."""
    for output in (Location(spark, path) for path in outputs):
        for source in (Location(spark, path) for path in inputs):
            if output.contains(source) or source.contains(output):
                raise ValueError(f"The output {output} overlaps the input {source}")


def rejects_path(output: str) -> str:
    """Return the path for the rejected lines of a job that publishes to ``output``."""
    return f"{str(output).rstrip('/')}.rejects"
