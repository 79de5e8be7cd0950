"""Scratch storage for intermediate results that must survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyfold.settings import unless_set
from tallyfold.sources.locations import Location
from tallyfold.sources.tables import read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the cluster's shared folder.

    Data written there is kept until the application or the enclosing ``scratch_scope`` ends.
    """
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{purpose}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs.

    Shuffle files are cleaned up earlier, as soon as the step that wrote them finishes.
    """
    with (
        Location(spark, _get_application_folder(spark)).work_folder("scope") as folder,
        unless_set(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
        ),
    ):
        token = _scope_folder.set(str(folder))
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once, write them to the shared folder as Parquet and read them back.

    This truncates the lineage like a checkpoint. Parquet also provides accurate size statistics
    for join planning and allows column pruning in later steps.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path, compression=compression)
    return read_parquet(spark, rows.schema, path)


def materialize_result(
    spark: SparkSession, purpose: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate scratch data."""
    path = scratch_path(spark, purpose)
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path)
    return read_parquet(spark, df.schema, path)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = str(
            Location(spark, shared_folder).application_folder("tallyfold")
        )
    return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder. Only local mode falls back to the temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return "file:" + spark._jvm.System.getProperty("java.io.tmpdir")
