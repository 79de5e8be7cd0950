"""Helpers for reading tables as streams and writing streams to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyfold import settings
from tallyfold.sources.locations import literal_pattern
from tallyfold.sources.scratch import materialize, scratch_scope
from tallyfold.sources.stored import KeyedTable

# By default, the file source ignores new files more than a week older than the latest one seen.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table as a stream of its existing files, followed by newly added files."""
    # The file source needs a directory or a glob. Using a glob also supports single-file paths.
    parent_dir, separator, name = literal_pattern(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.BYTES_PER_BATCH.of(spark)
    )
    return (
        reader.options(**KEEP_OLD_FILES)
        .schema(schema)
        .parquet(f"{parent_dir}{separator}{{{name}}}")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    base_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, version)`` for each micro-batch.

    Versions start at 1. On restart, an unfinished batch is replayed with the same rows and version.
    The query polls for input every ``trigger_interval`` (e.g. "1 minute"); if no interval is given,
    it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{base_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_streaming_aggregation(
    aggregated_df: DataFrame,
    base_dir: str,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation that writes updated groups to ``table`` via ``write_batch``.

    Uses RocksDB unless the session configures a state store provider. State grows with the input,
    and the default provider would keep all of it in executor heap memory.
    """

    def write_batch_idempotently(batch_df: DataFrame, version: int) -> None:
        if version > table.version():
            # Materialize the batch, since every action on it would rerun the state update.
            with scratch_scope(batch_df.sparkSession):
                write_batch(materialize(batch_df, "changed"), version)
        else:
            # This batch was written before a restart, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    with settings.unless_set(
        aggregated_df.sparkSession, _STATE_STORE_SETTING, _ROCKSDB
    ):
        return start_foreach_batch(
            aggregated_df,
            base_dir,
            write_batch_idempotently,
            trigger_interval,
            "update",
        )
