"""Streaming jobs update their tables and recover from restarts without data loss or duplicates."""

import bz2
import gzip
import os
import shutil
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import substring_index
from pyspark.sql.types import DecimalType

from tallyfold import settings
from tallyfold.functions.money import as_doubles
from tallyfold.plans.ingest import load_files
from tallyfold.schemas import (
    INVOICE_CHANGES_SCHEMA,
    INVOICES_SCHEMA,
    LEDGER_ENTRIES_SCHEMA,
)
from tallyfold.sources.tables import read_table, table_path
from tallyfold.streaming import (
    balances,
    daily,
    inbox,
    live_report,
    open_items,
    results_sql,
)
from tallyfold.streaming.runner import read_table_stream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    stop_after_writes,
    with_settings,
    write_files,
)
from tests.worked_example import INVOICE_CSV

SCHEMAS = {
    "invoices": INVOICES_SCHEMA,
    "invoice_changes": INVOICE_CHANGES_SCHEMA,
    "ledger_entries": LEDGER_ENTRIES_SCHEMA,
}


class FileStreamSimulator:
    """Simulate streaming sources by copying files into each table directory one at a time."""

    def __init__(self, spark, source: str, base_dir: Path):
        self.spark, self.source = spark, Path(source)
        self.data = str(base_dir / "data")
        self.job = str(base_dir / "job")
        shutil.copytree(self.source / "tiers.parquet", table_path(self.data, "tiers"))

    def deliver(self, part_index: int) -> None:
        for table_name in SCHEMAS:
            target_dir = table_path(self.data, table_name)
            os.makedirs(target_dir, exist_ok=True)
            shutil.copy(
                self.source / f"{table_name}.parquet" / f"{part_index}.parquet",
                target_dir,
            )

    def stream(self, table_name: str):
        return read_table_stream(
            self.spark, table_path(self.data, table_name), SCHEMAS[table_name]
        )

    def check_resumes(
        self, start_query, get_table, sql: str, writes_per_batch: int
    ) -> None:
        """Verify the first batch, then interrupt the second at each write and verify recovery."""

        def run_and_verify() -> None:
            start_query().awaitTermination()
            df = get_table(self.spark, self.job).read()
            decimal_cols = [
                f.name for f in df.schema if isinstance(f.dataType, DecimalType)
            ]
            assert_matches_sql(
                df.withColumns(as_doubles(*decimal_cols)), sql, self.data
            )

        self.deliver(0)
        run_and_verify()
        self.deliver(1)
        for _ in range(writes_per_batch):
            with stop_after_writes(1):
                start_query().awaitTermination()
        run_and_verify()


@pytest.fixture
def arrivals(spark, awkward_tables, tmp_path):
    return FileStreamSimulator(spark, awkward_tables, tmp_path)


def test_report_recovers_after_restart(spark, arrivals):
    tiers_df = read_table(spark, arrivals.data, "tiers")
    arrivals.check_resumes(
        lambda: live_report.start_report(
            arrivals.stream("invoices"), tiers_df, arrivals.job
        ),
        live_report.stored_report,
        results_sql.STREAMED_REPORT,
        writes_per_batch=3,
    )


def test_balances_recover_after_restart(arrivals):
    arrivals.check_resumes(
        lambda: balances.start_balances(
            arrivals.stream("invoice_changes"), arrivals.job
        ),
        balances.stored_balances,
        results_sql.OPEN_BALANCES,
        writes_per_batch=3,
    )


def test_daily_totals_recover_after_restart(arrivals):
    arrivals.check_resumes(
        lambda: daily.start_daily_totals(
            arrivals.stream("invoice_changes"), arrivals.job
        ),
        daily.stored_daily_totals,
        results_sql.DAILY_TOTALS,
        writes_per_batch=1,
    )


def test_open_items_recover_after_restart(arrivals):
    def start_query():
        streams = arrivals.stream("invoices"), arrivals.stream("ledger_entries")
        return open_items.start_open_items(*streams, arrivals.job)

    arrivals.check_resumes(
        start_query, open_items.stored_open_items, results_sql.OPEN_ITEMS, 1
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, arrivals):
    arrivals.deliver(0)
    daily.start_daily_totals(
        arrivals.stream("invoice_changes"), arrivals.job
    ).awaitTermination()
    assert (
        "RocksDBStateStoreProvider"
        in Path(arrivals.job, "checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_ingests_each_file_exactly_once(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    config_overrides = {
        settings.WHOLE_FILE_BYTES.key: 1000,
        "spark.sql.streaming.fileSource.log.compactInterval": 2,
    }

    def ingest():
        with with_settings(spark, config_overrides):
            inbox.load_arrived(spark, str(inbox_dir), job_dir)

    write_files(inbox_dir, {"first.csv": INVOICE_CSV})
    assert inbox.read_load_log(spark, job_dir).isEmpty()
    ingest()

    # The large file is synthetic: three concatenated copies of the CSV, including headers.
    write_files(
        inbox_dir, {"sent again é.csv": INVOICE_CSV, "large [1].csv": INVOICE_CSV * 3}
    )
    os.utime(inbox_dir / "sent again é.csv", (10**9, 10**9))
    for _ in range(3):
        with stop_after_writes(1):
            ingest()
    ingest()
    for file_name in ("empty.csv", "later/also empty.csv"):
        write_files(inbox_dir, {file_name: ""})
        ingest()

    file_name = substring_index("file", "/", -1)
    assert_rows_equal(
        inbox.read_load_log(spark, job_dir).withColumn("file", file_name),
        [
            ("first.csv", 18, 0, 1762),
            ("sent again é.csv", 18, 0, 1762),
            ("large [1].csv", 54, 2, 3 * 1762),
            ("empty.csv", 0, 0, 0),
            ("also empty.csv", 0, 0, 0),
        ],
    )
    assert spark.read.parquet(f"{job_dir}/invoices").count() == 90
    assert_rows_equal(
        spark.read.parquet(f"{job_dir}/rejects").select(file_name, "line_no", "reason"),
        [("large [1].csv", 20, "bad_rating"), ("large [1].csv", 39, "bad_rating")],
    )


@pytest.mark.parametrize("whole_file_bytes", [10, 10**6])
def test_ingestion_is_independent_of_file_size_and_codec(
    spark, tmp_path, whole_file_bytes
):
    # Synthetic rows: two Latin-1 encoded names, and one containing a validly encoded U+FFFD.
    data = INVOICE_CSV.encode().rstrip() + "\n19,L1,\ufffd,1,ARAP,1\r".encode()
    data += "20,L1,Müller,1,ARAP,1\r\n21,L1,Möller,1,ARAP,1,é\n".encode("latin-1")
    zstandard = partial(pa.compress, codec="zstd", asbytes=True)
    codecs = {
        "csv": bytes,
        "CSV": bytes,
        "export": bytes,
        "bz2": bz2.compress,
        "zstd": zstandard,
    }
    codecs |= dict.fromkeys(["gz", "gzip", "GZ"], gzip.compress)
    inbox_dir, batch_dir, job_dir = (
        str(tmp_path / name) for name in ("inbox", "batch", "job")
    )
    os.mkdir(inbox_dir)
    for extension, compress in codecs.items():
        Path(inbox_dir, f"a.csv.{extension}").write_bytes(compress(data))

    with with_settings(spark, {settings.WHOLE_FILE_BYTES.key: whole_file_bytes}):
        load_files(spark, inbox_dir, batch_dir, by_header=True)
        inbox.load_arrived(spark, inbox_dir, job_dir)

    def read_output(path, *columns):
        return spark.read.parquet(path).select(
            substring_index("file", ".", -1), *columns
        )

    for invoices_path, rejects_path in [
        (batch_dir, f"{batch_dir}.rejects"),
        (f"{job_dir}/invoices", f"{job_dir}/rejects"),
    ]:
        assert_rows_equal(
            read_output(invoices_path, "invoice_id"),
            product(codecs, map(str, range(1, 20))),
        )
        expected_rejects = product(codecs, [21, 22], ["bad_encoding"])
        assert_rows_equal(
            read_output(rejects_path, "line_no", "reason"), expected_rejects
        )


def test_running_stream_ingests_new_files(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    inbox_dir.mkdir()
    query = inbox.start_loading(
        spark, str(inbox_dir), job_dir, every="100 milliseconds"
    )
    try:
        write_files(tmp_path, {"late.csv": INVOICE_CSV})
        (tmp_path / "late.csv").rename(inbox_dir / "late.csv")
        # The first call may return early if a directory listing began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert inbox.read_load_log(spark, job_dir).first().accepted_lines == 18
    finally:
        query.stop()
